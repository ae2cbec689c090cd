"""Test SimHash fingerprints, bit-sliced Hamming distances and near-duplicate groups against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerloom.llm import queries
from ledgerloom.llm.bit_slices import find_pairs_within_radius
from ledgerloom.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
)
from ledgerloom.sources.tables import literal_table
from tests.llm.support import (
    WORD_PATTERN,
    read_column_by_id,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)
from tests.support.tables import assert_same_rows

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text):
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def reference_groups(fingerprints, radius=2):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) & UINT64_MASK).bit_count() <= radius
    ]
    return reference_connected_components(fingerprints, edges)


def make_clustered_fingerprints(count):
    """Generate distinct fingerprints in a few clusters, so buckets are large and only some candidate pairs match."""
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(3)]
    bit_flips = (
        [rng.choice([*range(20), 62, 63]) for _ in range(rng.randint(0, 7))]
        for _ in range(count)
    )
    return np.array(
        sorted(
            {
                rng.choice(centres) ^ sum({1 << bit for bit in bits})
                for bits in bit_flips
            }
        ),
        np.uint64,
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_pair_search_matches_brute_force_per_bucket(radius):
    fingerprints = np.repeat(make_clustered_fingerprints(400)[:150], 2)
    bucket_ends = np.repeat([1, 64, 128, 131, 300], [1, 63, 64, 3, 169])
    pairs = [(i, j) for i in range(300) for j in range(i + 1, bucket_ends[i])]
    expected = [
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    assert (
        list(zip(*find_pairs_within_radius(fingerprints, bucket_ends, radius)))
        == expected
    )


@pytest.mark.parametrize(
    "simhash",
    [SimHashConfig(), SimHashConfig(bucket_limit=16), SimHashConfig(3, 3, 1, 64)],
)
def test_bucket_splitting_preserves_connected_components(spark, configure, simhash):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    fingerprints = make_clustered_fingerprints(900).view(np.int64).tolist()
    edges = fingerprint_links(
        literal_table(spark, list(zip(fingerprints)), "fingerprint bigint"), simhash
    ).collect()
    assert all(edge.node > edge.root for edge in edges)
    assert reference_connected_components(fingerprints, edges) == reference_groups(
        dict(zip(fingerprints, fingerprints)), simhash.radius
    )


def test_deduplicates_transitive_near_duplicates_and_skewed_exact_duplicates(spark):
    words = generate_text(1, 2_000).split()
    texts = [" ".join(words[shift : shift + 1_500]) for shift in range(0, 400, 4)] + [
        "one text, many copies"
    ] * 80
    texts += [generate_text(seed, 30) for seed in range(60)]
    expected = reference_groups(
        {doc_id: reference_fingerprint(text) for doc_id, text in enumerate(texts)}
    )
    assert 61 < len(set(expected.values())) < 120
    docs = documents(spark, texts).repartition(5)
    assert {
        row.doc_id: row.component_id for row in near_duplicate_groups(docs).collect()
    } == expected
    assert_same_rows(
        drop_near_duplicates(docs),
        [(doc_id, texts[doc_id]) for doc_id in set(expected.values())],
    )


def test_deduplication_handles_edge_cases(spark):
    docs = make_edge_case_documents(
        spark, "fingerprint", "component_id", "key", "copy", "lowest"
    )
    duplicate_to_canonical = {1: 0, 2: 0, 5: 4}
    actual = [
        (doc_id, fingerprint & UINT64_MASK, component_id)
        for doc_id, fingerprint, component_id in near_duplicate_groups(docs).collect()
    ]
    assert_same_rows(
        actual,
        [
            (
                doc_id,
                reference_fingerprint(text),
                duplicate_to_canonical.get(doc_id, doc_id),
            )
            for doc_id, text in make_edge_case_rows()
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df,
        docs.filter(
            F.isnull("doc_id") | ~F.col("doc_id").isin(*duplicate_to_canonical)
        ).distinct(),
    )


def test_texts_are_shuffled_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(drop_near_duplicates(documents(spark, ["a", "b"])))
    assert (
        len(re.findall(r"Exchange hashpartitioning\(key#", plan)) == 2
        and "Partial" in plan
    )


def test_rejects_non_terminating_config():
    with pytest.raises(ValueError):
        SimHashConfig(radius=3, bucket_limit=4)


def test_query_matches_brute_force(spark, sample_dir):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in read_column_by_id(sample_dir, "documents", "text").items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_groups(fingerprints).items()
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_dir), expected)
