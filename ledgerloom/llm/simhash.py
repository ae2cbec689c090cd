"""Near-duplicate detection with SimHash (Charikar, STOC 2002).

If fingerprint bits are partitioned into blocks, two fingerprints within Hamming distance `r` differ in at most
`r` blocks. Distinct fingerprints are therefore bucketed by every combination of all but `r` blocks (Manku et al.,
WWW 2007) and compared only within buckets, using bit planes. Oversized buckets are split recursively in the same
way, on the bits that still vary within them. No match is missed, and no task processes an oversized bucket.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerloom.llm.batches import (
    small_arrow_batches,
    unique_column_name,
    with_text_columns,
)
from ledgerloom.llm.bit_slices import BITS, unpack_bits, find_pairs_within_radius
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.joins import (
    find_hot_keys,
    join_dimension_lookup,
    join_null_safe,
)
from ledgerloom.storage.scratch import materialize

_BUCKET = ["mask", "value"]
_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for SimHash near-duplicate detection.

    Documents match if their fingerprints over shingles of `shingle_words` words differ in at most `radius` bits.

    The other two settings only affect performance. Buckets are keyed by `agreeing_parts` out of
    `radius + agreeing_parts` bit blocks; higher values mean smaller buckets but more copies of each fingerprint.
    Buckets with more than `bucket_limit` fingerprints are split.
    """

    shingle_words: int = 3
    radius: int = 2
    agreeing_parts: int = 2
    bucket_limit: int = 2048

    def __post_init__(self):
        if (
            min(self.shingle_words, self.agreeing_parts, self.radius + 1) < 1
            or self.bucket_limit < 2**self.radius
        ):
            raise ValueError(
                "counts must be positive, the radius not negative, and bucket_limit at least 2 ** radius"
            )


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a 64-bit `fingerprint`: the strict bitwise majority of the XXH64 hashes (seed 42) of a text's shingles.

    Words are delimited by ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle is
    treated as a single shingle. Null texts and texts without words have fingerprint 0.
    """
    return with_text_columns(
        docs, lambda texts: [fingerprints(texts, shingle_words)], "fingerprint bigint"
    )


def near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id`, the lowest id in its connected component.

    Null and empty texts are duplicates of each other. Duplicate rows are preserved. Rows with a null id are
    matched too, and a component of only such rows has a null `component_id`. Other columns are dropped.
    """
    fingerprint_df = _materialize_fingerprints(docs, F.col("doc_id"), config)
    component_ids = _min_by_component(fingerprint_df, F.col("doc_id"), config)
    [hot_keys] = find_hot_keys(fingerprint_df, "fingerprint")
    joined = join_dimension_lookup(
        fingerprint_df, "fingerprint", component_ids, "fingerprint", "lowest", hot_keys
    )
    return joined.select("doc_id", "fingerprint", F.col("lowest").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the full row with the lowest id (nulls last) in each of the `near_duplicate_groups`.

    Identical rows are also deduplicated. Texts are shuffled once, distributed evenly by id.
    """
    dedup_key = F.concat_ws(":", F.xxhash64("text"), "doc_id")
    precedence = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", dedup_key.alias("key")
    )
    fingerprint_df = _materialize_fingerprints(
        docs, precedence.alias("precedence"), config
    )
    representatives = _min_by_component(
        fingerprint_df, F.col("precedence"), config
    ).filter("is_root")
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "copy")
    # Spark applies this window limit in each task before the shuffle, so heavily duplicated rows do not cause skew.
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    deduplicated = (
        docs.withColumn(key_col, dedup_key)
        .withColumn(row_number_col, row_number)
        .filter(F.col(row_number_col) == 1)
    )
    return deduplicated.join(
        representatives.select(F.col("lowest.key").alias(key_col)), key_col
    ).drop(key_col, row_number_col)


def fingerprints(texts: Sequence[str], shingle_words: int) -> np.ndarray:
    """Compute the SimHash fingerprint of each text as a signed 64-bit integer."""
    majority_bits = np.zeros((len(texts), BITS), bool)
    for row, text in enumerate(texts):
        words = text.encode().lower().split()
        shifted = [
            islice(words, shift, None)
            for shift in range(min(shingle_words, len(words)))
        ]
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(42)), np.uint64
        )
        batches = (
            hashes[start : start + _SHINGLE_BATCH_SIZE]
            for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE)
        )
        bit_counts = sum(
            unpack_bits(batch).sum(axis=0, dtype=np.uint16).astype(np.int64)
            for batch in batches
        )
        majority_bits[row] = 2 * bit_counts > len(hashes)
    return np.packbits(majority_bits, bitorder="little").view("<i8")


def fingerprint_links(distinct_df: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return edges (`node`, `root`) with the same connected components as all `fingerprint` pairs within the radius.

    Each bucket emits at most one edge per fingerprint, to the lowest fingerprint reachable within the bucket.
    """
    radius = config.radius
    num_blocks = config.radius + config.agreeing_parts
    block_masks = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(block_masks, config.agreeing_parts)],
        np.uint64,
    )
    pending = _assign_buckets(
        distinct_df, F.lit(masks.view(np.int64).tolist()).cast("array<bigint>")
    )
    within_limit = pending.limit(0)
    while True:
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        bucket_stats = pending.groupBy(*_BUCKET).agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = materialize(
            bucket_stats.filter(F.col("size") > config.bucket_limit), "large-buckets"
        )
        if oversized.isEmpty():
            break
        refined_masks = oversized.select(
            *_BUCKET, _refine_masks(radius + 1).alias("finer")
        )
        joined = materialize(
            join_null_safe(pending, refined_masks, _BUCKET, "left"), "buckets"
        )
        within_limit = within_limit.unionByName(
            joined.filter(F.isnull("finer")).drop("finer")
        )
        pending = _assign_buckets(joined, F.col("finer")).distinct()
    buckets = (
        within_limit.unionByName(pending)
        .repartition(*_BUCKET)
        .sortWithinPartitions(*_BUCKET, "fingerprint")
    )
    return buckets.mapInArrow(
        lambda batches: _link_buckets(batches, radius), "node bigint, root bigint"
    )


def _materialize_fingerprints(
    docs: DataFrame, extra_column: Column, config: SimHashConfig
) -> DataFrame:
    fingerprint_df = with_fingerprints(
        docs.select("doc_id", "text"), config.shingle_words
    )
    with small_arrow_batches(docs.sparkSession):
        return materialize(
            fingerprint_df.select(extra_column, "fingerprint"), "fingerprints"
        )


def _min_by_component(
    fingerprint_df: DataFrame, value: Column, config: SimHashConfig
) -> DataFrame:
    """Return each distinct `fingerprint` with the minimum `value` in its connected component as `lowest`.

    `is_root` is true for exactly one fingerprint per component.
    """
    distinct_df = materialize(
        fingerprint_df.groupBy("fingerprint").agg(F.min(value).alias("lowest")),
        "distinct-fingerprints",
    )
    roots = connected_components(
        fingerprint_links(distinct_df, config)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = distinct_df.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    component_mins = with_roots.groupBy("root").agg(F.min("lowest").alias("lowest"))
    joined = join_null_safe(with_roots.drop("lowest"), component_mins, ["root"])
    return joined.select(
        "fingerprint",
        "lowest",
        (F.col("root") == F.col("fingerprint")).alias("is_root"),
    )


def _assign_buckets(df: DataFrame, masks: Column) -> DataFrame:
    exploded = df.select("fingerprint", F.explode(masks).alias("mask"))
    return exploded.withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _refine_masks(num_blocks: int) -> Column:
    """Split a bucket's varying bits into `num_blocks` blocks and return its mask extended by each block."""
    varying_bits = f"filter(transform(sequence(0, {BITS - 1}), place -> shiftleft(1L, place)), bit -> bit & varying != 0)"
    block_bits = f"filter({varying_bits}, (bit, index) -> index % {num_blocks} = part)"
    return F.expr(
        f"transform(sequence(0, {num_blocks - 1}), part -> aggregate({block_bits}, mask, (wider, bit) -> wider | bit))"
    )


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield the edges within each bucket of a sorted partition.

    The last bucket of each batch is buffered because it may continue in the next batch.
    """
    buffered = np.zeros((0, 3), np.int64)
    for batch in batches:
        rows = np.vstack(
            [
                buffered,
                np.column_stack([batch[name] for name in (*_BUCKET, "fingerprint")]),
            ]
        )
        in_last_bucket = (rows[:, :2] == rows[-1:, :2]).all(axis=1)
        buffered = rows[in_last_bucket]
        yield _build_link_batch(rows[~in_last_bucket], radius)
    yield _build_link_batch(buffered, radius)


def _build_link_batch(rows: np.ndarray, radius: int) -> pa.RecordBatch:
    bucket_ends = np.append(
        np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1, len(rows)
    )
    hashes = np.ascontiguousarray(rows[:, 2])
    left, right = find_pairs_within_radius(
        hashes.view(np.uint64),
        np.repeat(bucket_ends, np.diff(bucket_ends, prepend=0)),
        radius,
    )
    roots = np.arange(len(rows))
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    non_roots = np.flatnonzero(hashes[roots] != hashes)
    return pa.record_batch(
        {"node": hashes[non_roots], "root": hashes[roots[non_roots]]}
    )
