"""Test k-d tree sharding: splits against a recursive reference, shard balance and slot assignment."""

import datetime
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import queries
from ledgerloom.llm.sharding import kd_shards, write_shards
from ledgerloom.sources.tables import literal_table
from tests.llm.support import EDGE_CASE_TEXTS, read_column_by_id, write_table

POINTS_SCHEMA = "id bigint, x bigint, y bigint, size bigint"


def reference_kd_tree(rows, first_shard, num_shards, global_ranges):
    if num_shards == 1:
        return {row[0]: first_shard for row in rows}
    axis = max((1, 2), key=lambda axis: axis_range(rows, axis) / global_ranges[axis])
    rows, num_left = sorted(rows, key=lambda row: row[axis]), num_shards // 2
    prefix_sums = list(accumulate((row[3] for row in rows), initial=0))
    split_index = min(
        range(len(prefix_sums)),
        key=lambda i: abs(prefix_sums[i] - prefix_sums[-1] * num_left // num_shards),
    )
    left_assignments = reference_kd_tree(
        rows[:split_index], first_shard, num_left, global_ranges
    )
    return left_assignments | reference_kd_tree(
        rows[split_index:], first_shard + num_left, num_shards - num_left, global_ranges
    )


def axis_range(rows, axis):
    return max(row[axis] for row in rows) - min(row[axis] for row in rows)


def shard_sizes(rows):
    """Return the total size of each shard, asserting that its slots are contiguous from zero."""
    slots, sizes = defaultdict(list), Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size or 0
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


def test_splits_at_weighted_median_of_widest_dimension(spark, tmp_path):
    rng = random.Random(0)
    xs = rng.sample(range(-(2**61), 2**61), 400)
    ys = [value**3 for value in rng.sample(range(1_000), 400)]
    rows = [(i, xs[i], ys[i], rng.randint(1, 50)) for i in range(400)]
    target_bytes = sum(row[3] for row in rows) // 6 + 1
    sharded = kd_shards(
        literal_table(spark, rows, POINTS_SCHEMA),
        ["x", "y"],
        "size",
        "id",
        target_bytes=target_bytes,
    )
    write_shards(sharded, str(tmp_path / "shards"))
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert {row.id: row.shard for row in written_rows} == reference_kd_tree(
        rows, 0, 6, {axis: axis_range(rows, axis) for axis in (1, 2)}
    )
    assert all(
        abs(size - target_bytes) <= 50 for size in shard_sizes(written_rows).values()
    )


def test_colocates_small_groups_and_splits_skewed_group(spark):
    rows = [(i, 7, -1 if i < 800 else i // 4, 10) for i in range(2_400)]
    actual = kd_shards(
        literal_table(spark, rows, POINTS_SCHEMA),
        ["x"],
        "size",
        "id",
        shards=4,
        together="y",
    ).collect()
    assert all(abs(size - 6_000) <= 40 for size in shard_sizes(actual).values())
    shards_per_group = Counter(
        group for group, _ in {(row.y, row.shard) for row in actual}
    )
    assert [
        group for group, num_shards in shards_per_group.items() if num_shards > 1
    ] == [-1]


def test_duplicate_rows_are_distributed_across_shards(spark):
    actual = kd_shards(
        literal_table(spark, [(None, 1, 1, 10)] * 300, POINTS_SCHEMA),
        ["x"],
        "size",
        "id",
        shards=3,
    ).collect()
    assert shard_sizes(actual) == {0: 1_000, 1: 1_000, 2: 1_000}


def test_sharding_handles_edge_cases_and_mixed_dimension_types(spark):
    day = datetime.date(2024, 1, 1)
    rows = [(1, "a", 0.5, day, 5)] * 2 + [
        (None,) * 5,
        (2, "b", float("inf"), day, -3),
        (3, None, -1.0, None, 10),
    ]
    df = literal_table(
        spark, rows, "id bigint, name string, share double, day date, size bigint"
    )
    df = df.withColumns(
        {
            name: F.lit("mine")
            for name in ("shard", "row", "key", "node", "_range", "_salt")
        }
    )
    actual = kd_shards(df, ["name", "share", "day"], "size", "id", shards=2).collect()
    assert Counter(row[:5] for row in actual) == Counter(rows) and {
        row[5:-2] for row in actual
    } == {("mine",) * 5}
    assert (
        len(shard_sizes(actual))
        == len({row.shard for row in actual if row.id in (1, 3)})
        == 2
    )


def test_requires_target_bytes_or_shard_count(spark):
    with pytest.raises(ValueError):
        kd_shards(literal_table(spark, [], POINTS_SCHEMA), ["x"], "size", "id")


def test_query_balances_bytes_across_shards(spark, sample_dir):
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_column_by_id(sample_dir, "documents", "text").items()
    }
    rows = queries.document_shards(spark, sample_dir).collect()
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    sizes = shard_sizes(rows)
    assert sorted(sizes) == list(range(24))
    assert all(
        abs(size - sizes.total() / 24) <= max(row.size for row in rows)
        for size in sizes.values()
    )


def test_query_handles_edge_cases_with_fewer_documents_than_shards(spark, tmp_path):
    count = len(EDGE_CASE_TEXTS)
    columns = {
        "doc_id": range(count),
        "text": EDGE_CASE_TEXTS,
        "lang": ["aa", None] * (count // 2),
        "source": ["s"] * count,
    }
    rows = sorted(
        queries.document_shards(
            spark, write_table(tmp_path, "documents", columns)
        ).collect()
    )
    assert [row.size for row in rows] == [
        len((text or "").encode()) + 8 for text in EDGE_CASE_TEXTS
    ]
    assert rows[0].text_crc32 == 0 and set(shard_sizes(rows)) <= set(range(24))
