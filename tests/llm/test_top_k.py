"""Test top-k search against brute force."""

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.llm import queries
from ledgerloom.llm.sql import corpus_sql
from ledgerloom.llm.top_k import SortedLists, quantize, top_k_search
from ledgerloom.sources.tables import literal_table
from tests.llm.support import get_physical_plan
from tests.support.tables import assert_same_rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@settings(deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 60),
    st.integers(1, 6),
    st.sampled_from([1, 3, 200]),
)
def test_sorted_lists_return_top_k_with_ties_broken_by_lowest_index(
    seed, size, dimensions, max_value
):
    rng = np.random.default_rng(seed)
    vectors, query_vectors = (
        rng.integers(-max_value, max_value + 1, (num_rows, dimensions)).astype(float)
        for num_rows in (size, 7)
    )
    top_indices, _ = SortedLists(vectors).best(query_vectors, min(4, size))
    expected = np.argsort(-(query_vectors @ vectors.T), axis=1, kind="stable")[:, :4]
    assert (np.sort(top_indices) == np.sort(expected)).all()


def test_scan_stops_early_when_no_unseen_candidate_can_reach_top_k():
    vectors = np.random.default_rng(0).integers(-3, 4, (1_600, 8)).astype(float)
    vectors[[5, 700, 900]] = 100
    top_indices, depths = SortedLists(vectors).best(np.ones((1, 8)), 3)
    assert top_indices.tolist() == [[5, 700, 900]] and depths.tolist() == [100]


def test_multi_block_search_handles_duplicate_vectors_without_join_or_broadcast(spark):
    rng = np.random.default_rng(1)
    rows = [
        (vec_id, [2, -2, 2] if vec_id % 3 == 0 else rng.integers(-3, 4, 3).tolist())
        for vec_id in range(-20, 280)
    ]
    vectors_df = literal_table(spark, rows, VECTORS_SCHEMA)
    actual = top_k_search(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        5,
        True,
        query_block=8,
        candidate_block=40,
    )
    assert_same_rows(actual, list(brute_force_top_k(rows[::10], rows, 5)))
    assert "Join" not in get_physical_plan(
        actual
    ) and "Broadcast" not in get_physical_plan(actual)


def test_search_handles_edge_cases(spark):
    valid_rows = [
        (0, [1, 2]),
        (1, [3]),
        (2, []),
        (3, [1, 1, 9]),
        (4, [2**31 + 1, 2**29 + 1]),
        (5, [2**31 + 1, 2**29]),
    ]
    invalid_rows = [(None, [9, 9]), (6, None), (7, [9, None]), (3, [1, 1, 9]), (1, [2])]
    vectors_df = literal_table(
        spark, valid_rows + invalid_rows, VECTORS_SCHEMA
    ).withColumns({"score": F.lit(1), "id": F.lit("x")})
    assert_same_rows(
        top_k_search(vectors_df, vectors_df, 9, skip_own_id=True),
        list(brute_force_top_k(valid_rows, valid_rows, 9)),
    )
    assert (
        top_k_search(vectors_df, vectors_df.limit(0), 1).isEmpty()
        and top_k_search(vectors_df.limit(0), vectors_df, 1).isEmpty()
    )


def test_overflowing_scores_are_clamped_to_long_range(spark):
    vectors_df = literal_table(spark, [(0, [2**62]), (1, [-(2**62)])], VECTORS_SCHEMA)
    assert_same_rows(
        top_k_search(vectors_df.limit(1), vectors_df, 2),
        [(0, 1, 0, 2**63 - 1), (0, 2, 1, -(2**63))],
    )
    with pytest.raises(ValueError):
        top_k_search(vectors_df, vectors_df, 0)


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        ([0.5, -0.001],),
        (None,),
        ([1.0, None],),
        ([float("nan")],),
        ([float("-inf")],),
        ([],),
    ]
    vectors_df = literal_table(spark, rows, "x array<float>").select(quantize("x", 256))
    assert [vector for (vector,) in vectors_df.collect()] == [
        [128, -1],
        None,
        None,
        None,
        None,
        [],
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS SELECT * FROM '{sample_dir}/embeddings.parquet'"
        )
        expected = connection.sql(corpus_sql("nearest_vectors")).to_arrow_table()
    assert_same_rows(queries.nearest_vectors(spark, sample_dir), expected)
