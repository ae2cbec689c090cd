"""Exact top-k search by inner product, with the no-random-access algorithm (Fagin, Lotem and Naor, PODS 2001).

Each dimension has a list of the candidates, sorted by descending component magnitude. The lists are scanned
in lockstep. The entries read so far give every candidate a partial score, and the next unread entries bound
the contribution of the rest. A query's scan stops once no candidate outside its top k has an upper bound
that reaches the k-th best lower bound. Exact scores are then computed for those k candidates only.

Queries and candidates are both split into blocks, and each pair of blocks (a tile) is processed by one task,
so neither side is ever broadcast or held in memory in full.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import ragged_range
from ledgerloom.storage.scratch import materialize

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
_INT64_INFO = np.iinfo(np.int64)
_QUERY_BATCH_SIZE = 128


def quantize(vector: str, scale: int) -> Column:
    """Quantise a float vector as `floor(scale * x)`. Return null if it is null or has a null or non-finite component."""
    all_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = False,
    query_block: int = 8192,
    candidate_block: int = 4096,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Ties go to the lower id,
    and a query with fewer than `k` candidates gets them all. Rows with a null id, vector or component are
    dropped. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector.
    Scores are clamped to the range of a long before ranking.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _prepare_vectors(queries)
    candidates = _prepare_vectors(candidates)
    num_query_blocks = queries.count() // query_block + 1
    num_candidate_blocks = candidates.count() // candidate_block + 1
    query_tiles = _replicate_to_tiles(
        queries,
        "query_block",
        num_query_blocks,
        "candidate_block",
        num_candidate_blocks,
    )
    candidate_tiles = _replicate_to_tiles(
        candidates,
        "candidate_block",
        num_candidate_blocks,
        "query_block",
        num_query_blocks,
    )

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, candidate_table, k, skip_own_id)

    # Tiles are compute-heavy for their size, so fix the partition count to stop Spark from coalescing them.
    tile_keys = ["query_block", "candidate_block"]
    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    query_groups, candidate_groups = (
        df.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
        for df in (query_tiles, candidate_tiles)
    )
    matches = query_groups.cogroup(candidate_groups).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class SortedLists:
    """A matrix's row indices and values for each dimension, sorted by descending magnitude."""

    def __init__(self, vectors: np.ndarray):
        self.rows = np.argsort(-np.abs(vectors), axis=0)
        self.values = np.take_along_axis(vectors, self.rows, axis=0)

    def best(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top `k` row indices (unordered) and its scan depth. Ties go to the lower index."""
        num_rows, num_dims = self.rows.shape
        seen = np.zeros_like(self.values)
        unread = np.ones_like(self.values)
        top_rows = np.zeros((len(queries), k), int)
        depths = np.zeros(len(queries), int)
        active_queries = np.arange(len(queries))
        candidates = np.arange(num_rows)
        prev_depth = 0
        for depth in _bound_check_depths(num_rows):
            cells = self.rows[prev_depth:depth], np.arange(num_dims)
            seen[cells], unread[cells], prev_depth = (
                self.values[prev_depth:depth],
                0,
                depth,
            )
            frontier = np.abs(self.values[depth]) if depth < num_rows else 0
            # Break ties by scaling scores by the row count and subtracting the row index.
            weights = queries[active_queries] * num_rows
            partial_scores = weights @ seen[candidates].T - candidates
            slack = (np.abs(weights) * frontier) @ unread[candidates].T
            kth_lower_bound = np.partition(partial_scores - slack, -k, axis=1)[:, [-k]]
            can_qualify = partial_scores + slack >= kth_lower_bound
            done = can_qualify.sum(axis=1) == k
            top_rows[active_queries[done]] = candidates[
                np.nonzero(can_qualify[done])[1]
            ].reshape(-1, k)
            depths[active_queries[done]] = depth
            active_queries = active_queries[~done]
            candidates = candidates[can_qualify[~done].any(axis=0)]
            if not len(active_queries):
                break
        return top_rows, depths


def _bound_check_depths(size: int) -> Iterator[int]:
    """Yield the depths at which to check bounds: once early, for skewed lists, then after each half of the remainder."""
    depth = size // 16
    yield depth
    while depth < size:
        depth += (size - depth + 1) // 2
        yield depth


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.col("vector").cast("array<bigint>").alias("vector"),
    )
    non_null = typed.filter(F.isnotnull("id") & F.forall("vector", F.isnotnull))
    return materialize(
        non_null.groupBy("id").agg(F.max("vector").alias("vector")), "vectors"
    )


def _replicate_to_tiles(
    vectors: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Hash each vector to a block and replicate it once for every block of the other side."""
    blocked = vectors.withColumn(
        block_col, F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int")
    )
    return blocked.withColumn(
        other_block_col, F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
    )


def _search_tile(
    query_table: pa.Table, candidate_table: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    if not len(query_table) or not len(candidate_table):
        return _MATCH_SCHEMA.empty_table()
    (query_ids, queries), (ids, vectors) = _to_ids_and_matrix(
        query_table
    ), _to_ids_and_matrix(candidate_table)
    num_dims = min(queries.shape[1], vectors.shape[1])
    max_abs = [
        np.abs(matrix.astype(float)).max(initial=1) for matrix in (queries, vectors)
    ]
    # Doubles multiply fastest and are exact below 2 ** 53. Above that, use Python's arbitrary-precision integers.
    dtype = (
        float if 4 * num_dims * len(ids) * max_abs[0] * max_abs[1] < 2**53 else object
    )
    queries, vectors = queries[:, :num_dims].astype(dtype), vectors[
        :, :num_dims
    ].astype(dtype)

    sorted_lists = SortedLists(vectors)
    match_batches = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        top_rows, _ = sorted_lists.best(queries[batch], min(k + skip_own_id, len(ids)))
        scores = np.clip(
            (vectors[top_rows] * queries[batch, None]).sum(axis=2),
            _INT64_INFO.min,
            _INT64_INFO.max,
        ).astype(np.int64)
        batch_query_ids = np.broadcast_to(query_ids[batch, None], top_rows.shape)
        mask = (batch_query_ids != ids[top_rows]) | (not skip_own_id)
        match_batches.append(
            pa.record_batch(
                [batch_query_ids[mask], ids[top_rows][mask], scores[mask]],
                _MATCH_SCHEMA,
            )
        )
    return pa.Table.from_batches(match_batches)


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ids and a zero-padded matrix with one row per id."""
    table = table.sort_by("id")
    ids = table["id"].to_numpy()
    lists = table["vector"].combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    vectors = np.zeros((len(ids), lengths.max(initial=1)), np.int64)
    vectors[ragged_range(lengths)] = lists.flatten()
    return ids, vectors
