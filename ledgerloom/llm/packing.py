"""Bin packing of document pieces into training sequences using the sum-of-squares algorithm.

Open sequences are counted by remaining capacity (their gap). Each piece is placed to minimise the sum of the
squared counts (Csirik et al., JACM 2006). This keeps gaps of every size available, so later pieces are likely
to find an exact fit.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import sum_by
from ledgerloom.llm.batches import small_arrow_batches, unique_column_name
from ledgerloom.operators.joins import find_hot_keys
from ledgerloom.storage.scratch import materialize

_GROUP_BITS = 32


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, group_pieces: int = 16_384
) -> DataFrame:
    """Add `sequence_id` and `offset` to `pieces` (doc_id, piece, length), so that no sequence exceeds `capacity`.

    Pieces are hash-partitioned into groups of about `group_pieces`, which are packed independently. Each group
    adds up to about one extra sequence compared with global packing. Offsets are contiguous from 0. Unless
    there are duplicate rows, the result does not depend on the order or partitioning of the input.

    Other columns, such as the tokens, pass through without being sent to Python. Duplicate rows are each packed,
    and ties go to the tightest fit. A piece whose length is null or not between 1 and `capacity` is kept with a
    null `sequence_id` and `offset`.
    """
    row_id_col = unique_column_name(pieces, "row")
    pieces = pieces.drop("sequence_id", "offset")
    with small_arrow_batches(pieces.sparkSession):
        pieces = materialize(
            pieces.withColumn(row_id_col, F.monotonically_increasing_id()), "pieces"
        )
    piece_hash = F.xxhash64("doc_id", "piece", "length").alias("identity")
    sizes = pieces.select(
        F.col(row_id_col).alias("row"), "doc_id", "piece", "length", piece_hash
    )
    [hot_keys] = find_hot_keys(sizes, "identity")
    salt = F.when(F.col("identity").isin(hot_keys), F.xxhash64("row"))
    group_id = F.pmod(
        F.coalesce(salt, "identity"), F.lit(max(-(-sizes.count() // group_pieces), 1))
    )

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        lengths = table["length"].to_numpy()
        local_ids = pack_lengths(lengths, capacity)
        global_ids = table["group"].to_numpy() << _GROUP_BITS | local_ids
        return pa.table(
            {
                row_id_col: table["row"],
                "sequence_id": global_ids,
                "offset": _offsets(local_ids, lengths),
            }
        )

    grouped = (
        sizes.filter(F.col("length").between(1, capacity))
        .withColumn("group", group_id)
        .groupBy("group")
    )
    assignments = grouped.applyInArrow(
        pack_group, f"`{row_id_col}` bigint, sequence_id bigint, offset bigint"
    )
    return pieces.join(assignments, row_id_col, "left").drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated `ids`, plus its pieces' `doc_ids` and `offsets` for attention masks."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = (
        packed.filter(F.isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign a sequence id to each of `lengths`, which should be in descending order.

    The sum-of-squares algorithm reserves gaps for future pieces, leaving some sequences underfilled at the end.
    The emptiest sequences are therefore repacked repeatedly, halving their number whenever a pass saves none.
    """
    sequence_ids = pack_by_sum_of_squares(lengths, capacity)
    repack_limit = len(lengths)
    while repack_limit > 1:
        used_capacity = sum_by(sequence_ids, lengths, 0)
        emptiest = np.argsort(used_capacity, kind="stable")[
            : min(repack_limit, np.sum(used_capacity < capacity))
        ]
        repack_mask = np.isin(sequence_ids, emptiest)
        repacked_ids = pack_by_sum_of_squares(lengths[repack_mask], capacity)
        if repacked_ids.max(initial=-1) + 1 < len(emptiest):
            sequence_ids[repack_mask] = len(used_capacity) + repacked_ids
            sequence_ids = np.unique(sequence_ids, return_inverse=True)[1]
        else:
            repack_limit = len(emptiest) // 2
    return sequence_ids


def pack_by_sum_of_squares(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pack `lengths` in order, greedily minimising the sum of squared sequence counts per gap size."""
    gap_counts = np.zeros(capacity + 1, np.int32)
    sequences_by_gap: list[list[int]] = [[] for _ in gap_counts]
    sequence_ids, num_sequences = [], 0
    for length in lengths.tolist():
        # `cost_delta[g]` is for the placement that leaves gap g: one count is decremented and another incremented.
        # Filling a sequence increments none, and opening a new one (the last entry) decrements none.
        target_counts = gap_counts[: capacity - length + 1]
        cost_delta = np.where(
            gap_counts[length:] > 0,
            2 * (target_counts - gap_counts[length:]) + 2,
            np.iinfo(np.int32).max,
        )
        cost_delta[-1] = 2 * target_counts[-1] + 1
        cost_delta[0] -= 1
        gap = int(cost_delta.argmin())
        if gap + length == capacity:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        else:
            sequence_id = sequences_by_gap[gap + length].pop()
            gap_counts[gap + length] -= 1
        if gap:
            sequences_by_gap[gap].append(sequence_id)
            gap_counts[gap] += 1
        sequence_ids.append(sequence_id)
    return np.array(sequence_ids, np.int64)


def _offsets(sequence_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    order = np.argsort(sequence_ids, kind="stable")
    prefix_sums = np.cumsum(lengths[order]) - lengths[order]
    offsets = np.empty(len(order), np.int64)
    offsets[order] = (
        prefix_sums
        - prefix_sums[np.searchsorted(sequence_ids[order], sequence_ids[order])]
    )
    return offsets
