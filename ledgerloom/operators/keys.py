"""Surrogate key generation and global row numbering."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.storage.scratch import materialize

# `monotonically_increasing_id` stores a row's offset within its partition in the lower 33 bits.
_PARTITION_OFFSET_MASK = 2**33 - 1


def add_sequential_key(
    df: DataFrame,
    key_col: str,
    order_by: Sequence[str],
    start: int = 0,
    tasks: int | None = None,
) -> DataFrame:
    """Add consecutive ids from `start`, sorted by `order_by` ascending with nulls first.

    The ids match a global `row_number` without moving all rows to one partition: rows are range
    partitioned, numbered within each partition, and offset by the sizes of the preceding partitions.
    The partitions are materialized first, because range bounds are sampled and would change on
    recomputation. Only one row count per partition is collected. `tasks` sets the number of
    partitions and defaults to the shuffle partition count.

    `order_by` must uniquely identify each row. This makes the ids deterministic and lets a skewed
    leading value spread across several partitions.
    """
    partitioned = (
        df.repartitionByRange(tasks, *order_by)
        if tasks
        else df.repartitionByRange(*order_by)
    )
    numbered = materialize(
        partitioned.sortWithinPartitions(*order_by).select(
            F.monotonically_increasing_id()
            .bitwiseAND(_PARTITION_OFFSET_MASK)
            .alias(key_col),
            F.spark_partition_id().alias("_range"),
            "*",
        ),
        key_col,
    )
    sizes = dict(numbered.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=start
    )
    first_id = F.get(F.from_json(F.lit(str(list(offsets))), "array<bigint>"), "_range")
    return numbered.withColumn(key_col, first_id + F.col(key_col)).drop("_range")


def select_first_and_last_rows(
    df: DataFrame, output_col: str, order_by: Sequence[str], rows: int
) -> DataFrame:
    """Return the first and last `rows` rows, without duplicates, with their 1-based row numbers.

    `order_by` must define a total order. Each task keeps only its top N rows for each end, which
    avoids a global sort.
    """
    reverse_order = [F.desc_nulls_last(column) for column in order_by]
    row_count = df.agg(F.count("*")).scalar()
    head = (
        df.orderBy(*order_by)
        .limit(rows)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
    )
    tail = df.orderBy(*reverse_order).limit(rows)
    tail = tail.withColumn(
        output_col, row_count + 1 - F.row_number().over(Window.orderBy(*reverse_order))
    )
    return head.unionByName(tail.filter(F.col(output_col) > rows))
