"""Running aggregates over groups that may be too large for one task.

A window processes an entire group in one task. To avoid this, the caller splits each group into
*blocks* of bounded size, using an expression that is non-decreasing in the sort order. One window runs
within each block, and a second, over one summary row per block, carries values across blocks.
Group keys and block ids must not be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerloom.functions import ColumnOrName
from ledgerloom.functions.money import zero_if_null

BLOCK = "_block"


def within_block_window(
    group_cols: Sequence[str], order: Sequence[ColumnOrName], through: int = 0
) -> WindowSpec:
    """Return a window from the start of the block to the current row, or to the previous row if `through=-1`."""
    return (
        Window.partitionBy(*group_cols, BLOCK)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, through)
    )


def preceding_blocks_window(group_cols: Sequence[str]) -> WindowSpec:
    """Return a window over the summary rows of all preceding blocks in the group."""
    return (
        Window.partitionBy(*group_cols)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _carried(
    blocked_df: DataFrame,
    group_cols: Sequence[str],
    agg_func: Callable[[ColumnOrName], Column],
    value: ColumnOrName,
) -> DataFrame:
    summaries = blocked_df.groupBy(*group_cols, BLOCK).agg(
        agg_func(value).alias("_summary")
    )
    return summaries.select(
        *group_cols,
        BLOCK,
        agg_func("_summary").over(preceding_blocks_window(group_cols)).alias("_carried")
    )


def with_running_total(
    df: DataFrame,
    output_col: str,
    value: ColumnOrName,
    group_cols: Sequence[str],
    block: Column,
    order: Sequence[ColumnOrName],
) -> DataFrame:
    """Add the running total of `value` within each group, sorted by `order` and including the current row."""
    blocked_df = df.withColumn(BLOCK, block)
    return (
        blocked_df.withColumn(
            output_col, F.sum(value).over(within_block_window(group_cols, order))
        )
        .join(
            _carried(blocked_df, group_cols, F.sum, value), [*group_cols, BLOCK], "left"
        )
        .select(
            *df.columns,
            (zero_if_null("_carried") + zero_if_null(output_col)).alias(output_col)
        )
    )


def with_previous_row(
    df: DataFrame,
    output_col: str,
    columns: Sequence[str],
    group_cols: Sequence[str],
    block: Column,
    order: Sequence[str],
) -> DataFrame:
    """Add a struct with the previous row's `columns`, or null for the first row of a group.

    `order` must define a total order within each group.
    """
    blocked_df = df.withColumn(BLOCK, block)
    row_struct = F.struct(*order, *columns)
    return (
        blocked_df.withColumn(
            output_col,
            F.last(row_struct).over(within_block_window(group_cols, order, through=-1)),
        )
        .join(
            _carried(blocked_df, group_cols, F.max, row_struct),
            [*group_cols, BLOCK],
            "left",
        )
        .select(*df.columns, F.coalesce(output_col, "_carried").alias(output_col))
    )
