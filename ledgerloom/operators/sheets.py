"""Operators for spreadsheet data, where row position is significant.

Rows are keyed by `sheet_id` and `row_pos`. A *grid* also has `cells`, an array of strings.
Sheet-level metadata, such as the header or last row position, is aggregated into one row per sheet
and joined back, so no step needs an entire sheet in one task.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import dates
from ledgerloom.functions.money import zero_if_null
from ledgerloom.operators.running import (
    BLOCK,
    preceding_blocks_window,
    with_previous_row,
    within_block_window,
)

ROWS_PER_BLOCK = 100_000

# Any 24 consecutive months include a 28-day February, after which the day cannot be clamped further.
_MONTHS_TO_SHORTEST_MONTH = 24


def row_block_id() -> Column:
    """Return an id that splits a sheet into blocks of at most `ROWS_PER_BLOCK` consecutive rows."""
    return F.call_function("div", F.col("row_pos"), F.lit(ROWS_PER_BLOCK))


def get_row_cells(row_pos: int) -> Column:
    """Return a per-sheet aggregate for the cells at `row_pos`, null if that row does not exist."""
    return F.first(
        F.when(F.col("row_pos") == row_pos, F.col("cells")), ignorenulls=True
    )


def find_first_row_containing(text: str, below: int) -> Column:
    """Return a per-sheet aggregate for the first `row_pos` after `below` whose first cell contains `text`."""
    return F.min(
        F.when(
            (F.col("row_pos") > below) & F.get("cells", 0).contains(text),
            F.col("row_pos"),
        )
    )


def promote_header(grid: DataFrame, row_pos: int, **extra_aggs: Column) -> DataFrame:
    """Return one *layout* row per sheet: the `header` from row `row_pos`, `footer_pos` and any `extra_aggs`."""
    aggs = {
        "header": get_row_cells(row_pos),
        "footer_pos": F.max("row_pos"),
        **extra_aggs,
    }
    return grid.groupBy("sheet_id").agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )


def slice_rows(head: int, tail: int) -> Column:
    """Return a predicate excluding a sheet's first `head` and last `tail` positions. Requires layout columns."""
    return F.col("row_pos").between(head, F.col("footer_pos") - tail)


def split_at_marker(head: int, gap: int, upper: str, lower: str) -> Column:
    """Label each row with which of two stacked tables it belongs to, or null. Requires layout columns.

    The `upper` table starts after `head` rows and ends before `marker_pos`. The `lower` table skips
    `gap` rows after the marker and ends before the footer.
    """
    row_pos = F.col("row_pos")
    marker_pos = F.col("marker_pos")
    return F.when(
        slice_rows(head, tail=1),
        F.when(row_pos < marker_pos, upper).when(row_pos - marker_pos > gap, lower),
    )


def unpivot_months(
    grid: DataFrame, label_col: str, value_col: str, start: int = 1
) -> DataFrame:
    """Unpivot each row to one row per header position `col_pos`, from `start`. Requires layout columns.

    Empty labels and cells are kept. Cells past the end of the header are dropped.
    """
    exploded = grid.select("*", F.posexplode("header").alias("col_pos", label_col))
    return exploded.filter(F.col("col_pos") >= start).withColumn(
        value_col, F.get("cells", "col_pos")
    )


def cumulative_to_monthly(df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Convert year-to-date values to monthly values within each sheet.

    `column_map` maps each cumulative column to its output column. Rows are ordered by `id_data`,
    then `row_pos`. The first row and every January row keep their cumulative value.
    """
    block = F.struct("id_data", row_block_id().alias("rows"))
    lagged = with_previous_row(
        df, "_previous", list(column_map), ["sheet_id"], block, ["id_data", "row_pos"]
    )
    previous = F.when(dates.key_month("id_data") > 1, F.col("_previous"))
    monthly_cols = {
        name: F.col(ytd_col) - zero_if_null(previous[ytd_col])
        for ytd_col, name in column_map.items()
    }
    return lagged.withColumns(monthly_cols).drop("_previous")


def fill_monthly_dates(df: DataFrame, column: str) -> DataFrame:
    """Parse a string column as dates, filling each null with the previous row's date plus one month.

    A null in a sheet's second row repeats the first date instead. Month-end clamping carries
    forward: 31 January, 28 February, 28 March. Leading nulls and nulls that follow an unparseable
    date are not filled.

    The recurrence has a closed form, so each row needs only the last non-null cell and its distance.
    """
    anchored = _with_last_filled_cell(df, column)
    distance = F.greatest(
        F.col("_place") - F.greatest("_typed.place", F.lit(2)), F.lit(0)
    )
    anchored = anchored.withColumns(
        {"_anchor": dates.clean_dates("_typed.text"), "_months": distance}
    )

    month_offsets = F.sequence(
        F.lit(0), F.least("_months", F.lit(_MONTHS_TO_SHORTEST_MONTH)).cast("int")
    )
    day = F.array_min(
        F.transform(
            month_offsets, lambda offset: F.dayofmonth(F.add_months("_anchor", offset))
        )
    )
    month = dates.shift_months("_anchor", F.col("_months"))
    filled_date = F.date_add(
        dates.date_from_parts(F.year(month), F.month(month)), day - 1
    )
    return anchored.withColumn(column, filled_date).select(*df.columns)


def _with_last_filled_cell(df: DataFrame, column: str) -> DataFrame:
    """Add `_place` (1-based row number in the sheet) and `_typed` (row number and text of the last non-null cell)."""
    sheet_key = ["sheet_id"]
    running_window = within_block_window(sheet_key, ["row_pos"])
    current_cell = F.when(
        F.isnotnull(column),
        F.struct(F.col("_place").alias("place"), F.col(column).alias("text")),
    )
    blocked_df = (
        df.withColumn(BLOCK, row_block_id())
        .withColumn("_place", F.count("*").over(running_window))
        .withColumn(
            "_typed", F.last(current_cell, ignorenulls=True).over(running_window)
        )
    )
    rebased_cell = F.col("_typed").withField(
        "place", F.col("_typed.place") + F.col("_above")
    )
    carryover = (
        blocked_df.groupBy(*sheet_key, BLOCK)
        .agg(F.count("*").alias("_rows"), F.max("_typed").alias("_typed"))
        .withColumn(
            "_above",
            zero_if_null(F.sum("_rows").over(preceding_blocks_window(sheet_key))),
        )
        .select(
            *sheet_key,
            BLOCK,
            "_above",
            F.max(rebased_cell)
            .over(preceding_blocks_window(sheet_key))
            .alias("_carried"),
        )
    )
    return blocked_df.join(carryover, [*sheet_key, BLOCK], "left").withColumns(
        {
            "_place": F.col("_place") + F.col("_above"),
            "_typed": F.coalesce(rebased_cell, "_carried"),
        }
    )
