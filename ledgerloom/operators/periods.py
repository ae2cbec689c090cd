"""Operators for time series keyed by `id_data`.

These windows run on series already aggregated by month or year, so a window partition holds at most
one row per calendar month, regardless of the size of the underlying fact tables.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerloom.functions import dates
from ledgerloom.functions.money import zero_if_null
from ledgerloom.functions.ratios import FRACTION, safe_ratio
from ledgerloom.operators.aggregates import sum_series
from ledgerloom.settings import Calendar


def date_series(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Generate one row per calendar day, with the date in the `data` column."""
    days = spark.range((calendar.end - calendar.start).days + 1, numPartitions=1)
    return days.select(
        F.date_add(F.lit(calendar.start), F.col("id").cast("int")).alias("data")
    )


def join_period_spine(calendar: Calendar, *series: DataFrame) -> DataFrame:
    """Sum monthly series onto a spine of all calendar months, with null where a series has no data."""
    start_month = dates.py_date_to_month_number(calendar.start)
    end_month = dates.py_date_to_month_number(calendar.end)
    months = series[0].sparkSession.range(start_month, end_month + 1, numPartitions=1)
    return sum_series(
        ["id_data"],
        months.select(dates.month_number_to_key("id").alias("id_data")),
        *series,
    )


def with_calendar_month(
    df: DataFrame, calendar: Calendar, key: str = "id_data"
) -> DataFrame:
    """Keep the rows whose date `key` is within the calendar and set `id_data` to its month key."""
    return df.filter(dates.in_calendar(key, calendar)).withColumn(
        "id_data", dates.month_key(key)
    )


def roll_up_years(monthly: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Roll up a monthly series to yearly totals, keyed by 1 January."""
    return sum_series(
        ["id_data"],
        monthly.select(dates.year_key("id_data").alias("id_data"), *measures),
    )


def period_window(*group_cols: str) -> WindowSpec:
    """Return a window partitioned by `group_cols` and ordered by ascending period."""
    return Window.partitionBy(*group_cols).orderBy("id_data")


def period_growth(measure: str, *group_cols: str, scale: int = FRACTION) -> Column:
    """Compute period-over-period growth, using the signed previous value as the denominator.

    The result is null for the first period and when the previous value is 0.
    """
    previous = F.lag(measure).over(period_window(*group_cols))
    return safe_ratio(F.col(measure) - previous, previous, scale)


def year_to_date(measure: str, *group_cols: str) -> Column:
    """Compute the running total of a monthly series, resetting each January."""
    year_window = Window.partitionBy(*group_cols, dates.key_year("id_data")).orderBy(
        "id_data"
    )
    return F.sum(measure).over(year_window.rowsBetween(Window.unboundedPreceding, 0))


def fill_month_gaps(monthly: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add the missing months between each group's first and last month, filling missing measures with 0."""
    measures = [
        name for name in monthly.columns if name not in (*group_cols, "id_data")
    ]
    month = dates.month_number("id_data")
    gap_end = F.coalesce(F.lead(month).over(period_window(*group_cols)) - 1, month)
    exploded = monthly.withColumn("_until", gap_end).select(
        *group_cols,
        *measures,
        F.posexplode(F.sequence(month, "_until")).alias("_gap", "_month"),
    )
    return exploded.select(
        *group_cols,
        dates.month_number_to_key("_month").alias("id_data"),
        *[
            zero_if_null(F.when(F.col("_gap") == 0, F.col(name))).alias(name)
            for name in measures
        ],
    )


def sum_over_spans(
    spans: DataFrame,
    group_cols: Sequence[str],
    measures: Mapping[str, Column],
    calendar: Calendar,
) -> DataFrame:
    """For each calendar month, count (as `spans`) and sum the rows whose span covers it.

    A span covers month numbers `first_month` through `last_month`. Instead of being exploded by
    month, each row emits two deltas: a positive one at the start of its span and a negative one after
    the end. Their running sum gives each month's total, so the cost per row is independent of span
    length. Months not covered by any span are omitted; a sum over only nulls is 0.
    """
    start = dates.py_date_to_month_number(calendar.start)
    end = dates.py_date_to_month_number(calendar.end)
    measure_cols = ["spans", *measures]
    clipped = spans.filter(
        (F.col("first_month") <= F.col("last_month"))
        & (F.col("first_month") <= end)
        & (F.col("last_month") >= start)
    ).select(
        *group_cols,
        F.greatest("first_month", F.lit(start)).alias("_up"),
        (F.least("last_month", F.lit(end)) + 1).alias("_down"),
        F.lit(1).alias("spans"),
        *[value.alias(name) for name, value in measures.items()],
    )
    start_delta = F.struct(F.col("_up").alias("_month"), *measure_cols)
    end_delta = F.struct(
        F.col("_down").alias("_month"),
        *[F.negative(name).alias(name) for name in measure_cols],
    )
    deltas = sum_series(
        [*group_cols, "_month"],
        clipped.select(*group_cols, F.inline(F.array(start_delta, end_delta))),
    )

    window = Window.partitionBy(*group_cols).orderBy("_month")
    running_totals = deltas.select(
        *group_cols,
        F.sequence("_month", F.lead("_month").over(window) - 1).alias("_months"),
        *[zero_if_null(F.sum(name).over(window)).alias(name) for name in measure_cols],
    )
    active_months = running_totals.filter(F.col("spans") > 0).withColumn(
        "_month", F.explode("_months")
    )
    return active_months.select(
        *group_cols, dates.month_number_to_key("_month").alias("id_data"), *measure_cols
    )
