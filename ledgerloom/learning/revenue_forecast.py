"""A top-down forecast of each branch's monthly cash revenue.

A single branch's monthly revenue is too noisy to estimate seasonality, but the group total is not. The
total is therefore forecast from its growth and seasonality, then allocated to branches by their recent
revenue share. Growth is measured like for like, so branches that join or leave do not
distort it. Fitting takes three aggregations of the branch-month totals.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import dates
from ledgerloom.functions.money import zero_if_null
from ledgerloom.functions.ratios import safe_ratio
from ledgerloom.operators.aggregates import sum_series
from ledgerloom.operators.joins import join_null_safe
from ledgerloom.operators.periods import with_calendar_month
from ledgerloom.settings import DEFAULTS, Calendar, Settings
from ledgerloom.storage.scratch import materialize

_DATE_KEY_YEAR_OFFSET = 10000


def forecast_revenue(
    sale_lines: DataFrame,
    settings: Settings = DEFAULTS,
    history_years: int = 3,
    decay: float = 0.9,
) -> DataFrame:
    """Forecast all twelve months of the current year for every branch with sales in the preceding years.

    The output has `predicted`, `baseline` (the same month a year earlier) and, for closed months,
    `actual`. Current-year sales never affect the forecast. `decay` is the monthly exponential decay
    factor applied to past revenue when computing a branch's share.
    """
    year = settings.actuals_through.year
    date_range = Calendar(date(year - history_years, 1, 1), date(year, 12, 31))
    key_columns = ["branch_id", "id_data"]
    amounts = with_calendar_month(sale_lines, date_range).select(
        *key_columns, zero_if_null("valor_venda").alias("revenue")
    )
    monthly_revenue = materialize(sum_series(key_columns, amounts), "branch-months")

    is_forecast_year = dates.key_year("id_data") == year
    next_year_key = (F.col("id_data") + _DATE_KEY_YEAR_OFFSET).alias("id_data")
    comparison = sum_series(
        key_columns,
        _predict_branch_revenue(monthly_revenue.filter(~is_forecast_year), year, decay),
        monthly_revenue.select(
            "branch_id", next_year_key, F.col("revenue").alias("baseline")
        ),
        monthly_revenue.withColumnRenamed("revenue", "actual"),
    )
    is_closed_month = F.col("id_data") <= dates.py_date_to_key(settings.actuals_through)
    return comparison.filter(is_forecast_year & F.isnotnull("predicted")).withColumns(
        {
            "baseline": zero_if_null("baseline"),
            "actual": F.when(is_closed_month, zero_if_null("actual")),
        }
    )


def _predict_branch_revenue(history: DataFrame, year: int, decay: float) -> DataFrame:
    # Decimal weights keep the sums exact, so results do not depend on task completion order.
    weight = F.pow(F.lit(decay), year * 12 - dates.month_number("id_data")).cast(
        "decimal(7,6)"
    )
    weighted = history.withColumn("weighted", F.col("revenue") * weight)
    branch_totals = weighted.groupBy("branch_id").agg(
        F.min("id_data").alias("id_data"), F.sum("weighted").alias("own")
    )

    # One row per month of history. A branch is compared with the group only from its own first month.
    forward_window = Window.orderBy("id_data").rowsBetween(0, Window.unboundedFollowing)
    group_totals = sum_series(
        ["id_data"], weighted.drop("branch_id"), _like_for_like(history)
    ).select(
        "id_data",
        F.sum("weighted").over(forward_window).alias("pooled"),
        _forecast_group_revenue(year).alias("outlook"),
    )
    share = F.greatest(safe_ratio("own", "pooled"), F.lit(0.0))
    return (
        join_null_safe(branch_totals, group_totals, ["id_data"])
        .select(
            "branch_id",
            share.alias("share"),
            F.posexplode("outlook").alias("month", "total"),
        )
        .select(
            "branch_id",
            dates.month_number_to_key(F.col("month") + year * 12).alias("id_data"),
            F.greatest(F.col("share") * F.col("total"), F.lit(0.0)).alias("predicted"),
        )
    )


def _like_for_like(history: DataFrame) -> DataFrame:
    """Pair each branch-month's revenue (`now`) with its prior-year revenue (`then`), where both exist."""
    next_year_key = (F.col("id_data") + _DATE_KEY_YEAR_OFFSET).alias("id_data")
    prior_year = history.select(
        "branch_id", next_year_key, F.col("revenue").alias("then")
    )
    year_over_year = sum_series(
        ["branch_id", "id_data"],
        history.withColumnRenamed("revenue", "now"),
        prior_year,
    )
    return year_over_year.dropna(subset=["now", "then"]).drop("branch_id")


def _forecast_group_revenue(year: int) -> Column:
    """Return an array of forecast revenue for each month of `year`, computed over the group's monthly totals."""

    def sum_revenue_where(condition: Column) -> Column:
        return (
            F.sum(F.when(condition, F.col("revenue")))
            .over(Window.partitionBy())
            .cast("double")
        )

    growth = safe_ratio(
        *[F.sum(column).over(Window.partitionBy()) for column in ("now", "then")]
    )
    annual_forecast = sum_revenue_where(
        dates.key_year("id_data") == year - 1
    ) * F.coalesce(growth, F.lit(1.0))
    scale = safe_ratio(annual_forecast, sum_revenue_where(F.lit(True)))
    month = dates.key_month("id_data")
    return F.array(
        *[
            sum_revenue_where(month == month_of_year) * scale
            for month_of_year in range(1, 13)
        ]
    )
