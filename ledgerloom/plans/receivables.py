"""Receivables due and outstanding balances, computed without exploding contracts into instalments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_number, py_date_to_month_number
from ledgerloom.functions.money import zero_if_null
from ledgerloom.functions.ratios import safe_ratio
from ledgerloom.operators import periods
from ledgerloom.operators.aggregates import sum_series
from ledgerloom.operators.instalments import with_due_month_range
from ledgerloom.settings import DEFAULTS, Settings


def due_by_month(
    contracts: DataFrame, group_columns: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the `instalments` due in each calendar month and sum their amounts as `parcelamentos_receber`."""
    amounts = {"parcelamentos_receber": F.col("valor_parcela")}
    due = periods.sum_over_spans(
        with_due_month_range(contracts), group_columns, amounts, settings.calendar
    )
    return due.withColumnRenamed("spans", "instalments")


def outstanding_by_month(
    contracts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each branch's open contracts, remaining instalments and outstanding balance at each month end.

    A contract that ends in month `e` has `e - m` instalments left after month `m`. That is linear in `m`,
    so the sums of `e`, the instalment amount and their product give the portfolio totals for every month.
    """
    spans = with_due_month_range(contracts).withColumns(
        {"end": F.col("last_month"), "last_month": F.col("last_month") - 1}
    )
    measures = {
        "ends": F.col("end"),
        "priced": F.isnotnull("valor_parcela").cast("int"),
        "monthly": F.col("valor_parcela"),
        "monthly_times_end": F.col("valor_parcela") * F.col("end").cast("decimal(6,0)"),
    }
    month = month_number("id_data")
    outstanding = F.col("monthly_times_end") - F.col("monthly") * month.cast(
        "decimal(6,0)"
    )
    return periods.sum_over_spans(
        spans, ["branch_id"], measures, settings.calendar
    ).select(
        "branch_id",
        "id_data",
        F.col("spans").alias("open_contracts"),
        (F.col("ends") - F.col("spans") * month).alias("instalments_left"),
        F.when(F.col("priced") > 0, outstanding).alias("outstanding"),
    )


def bucket_by_maturity(
    contracts: DataFrame,
    settings: Settings = DEFAULTS,
    upper_bounds: Sequence[int] = (3, 6, 12, 24),
) -> DataFrame:
    """Bucket each branch's receivables by months until due, as of the end of the last closed month.

    Buckets end at `upper_bounds`, plus a final open-ended one. `share` is a bucket's fraction of the branch's balance.
    """
    closed_month = py_date_to_month_number(settings.actuals_through)
    receivables = (
        with_due_month_range(contracts)
        .filter(
            (F.col("first_month") <= closed_month)
            & (F.col("last_month") > closed_month)
        )
        .groupBy("branch_id", (F.col("last_month") - closed_month).alias("months_left"))
        .agg(
            F.count("*").alias("contracts"),
            zero_if_null(F.sum("valor_parcela")).alias("monthly"),
        )
    )
    buckets = F.arrays_zip(
        F.lit([bound + 1 for bound in (0, *upper_bounds)]), F.lit([*upper_bounds, None])
    )
    months_in_bucket = F.least("months_left", "to_month") - F.col("from_month") + 1
    return (
        receivables.select("*", F.inline(buckets).alias("from_month", "to_month"))
        .filter(months_in_bucket > 0)
        .groupBy("branch_id", "from_month", "to_month")
        .agg(
            F.sum(F.col("contracts") * months_in_bucket).alias("instalments"),
            F.sum(F.col("monthly") * months_in_bucket).alias("outstanding"),
        )
        .withColumn(
            "share",
            safe_ratio(
                "outstanding",
                F.sum("outstanding").over(Window.partitionBy("branch_id")),
            ),
        )
    )


def compare_billed_to_due(
    contracts: DataFrame, billing: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile gateway billing with amounts due per branch and month, including the year-to-date difference."""
    due = due_by_month(contracts, ["branch_id"], settings).withColumnRenamed(
        "parcelamentos_receber", "amount_due"
    )
    billed = periods.with_calendar_month(billing, settings.calendar).select(
        "branch_id",
        "id_data",
        F.lit(1).alias("billings"),
        F.col("valor_faturado").alias("amount_billed"),
    )
    match_status = F.when(F.isnull("billings"), "schedule_only").when(
        F.isnull("instalments"), "billing_only"
    )
    return (
        sum_series(["branch_id", "id_data"], due, billed)
        .fillna(0, ["amount_due", "amount_billed"])
        .withColumn("presence", match_status.otherwise("both"))
        .withColumn("difference", F.col("amount_billed") - F.col("amount_due"))
        .withColumn("difference_ytd", periods.year_to_date("difference", "branch_id"))
    )
