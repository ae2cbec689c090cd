"""Sales target attainment. Targets and actuals are sales counts, never monetary amounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import (
    key_month,
    py_date_to_key,
    key_to_date,
    key_year,
    month_key,
)
from ledgerloom.functions.money import zero_if_null
from ledgerloom.functions.ratios import attainment_tier, safe_ratio
from ledgerloom.operators.aggregates import sum_series
from ledgerloom.operators.joins import join_null_safe
from ledgerloom.operators.periods import year_to_date
from ledgerloom.operators.running import with_running_total
from ledgerloom.settings import DEFAULTS, Settings

_BRANCH_MONTH_KEY = ["branch_id", "id_data"]
_BRANCH_YEAR_KEY = ["branch_id", "ano"]


def attainment(
    targets: DataFrame, sales: DataFrame, date_key_column: str, corrected: bool = False
) -> DataFrame:
    """Add branch sales counts and attainment tiers to one unit's targets, dating `sales` by `date_key_column`.

    Two quirks of the legacy report are preserved for historical comparability: `vendas_mes` counts
    only sales on the first day of the month, and `vendas_cum` drops to 0 in a month without sales.
    With `corrected`, full months are counted and the running total is carried forward.
    """
    first_day_flag = (F.col(date_key_column) % 100 == 1).cast("int").alias("first_day")
    sale_counts = sales.select(
        "branch_id",
        month_key(date_key_column).alias("id_data"),
        F.lit(1).alias("whole_month"),
        first_day_flag,
    )
    monthly_counts = sum_series(
        _BRANCH_MONTH_KEY, sale_counts, targets.select(*_BRANCH_MONTH_KEY)
    )
    ytd_count = year_to_date("whole_month", "branch_id")
    actuals = monthly_counts.select(
        *_BRANCH_MONTH_KEY,
        zero_if_null("whole_month" if corrected else "first_day").alias("vendas_mes"),
        zero_if_null(
            ytd_count if corrected else F.when(F.isnotnull("whole_month"), ytd_count)
        ).alias("vendas_cum"),
    )
    return join_null_safe(targets, actuals, _BRANCH_MONTH_KEY, "left").withColumns(
        {
            "meta_cum_atingida": attainment_tier(
                "vendas_cum", "meta_vendas_1_cum", "meta_vendas_2_cum"
            ),
            "meta_mes_atingida": attainment_tier(
                "vendas_mes", "meta_vendas_1_mes", "meta_vendas_2_mes"
            ),
        }
    )


def with_zero_attainment(targets: DataFrame) -> DataFrame:
    """Return target rows in the `attainment` output schema, with all actuals and tiers set to 0."""
    attainment_columns = (
        "vendas_mes",
        "vendas_cum",
        "meta_cum_atingida",
        "meta_mes_atingida",
    )
    return targets.withColumns({name: F.lit(0) for name in attainment_columns})


def project_run_rate(
    targets: DataFrame, purchases: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project year-end sales for each branch and unit that has target rows in the current year.

    `vendas` is the year-to-date sales count. The pace is measured at `pace_month`, the last closed month with a
    tier 1 target, as cumulative sales (`vendas_at_pace`) divided by the cumulative target (`target_so_far`).
    Targets already reflect seasonality, so `projected` is the pace times the annual `target_1`, or `vendas` if
    that is greater. It is null when there is no pace month.

    A tier whose targets end before December is extrapolated to year end at their monthly average, rounded down.
    """
    as_of_date = settings.actuals_through
    group_keys = ["branch_id", "origem"]
    is_current_year = key_year("id_data") == as_of_date.year
    month = key_month("id_data")

    def get_latest_target(target_column: str, condition: Column) -> Column:
        month_target = F.struct(
            month.alias("month"), F.col(target_column).alias("target")
        )
        return F.max(F.when(condition & (F.col(target_column) > 0), month_target))

    unit_targets = targets.filter(is_current_year).groupBy(*group_keys)
    unit_targets = unit_targets.agg(
        get_latest_target(
            "meta_vendas_1_cum", F.last_day(key_to_date("id_data")) <= as_of_date
        ).alias("pace"),
        *[
            get_latest_target(f"meta_vendas_{tier}_cum", F.lit(True)).alias(
                f"tier_{tier}"
            )
            for tier in (1, 2)
        ],
    )
    cumulative_counts = F.array(
        *[F.count_if(month <= cutoff_month) for cutoff_month in range(1, 13)]
    ).alias("sold")
    actuals = (
        purchases.filter(
            is_current_year & (F.col("id_data") <= py_date_to_key(as_of_date))
        )
        .groupBy(*group_keys)
        .agg(cumulative_counts)
    )
    metrics = unit_targets.join(actuals, group_keys, "left").select(
        *group_keys,
        zero_if_null(F.element_at("sold", 12)).alias("vendas"),
        F.col("pace.month").alias("pace_month"),
        zero_if_null(F.element_at("sold", F.col("pace.month"))).alias("vendas_at_pace"),
        F.col("pace.target").alias("target_so_far"),
        *[
            F.expr(f"tier_{tier}.target * 12 DIV tier_{tier}.month AS target_{tier}")
            for tier in (1, 2)
        ],
    )
    run_rate = safe_ratio(
        F.col("vendas_at_pace").cast("double") * F.col("target_1"), "target_so_far"
    )
    projected = F.col("projected")
    tier = F.when(projected >= F.col("target_2"), 2).otherwise(
        (projected >= F.col("target_1")).cast("int")
    )
    metrics = metrics.withColumn(
        "projected", F.when(F.isnotnull("pace_month"), F.greatest(run_rate, "vendas"))
    )
    return metrics.withColumn("projected_tier", tier)


def yearly_contract_targets(bronze_targets: DataFrame) -> DataFrame:
    """Return the maximum cumulative `target` per branch, year and `tier`, keeping only positive targets."""
    tiers = F.array(F.max("meta_1_instalment"), F.max("meta_2_instalment"))
    return (
        bronze_targets.filter(F.isnotnull("data_meta"))
        .groupBy("branch_id", F.year("data_meta").alias("ano"))
        .agg(tiers.alias("tiers"))
        .select(*_BRANCH_YEAR_KEY, F.posexplode("tiers").alias("tier", "target"))
        .withColumn("tier", F.col("tier") + 1)
        .filter(F.col("target") > 0)
    )


def arrivals(contracts: DataFrame) -> DataFrame:
    """Count contracts as `vendas` by branch, first payment year and `received_at` timestamp."""
    dated_contracts = contracts.dropna(subset=["received_at", "data_primeira_parcela"])
    year = key_year("data_primeira_parcela").alias("ano")
    return dated_contracts.groupBy("branch_id", year, "received_at").agg(
        F.count("*").alias("vendas")
    )


def with_zero_progress(yearly_targets: DataFrame) -> DataFrame:
    """Return yearly targets in the `progress` output schema, with zero sales and a null `reached_at`."""
    return yearly_targets.withColumns(
        {"vendas": F.lit(0), "reached_at": F.lit(None).cast("timestamp_ntz")}
    )


def progress(yearly_targets: DataFrame, arrival_counts: DataFrame) -> DataFrame:
    """Add each yearly target's total `vendas` from the `arrivals` output, and when it was first met (`reached_at`)."""
    received_date = F.to_date("received_at")
    running_totals = with_running_total(
        arrival_counts,
        "so_far",
        "vendas",
        _BRANCH_YEAR_KEY,
        block=received_date,
        order=["received_at"],
    )
    with_targets = join_null_safe(running_totals, yearly_targets, _BRANCH_YEAR_KEY)
    return (
        with_targets.unionByName(yearly_targets, allowMissingColumns=True)
        .groupBy(*yearly_targets.columns)
        .agg(
            zero_if_null(F.max("so_far")).alias("vendas"),
            F.min(
                F.when(F.col("so_far") >= F.col("target"), F.col("received_at"))
            ).alias("reached_at"),
        )
    )
