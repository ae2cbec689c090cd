"""Seller marts for the profit-sharing scheme.

The rankings take daily sales: `fact_seller_daily`, or unaggregated `contract_sales`. `seller` names
the seller key column. Sales with a null seller are grouped and ranked as one additional seller.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import dates
from ledgerloom.functions.money import to_money
from ledgerloom.operators import periods
from ledgerloom.operators.aggregates import sum_series
from ledgerloom.operators.grouping import aggregate_by_keys
from ledgerloom.operators.joins import join_dimension_lookup, join_null_safe
from ledgerloom.operators.ranking import rank_in_period
from ledgerloom.operators.running import with_running_total
from ledgerloom.operators.sizing import estimate_shuffle_partitions
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.storage.scratch import materialize

_SELLERS_PER_BLOCK = 100_000

# The names in braces are placeholders for catalog tables.
SALES_BY_SELLER_AND_MONTH = """
WITH seller_days AS (
    SELECT id_vendedor, id_data, sum(total_vendas) AS total_vendas, sum(valor_total) AS valor_total
    FROM {fact_seller_daily}
    GROUP BY ALL
)
SELECT nome_vendedor, ano, mes, trimestre, nome_mes,
       sum(total_vendas) AS total_vendas, sum(valor_total) AS valor_total, count(*) AS selling_days
FROM seller_days
JOIN {dim_seller} USING (id_vendedor)
JOIN {dim_calendar} USING (id_data)
GROUP BY ALL
"""


def totals_by_period(sales: DataFrame, period_key: Column, seller: str) -> DataFrame:
    """Sum `total_vendas` and `valor_total` by seller and period, with `period_key` as `id_data`."""
    aggregations = [F.sum(name).alias(name) for name in ("total_vendas", "valor_total")]
    return aggregate_by_keys(
        sales.withColumn("id_data", period_key),
        estimate_shuffle_partitions(sales),
        [seller, "id_data"],
        *aggregations,
    )


def ranking_monthly(sales: DataFrame, seller: str = "id_vendedor") -> DataFrame:
    """Rank sellers within each month by total contract value."""
    ranked = _rank_sellers(sales, dates.month_key("id_data"), seller)
    return ranked.withColumnRenamed("valor_total", "valor_parcelas_total")


def ranking_month_end(
    sales: DataFrame, settings: Settings = DEFAULTS, seller: str = "id_vendedor"
) -> DataFrame:
    """Rank sellers on each of a month's closing days."""
    return _rank_sellers(
        _filter_closing_days(sales, settings), F.col("id_data"), seller
    )


def ranking_closing_period(
    sales: DataFrame, settings: Settings = DEFAULTS, seller: str = "id_vendedor"
) -> DataFrame:
    """Rank sellers over each month's whole closing period, keyed by the month's last day."""
    month_end_key = dates.date_to_key(F.last_day(dates.key_to_date("id_data")))
    return _rank_sellers(_filter_closing_days(sales, settings), month_end_key, seller)


def build_daily_report(
    seller_daily: DataFrame, seller_dimension: DataFrame
) -> DataFrame:
    """Join seller names onto the daily seller fact table."""
    return join_dimension_lookup(
        seller_daily,
        "id_vendedor",
        seller_dimension,
        "id_vendedor",
        take="nome_vendedor",
    )


def compute_year_to_date(sales: DataFrame) -> DataFrame:
    """Compute monthly sales, growth, and YTD total and rank per non-null seller, including months without sales."""
    attributed_sales = sales.filter(F.isnotnull("vendedor"))
    monthly_totals = totals_by_period(
        attributed_sales, dates.month_key("id_data"), "vendedor"
    ).drop("total_vendas")
    metrics = periods.fill_month_gaps(monthly_totals, ["vendedor"]).withColumns(
        {
            "valor_ytd": periods.year_to_date("valor_total", "vendedor"),
            "growth": periods.period_growth("valor_total", "vendedor"),
        }
    )
    return rank_in_period(metrics, "id_data", "valor_ytd", "ranking_ytd")


def allocate_profit_share(
    monthly_sales: DataFrame, monthly_pnl: DataFrame, rate: Decimal = Decimal("0.10")
) -> DataFrame:
    """Allocate `rate` of each month's profit to its sellers in proportion to their `valor_total`.

    Null sellers, sellers without positive sales and months without a positive pool are excluded. Each
    payout is the difference between consecutive cumulative allocations truncated to whole cents, so every
    `payout` is within a cent of the exact share and a month's payouts sum to its `pool`.
    """
    eligible_sales = monthly_sales.filter(
        F.isnotnull("id_vendedor") & (F.col("valor_total") > 0)
    )
    eligible_sales = materialize(
        eligible_sales.select("id_vendedor", "id_data", "valor_total"), "earners"
    )
    pools = sum_series(
        ["id_data"],
        eligible_sales.select("id_data", F.col("valor_total").alias("all_sales")),
        monthly_pnl.select(
            "id_data", to_money(F.col("lucro") * F.lit(rate)).alias("pool")
        ),
    )
    block_id = F.floor(F.col("id_vendedor") / _SELLERS_PER_BLOCK)
    running_totals = with_running_total(
        eligible_sales, "so_far", "valor_total", ["id_data"], block_id, ["id_vendedor"]
    )

    def allocate_cents(sales: Column) -> Column:
        return F.call_function(
            "div", to_money(sales) * to_money("pool"), to_money("all_sales") / 100
        )

    payout_cents = allocate_cents(F.col("so_far")) - allocate_cents(
        F.col("so_far") - F.col("valor_total")
    )
    with_pool = join_null_safe(
        running_totals, pools.filter(F.col("pool") > 0), ["id_data"]
    )
    return with_pool.withColumn("payout", payout_cents * F.lit(Decimal("0.01"))).drop(
        "so_far", "all_sales"
    )


def _filter_closing_days(sales: DataFrame, settings: Settings) -> DataFrame:
    return sales.filter(
        dates.in_month_end(dates.key_to_date("id_data"), settings.closing_days)
    )


def _rank_sellers(sales: DataFrame, period_key: Column, seller: str) -> DataFrame:
    totals = totals_by_period(sales, period_key, seller).withColumn(
        "valor_total", to_money("valor_total")
    )
    return rank_in_period(totals, "id_data", "valor_total")
