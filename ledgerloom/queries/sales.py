"""Seller rankings, target attainment and product reports.

Sales are aggregated by seller name first, and seller ids are then joined onto the aggregates.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.dates import month_key
from ledgerloom.functions.money import MONEY
from ledgerloom.jobs import tables
from ledgerloom.operators.columns import conform_types
from ledgerloom.plans import ledgers, pnl, sellers, silver, sketches, targets
from ledgerloom.queries.books import QueryContext
from ledgerloom.session import run_concurrently
from ledgerloom.settings import CASH, INSTALMENT
from ledgerloom.storage.scratch import temporary_results


@temporary_results()
def seller_ranking_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sellers by total contract value within each month."""
    ctx = QueryContext(spark, data_dir)
    return ctx.publish(
        "seller_ranking_monthly", _build_seller_ranking(ctx, sellers.ranking_monthly)
    )


@temporary_results()
def seller_ranking_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sellers on each of the last ten days of every month."""
    ctx = QueryContext(spark, data_dir)
    ranking_df = _build_seller_ranking(
        ctx, partial(sellers.ranking_month_end, settings=ctx.settings)
    )
    return ctx.publish("seller_ranking_month_end", ranking_df)


def seller_ranking_closing_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sellers by their total sales over the last ten days of each month."""
    ctx = QueryContext(spark, data_dir)
    ranking_df = _build_seller_ranking(
        ctx, partial(sellers.ranking_closing_period, settings=ctx.settings)
    )
    return conform_types(ranking_df, tables.GOLD["seller_ranking_month_end"].schema)


@temporary_results()
def seller_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily sales per seller and instalment, with the seller's id and name."""
    ctx = QueryContext(spark, data_dir)
    daily_sales_df = ctx.seller_days()
    report_df = silver.with_seller_id(
        daily_sales_df, ctx.seller_dimension()
    ).withColumnRenamed("vendedor", "nome_vendedor")
    return ctx.publish("seller_daily_report", report_df)


@temporary_results()
def seller_star_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seller star schema and query it in SQL for sales by seller and month, with month names."""
    ctx = QueryContext(spark, data_dir)
    dim_seller_df = ctx.seller_dimension()
    star_tables = {
        "fact_seller_daily": silver.with_seller_id(ctx.seller_days(), dim_seller_df),
        "dim_seller": dim_seller_df,
        "dim_calendar": silver.dim_calendar(spark, ctx.settings),
    }
    ctx.publish_all(**star_tables)
    query = sellers.SALES_BY_SELLER_AND_MONTH.format_map(
        {name: ctx.warehouse.catalog_name(name) for name in star_tables}
    )
    return conform_types(
        spark.sql(query),
        "nome_vendedor string, ano int, mes int, trimestre int, nome_mes string, "
        f"total_vendas bigint, valor_total {MONEY}, selling_days bigint",
    )


def seller_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's monthly sales, growth and year-to-date rank, including months without sales."""
    ctx = QueryContext(spark, data_dir)
    return conform_types(
        sellers.compute_year_to_date(ctx.contract_sales()),
        f"vendedor string, id_data int, valor_total {MONEY}, valor_ytd {MONEY}, growth double, ranking_ytd int",
    )


def seller_profit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate 10% of the instalment unit's monthly profit to its sellers in proportion to sales, to the cent."""
    ctx = QueryContext(spark, data_dir)
    pnl_df = pnl.build_monthly_instalment(
        ctx.contracts(), ctx.expenses(), settings=ctx.settings
    )
    monthly_sales_df = sellers.totals_by_period(
        ctx.contract_sales(), month_key("id_data"), "vendedor"
    )
    return conform_types(
        sellers.allocate_profit_share(
            silver.with_seller_id(monthly_sales_df, ctx.seller_dimension()), pnl_df
        ),
        f"id_vendedor bigint, id_data int, valor_total {MONEY}, pool {MONEY}, payout {MONEY}",
    )


@temporary_results()
def target_attainment_instalment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the instalment unit's contract counts with its targets, using the legacy report's rules."""
    ctx = QueryContext(spark, data_dir)
    attainment_df = targets.attainment(
        ctx.targets(INSTALMENT), ctx.contracts(), "data_primeira_parcela"
    )
    return ctx.publish("target_attainment_instalment", attainment_df)


@temporary_results()
def target_attainment_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cash unit's targets in the attainment schema, with zero attainment as in the legacy report."""
    ctx = QueryContext(spark, data_dir)
    return ctx.publish(
        "target_attainment_cash", targets.with_zero_attainment(ctx.targets(CASH))
    )


def target_attainment_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both units' attainment over full months, carrying the count forward through months without sales."""
    ctx = QueryContext(spark, data_dir)
    cash_df = targets.attainment(
        ctx.targets(CASH), ctx.sales(), "id_data", corrected=True
    )
    instalment_df = targets.attainment(
        ctx.targets(INSTALMENT),
        ctx.contracts(),
        "data_primeira_parcela",
        corrected=True,
    )
    schema = f"sheet_id bigint, row_pos bigint, origem string, {tables.TARGET_METRICS_SCHEMA}, {tables.ATTAINMENT_METRICS_SCHEMA}"
    return conform_types(cash_df.unionByName(instalment_df), schema)


def target_run_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project this year's sales count and target tier for each branch and unit."""
    ctx = QueryContext(spark, data_dir)
    targets_df = ctx.targets(CASH).unionByName(ctx.targets(INSTALMENT))
    return targets.project_run_rate(targets_df, ctx.purchases(), ctx.settings)


def product_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up contract sales by year, quarter and product, with subtotals and a grand total."""
    ctx = QueryContext(spark, data_dir)
    return conform_types(
        ledgers.product_rollup(ctx.contracts(), ctx.settings),
        "nivel int, ano int, trimestre int, tipo_produto string, total_vendas bigint, customers bigint, "
        f"valor_total {MONEY}",
    )


def sales_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by unit, year and weekday name from the calendar dimension, for staff planning."""
    ctx = QueryContext(spark, data_dir)
    return conform_types(
        ledgers.aggregate_sales_by_weekday(
            ctx.purchases(), silver.dim_calendar(spark, ctx.settings)
        ),
        "origem string, ano int, dia_da_semana string, selling_days bigint, total_vendas bigint, "
        f"receita_total {MONEY}, daily_revenue double",
    )


def approx_contract_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of contract value per product and year."""
    ctx = QueryContext(spark, data_dir)
    return sketches.estimate_contract_quantiles(ctx.contracts(), ctx.settings)


def _build_seller_ranking(
    ctx: QueryContext, rank_fn: Callable[..., DataFrame]
) -> DataFrame:
    ranking_df, dim_seller_df = run_concurrently(
        ctx.spark,
        lambda: rank_fn(ctx.contract_sales(), seller="vendedor"),
        ctx.seller_dimension,
    )
    return silver.with_seller_id(ranking_df, dim_seller_df)
