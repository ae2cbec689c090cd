"""Queries that each overwrite and return one dimension or fact table of the star schema."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans import lineage, silver
from ledgerloom.queries.books import QueryContext
from ledgerloom.session import run_concurrently
from ledgerloom.settings import CASH, INSTALMENT
from ledgerloom.storage.scratch import temporary_results


@temporary_results()
def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per customer name across both units, with consecutive ids ordered by name."""
    ctx = QueryContext(spark, data_dir)
    return ctx.publish("dim_customer", ctx.customer_dimension())


@temporary_results()
def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per seller name, with consecutive ids ordered by name."""
    ctx = QueryContext(spark, data_dir)
    return ctx.publish("dim_seller", ctx.seller_dimension())


@temporary_results()
def dim_instalment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the contracts' distinct combinations of instalment count, instalment amount and first due date."""
    ctx = QueryContext(spark, data_dir)
    return ctx.publish(
        "dim_instalment_plan", silver.dim_instalment_plan(ctx.contracts())
    )


@temporary_results()
def fact_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both units' expenses with amount, month and category."""
    ctx = QueryContext(spark, data_dir)
    return ctx.publish("fact_expenses", ctx.expense_fact())


@temporary_results()
def fact_gateway_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the billed amounts, numbered by day and keyed by month."""
    ctx = QueryContext(spark, data_dir)
    return ctx.publish(
        "fact_gateway_billing", silver.fact_gateway_billing(ctx.billing())
    )


@temporary_results()
def fact_cash_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one-off cash sales with customer id, date key and amount."""
    ctx = QueryContext(spark, data_dir)
    return ctx.publish(
        "fact_cash_sales", silver.fact_cash_sales(ctx.sales(), ctx.customer_dimension())
    )


@temporary_results()
def fact_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish contracts with customer and seller ids, total value, and first and last due dates."""
    ctx = QueryContext(spark, data_dir)
    input_dfs = run_concurrently(
        spark, ctx.numbered_contracts, ctx.customer_dimension, ctx.seller_dimension
    )
    return ctx.publish("fact_contracts", silver.fact_contracts(*input_dfs))


@temporary_results()
def fact_seller_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish contract count and value per seller, day and instalment."""
    ctx = QueryContext(spark, data_dir)
    return ctx.publish(
        "fact_seller_daily",
        silver.with_seller_id(ctx.seller_days(), ctx.seller_dimension()),
    )


@temporary_results()
def payment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per contract and monthly instalment."""
    ctx = QueryContext(spark, data_dir)
    contracts_df = ctx.numbered_contracts("branch_id", "tipo_produto", "vendedor")
    return ctx.publish("payment_schedule", silver.payment_schedule(contracts_df))


@temporary_results()
def fact_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cumulative and derived monthly sales targets in one table per unit, and return their union."""
    ctx = QueryContext(spark, data_dir)
    cash_df, instalment_df = ctx.publish_all(
        fact_targets_cash=ctx.targets(CASH),
        fact_targets_instalment=ctx.targets(INSTALMENT),
    )
    return cash_df.unionByName(instalment_df)


@temporary_results()
def fact_cash_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cash unit's sales and estimates with date key and amount."""
    ctx = QueryContext(spark, data_dir)
    return ctx.publish("fact_cash_forecast", ctx.cash_forecast())


@temporary_results()
def fact_gateway_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gateway's billing series with each row's amount and original or imputed date key."""
    ctx = QueryContext(spark, data_dir)
    return ctx.publish("fact_gateway_forecast", ctx.gateway_forecast())


@temporary_results()
def trace_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish lineage for monthly totals: the source sheet and cell of each sale, contract, billing row and expense."""
    ctx = QueryContext(spark, data_dir)
    lineage_df = lineage.build_fact_lineage(
        ctx.sales(), ctx.contracts(), ctx.billing(), ctx.expenses(), ctx.settings
    )
    return ctx.publish("fact_lineage", lineage_df)
