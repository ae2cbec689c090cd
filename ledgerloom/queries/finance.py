"""Profit and loss, expense, forecast and receivables reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.money import MONEY
from ledgerloom.jobs.schedule_store import read_schedule, write_schedule
from ledgerloom.jobs.tables import PNL_METRICS_SCHEMA
from ledgerloom.operators.aggregates import sum_series
from ledgerloom.operators.columns import with_pushdown_barrier, conform_types
from ledgerloom.plans import (
    bronze,
    expenses,
    forecasts,
    intake,
    lines,
    pnl,
    receivables,
)
from ledgerloom.plans.categories import classify_expense
from ledgerloom.queries.books import QueryContext
from ledgerloom.session import session_settings, run_concurrently
from ledgerloom.sources.landing import XLSX, read_archive
from ledgerloom.storage.scratch import scratch_folder, temporary_results


@temporary_results()
def pnl_monthly_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cash unit's revenue, expenses, profit, margin and growth for every calendar month."""
    ctx = QueryContext(spark, data_dir)
    return ctx.publish(
        "pnl_monthly_cash",
        pnl.build_monthly_cash(ctx.sales(), ctx.expenses(), ctx.settings),
    )


@temporary_results()
def pnl_monthly_instalment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the instalment unit's monthly P&L, by contracts sold and by gateway billing, with amounts due."""
    ctx = QueryContext(spark, data_dir)
    report_df = pnl.build_monthly_instalment(
        ctx.contracts(), ctx.expenses(), ctx.billing(), ctx.settings
    )
    return ctx.publish("pnl_monthly_instalment", report_df)


@temporary_results()
def pnl_monthly_consolidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the consolidated monthly P&L of both business units, with margin and growth as percentages."""
    ctx = QueryContext(spark, data_dir)
    return ctx.publish("pnl_monthly_consolidated", _build_consolidated_pnl(ctx))


@temporary_results()
def pnl_annual_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cash unit's annual P&L, with margin and growth as percentages."""
    ctx = QueryContext(spark, data_dir)
    monthly_df = pnl.build_monthly_cash(ctx.sales(), ctx.expenses(), ctx.settings)
    return ctx.publish("pnl_annual_cash", pnl.aggregate_annual(monthly_df))


@temporary_results()
def pnl_annual_instalment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the instalment unit's annual P&L, with margin and growth as percentages."""
    ctx = QueryContext(spark, data_dir)
    monthly_df = pnl.build_monthly_instalment(
        ctx.contracts(), ctx.expenses(), settings=ctx.settings
    )
    return ctx.publish("pnl_annual_instalment", pnl.aggregate_annual(monthly_df))


@temporary_results()
def pnl_annual_consolidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the consolidated annual P&L of both business units, with margin and growth as percentages."""
    ctx = QueryContext(spark, data_dir)
    return ctx.publish(
        "pnl_annual_consolidated", pnl.aggregate_annual(_build_consolidated_pnl(ctx))
    )


def branch_pnl_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly P&L per branch and business unit, filling in months with no activity."""
    ctx = QueryContext(spark, data_dir)
    report_df = pnl.build_monthly_by_branch(
        ctx.purchases(), ctx.expenses(), ctx.settings
    )
    return conform_types(
        report_df, f"branch_id bigint, origem string, {PNL_METRICS_SCHEMA}"
    )


def income_statement_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross revenue and expenses by category, per month and business unit."""
    ctx = QueryContext(spark, data_dir)
    expenses_df = classify_expense(
        ctx.expenses(), ctx.table("expense_rules"), ctx.settings
    )
    report_df = pnl.income_statement(ctx.purchases(), expenses_df, ctx.settings)
    return conform_types(
        report_df,
        f"id_data int, ano int, mes int, origem string, tipo string, categoria string, valor {MONEY}",
    )


@temporary_results()
def expense_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the income statement's expense line items, each with its category and fact table ID."""
    ctx = QueryContext(spark, data_dir)
    return ctx.publish("expense_statement", ctx.expense_fact())


def budget_vs_actual_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare budgeted and actual expenses from the landed files, per branch, year and expense name."""
    ctx = QueryContext(spark, data_dir)
    workbooks_df, exports_df = run_concurrently(
        spark, lambda: ctx.workbooks("statement"), lambda: ctx.exports("expenses")
    )
    report_df = expenses.compare_budget_to_actual(
        bronze.build_income_statement(
            intake.extract_statement_rows(workbooks_df), ctx.settings
        ),
        lines.expenses(
            bronze.unpivot_expense_cells(
                intake.extract_expense_rows(exports_df), ctx.settings
            )
        ),
    )
    return conform_types(
        report_df,
        f"branch_id bigint, ano int, nome_despesa string, budgeted {MONEY}, actual {MONEY}, difference {MONEY}",
    )


def budget_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each branch's annual budget to every level of the chart of accounts."""
    workbooks_df = intake.validate_workbooks(
        read_archive(spark, data_dir, XLSX, ["statement"])
    )
    budget_df = bronze.build_income_statement(
        intake.extract_statement_rows(workbooks_df), session_settings(spark)
    )
    return conform_types(
        expenses.roll_up_accounts(budget_df),
        f"branch_id bigint, ano int, cod_grupo string, nivel int, lines bigint, valor {MONEY}",
    )


def revenue_at_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each unit's monthly revenue at close with its current total, to show restatements from late data."""
    ctx = QueryContext(spark, data_dir)
    return conform_types(
        pnl.compute_revenue_at_close(ctx.purchases()),
        f"id_data int, origem string, at_close {MONEY}, receita_total {MONEY}, late_sales bigint, late_share double",
    )


@temporary_results()
def forecast_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cash unit's revenue series of sales and estimates, with date keys and amounts."""
    ctx = QueryContext(spark, data_dir)
    return ctx.publish(
        "forecast_cash", ctx.publish("fact_cash_forecast", ctx.cash_forecast())
    )


@temporary_results()
def forecast_gateway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gateway billing series, with each row labelled as actual or forecast."""
    ctx = QueryContext(spark, data_dir)
    forecast_df = ctx.publish("fact_gateway_forecast", ctx.gateway_forecast())
    return ctx.publish(
        "forecast_gateway", forecasts.with_forecast_label(forecast_df, ctx.settings)
    )


def cash_actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each branch's monthly cash revenue with its manually entered estimates."""
    ctx = QueryContext(spark, data_dir)
    return conform_types(
        forecasts.compare_cash_to_estimates(ctx.cash_forecast(), ctx.settings),
        f"branch_id bigint, id_data int, actual {MONEY}, estimated {MONEY}, difference {MONEY}, "
        "attainment double, sinal string",
    )


def receivables_outstanding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each branch's open contracts and instalments not yet due at every month end."""
    ctx = QueryContext(spark, data_dir)
    return conform_types(
        receivables.outstanding_by_month(ctx.contracts(), ctx.settings),
        f"branch_id bigint, id_data int, open_contracts bigint, instalments_left bigint, outstanding {MONEY}",
    )


def receivables_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each branch's instalments due after the last closed month into maturity buckets."""
    ctx = QueryContext(spark, data_dir)
    return conform_types(
        receivables.bucket_by_maturity(ctx.contracts(), ctx.settings),
        f"branch_id bigint, from_month int, to_month int, instalments bigint, outstanding {MONEY}, share double",
    )


def gateway_vs_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gateway billing with instalments due per branch and month, including the year-to-date difference."""
    ctx = QueryContext(spark, data_dir)
    return conform_types(
        receivables.compare_billed_to_due(ctx.contracts(), ctx.billing(), ctx.settings),
        f"branch_id bigint, id_data int, amount_due {MONEY}, amount_billed {MONEY}, presence string, "
        f"difference {MONEY}, difference_ytd {MONEY}",
    )


def schedule_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full schedule partitioned by due month, then read back the current year's daily amounts due."""
    ctx = QueryContext(spark, data_dir)
    folder = scratch_folder(spark, "schedule")
    write_schedule(ctx.contracts(), folder)
    as_of_date = ctx.settings.actuals_through
    schedule_df = read_schedule(
        folder, as_of_date.replace(month=1, day=1), as_of_date.replace(month=12, day=31)
    )
    daily_df = schedule_df.groupBy("id_data").agg(
        F.count("*").alias("instalments"), F.sum("valor").alias("valor")
    )
    return conform_types(daily_df, f"id_data int, instalments bigint, valor {MONEY}")


def _build_consolidated_pnl(ctx: QueryContext) -> DataFrame:
    group_keys = ["origem", "id_data"]
    # Block pushdown of the business unit filter past the aggregation so both reports share one scan of the sheets.
    expenses_df = with_pushdown_barrier(
        sum_series(group_keys, ctx.expenses().select(*group_keys, "valor")), "origem"
    )
    return pnl.consolidate_monthly(
        pnl.build_monthly_cash(ctx.sales(), expenses_df, ctx.settings),
        pnl.build_monthly_instalment(
            ctx.contracts(), expenses_df, settings=ctx.settings
        ),
    )
