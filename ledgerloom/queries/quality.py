"""Audits, validations and reconciliations."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import (
    clean_dates,
    date_to_key,
    key_year,
    month_key,
    month_of_label,
)
from ledgerloom.functions.money import MONEY, clean_money
from ledgerloom.functions.text import clean_whole
from ledgerloom.jobs import tables
from ledgerloom.operators import audits
from ledgerloom.operators.aggregates import union_labelled, union_sources
from ledgerloom.operators.columns import conform_types
from ledgerloom.operators.instalments import TERM_COLUMNS
from ledgerloom.plans import (
    bronze,
    edits,
    expenses,
    layouts,
    ledgers,
    lines,
    quality,
    silver,
)
from ledgerloom.queries.books import QueryContext
from ledgerloom.session import run_concurrently
from ledgerloom.settings import CASH, INSTALMENT
from ledgerloom.storage.scratch import temporary_results


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate values in four (owner, date) primary keys that are declared but not enforced on load."""
    ctx = QueryContext(spark, data_dir)
    assign_contract_ids = partial(
        silver.number_fact, "fact_contracts", ctx.contracts(), "id_venda", *TERM_COLUMNS
    )
    contracts_df, sellers_df = run_concurrently(
        spark, assign_contract_ids, ctx.seller_dimension
    )
    seller_daily_df = silver.with_seller_id(ctx.seller_days(), sellers_df)
    targets_df = bronze.targets(ctx.table("target_grid")).filter(
        F.isnotnull("data_meta")
    )
    estimates_df = bronze.cash_forecast(
        ctx.table("revenue_rows"), ctx.settings, only_forecast=True
    )
    branch_key = ["branch_id", "id_data"]
    violations_by_check = {
        "seller_daily": audits.audit_primary_key(
            seller_daily_df, ["id_vendedor", "id_data"]
        ),
        "schedule": quality.find_schedule_key_violations(contracts_df),
        "targets": audits.audit_primary_key(
            targets_df.withColumn("id_data", date_to_key("data_meta")), branch_key
        ),
        "estimates": audits.audit_primary_key(
            lines.cash_forecast(estimates_df), branch_key
        ),
    }
    columns = ("owner_id", "id_data", "row_count", "problem")
    return union_labelled(
        "check_name",
        {name: df.toDF(*columns) for name, df in violations_by_check.items()},
    )


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fact rows with null or orphaned foreign keys for each star schema relationship."""
    ctx = QueryContext(spark, data_dir)
    customers_df, sellers_df, sales_df, contracts_df = run_concurrently(
        spark, ctx.customer_dimension, ctx.seller_dimension, ctx.sales, ctx.contracts
    )
    calendar_fks = {
        "fact_cash_sales.id_data": (sales_df, "id_data"),
        "fact_contracts.data_primeira_parcela": (contracts_df, "data_primeira_parcela"),
        "fact_expenses.id_data": (ctx.expenses(), "id_data"),
        "fact_gateway_billing.id_data": (
            ctx.billing().withColumn("id_data", month_key("id_data")),
            "id_data",
        ),
        "payment_schedule.id_data": (
            quality.summarize_schedule_by_terms(contracts_df),
            "id_data",
        ),
    }
    # Rows with the same name get the same ID, so pre-aggregate to look up each name only once.
    contract_rows_df = ctx.table("contract_rows")
    sale_rows_df = ctx.sale_rows()
    customer_fks = {
        f"{fact_name}.id_cliente": (
            silver.with_customer_id(audits.count_rows(df, "nome"), customers_df),
            "id_cliente",
        )
        for fact_name, df in {
            "fact_cash_sales": sale_rows_df,
            "fact_contracts": contract_rows_df,
        }.items()
    }
    seller_counts_df = silver.with_seller_id(
        audits.count_rows(contract_rows_df, "vendedor"), sellers_df
    )
    seller_fks = {"fact_contracts.id_vendedor": (seller_counts_df, "id_vendedor")}
    return union_sources(
        audits.audit_foreign_keys(
            calendar_fks, silver.dim_calendar(spark, ctx.settings), "id_data"
        ),
        audits.audit_foreign_keys(customer_fks, customers_df, "id_cliente"),
        audits.audit_foreign_keys(seller_fks, sellers_df, "id_vendedor"),
    )


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile column types and null counts in the two sales fact tables to detect failed lookups and conversions.

    Placeholder IDs suffice: the primary key is never null, and a foreign key is null exactly when its name is null.
    """
    ctx = QueryContext(spark, data_dir)
    placeholder_ids = {
        "id_venda": F.lit(0),
        "id_cliente": F.when(F.isnotnull("nome"), 0),
    }
    facts = {
        "fact_cash_sales": ctx.sales().withColumns(placeholder_ids),
        "fact_contracts": ctx.contracts().withColumns(
            {**placeholder_ids, "id_vendedor": F.when(F.isnotnull("vendedor"), 0)}
        ),
    }
    conformed_facts = {
        name: conform_types(df, tables.SILVER[name].schema)
        for name, df in facts.items()
    }
    return union_labelled(
        "table_name",
        {name: audits.profile_table(df) for name, df in conformed_facts.items()},
    )


def audit_sheet_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each expense and target sheet has the layout required for positional parsing."""
    ctx = QueryContext(spark, data_dir)
    statuses = {
        "expenses": quality.expense_sheet_status(ctx.table("expense_grid")),
        "targets": quality.target_sheet_status(ctx.table("target_grid")),
    }
    return union_labelled("sheet_kind", statuses)


def audit_sheet_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable sheets per branch, year and kind. A missing sheet silently skews the branch's results."""
    ctx = QueryContext(spark, data_dir)
    purchases_df = ctx.purchases().withColumn("ano", key_year("id_data"))
    dfs_by_kind = {
        "revenue": purchases_df.filter(F.col("origem") == CASH),
        "contracts": purchases_df.filter(F.col("origem") == INSTALMENT),
        "expenses": bronze.extract_expense_sheet_rows(
            ctx.table("expense_grid"), ctx.settings
        ),
        "targets": bronze.targets(ctx.table("target_grid")).withColumn(
            "ano", F.year("data_meta")
        ),
    }
    return quality.compute_sheet_coverage(dfs_by_kind)


def audit_unreadable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable amounts, dates, numbers and month labels by input pattern."""
    ctx = QueryContext(spark, data_dir)
    revenue_parsers = {
        "data_venda": clean_dates,
        "mes": clean_whole,
        "ano": clean_whole,
        "valor_receita": clean_money,
        "valor": clean_money,
    }
    grid_df = ctx.table("expense_grid")
    label_errors_df = quality.count_unparseable_cells(
        quality.extract_month_labels(layouts.detect_expense_layouts(grid_df)),
        {"mes": month_of_label},
    )
    parse_errors_by_table = {
        "revenue_rows": quality.count_unparseable_cells(
            ctx.table("revenue_rows"), revenue_parsers
        ),
        "contract_rows": quality.count_unparseable_cells(
            ctx.table("contract_rows"), {"valor_texto": clean_money}
        ),
        "expense_grid": label_errors_df.union(
            quality.count_unparseable_cells(
                bronze.expenses(grid_df), {"valor": clean_money}
            )
        ),
    }
    return union_labelled("table_name", parse_errors_by_table)


@temporary_results()
def validate_revenue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the revenue rows into quarantine and accepted tables, and return one row per rule violation."""
    ctx = QueryContext(spark, data_dir)
    return _quarantine(
        ctx,
        "revenue_rows",
        quality.validate_revenue(ctx.table("revenue_rows"), ctx.settings),
    )


@temporary_results()
def validate_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the contracts into quarantine and accepted tables, and return one row per rule violation."""
    ctx = QueryContext(spark, data_dir)
    return _quarantine(
        ctx,
        "contract_rows",
        quality.check_contracts(ctx.table("contract_rows"), ctx.settings),
    )


def reconcile_expense_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stated totals in each expense sheet with the sums of their line items."""
    return conform_types(
        expenses.reconcile_sheet_totals(
            QueryContext(spark, data_dir).table("expense_grid")
        ),
        f"sheet_id bigint, origem string, col_pos int, mes string, stated {MONEY}, computed {MONEY}, "
        f"difference {MONEY}, balanced boolean",
    )


def reconcile_pnl_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the row counts and amounts excluded from the monthly reports, by reason."""
    ctx = QueryContext(spark, data_dir)
    contracts_df = ctx.contracts()
    datasets = {
        "cash_sales": ctx.sales().withColumnRenamed("valor_venda", "valor"),
        "contracts": contracts_df.withColumnsRenamed(
            {"data_primeira_parcela": "id_data", "valor_total": "valor"}
        ),
        "billing": ctx.billing().withColumnRenamed("valor_faturado", "valor"),
        "expenses": ctx.expenses(),
        "schedule": quality.summarize_schedule_by_terms(contracts_df),
    }
    outcomes_df = quality.summarize_report_outcomes(datasets, ctx.settings)
    return conform_types(
        outcomes_df, f"dataset string, outcome string, row_count bigint, valor {MONEY}"
    )


def expense_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly expenses at least five times their line item's median, such as amounts with an extra zero."""
    ctx = QueryContext(spark, data_dir)
    return conform_types(
        expenses.find_outliers(ctx.table("expense_grid"), ctx.settings),
        "sheet_id bigint, row_pos bigint, col_pos int, origem string, nome_despesa string, id_data int, "
        f"valor {MONEY}, median_valor double",
    )


def double_entered_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate contracts within each branch and the amount by which they overstate revenue."""
    return conform_types(
        ledgers.find_duplicate_contracts(QueryContext(spark, data_dir).contracts()),
        "sheet_id bigint, row_pos bigint, branch_id bigint, nome string, id_data int, copies bigint, "
        f"overstated {MONEY}",
    )


def unmatched_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refunds that cannot be matched to an earlier sale by branch, customer name and amount."""
    ctx = QueryContext(spark, data_dir)
    return ledgers.find_unmatched_refunds(ctx.sales(), ctx.settings)


def contract_edit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pending contract inserts, deletes and updates per branch, for sign-off before merging."""
    ctx = QueryContext(spark, data_dir)
    return conform_types(
        edits.summarize_edit_impact(
            ctx.table("contract_rows"), ctx.table("contract_edits")
        ),
        f"branch_id bigint, effect string, contracts bigint, value_before {MONEY}, value_after {MONEY}",
    )


def first_and_last_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last ten contracts in the ledger, ordered by date and customer."""
    return conform_types(
        ledgers.get_oldest_and_newest_contracts(
            QueryContext(spark, data_dir).table("contract_rows")
        ),
        f"ledger_pos bigint, sheet_id bigint, row_pos bigint, id_data int, nome string, valor_total {MONEY}",
    )


def _quarantine(
    ctx: QueryContext, table_name: str, validated_df: DataFrame
) -> DataFrame:
    has_violations = F.size("reasons") > 0
    quarantined_df, _ = run_concurrently(
        ctx.spark,
        partial(
            ctx.warehouse.overwrite_table,
            f"{table_name}_quarantine",
            validated_df.filter(has_violations),
        ),
        partial(
            ctx.warehouse.overwrite_table,
            f"{table_name}_accepted",
            validated_df.filter(~has_violations).drop("reasons"),
        ),
    )
    return quarantined_df.select(
        *bronze.SHEET_ROW_COLUMNS, F.explode("reasons").alias("reason")
    )
