"""Customer analytics and name matching reports."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.money import MONEY
from ledgerloom.operators.aggregates import union_labelled, union_sources
from ledgerloom.operators.columns import conform_types
from ledgerloom.plans import bronze, customers, sketches
from ledgerloom.queries.books import QueryContext


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's purchases in both business units and the days from a cash sale to a contract."""
    return conform_types(
        customers.compute_lifetime_value(QueryContext(spark, data_dir).purchases()),
        f"nome_cliente string, cash_sales bigint, contracts bigint, cash_revenue {MONEY}, contract_revenue {MONEY}, "
        "first_day date, last_day date, days_to_contract int",
    )


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first purchase month."""
    return conform_types(
        customers.build_cohorts(QueryContext(spark, data_dir).purchases()),
        f"cohort int, months_since int, customers bigint, retention double, revenue {MONEY}",
    )


def customer_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify customers as A, B or C using cumulative revenue thresholds of 80% and 95%."""
    return conform_types(
        customers.assign_abc_classes(QueryContext(spark, data_dir).purchases()),
        f"nome_cliente string, receita_total {MONEY}, percent_above double, classe string",
    )


def renewal_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers whose final instalment is due within three months, with their latest phone and seller."""
    ctx = QueryContext(spark, data_dir)
    return conform_types(
        customers.build_renewal_call_list(ctx.contracts(), ctx.settings),
        f"nome_cliente string, last_month int, open_contracts bigint, monthly_payment {MONEY}, "
        "phone string, vendedor string",
    )


def customer_phone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's phone number history with validity ranges (SCD Type 2)."""
    history_df = customers.build_phone_history(
        bronze.contracts(QueryContext(spark, data_dir).table("contract_rows"))
    )
    return conform_types(
        history_df,
        "nome_cliente string, version_no int, phone string, valid_from date, valid_to date",
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster contract customer names linked transitively by spelling variants or shared phone numbers."""
    return customers.cluster_identities(
        QueryContext(spark, data_dir).table("contract_rows")
    )


def similar_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of customer names that differ by a single typo."""
    ctx = QueryContext(spark, data_dir)
    source_dfs = (ctx.table("contract_rows"), ctx.sale_rows())
    return customers.find_similar_names(
        union_sources(*[df.select("nome") for df in source_dfs])
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active customers per month and year, for each business unit and overall."""
    return sketches.estimate_active_customers(QueryContext(spark, data_dir).purchases())


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters among seller and customer names, such as shared channels and placeholders."""
    ctx = QueryContext(spark, data_dir)
    frequent_names_by_role = {
        "seller": sketches.estimate_frequent_names(
            ctx.table("contract_rows"), "vendedor"
        ),
        "contract_customer": sketches.estimate_frequent_names(
            ctx.table("contract_rows"), "nome"
        ),
        "cash_customer": sketches.estimate_frequent_names(ctx.sale_rows(), "nome"),
    }
    return union_labelled("list_name", frequent_names_by_role)
