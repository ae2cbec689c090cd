"""Silver layer: the star schema's dimension and fact tables.

Surrogate keys are row numbers over a total ordering, so they are gapless and deterministic across runs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import dates
from ledgerloom.operators.aggregates import union_sources
from ledgerloom.operators.grouping import aggregate_by_keys
from ledgerloom.operators.instalments import TERM_COLUMNS, expand_instalments
from ledgerloom.operators.joins import find_hot_keys, join_dimension_lookup
from ledgerloom.operators.keys import add_sequential_key
from ledgerloom.operators.periods import date_series
from ledgerloom.operators.sheets import cumulative_to_monthly
from ledgerloom.operators.sizing import estimate_shuffle_partitions
from ledgerloom.plans.categories import classify_expense
from ledgerloom.settings import CASH, DEFAULTS, INSTALMENT, Settings

_PAYMENT_PLAN_COLUMNS = ("num_parcelas", "valor_parcela", "data_primeira_parcela")
_DERIVED_PLAN_COLUMNS = ("valor_total", "data_ultima_parcela")

# Start value and sort columns for each fact table's surrogate key.
_SURROGATE_KEY_SPECS = {
    "fact_expenses": (0, ["nome_despesa", "sheet_id", "row_pos", "col_pos"]),
    "fact_gateway_billing": (0, ["id_data", "sheet_id", "row_pos"]),
    "fact_cash_sales": (1, ["id_data", "nome", "sheet_id", "row_pos"]),
    "fact_contracts": (1, ["nome", "sheet_id", "row_pos"]),
}


def number_fact(fact: str, lines: DataFrame, name: str, *kept: str) -> DataFrame:
    """Add a fact table's surrogate key as `name`, first pruning to the sort columns and the `kept` columns."""
    start, sort_columns = _SURROGATE_KEY_SPECS[fact]
    return add_sequential_key(
        lines.select(*dict.fromkeys([*sort_columns, *kept])),
        name,
        sort_columns,
        start,
        estimate_shuffle_partitions(lines),
    )


def customers(contracts: DataFrame, cash_sales: DataFrame) -> DataFrame:
    """Deduplicate both units' customers by exact name, keeping the minimum phone number.

    Customers with a contract belong to the instalment unit, and the rest to the cash unit.
    """
    return _aggregate_customers(
        contracts, cash_sales, estimate_shuffle_partitions(contracts, cash_sales)
    )


def _aggregate_customers(
    contracts: DataFrame, cash_sales: DataFrame, num_partitions: int | None
) -> DataFrame:
    customer_records = union_sources(
        contracts.select("nome", "whatsapp", F.lit(True).alias("has_contract")),
        cash_sales.select("nome"),
    )
    return aggregate_by_keys(
        customer_records.withColumnRenamed("nome", "nome_cliente"),
        num_partitions,
        ["nome_cliente"],
        F.min("whatsapp").alias("whatsapp"),
        F.when(F.bool_or("has_contract"), INSTALMENT).otherwise(CASH).alias("empresa"),
    )


def dim_customer(contracts: DataFrame, cash_sales: DataFrame) -> DataFrame:
    """Build the customer dimension for both units, with surrogate keys from 0 in name order."""
    # Size partitions from the purchases, which unlike the customers can be counted without a shuffle.
    num_partitions = estimate_shuffle_partitions(contracts, cash_sales)
    return add_sequential_key(
        _aggregate_customers(contracts, cash_sales, num_partitions),
        "id_cliente",
        ["nome_cliente"],
        tasks=num_partitions,
    )


def dim_seller(contracts: DataFrame) -> DataFrame:
    """Build the seller dimension, with surrogate keys from 0 in name order."""
    seller_names = contracts.select(F.col("vendedor").alias("nome_vendedor")).distinct()
    return add_sequential_key(seller_names, "id_vendedor", ["nome_vendedor"])


def dim_calendar(spark: SparkSession, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the date dimension: one row per day in the reporting range, with date parts and localized names."""
    return date_series(spark, settings.calendar).select(
        dates.date_to_key("data").alias("id_data"),
        "data",
        F.dayofmonth("data").alias("dia"),
        F.month("data").alias("mes"),
        F.year("data").alias("ano"),
        dates.month_name("data", settings.locale).alias("nome_mes"),
        dates.weekday_name("data", settings.locale).alias("dia_da_semana"),
        F.quarter("data").alias("trimestre"),
    )


def dim_instalment_plan(contracts: DataFrame) -> DataFrame:
    """Build the plan dimension: one row per instalment count, amount and first due date, with keys from 1."""
    return add_sequential_key(
        contracts.select(*_PAYMENT_PLAN_COLUMNS, *_DERIVED_PLAN_COLUMNS).distinct(),
        "id_parcelamento",
        _PAYMENT_PLAN_COLUMNS,
        start=1,
    )


def with_customer_id(
    df: DataFrame,
    dimension: DataFrame,
    hot_keys: Sequence[str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Look up `id_cliente` by `nome`. Rows with a null name get a null id."""
    return join_dimension_lookup(
        df,
        "nome",
        dimension,
        match="nome_cliente",
        take="id_cliente",
        hot=hot_keys,
        tasks=num_partitions,
    )


def with_seller_id(
    df: DataFrame,
    dimension: DataFrame,
    hot_keys: Sequence[str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Look up `id_vendedor` by `vendedor`. Rows with a null seller get a null id."""
    return join_dimension_lookup(
        df,
        "vendedor",
        dimension,
        match="nome_vendedor",
        take="id_vendedor",
        hot=hot_keys,
        tasks=num_partitions,
    )


def fact_expenses(
    expense_lines: DataFrame, rules: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the categorized expense fact table for both units, with keys from 0 ordered by name and cell position."""
    with_ids = number_fact(
        "fact_expenses", expense_lines, "id_despesa", "origem", "valor", "id_data"
    )
    return classify_expense(with_ids, rules, settings)


def fact_gateway_billing(billing_lines: DataFrame) -> DataFrame:
    """Assign billing rows keys from 0 in date order, then truncate `id_data` to the month without aggregating."""
    with_ids = number_fact(
        "fact_gateway_billing", billing_lines, "id_faturamento", "valor_faturado"
    )
    return with_ids.withColumn("id_data", dates.month_key("id_data"))


def fact_cash_sales(sale_lines: DataFrame, customer_dimension: DataFrame) -> DataFrame:
    """Build the cash sales fact table, with customer ids and surrogate keys from 1 ordered by date and name."""
    with_ids = number_fact("fact_cash_sales", sale_lines, "id_venda", "valor_venda")
    [hot_customer_keys] = find_hot_keys(with_ids, "nome")
    return with_customer_id(
        with_ids,
        customer_dimension,
        hot_customer_keys,
        estimate_shuffle_partitions(with_ids, customer_dimension),
    )


def assign_contract_ids(contracts: DataFrame) -> DataFrame:
    """Assign `id_venda` from 1 in customer name order, and drop the wide text columns that no fact table uses.

    Key assignment counts its input and scans it twice, so it is best run before parsing or deriving amounts.
    """
    retained_columns = contracts.drop("whatsapp", "comentarios", "received_at").columns
    return number_fact("fact_contracts", contracts, "id_venda", *retained_columns)


def fact_contracts(
    contracts_with_ids: DataFrame,
    customer_dimension: DataFrame,
    seller_dimension: DataFrame,
) -> DataFrame:
    """Add customer and seller foreign keys to contracts that already have an `id_venda`."""
    hot_customer_keys, hot_seller_keys = find_hot_keys(
        contracts_with_ids, "nome", "vendedor"
    )
    num_partitions = estimate_shuffle_partitions(
        contracts_with_ids, customer_dimension, seller_dimension
    )
    with_customers = with_customer_id(
        contracts_with_ids, customer_dimension, hot_customer_keys, num_partitions
    )
    return with_seller_id(
        with_customers, seller_dimension, hot_seller_keys, num_partitions
    )


def contract_sales(contracts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one sale per contract first paid within the calendar range, with the `fact_seller_daily` columns."""
    in_range = contracts.filter(
        dates.in_calendar("data_primeira_parcela", settings.calendar)
    )
    return in_range.withColumns(
        {"id_data": F.col("data_primeira_parcela"), "total_vendas": F.lit(1)}
    )


def fact_seller_daily(
    contracts: DataFrame,
    settings: Settings = DEFAULTS,
    seller: str = "id_vendedor",
    by_instalment: bool = True,
) -> DataFrame:
    """Aggregate contract count and value by `seller`, payment date and, if `by_instalment`, instalment amount."""
    grain = (
        [seller, "id_data", "valor_parcela"] if by_instalment else [seller, "id_data"]
    )
    aggregations = F.count("*").alias("total_vendas"), F.sum("valor_total").alias(
        "valor_total"
    )
    return aggregate_by_keys(
        contract_sales(contracts, settings),
        estimate_shuffle_partitions(contracts),
        grain,
        *aggregations,
    )


def payment_schedule(contracts_with_ids: DataFrame) -> DataFrame:
    """Explode each contract into one row per due date, with the instalment amount as `valor`."""
    contract_terms = contracts_with_ids.select(
        "id_venda", F.col("valor_parcela").alias("valor"), *TERM_COLUMNS
    )
    return expand_instalments(contract_terms, spread_by=["id_venda"]).drop(
        *TERM_COLUMNS
    )


def fact_targets(targets: DataFrame, unit: str) -> DataFrame:
    """Return one unit's dated targets, both as entered (cumulative from January) and per month."""
    cumulative = targets.filter(F.isnotnull("data_meta")).select(
        "sheet_id",
        "row_pos",
        F.lit(unit).alias("origem"),
        "branch_id",
        dates.date_to_key("data_meta").alias("id_data"),
        F.col(f"meta_1_{unit}").alias("meta_vendas_1_cum"),
        F.col(f"meta_2_{unit}").alias("meta_vendas_2_cum"),
    )
    return cumulative_to_monthly(
        cumulative,
        {
            "meta_vendas_1_cum": "meta_vendas_1_mes",
            "meta_vendas_2_cum": "meta_vendas_2_mes",
        },
    )
