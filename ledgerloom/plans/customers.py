"""Customer identity and purchase analytics. The sheets identify customers only by a free-text name.

Sales can be heavily skewed towards one name, such as the walk-in placeholder. Purchases are
therefore pre-aggregated by name and day or month before any window partitioned by name.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import (
    key_to_date,
    month_key,
    month_number,
    py_date_to_month_number,
    month_number_to_key,
)
from ledgerloom.functions.money import zero_if_null
from ledgerloom.functions.ratios import PERCENT, safe_ratio
from ledgerloom.functions.text import clean_phone, fold_name
from ledgerloom.operators.aggregates import sum_series
from ledgerloom.operators.components import connected_components, link_by_shared_value
from ledgerloom.operators.instalments import with_due_month_range
from ledgerloom.operators.joins import join_null_safe
from ledgerloom.operators.near_matches import find_one_edit_pairs
from ledgerloom.operators.periods import period_window
from ledgerloom.operators.ranking import descending_log_bucket
from ledgerloom.operators.running import with_running_total
from ledgerloom.settings import CASH, DEFAULTS, INSTALMENT, Settings
from ledgerloom.storage.scratch import materialize


def compute_lifetime_value(purchases: DataFrame) -> DataFrame:
    """Compute each customer's totals per business unit and days from first one-off sale to next contract."""

    def value_for_unit(unit: str, column: str) -> Column:
        return F.when(F.col("origem") == unit, F.col(column))

    daily_totals = (
        purchases.filter(F.isnotnull("nome"))
        .groupBy("nome", "origem", "id_data")
        .agg(F.count("*").alias("purchases"), F.sum("valor").alias("valor"))
        .withColumn("day", key_to_date("id_data"))
        .withColumn(
            "first_sale",
            F.min(value_for_unit(CASH, "day")).over(Window.partitionBy("nome")),
        )
    )
    days_to_contract = F.datediff(value_for_unit(INSTALMENT, "day"), "first_sale")
    return daily_totals.groupBy(F.col("nome").alias("nome_cliente")).agg(
        zero_if_null(F.sum(value_for_unit(CASH, "purchases"))).alias("cash_sales"),
        zero_if_null(F.sum(value_for_unit(INSTALMENT, "purchases"))).alias("contracts"),
        zero_if_null(F.sum(value_for_unit(CASH, "valor"))).alias("cash_revenue"),
        zero_if_null(F.sum(value_for_unit(INSTALMENT, "valor"))).alias(
            "contract_revenue"
        ),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.min(F.when(days_to_contract >= 0, days_to_contract)).alias(
            "days_to_contract"
        ),
    )


def build_cohorts(purchases: DataFrame) -> DataFrame:
    """Compute monthly active customers, revenue and retention for cohorts based on first purchase month."""
    return (
        purchases.filter(F.isnotnull("nome"))
        .groupBy("nome", month_key("id_data").alias("id_data"))
        .agg(F.sum("valor").alias("valor"))
        .withColumn("cohort", F.min("id_data").over(Window.partitionBy("nome")))
        .groupBy("cohort", "id_data")
        .agg(
            F.count("*").alias("customers"),
            zero_if_null(F.sum("valor")).alias("revenue"),
        )
        .withColumn("months_since", month_number("id_data") - month_number("cohort"))
        .withColumn(
            "retention",
            safe_ratio("customers", F.first("customers").over(period_window("cohort"))),
        )
    )


def assign_abc_classes(
    purchases: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify customers with positive revenue by the cumulative revenue share of those ranked above them.

    Class A is the smallest set of top customers that accounts for `a_percent` of revenue, B extends to
    `b_percent`, and C is the rest. Customers with equal revenue share a class.
    """
    totals = sum_series(
        ["nome"], purchases.filter(F.isnotnull("nome")).select("nome", "valor")
    )
    totals = materialize(totals.filter(F.col("valor") > 0), "customer-revenue")
    by_amount = totals.groupBy("valor").agg(F.sum("valor").alias("at_level"))
    by_amount = with_running_total(
        by_amount,
        "so_far",
        "at_level",
        [],
        descending_log_bucket("valor"),
        [F.desc("valor")],
    )
    revenue_above = F.col("so_far") - F.col("at_level")
    total_revenue = totals.agg(F.sum("valor")).scalar()
    by_amount = by_amount.select(
        "valor",
        safe_ratio(revenue_above, total_revenue, PERCENT).alias("percent_above"),
    )
    abc_class = (
        F.when(F.col("percent_above") < a_percent, "A")
        .when(F.col("percent_above") < b_percent, "B")
        .otherwise("C")
    )
    classified = join_null_safe(
        totals, by_amount.withColumn("classe", abc_class), ["valor"]
    )
    return classified.withColumnsRenamed(
        {"nome": "nome_cliente", "valor": "receita_total"}
    )


def build_renewal_call_list(
    contract_lines: DataFrame, settings: Settings = DEFAULTS, months_ahead: int = 3
) -> DataFrame:
    """List customers whose final instalment is due in the `months_ahead` months after the last closed month.

    The phone and seller each come from the customer's latest contract where that field is non-null.
    """

    def latest_non_null(value: Column) -> Column:
        return F.max(
            F.when(
                value.isNotNull(),
                F.struct("data_primeira_parcela", value.alias("value")),
            )
        )["value"]

    last_closed_month = py_date_to_month_number(settings.actuals_through)
    is_open = F.col("last_month") > last_closed_month
    return (
        with_due_month_range(contract_lines.filter(F.isnotnull("nome")))
        .withColumn("phone", clean_phone("whatsapp"))
        .groupBy(F.col("nome").alias("nome_cliente"))
        .agg(
            F.max("last_month").alias("last_month"),
            F.count_if(is_open).alias("open_contracts"),
            F.sum(F.when(is_open, F.col("valor_parcela"))).alias("monthly_payment"),
            latest_non_null(F.col("phone")).alias("phone"),
            latest_non_null(F.col("vendedor")).alias("vendedor"),
        )
        .filter(
            F.col("last_month").between(
                last_closed_month + 1, last_closed_month + months_ahead
            )
        )
        .withColumn("last_month", month_number_to_key("last_month"))
    )


def build_phone_history(contracts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of customer phone numbers. `valid_to` is the next version's `valid_from`."""
    window = Window.partitionBy("nome_cliente").orderBy("valid_from")
    return (
        contracts.dropna(subset=["nome", "data_pagamento"])
        .groupBy(
            F.col("nome").alias("nome_cliente"),
            F.col("data_pagamento").alias("valid_from"),
        )
        .agg(F.min(clean_phone("whatsapp")).alias("phone"))
        .filter(F.isnotnull("phone"))
        .withColumn("unchanged", F.equal_null("phone", F.lag("phone").over(window)))
        .filter(~F.col("unchanged"))
        .withColumns(
            {
                "version_no": F.row_number().over(window),
                "valid_to": F.lead("valid_from").over(window),
            }
        )
        .drop("unchanged")
    )


def cluster_identities(contracts: DataFrame) -> DataFrame:
    """Cluster customer names that are transitively linked by a shared normalized name or phone number.

    Most names have no edges and never enter the connected components iteration.
    """
    contacts = (
        contracts.filter(F.isnotnull("nome"))
        .select("nome", clean_phone("whatsapp").alias("phone"))
        .distinct()
    )
    match_keys = materialize(
        contacts.withColumn("folded", fold_name("nome")), "name-traits"
    )
    edges = link_by_shared_value(match_keys, "nome", "folded").unionByName(
        link_by_shared_value(match_keys, "nome", "phone")
    )
    components = connected_components(edges)

    sizes = components.groupBy(F.col("root").alias("cluster_name")).agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    nodes = (
        match_keys.select(F.col("nome").alias("node"))
        .distinct()
        .join(components, "node", "left")
    )
    clustered = nodes.select(
        F.col("node").alias("nome_cliente"),
        F.coalesce("root", "node").alias("cluster_name"),
    )
    return join_null_safe(clustered, sizes, ["cluster_name"], "left").fillna(
        1, ["cluster_size"]
    )


def find_similar_names(df: DataFrame) -> DataFrame:
    """Find pairs of normalized names at edit distance 1, with the row count for each name."""
    name_counts = (
        df.groupBy("nome")
        .count()
        .withColumn("name", fold_name("nome"))
        .filter(F.col("name") != "")
        .groupBy("name")
        .agg(F.sum("count").alias("rows"))
    )
    pairs = find_one_edit_pairs(name_counts, "name")
    return pairs.select("a.name", "b.name", "a.rows", "b.rows").toDF(
        "name_a", "name_b", "rows_a", "rows_b"
    )
