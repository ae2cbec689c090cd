"""Data quality checks and summary reports for the sales ledgers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import in_calendar, timestamp_to_date
from ledgerloom.functions.money import zero_if_null
from ledgerloom.functions.ratios import safe_ratio
from ledgerloom.operators.aggregates import sum_series, union_sources
from ledgerloom.operators.columns import with_pushdown_barrier
from ledgerloom.operators.instalments import TERM_COLUMNS
from ledgerloom.operators.keys import select_first_and_last_rows
from ledgerloom.operators.periods import period_window
from ledgerloom.plans import bronze, lines
from ledgerloom.plans.silver import contract_sales
from ledgerloom.settings import DEFAULTS, Settings

# Contracts have no source id, so rows that match on all of these columns are treated as duplicates.
CONTRACT_DEDUP_KEY = (
    "branch_id",
    "nome",
    "tipo_produto",
    "vendedor",
    *TERM_COLUMNS,
    "valor_parcela",
)


def find_duplicate_contracts(contract_lines: DataFrame) -> DataFrame:
    """Return one row per duplicated contract, at its first occurrence. Rows without a name or date are ignored."""
    return (
        contract_lines.dropna(subset=["nome", "data_primeira_parcela"])
        .groupBy(*CONTRACT_DEDUP_KEY, "valor_total")
        .agg(
            F.min(F.struct("sheet_id", "row_pos")).alias("first"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .select(
            "first.*",
            "branch_id",
            "nome",
            F.col("data_primeira_parcela").alias("id_data"),
            "copies",
            F.try_multiply("valor_total", F.col("copies") - 1).alias("overstated"),
        )
    )


def find_unmatched_refunds(
    sale_lines: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the days with refunds that have no matching sale for the same branch, customer name and amount.

    Each sale offsets one refund on the same day or later. The cumulative unmatched count is the running maximum
    of cumulative refunds minus sales, so daily counts are enough and no row-level matching is needed.
    """
    match_keys = ["branch_id", "nome", "valor"]
    window = period_window(*match_keys)
    return (
        sale_lines.filter(in_calendar("id_data", settings.calendar))
        .withColumn("valor", F.abs("valor_venda"))
        .groupBy(*match_keys, "id_data")
        .agg(
            F.count_if(F.col("valor_venda") < 0).alias("refunds"),
            F.count_if(F.col("valor_venda") > 0).alias("sales"),
        )
        .withColumn("excess", F.sum(F.col("refunds") - F.col("sales")).over(window))
        .withColumn("uncovered", F.greatest(F.max("excess").over(window), F.lit(0)))
        .withColumn(
            "unmatched", F.col("uncovered") - F.lag("uncovered", 1, 0).over(window)
        )
        .filter(F.col("unmatched") > 0)
        .select(*match_keys, "id_data", "refunds", "unmatched")
    )


def get_oldest_and_newest_contracts(
    contract_rows: DataFrame, num_rows: int = 10
) -> DataFrame:
    """Return the oldest and newest dated contract lines with their `ledger_pos`, to help spot mistyped years.

    Amounts are parsed only for the selected rows.
    """
    dated_contracts = with_pushdown_barrier(
        contract_rows, "data_pagamento", timestamp_to_date("data_pagamento")
    )
    sort_cols = ["data_pagamento", "nome", "sheet_id", "row_pos"]
    oldest_and_newest = select_first_and_last_rows(
        dated_contracts.filter(F.isnotnull("data_pagamento")),
        "ledger_pos",
        sort_cols,
        num_rows,
    )
    return lines.contracts(bronze.contracts(oldest_and_newest)).withColumnRenamed(
        "data_primeira_parcela", "id_data"
    )


def product_rollup(
    contract_lines: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up sales by year, quarter and product with all subtotals. `nivel` is the number of grouping columns.

    Contracts are aggregated by customer name once, and each coarser level is aggregated from the previous
    one. Each group has one row per customer, so counting rows gives the distinct customer count.
    """
    dimensions = ["ano", "trimestre", "tipo_produto"]
    measures = ["total_vendas", "valor_total"]
    subtotals = []
    period_cols = {
        "ano": F.year("data_pagamento"),
        "trimestre": F.quarter("data_pagamento"),
    }
    customer_sales = contract_sales(contract_lines, settings).withColumns(period_cols)
    for level in range(len(dimensions), -1, -1):
        group_keys = dimensions[:level]
        customer_sales = sum_series(
            [*group_keys, "nome"], customer_sales.select(*group_keys, "nome", *measures)
        )
        sum_exprs = [F.sum(measure).alias(measure) for measure in measures]
        grouped = customer_sales.withColumn("nivel", F.lit(level)).groupBy(
            "nivel", *group_keys
        )
        subtotals.append(grouped.agg(F.count("nome").alias("customers"), *sum_exprs))
    return union_sources(*subtotals)


def aggregate_sales_by_weekday(purchases: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate sales by business unit, year and weekday name, with the average revenue over days that had sales."""
    daily_sales = purchases.groupBy("origem", "id_data").agg(
        F.count("*").alias("sales"), F.sum("valor").alias("valor")
    )
    return (
        daily_sales.join(calendar, "id_data")
        .groupBy("origem", "ano", "dia_da_semana")
        .agg(
            F.count("*").alias("selling_days"),
            F.sum("sales").alias("total_vendas"),
            zero_if_null(F.sum("valor")).alias("receita_total"),
        )
        .withColumn("daily_revenue", safe_ratio("receita_total", "selling_days"))
    )
