"""Line items ("lines"): bronze rows with parsed amounts and date keys.

A fact row is a line plus surrogate keys, and both use the same column names. Reports can therefore
run on either the stored star schema or directly on lines, which avoids the cost of generating
surrogate keys for reports that do not output them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import (
    date_from_parts,
    date_to_key,
    in_calendar,
    month_of_label,
    shift_months,
)
from ledgerloom.functions.money import clean_money, contract_total
from ledgerloom.operators.columns import with_pushdown_barrier
from ledgerloom.settings import CASH, DEFAULTS, INSTALMENT, Settings


def _parse_dates_and_amounts(
    df: DataFrame, text_col: str, amount_col: str
) -> DataFrame:
    dated_df = df.withColumn("data_venda", F.col("data_venda").try_cast("date"))
    return (
        with_pushdown_barrier(dated_df, "id_data", date_to_key("data_venda"))
        .withColumn(amount_col, clean_money(text_col))
        .drop(text_col)
    )


def sales(cash_sales: DataFrame) -> DataFrame:
    """Parse one-off sales, adding `id_data` and `valor_venda`."""
    return _parse_dates_and_amounts(cash_sales, "valor_receita", "valor_venda")


def billing(gateway_billing: DataFrame) -> DataFrame:
    """Parse billing rows, adding the day-level date key `id_data` and `valor_faturado`."""
    return _parse_dates_and_amounts(gateway_billing, "valor", "valor_faturado")


def cash_forecast(revenue_series: DataFrame) -> DataFrame:
    """Parse the cash unit's revenue series, adding `id_data` and `valor_receita_estimativa`."""
    return _parse_dates_and_amounts(
        revenue_series, "valor_receita", "valor_receita_estimativa"
    )


def gateway_forecast(billing_series: DataFrame) -> DataFrame:
    """Parse the gateway's billing series, adding `id_data` and `valor_receita_estimativa`."""
    return _parse_dates_and_amounts(billing_series, "valor", "valor_receita_estimativa")


def expenses(cells: DataFrame) -> DataFrame:
    """Parse each expense's `valor` and add the month key `id_data`, which is null if the label is not a month."""
    # Cells extracted directly from a grid have `month_no`, parsed once per sheet. Stored cells have only the label.
    if "month_no" not in cells.columns:
        cells = cells.withColumn("month_no", month_of_label("mes"))
    dated_df = cells.withColumn("mes", date_from_parts("ano", "month_no")).drop(
        "month_no"
    )
    return (
        with_pushdown_barrier(dated_df, "id_data", date_to_key("mes"))
        .withColumn("valor", clean_money("valor"))
        .drop("mes")
    )


def contracts(bronze_contracts: DataFrame) -> DataFrame:
    """Return contracts with `num_parcelas`, `valor_total` and the keys of their first and last due dates."""
    renamed_df = bronze_contracts.withColumnRenamed(
        "quantidade_de_vezes", "num_parcelas"
    )
    last_due_date = shift_months(
        "data_pagamento", F.try_subtract("num_parcelas", F.lit(1))
    )
    return (
        with_pushdown_barrier(
            renamed_df, "data_primeira_parcela", date_to_key("data_pagamento")
        )
        .withColumns(
            {
                "valor_total": contract_total("num_parcelas", "valor_parcela"),
                "data_ultima_parcela": last_due_date,
            }
        )
        .withColumn("data_ultima_parcela", date_to_key("data_ultima_parcela"))
    )


def purchases(
    sale_lines: DataFrame, contract_lines: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union both units' sales within the calendar range, with `origem`, `id_data`, `valor` and any common columns.

    A contract's full value is recognised on its first payment date.
    """
    common_cols = [
        name for name in sale_lines.columns if name in contract_lines.columns
    ]
    cash_sales = sale_lines.select(*common_cols, F.lit(CASH), "id_data", "valor_venda")
    instalment_sales = contract_lines.select(
        *common_cols, F.lit(INSTALMENT), "data_primeira_parcela", "valor_total"
    )
    combined = cash_sales.union(instalment_sales).toDF(
        *common_cols, "origem", "id_data", "valor"
    )
    return combined.filter(in_calendar("id_data", settings.calendar))
