"""Bronze layer: tabular data extracted from the sheets. Amounts entered as text remain strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import clean_dates, date_from_parts, timestamp_to_date
from ledgerloom.functions.headers import select_by_position
from ledgerloom.functions.money import parse_money_cell, zero_if_null
from ledgerloom.functions.text import clean_whole
from ledgerloom.operators.columns import with_pushdown_barrier
from ledgerloom.operators.sheets import fill_monthly_dates, unpivot_months
from ledgerloom.plans import layouts
from ledgerloom.settings import DEFAULTS, Settings

SHEET_ROW_COLUMNS = ("sheet_id", "row_pos", "branch_id")


def is_entry() -> Column:
    """Check whether a revenue row has a non-null date and month, even if they cannot be parsed."""
    return F.isnotnull("data_venda") & F.isnotnull("mes")


def is_estimate(settings: Settings = DEFAULTS) -> Column:
    """Check whether an entry is a forecast. False if its name is null."""
    return F.col("nome").eqNullSafe(settings.estimate_name)


def cash_forecast(
    revenue: DataFrame, settings: Settings = DEFAULTS, only_forecast: bool = False
) -> DataFrame:
    """Return the cash unit's revenue entries, or only the estimates if `only_forecast` is set."""
    parsed_cols = {
        "data_venda": clean_dates("data_venda"),
        "mes": clean_whole("mes"),
        "ano": clean_whole("ano"),
    }
    entries = (
        revenue.filter(is_entry())
        .drop("nota", "faturamento", "valor")
        .withColumns(parsed_cols)
    )
    return entries.filter(is_estimate(settings)) if only_forecast else entries


def cash_sales(revenue: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return actual one-off sales, excluding estimates."""
    return cash_forecast(revenue, settings).filter(~is_estimate(settings))


def extract_gateway_billing(revenue: DataFrame, *extra_cols: str) -> DataFrame:
    """Extract the billing list next to the sales columns. Each amount takes the date of the entry on its row."""
    billed = revenue.filter(is_entry() & F.isnotnull("valor"))
    return billed.select(
        *SHEET_ROW_COLUMNS,
        *extra_cols,
        clean_dates("data_venda").alias("data_venda"),
        "valor"
    )


def gateway_forecast(revenue: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return all gateway billing rows, regardless of `is_entry`, filling missing dates in monthly increments."""
    gateway_rows = revenue.filter(F.col("faturamento") == settings.gateway_channel)
    return fill_monthly_dates(
        gateway_rows.select("sheet_id", "row_pos", "data_venda", "valor"), "data_venda"
    )


def extract_expense_sheet_rows(
    grid: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all rows of the valid expense sheets with their layout, year and expense block (`origem`)."""
    return _with_block_and_year(
        layouts.get_valid_sheet_rows(grid, layouts.detect_expense_layouts(grid)),
        settings,
    )


def expenses(grid: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Apply `unpivot_expense_cells` to the valid sheets of a grid."""
    return unpivot_expense_cells(
        layouts.get_valid_sheet_rows(grid, layouts.detect_expense_layouts(grid)),
        settings,
    )


def unpivot_expense_cells(
    rows_with_layout: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Unpivot both expense blocks to one row per line and header position.

    `month_no` is the month parsed from the header label `mes`, or null if the label is not a month.
    """
    lines = _with_block_and_year(rows_with_layout, settings).filter(
        F.isnotnull("origem")
    )
    return (
        unpivot_months(lines, "mes", "valor")
        .withColumns(
            {"nome_despesa": F.get("cells", 0), "month_no": F.get("months", "col_pos")}
        )
        .select(
            *SHEET_ROW_COLUMNS,
            "col_pos",
            "origem",
            "ano",
            "nome_despesa",
            "mes",
            "month_no",
            "valor"
        )
    )


def _with_block_and_year(df: DataFrame, settings: Settings) -> DataFrame:
    return df.withColumns(
        {
            "origem": layouts.expense_block(),
            "ano": F.coalesce("ano", F.lit(settings.default_year)),
        }
    )


def parse_target_values() -> list[Column]:
    """Parse the six target cells as numbers, defaulting to 0 if unparseable. Requires layout columns."""
    cells = select_by_position("cells", "positions", layouts.TARGET_COLUMNS)
    return [
        zero_if_null(clean_whole(cell)).alias(name)
        for name, cell in zip(layouts.TARGET_COLUMNS, cells)
    ]


def targets(grid: DataFrame) -> DataFrame:
    """Apply `extract_target_lines` to the valid sheets of a grid."""
    return extract_target_lines(
        layouts.get_valid_sheet_rows(grid, layouts.detect_target_layouts(grid))
    )


def extract_target_lines(rows_with_layout: DataFrame) -> DataFrame:
    """Extract the rows between a target sheet's header and footer, adding the sheet's year to each."""
    target_rows = rows_with_layout.filter(layouts.is_target_row())
    parsed = (
        target_rows.select(*SHEET_ROW_COLUMNS, "year", *parse_target_values())
        .withColumn("ano", F.col("year"))
        .drop("year")
    )
    return with_pushdown_barrier(parsed, "data_meta", date_from_parts("ano", "mes"))


def contracts(contract_rows: DataFrame) -> DataFrame:
    """Truncate each contract's first payment timestamp to a date and parse its instalment amount."""
    parsed_cols = {
        "data_pagamento": timestamp_to_date("data_pagamento"),
        "valor_parcela": parse_money_cell("valor_numero", "valor_texto"),
    }
    return contract_rows.withColumns(parsed_cols).drop("valor_numero", "valor_texto")


def build_income_statement(
    statement_rows: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the budgeted income statement lines with signed amounts, where costs are negative."""
    year = F.coalesce("ano", F.lit(settings.default_year)).alias("ano")
    parsed = with_pushdown_barrier(
        statement_rows, "valor", parse_money_cell("valor_numero", "valor_texto")
    )
    return parsed.select(*SHEET_ROW_COLUMNS, year, "cod_grupo", "descricao", "valor")
