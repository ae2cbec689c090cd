"""Layout definitions and validation rules for each kind of sheet."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_of_label
from ledgerloom.functions.headers import named_positions
from ledgerloom.functions.money import zero_if_null
from ledgerloom.functions.text import clean_whole
from ledgerloom.operators.joins import join_null_safe
from ledgerloom.operators.sheets import (
    get_row_cells,
    find_first_row_containing,
    promote_header,
    slice_rows,
    split_at_marker,
)
from ledgerloom.settings import CASH, INSTALMENT

HEADER_ROW = {"revenue": 0, "expenses": 1, "targets": 2}

# The named columns of revenue and target sheets, by position.
REVENUE_COLUMNS = (
    "nome",
    "data_venda",
    "mes",
    "ano",
    "valor_receita",
    "faturamento",
    "valor",
)
TARGET_COLUMNS = (
    "ano",
    "mes",
    "meta_1_cash",
    "meta_2_cash",
    "meta_1_instalment",
    "meta_2_instalment",
)

# Workbook header labels mapped to column names. The labels may appear in any order.
CONTRACT_LABELS = {
    "Data do Pagamento": "data_pagamento",
    "Tipo Produto": "tipo_produto",
    "Nome": "nome",
    "WhatsApp": "whatsapp",
    "Quantidade de vezes": "quantidade_de_vezes",
    "Valor parcela": "valor",
    "Vendedor": "vendedor",
    "Comentarios": "comentarios",
}
STATEMENT_LABELS = {"CodGrupo": "cod_grupo", "Descricao": "descricao", "Valor": "valor"}

# Finance workbook tab name for each kind of sheet.
FINANCE_TABS = {"revenue": "Receita", "expenses": "Despesas"}

# An expense sheet has two stacked blocks. The cash block ends at a totals row (the marker). A spacer, a
# title and a repeated header precede the instalment block, which ends at the sheet's last row.
EXPENSE_HEADING = "DESPESAS"
TOTAL_MARKER = "TOTAL"
SECOND_HEADER_OFFSET = 3


def header_width_error(header: Column, expected_cols: Sequence[str]) -> Column:
    """Return 'bad_header' unless the header has exactly the expected number of named columns."""
    return F.when(
        ~F.array_size(F.array_compact(header)).eqNullSafe(len(expected_cols)),
        "bad_header",
    )


def target_layout_error(header: Column) -> Column:
    """Return a target sheet's validation error, or null if it is valid."""
    return header_width_error(header, TARGET_COLUMNS)


def expense_layout_error(header: Column, has_marker: Column) -> Column:
    """Return an expense sheet's validation error, or null if it is valid."""
    return F.when(~F.get(header, 0).eqNullSafe(EXPENSE_HEADING), "bad_header").when(
        ~has_marker, "no_marker"
    )


def detect_expense_layouts(grid: DataFrame) -> DataFrame:
    """Return one row per expense sheet with its `header`, parsed `months`, `marker_pos`, `footer_pos` and `problem`."""
    header_pos = HEADER_ROW["expenses"]
    sheets = promote_header(
        grid,
        header_pos,
        marker_pos=find_first_row_containing(TOTAL_MARKER, below=header_pos),
    )
    error = expense_layout_error(F.col("header"), F.isnotnull("marker_pos"))
    return sheets.withColumns(
        {"months": F.transform("header", month_of_label), "problem": error}
    )


def detect_target_layouts(grid: DataFrame) -> DataFrame:
    """Return one row per target sheet with its named column `positions`, `year`, `footer_pos` and `problem`.

    The year is read from the first row below the header and applies to the whole sheet.
    """
    header_pos = HEADER_ROW["targets"]
    sheets = promote_header(grid, header_pos, first_row=get_row_cells(header_pos + 1))
    validated = with_target_columns(sheets).withColumn(
        "problem", target_layout_error(F.col("header"))
    )
    return validated.select("sheet_id", "positions", "year", "footer_pos", "problem")


def with_target_columns(sheets: DataFrame) -> DataFrame:
    """Add the named column `positions` and the `year` to target sheets. Requires `header` and `first_row`."""
    year = zero_if_null(clean_whole(F.get("first_row", F.get("positions", 0))))
    return sheets.withColumn("positions", named_positions("header")).withColumn(
        "year", year
    )


def get_valid_sheet_rows(grid: DataFrame, sheet_layouts: DataFrame) -> DataFrame:
    """Return the rows of valid sheets, each joined to its sheet's layout."""
    return join_null_safe(
        grid, sheet_layouts.filter(F.isnull("problem")).drop("problem"), ["sheet_id"]
    )


def get_invalid_sheets(sheet_layouts: DataFrame) -> DataFrame:
    """Return the sheets that failed validation, with the `reason`."""
    return sheet_layouts.filter(F.isnotnull("problem")).select(
        "sheet_id", F.col("problem").alias("reason")
    )


def expense_block() -> Column:
    """Return the business unit of a row's block, or null for titles, headers and totals. Requires layout columns."""
    return split_at_marker(
        HEADER_ROW["expenses"] + 1, SECOND_HEADER_OFFSET, upper=CASH, lower=INSTALMENT
    )


def is_target_row() -> Column:
    """Return whether a row is between a target sheet's header and footer. Requires layout columns."""
    return slice_rows(head=HEADER_ROW["targets"] + 1, tail=1)
