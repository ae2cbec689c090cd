"""Validate landed files and parse them into sheet rows.

`validate_exports` and `validate_workbooks` add a `problem` column, which is null for valid files. The
other functions take that output and convert the valid files to the row table schemas, using the file
id as `sheet_id`. An export is one row, and a workbook is one row per page. Each row contains everything
needed to determine its layout, so loading requires no shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import headers
from ledgerloom.functions.dates import clean_dates, month_of_label, serial_to_date
from ledgerloom.functions.text import clean_whole
from ledgerloom.operators.joins import join_null_safe
from ledgerloom.plans import layouts
from ledgerloom.session import run_concurrently
from ledgerloom.sources.csv_files import split_records
from ledgerloom.sources.landing import (
    ALL_KINDS,
    CSV,
    FILE_COLUMNS,
    XLSX,
    FileSource,
    KindsByExtension,
    matches_file_kind,
)
from ledgerloom.sources.xlsx_files import PAGE_ROWS, open_workbooks
from ledgerloom.storage.scratch import materialize

# Expense sheets are not paginated because detecting their layout requires every row.
_UNPAGED_TAB = layouts.FINANCE_TABS["expenses"]


def validate_exports(files: DataFrame) -> DataFrame:
    """Parse CSV files into `rows` and validate each for its kind, recording any error in `problem`."""
    rows, kind = F.col("rows"), F.col("file_kind")
    error = (
        _file_name_error()
        .when(rows.isNull(), "not_csv")
        .when(F.size(rows) == 0, "empty")
        .when(kind == "revenue", _revenue_error(rows))
        .when(kind == "expenses", _expense_error(rows))
        .when(
            kind == "targets",
            layouts.target_layout_error(F.get(rows, layouts.HEADER_ROW["targets"])),
        )
        .otherwise("unknown_kind")
    )
    return split_records(files).withColumns({"skipped": F.lit(0), "problem": error})


def validate_workbooks(
    files: DataFrame, all_tabs: bool = False, page_rows: int = PAGE_ROWS
) -> DataFrame:
    """Parse XLSX files into `tabs` and validate each for its kind, recording any error in `problem`.

    Only the tabs that a load can use are read, unless `all_tabs` is set.
    """
    kind = F.col("file_kind")
    header = F.get(F.get("tabs", 0)["rows"], 0)
    revenue, expenses = (_get_tab_rows(tab) for tab in layouts.FINANCE_TABS.values())
    error = (
        _file_name_error()
        .when(F.isnull("tabs"), "not_xlsx")
        .when(kind == "contracts", _header_label_error(header, layouts.CONTRACT_LABELS))
        .when(
            kind == "statement", _header_label_error(header, layouts.STATEMENT_LABELS)
        )
        .when(kind != "finance", "unknown_kind")
        .when(revenue.isNull() | expenses.isNull(), "missing_tab")
        .otherwise(F.coalesce(_revenue_error(revenue), _expense_error(expenses)))
    )
    tab_names = None if all_tabs else list(layouts.FINANCE_TABS.values())
    pages = open_workbooks(files, tab_names, [_UNPAGED_TAB], page_rows)
    return pages.withColumn("problem", error)


def open_files(
    spark: SparkSession, source: FileSource, kinds: KindsByExtension
) -> list[DataFrame]:
    """Read, hash and validate exports and workbooks of the given kinds, materializing them so each is parsed once."""
    return run_concurrently(
        spark,
        lambda: materialize(
            validate_exports(with_digest(source.read(CSV, kinds[CSV]))), CSV
        ),
        lambda: materialize(
            validate_workbooks(with_digest(source.read(XLSX, kinds[XLSX]))), XLSX
        ),
    )


def filter_valid_files(checked: DataFrame, kind: str) -> DataFrame:
    """Return the files of the given kind that passed validation."""
    return checked.filter((F.col("file_kind") == kind) & F.isnull("problem"))


def unfit_files(checked: DataFrame) -> DataFrame:
    """Return the files that failed validation, with the `reason`."""
    return (
        _filter_first_pages(checked)
        .filter(F.isnotnull("problem"))
        .select(*FILE_COLUMNS, F.col("problem").alias("reason"))
    )


def find_skipped_files(listing: DataFrame, loaded_kinds: KindsByExtension) -> DataFrame:
    """Return the listed files that a load of `loaded_kinds` skips, with the same schema as `unfit_files`."""
    file_name = F.col("file_name")
    reason = (
        _file_name_error()
        .when(matches_file_kind(file_name, ALL_KINDS), "kind_not_loaded")
        .otherwise("unknown_kind")
    )
    return listing.filter(~matches_file_kind(file_name, loaded_kinds)).select(
        *FILE_COLUMNS, reason.alias("reason")
    )


def with_digest(files: DataFrame) -> DataFrame:
    """Add a SHA-256 `digest` of each file's content, used to detect duplicate files."""
    return files.withColumn("digest", F.sha2("content", 256))


def get_file_statuses(checked: DataFrame) -> DataFrame:
    """Return each file's `status`: its validation error, 'resent' or 'ok'. Requires the `digest` column.

    `copy_of` is the lowest id among earlier files with the same branch, kind and content.
    """
    files = materialize(
        _filter_first_pages(checked).select(*FILE_COLUMNS, "digest", "problem"),
        "file-digests",
    )
    dedup_keys = ["branch_id", "file_kind", "digest"]
    originals = files.groupBy(*dedup_keys).agg(F.min("file_id").alias("original"))
    is_duplicate = F.col("original") < F.col("file_id")
    return join_null_safe(files, originals, dedup_keys).select(
        *FILE_COLUMNS,
        F.coalesce("problem", F.when(is_duplicate, "resent").otherwise("ok")).alias(
            "status"
        ),
        F.when(is_duplicate, F.col("original")).alias("copy_of"),
    )


def first_copies(checked: DataFrame) -> DataFrame:
    """Deduplicate valid files by branch, kind and `digest`, keeping the earliest. Invalid files are retained."""
    return checked.join(
        get_file_statuses(checked).filter("status = 'resent'"), "file_name", "anti"
    )


def extract_finance_tab(workbooks: DataFrame, kind: str) -> DataFrame:
    """Extract the 'revenue' or 'expenses' tab of each valid finance workbook in the validated export format."""
    export_cols = {
        "file_kind": F.lit(kind),
        "rows": _get_tab_rows(layouts.FINANCE_TABS[kind]),
    }
    return (
        filter_valid_files(workbooks, "finance").withColumns(export_cols).drop("tabs")
    )


def extract_expense_rows(exports: DataFrame) -> DataFrame:
    """Explode valid expense exports into one grid row per record, with the sheet's layout columns."""
    sheets = filter_valid_files(exports, "expenses").withColumn(
        "header", F.get("rows", layouts.HEADER_ROW["expenses"])
    )
    layout_cols = {
        "months": F.transform("header", month_of_label),
        "marker_pos": _marker_position(F.col("rows")),
    }
    return _explode_records(sheets.withColumns(layout_cols), "header", *layout_cols)


def extract_target_rows(exports: DataFrame) -> DataFrame:
    """Explode valid target exports into one grid row per record, with the sheet's layout columns."""
    header_pos = layouts.HEADER_ROW["targets"]
    layout_cols = {
        "header": F.get("rows", header_pos),
        "first_row": F.get("rows", header_pos + 1),
    }
    sheets = layouts.with_target_columns(
        filter_valid_files(exports, "targets").withColumns(layout_cols)
    )
    return _explode_records(sheets, "positions", "year")


def revenue_rows(exports: DataFrame) -> DataFrame:
    """Extract the rows below the header of valid revenue exports, dropping unnamed columns and adding `filed_year`."""
    revenue_cols = headers.select_by_position(
        "cells", "positions", layouts.REVENUE_COLUMNS
    )
    return (
        filter_valid_files(exports, "revenue")
        .withColumn("positions", headers.named_positions(F.get("rows", 0)))
        .select(
            "file_id",
            "branch_id",
            "ano",
            "skipped",
            "positions",
            F.posexplode("rows").alias("row_pos", "cells"),
        )
        .filter(F.col("row_pos") > 0)
        .select(*_row_key_columns(), F.col("ano").alias("filed_year"), *revenue_cols)
    )


def contract_rows(workbooks: DataFrame) -> DataFrame:
    """Extract the rows of valid contract workbooks, parsing dates and counts from numeric or text cells."""
    date_serial = F.col("number.data_pagamento")
    instalment_count = F.col("number.quantidade_de_vezes")
    return _extract_labelled_lines(
        workbooks, "contracts", layouts.CONTRACT_LABELS
    ).select(
        *_row_key_columns(),
        F.when(date_serial.isNull(), clean_dates("text.data_pagamento"))
        .otherwise(serial_to_date(date_serial))
        .alias("data_pagamento"),
        "text.tipo_produto",
        "text.nome",
        "text.whatsapp",
        F.when(instalment_count.isNull(), clean_whole("text.quantidade_de_vezes"))
        .when(
            instalment_count == F.rint(instalment_count),
            instalment_count.try_cast("bigint"),
        )
        .alias("quantidade_de_vezes"),
        *_amount_cells(),
        "text.vendedor",
        "text.comentarios",
    )


def extract_statement_rows(workbooks: DataFrame) -> DataFrame:
    """Extract the rows of valid income statement workbooks. Account codes are never parsed as numbers."""
    lines = _extract_labelled_lines(workbooks, "statement", layouts.STATEMENT_LABELS)
    return lines.select(
        *_row_key_columns(), "ano", "text.cod_grupo", "text.descricao", *_amount_cells()
    )


def extract_cells_with_headers(exports: DataFrame) -> DataFrame:
    """Return each non-null cell under a named header, with its column name, for all parseable exports, valid or not."""
    records = (
        exports.withColumn("header_pos", _header_position())
        .withColumn("header", F.get("rows", "header_pos"))
        .withColumn("header", headers.number_repeats("header"))
        .select(
            "file_id",
            "header_pos",
            "header",
            F.posexplode("rows").alias("row_pos", "cells"),
        )
    )
    return (
        records.filter(F.col("row_pos") > F.col("header_pos"))
        .select(
            "file_id",
            "row_pos",
            "header",
            F.posexplode("cells").alias("col_pos", "cell_text"),
        )
        .withColumn("column_name", F.get("header", "col_pos"))
        .dropna(subset=["column_name", "cell_text"])
        .drop("header")
    )


def count_header_columns(exports: DataFrame) -> DataFrame:
    """Count parseable exports by kind, sanitized column name and position among the named columns."""
    return (
        exports.select(
            "file_kind",
            F.array_compact(F.get("rows", _header_position())).alias("header"),
        )
        .select(
            "file_kind",
            F.posexplode(headers.number_repeats("header")).alias("col_pos", "label"),
        )
        .groupBy(
            "file_kind", "col_pos", headers.storable_name("label").alias("column_name")
        )
        .agg(F.count("*").alias("file_count"))
    )


def workbook_cells(workbooks: DataFrame) -> DataFrame:
    """Return every non-null cell in each tab of the readable workbooks, as either `cell_text` or `cell_number`."""
    is_repeated = (F.col("skipped") > 0) & (
        (F.col("row_pos") == 0) | (F.col("tab_name") == _UNPAGED_TAB)
    )
    return (
        workbooks.select(
            "file_id", "skipped", F.posexplode("tabs").alias("tab_pos", "tab")
        )
        .select(
            "file_id",
            "skipped",
            "tab_pos",
            F.col("tab.name").alias("tab_name"),
            "tab.rows",
            "tab.numbers",
        )
        .select(
            "*", F.posexplode(F.arrays_zip("rows", "numbers")).alias("row_pos", "line")
        )
        .filter(~is_repeated)
        .withColumn("row_pos", _position_in_sheet())
        .select("*", F.posexplode("line.rows").alias("col_pos", "stored"))
        .filter(F.isnotnull("stored"))
        .withColumn("cell_number", F.get("line.numbers", "col_pos"))
        .withColumn("cell_text", F.when(F.isnull("cell_number"), F.col("stored")))
        .drop("skipped", "rows", "numbers", "line", "stored")
    )


def _filter_first_pages(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("skipped") == 0)


def _file_name_error() -> Column:
    return F.when(F.isnull("file_id") | F.isnull("branch_id"), "bad_file_name")


def _get_tab_rows(tab_name: str) -> Column:
    return F.get("tabs", (F.array_position("tabs.name", tab_name) - 1).cast("int"))[
        "rows"
    ]


def _header_position() -> Column:
    header_pos_by_kind = F.map_from_arrays(
        F.lit(list(layouts.HEADER_ROW)), F.lit(list(layouts.HEADER_ROW.values()))
    )
    return F.try_element_at(header_pos_by_kind, "file_kind")


def _revenue_error(rows: Column) -> Column:
    return layouts.header_width_error(
        F.get(rows, layouts.HEADER_ROW["revenue"]), layouts.REVENUE_COLUMNS
    )


def _expense_error(rows: Column) -> Column:
    return layouts.expense_layout_error(
        F.get(rows, layouts.HEADER_ROW["expenses"]), _marker_position(rows) >= 0
    )


def _marker_position(rows: Column) -> Column:
    """Return the index of the marker row that ends an expense sheet's first block, or -1 if there is none."""
    header_pos = layouts.HEADER_ROW["expenses"]
    marker_flags = F.transform(
        rows,
        lambda cells, pos: (pos > header_pos)
        & F.get(cells, 0).contains(layouts.TOTAL_MARKER),
    )
    return F.array_position(marker_flags, True) - 1


def _explode_records(sheets: DataFrame, *layout_cols: str) -> DataFrame:
    metadata_cols = ["ano", *layout_cols, "footer_pos"]
    return (
        _filter_first_pages(sheets)
        .withColumn("footer_pos", F.size("rows") - 1)
        .select(
            "file_id",
            "branch_id",
            "skipped",
            *metadata_cols,
            F.posexplode("rows").alias("row_pos", "cells"),
        )
        .select(*_row_key_columns(), *metadata_cols, "cells")
    )


def _header_label_error(header: Column, labels: Mapping[str, str]) -> Column:
    return F.when(~headers.has_each_label_once(header, list(labels)), "bad_header")


def _row_key_columns() -> list[Column]:
    return [
        F.col("file_id").alias("sheet_id"),
        _position_in_sheet(),
        F.col("branch_id"),
    ]


def _position_in_sheet() -> Column:
    return (F.col("row_pos") + F.col("skipped")).cast("bigint").alias("row_pos")


def _amount_cells() -> list[Column]:
    numeric_amount = F.col("number.valor")
    return [
        F.when(numeric_amount.isNull(), F.col("text.valor")).alias("valor_texto"),
        numeric_amount.alias("valor_numero"),
    ]


def _extract_labelled_lines(
    workbooks: DataFrame, kind: str, labels: Mapping[str, str]
) -> DataFrame:
    """Extract the data rows of each valid workbook's first tab, with labelled cells in `text` and `number` structs."""
    column_names = list(labels.values())
    return (
        filter_valid_files(workbooks, kind)
        .withColumn("tab", F.get("tabs", 0))
        .select("file_id", "branch_id", "ano", "skipped", "tab.rows", "tab.numbers")
        .withColumn(
            "positions", headers.find_label_positions(F.get("rows", 0), list(labels))
        )
        .select(
            "*", F.posexplode(F.arrays_zip("rows", "numbers")).alias("row_pos", "line")
        )
        .filter(F.col("row_pos") > 0)
        .withColumn(
            "text",
            F.struct(
                *headers.select_by_position("line.rows", "positions", column_names)
            ),
        )
        .withColumn(
            "number",
            F.struct(
                *headers.select_by_position("line.numbers", "positions", column_names)
            ),
        )
    )
