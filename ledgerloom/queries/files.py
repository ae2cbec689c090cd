"""Queries on the landed CSV and XLSX files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.money import MONEY
from ledgerloom.jobs import tables
from ledgerloom.operators.aggregates import sum_series, union_sources
from ledgerloom.operators.columns import conform_types
from ledgerloom.plans import bronze, finance_files, intake
from ledgerloom.queries.books import QueryContext
from ledgerloom.sources.csv_files import scan_csv, write_csv
from ledgerloom.sources.landing import CSV, XLSX, read_archive
from ledgerloom.storage.scratch import scratch_folder, temporary_results


def scan_revenue_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid revenue exports into one table of numbered rows, quarantining invalid files."""
    ctx = QueryContext(spark, data_dir)
    revenue_df = intake.revenue_rows(ctx.set_aside_unfit(ctx.exports("revenue")))
    return conform_types(
        revenue_df.withColumnRenamed("sheet_id", "file_id"),
        "file_id bigint, row_pos bigint, nome string, data_venda string, mes string, ano string, "
        "valor_receita string, faturamento string, valor string",
    )


def scan_csv_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every non-empty cell in the expense and target exports, with its position and column name."""
    cells_df = intake.extract_cells_with_headers(
        QueryContext(spark, data_dir).exports("expenses", "targets")
    )
    return conform_types(
        cells_df,
        "file_id bigint, row_pos bigint, col_pos int, column_name string, cell_text string",
    )


def scan_workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every non-empty cell in the readable workbooks, with separate columns for numbers and text."""
    ctx = QueryContext(spark, data_dir)
    return conform_types(
        intake.workbook_cells(
            ctx.set_aside_unfit(ctx.workbooks(all_tabs=True), only_for="not_xlsx")
        ),
        "file_id bigint, tab_pos int, tab_name string, row_pos bigint, col_pos int, "
        "cell_text string, cell_number double",
    )


def sanitize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exports that use each sanitized column name, to detect schema drift."""
    exports_df = intake.validate_exports(read_archive(spark, data_dir, CSV))
    return intake.count_header_columns(exports_df)


def audit_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archived file's status, including why it is invalid or which file it duplicates.

    Duplicates are flagged because a refresh counts both copies.
    """
    exports_df = intake.validate_exports(
        intake.with_digest(read_archive(spark, data_dir, CSV))
    )
    workbooks_df = intake.validate_workbooks(
        intake.with_digest(read_archive(spark, data_dir, XLSX))
    )
    return intake.get_file_statuses(union_sources(exports_df, workbooks_df))


def export_contracts_csv(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export the cleaned contracts to CSV for the branches' spreadsheets, then read them back and return them.

    Files are written to `destination`, which must be a new folder. Defaults to a folder in shared scratch storage.
    """
    schema = tables.BRONZE["bronze_contracts"].schema
    contracts_df = bronze.contracts(
        QueryContext(spark, data_dir).table("contract_rows")
    ).withColumnRenamed("sheet_id", "file_id")
    output_dir = destination or scratch_folder(spark, "export").path
    write_csv(conform_types(contracts_df, schema), output_dir)
    return scan_csv(spark, output_dir, schema).withColumnRenamed("file_id", "sheet_id")


def ingest_finance_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and control totals per dataset for each valid finance workbook.

    The datasets are sales, estimates, billing and each business unit's expenses.
    """
    ctx = QueryContext(spark, data_dir)
    workbooks_df = ctx.set_aside_unfit(ctx.workbooks("finance"))
    zero_counts_df = intake.filter_valid_files(workbooks_df, "finance").select(
        "file_id",
        F.explode(F.lit(finance_files.DATASETS)).alias("dataset"),
        F.lit(0).alias("row_count"),
    )
    lines_df = finance_files.workbook_lines(workbooks_df, ctx.settings).select(
        "file_id",
        "dataset",
        F.lit(1).alias("row_count"),
        F.col("valor").alias("control_total"),
    )
    totals_df = sum_series(["file_id", "dataset"], zero_counts_df, lines_df)
    return conform_types(
        totals_df,
        f"file_id bigint, dataset string, row_count bigint, control_total {MONEY}",
    )


@temporary_results()
def finance_workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales, estimates, billing and expenses from valid finance workbooks as five tables."""
    ctx = QueryContext(spark, data_dir)
    lines_df = finance_files.workbook_lines(
        ctx.set_aside_unfit(ctx.workbooks("finance")), ctx.settings
    )
    dfs_by_table = {
        f"finance_{dataset}": lines_df.filter(F.col("dataset") == dataset)
        for dataset in finance_files.DATASETS
    }
    return union_sources(*ctx.publish_all(**dfs_by_table))


def reconcile_finance_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each branch's revenue and expense exports with its finance workbooks, after deduplicating files."""
    ctx = QueryContext(spark, data_dir)
    kinds_by_format = {CSV: ["revenue", "expenses"], XLSX: ["finance"]}
    exports_df, workbooks_df = map(
        intake.first_copies,
        intake.open_files(spark, ctx.land(**kinds_by_format), kinds_by_format),
    )
    comparison_df = finance_files.compare_sources(
        finance_files.extract_finance_lines(exports_df, exports_df, ctx.settings),
        finance_files.workbook_lines(workbooks_df, ctx.settings),
    )
    return conform_types(
        comparison_df,
        "branch_id bigint, ano int, dataset string, id_data int, export_rows bigint, workbook_rows bigint, "
        f"matched_rows bigint, export_total {MONEY}, workbook_total {MONEY}, difference {MONEY}",
    )
