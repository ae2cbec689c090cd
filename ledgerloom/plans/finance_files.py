"""Combine revenue and expense line items from ingested files into a single dataset."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import date_from_parts, date_to_key, month_key
from ledgerloom.functions.money import clean_money, zero_if_null
from ledgerloom.operators.aggregates import sum_series, union_sources
from ledgerloom.plans import bronze, intake
from ledgerloom.settings import DEFAULTS, Settings

DATASETS = [
    "cash_sales",
    "estimates",
    "billing",
    "expenses_cash",
    "expenses_instalment",
]


def extract_finance_lines(
    revenue_files: DataFrame, expense_files: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract sales, estimates, billing and expenses from validated files, with `dataset` and the amount as `valor`.

    A billed entry produces two lines. `filed_year` is the year of the source file. `dated` is the
    transaction date, or the month for an expense.
    """
    revenue_rows = intake.revenue_rows(revenue_files)
    expense_rows = intake.extract_expense_rows(expense_files)
    entry_dataset = F.when(bronze.is_estimate(settings), "estimates").otherwise(
        "cash_sales"
    )
    cash_entries = bronze.cash_forecast(revenue_rows, settings).withColumnRenamed(
        "valor_receita", "valor"
    )
    revenue_lines = union_sources(
        cash_entries.withColumn("dataset", entry_dataset),
        bronze.extract_gateway_billing(revenue_rows, "filed_year").withColumn(
            "dataset", F.lit("billing")
        ),
    ).withColumns(
        {
            "dated": F.col("data_venda"),
            "filed_year": F.coalesce("filed_year", F.lit(settings.default_year)),
        }
    )
    expense_cells = bronze.unpivot_expense_cells(expense_rows, settings)
    expense_lines = expense_cells.withColumnsRenamed(
        {"nome_despesa": "nome", "mes": "month_label"}
    ).withColumns(
        {
            "dataset": F.concat(F.lit("expenses_"), "origem"),
            "dated": date_from_parts("ano", "month_no"),
            "filed_year": F.col("ano"),
        }
    )
    combined = union_sources(revenue_lines, expense_lines.drop("origem", "month_no"))
    return combined.withColumn("valor", clean_money("valor")).withColumnRenamed(
        "sheet_id", "file_id"
    )


def workbook_lines(workbooks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Apply `extract_finance_lines` to the revenue and expense tabs of valid finance workbooks."""
    return extract_finance_lines(
        intake.extract_finance_tab(workbooks, "revenue"),
        intake.extract_finance_tab(workbooks, "expenses"),
        settings,
    )


def compare_sources(export_df: DataFrame, workbook_df: DataFrame) -> DataFrame:
    """Reconcile exports with workbooks: row counts, totals and matches per branch, year, dataset and month.

    The match count for identical lines is the smaller of the two sources' counts, which avoids a row-level join.
    """
    group_keys = ["branch_id", "filed_year", "dataset"]
    match_keys = ["dated", "valor", "nome"]
    sources = {"export": export_df, "workbook": workbook_df}
    line_counts = sum_series(
        [*group_keys, *match_keys],
        *[
            df.select(*group_keys, *match_keys, F.lit(1).alias(source))
            for source, df in sources.items()
        ],
    ).fillna(0, list(sources))

    def build_aggregations(source: str) -> list[Column]:
        return [
            F.sum(source).alias(f"{source}_rows"),
            zero_if_null(F.sum(F.col(source) * F.col("valor"))).alias(
                f"{source}_total"
            ),
        ]

    return (
        line_counts.groupBy(
            *group_keys, month_key(date_to_key("dated")).alias("id_data")
        )
        .agg(
            *build_aggregations("export"),
            *build_aggregations("workbook"),
            F.sum(F.least(*sources)).alias("matched_rows"),
        )
        .withColumn("difference", F.col("workbook_total") - F.col("export_total"))
        .withColumnRenamed("filed_year", "ano")
    )
