"""Expense checks: reconciliation of stated totals, data entry outliers and budget variance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import date_from_parts, date_to_key
from ledgerloom.functions.money import clean_money, zero_if_null
from ledgerloom.operators.aggregates import sum_series
from ledgerloom.operators.columns import with_pushdown_barrier
from ledgerloom.operators.sheets import unpivot_months
from ledgerloom.plans.bronze import extract_expense_sheet_rows
from ledgerloom.settings import CASH, DEFAULTS, INSTALMENT, Settings


def reconcile_sheet_totals(grid: DataFrame) -> DataFrame:
    """Compare each expense block's stated column totals with the sums of its lines."""
    cells = unpivot_months(extract_expense_sheet_rows(grid), "mes", "valor")

    def aggregate_block(unit: str, total_pos_col: str) -> Column:
        return F.struct(
            F.lit(unit).alias("origem"),
            F.max(
                F.when(F.col("row_pos") == F.col(total_pos_col), F.col("valor"))
            ).alias("stated"),
            zero_if_null(F.sum(F.when(F.col("origem") == unit, F.col("valor")))).alias(
                "computed"
            ),
        )

    group_cols = ["sheet_id", "col_pos", "mes"]
    return (
        cells.withColumn("valor", clean_money("valor"))
        .groupBy(*group_cols)
        .agg(
            F.array(
                aggregate_block(CASH, "marker_pos"),
                aggregate_block(INSTALMENT, "footer_pos"),
            ).alias("blocks")
        )
        .select(*group_cols, F.inline("blocks"))
        .withColumn("difference", F.col("stated") - F.col("computed"))
        .withColumn("balanced", F.col("difference").eqNullSafe(0))
    )


def find_outliers(
    grid: DataFrame, settings: Settings = DEFAULTS, factor: int = 5, min_months: int = 5
) -> DataFrame:
    """Find monthly amounts that are at least `factor` times the median of their sheet line.

    Only positive amounts in month columns count, and a line needs at least `min_months` of them. All
    of a line's months are in one row, so the median is computed from an array without a shuffle.
    """

    def parse_cell(month: Column, position: Column) -> Column:
        amount = F.when(month.isNotNull(), clean_money(F.get("cells", position)))
        return F.struct(
            amount.alias("valor"), position.alias("col_pos"), month.alias("month_no")
        )

    positive_amounts = F.filter(
        F.transform("months", parse_cell), lambda cell: cell["valor"] > 0
    )
    has_valid_year = date_from_parts("ano", F.lit(1)).isNotNull()
    lines = extract_expense_sheet_rows(grid, settings).filter(
        F.isnotnull("origem") & has_valid_year
    )
    size = F.size("amounts")
    middle_sum = (
        F.get("amounts", F.shiftright(size - 1, 1))["valor"]
        + F.get("amounts", F.shiftright(size, 1))["valor"]
    )
    return (
        with_pushdown_barrier(lines, "amounts", F.sort_array(positive_amounts))
        .filter(size >= min_months)
        .withColumns(
            {"nome_despesa": F.get("cells", 0), "median_valor": middle_sum / 2}
        )
        .select(
            "sheet_id",
            "row_pos",
            "origem",
            "ano",
            "nome_despesa",
            "median_valor",
            F.inline("amounts"),
        )
        .filter(F.col("valor") >= F.col("median_valor") * factor)
        .withColumn("id_data", date_to_key(date_from_parts("ano", "month_no")))
    )


def compare_budget_to_actual(budget: DataFrame, expense_lines: DataFrame) -> DataFrame:
    """Compare budgeted costs, as positive amounts, with actual expenses by branch, year and expense name."""
    group_cols = ["branch_id", "ano", "nome_despesa"]
    costs = budget.filter(
        F.isnotnull("descricao") & (F.col("valor") < 0)
    ).withColumnRenamed("descricao", "nome_despesa")
    actuals = expense_lines.dropna(subset=["id_data", "nome_despesa"])
    totals = sum_series(
        group_cols,
        costs.select(*group_cols, F.negative("valor").alias("budgeted")),
        actuals.select(*group_cols, F.col("valor").alias("actual")),
    )
    return totals.withColumn("difference", F.col("actual") - F.col("budgeted"))


def roll_up_accounts(budget: DataFrame) -> DataFrame:
    """Roll up budget lines to their own account and all its ancestors: `03.10` also counts towards `03`.

    `nivel` is the number of segments in the account code. Lines without a code or an amount, such as
    headings, are excluded.
    """
    levels = F.sequence(F.lit(1), F.regexp_count("cod_grupo", F.lit(r"\.")) + 1)
    account = F.call_function(
        "substring_index", "cod_grupo", F.lit("."), "nivel"
    ).alias("cod_grupo")
    return (
        budget.dropna(subset=["cod_grupo", "valor"])
        .withColumn("nivel", F.explode(levels))
        .groupBy("branch_id", "ano", account, "nivel")
        .agg(F.count("*").alias("lines"), F.sum("valor").alias("valor"))
    )
