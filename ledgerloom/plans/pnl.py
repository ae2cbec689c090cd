"""Monthly and annual profit and loss (P&L) reports, per business unit and consolidated.

The reports follow different conventions, which downstream consumers rely on:

- Single-unit monthly reports express margin and growth as fractions. The consolidated and
  annual reports use percentages.
- The cash unit treats missing revenue or expenses as 0. The instalment unit treats such a month as
  not yet closed and reports a profit of 0. Totals sum the units' profits instead of recomputing them,
  so consolidated profit can differ from revenue minus expenses.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import dates
from ledgerloom.functions.money import zero_if_null
from ledgerloom.functions.ratios import FRACTION, PERCENT, safe_ratio
from ledgerloom.operators import periods
from ledgerloom.operators.aggregates import sum_series
from ledgerloom.operators.instalments import TERM_COLUMNS, with_due_month_range
from ledgerloom.operators.joins import join_scalar_bound
from ledgerloom.plans.receivables import due_by_month
from ledgerloom.settings import CASH, DEFAULTS, INSTALMENT, Calendar, Settings
from ledgerloom.storage.scratch import materialize

MEASURE_COLUMNS = ("receita_total", "despesas_total", "lucro")

_GROWTH_PLACES = 6


def build_monthly_cash(
    sales: DataFrame, expenses: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the cash unit's P&L for every calendar month. Growth is 0 in the first month."""
    calendar = settings.calendar
    monthly_totals = periods.join_period_spine(
        calendar,
        _select_monthly_amounts(sales, "valor_venda", "receita_total", calendar),
        _select_monthly_amounts(
            expenses.filter(F.col("origem") == CASH),
            "valor",
            "despesas_total",
            calendar,
        ),
    )
    report = _with_ratios(_with_profit(monthly_totals.fillna(0)), FRACTION)
    is_first_month = F.row_number().over(periods.period_window()) == 1
    return report.withColumn(
        "evolucao_lucro", F.when(is_first_month, 0.0).otherwise(F.col("evolucao_lucro"))
    )


def build_monthly_instalment(
    contracts: DataFrame,
    expenses: DataFrame,
    billing: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the instalment unit's P&L for every calendar month through the month of the last due date.

    Revenue is the full value of the contracts first paid in a month, and `parcelamentos_receber` is
    the amount due that month. If `billing` is provided, the `_pag` columns restate the P&L using
    gateway billing as revenue.
    """
    calendar = settings.calendar
    # Pre-aggregate contracts with identical terms so a single scan feeds revenue, receivables and the last due month.
    totals_by_terms = materialize(
        sum_series(
            TERM_COLUMNS,
            contracts.select(*TERM_COLUMNS, "valor_parcela", "valor_total"),
        ),
        "terms",
    )
    series = [
        _select_monthly_amounts(
            totals_by_terms,
            "valor_total",
            "receita_total",
            calendar,
            key="data_primeira_parcela",
        ),
        _select_monthly_amounts(
            expenses.filter(F.col("origem") == INSTALMENT),
            "valor",
            "despesas_total",
            calendar,
        ),
        due_by_month(totals_by_terms, [], settings).select(
            "id_data", "parcelamentos_receber"
        ),
    ]
    if billing is not None:
        series.append(
            _select_monthly_amounts(
                billing, "valor_faturado", "faturamento_gateway", calendar
            )
        )
    last_due_months = with_due_month_range(totals_by_terms).select(
        dates.month_number_to_key("last_month").alias("id_data")
    )
    monthly_totals = join_scalar_bound(
        periods.join_period_spine(calendar, *series), "id_data", last_due_months
    )

    report = _with_profit_if_complete(monthly_totals, "receita_total", "lucro")
    if billing is not None:
        report = _with_profit_if_complete(
            report.fillna(0, ["faturamento_gateway"]),
            "faturamento_gateway",
            "lucro_pag",
        )
    return report.fillna(0)


def consolidate_monthly(*unit_reports: DataFrame) -> DataFrame:
    """Sum the monthly reports of any number of business units."""
    return _with_ratios(
        sum_series(
            ["id_data"],
            *[report.select("id_data", *MEASURE_COLUMNS) for report in unit_reports],
        ),
        PERCENT,
    )


def aggregate_annual(monthly_report: DataFrame) -> DataFrame:
    """Aggregate a monthly report by year, recomputing the ratios from the annual totals."""
    return _with_ratios(periods.roll_up_years(monthly_report, MEASURE_COLUMNS), PERCENT)


def build_monthly_by_branch(
    purchases: DataFrame, expenses: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the P&L per branch and business unit for every month from its first to its last recorded amount."""
    group_keys = ["branch_id", "origem"]
    monthly_totals = sum_series(
        [*group_keys, "id_data"],
        _select_monthly_amounts(
            purchases, "valor", "receita_total", settings.calendar, *group_keys
        ),
        _select_monthly_amounts(
            expenses, "valor", "despesas_total", settings.calendar, *group_keys
        ),
    )
    active_months = monthly_totals.dropna(
        how="all", subset=["receita_total", "despesas_total"]
    )
    return _with_ratios(
        _with_profit(periods.fill_month_gaps(active_months, group_keys)),
        FRACTION,
        *group_keys,
    )


def income_statement(
    purchases: DataFrame, classified_expenses: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate gross revenue and expenses by month, business unit and category. Expenses are not negated."""
    group_keys = ["origem", "tipo", "categoria"]
    revenue = purchases.withColumns(
        {"tipo": F.lit("Receita"), "categoria": F.lit("Receita Bruta")}
    )
    expenses = classified_expenses.withColumn("tipo", F.lit("Despesa"))
    monthly_amounts = [
        _select_monthly_amounts(df, "valor", "valor", settings.calendar, *group_keys)
        for df in (revenue, expenses)
    ]
    totals = sum_series(["id_data", *group_keys], *monthly_amounts).filter(
        F.isnotnull("valor")
    )
    return totals.withColumns(
        {"ano": dates.key_year("id_data"), "mes": dates.key_month("id_data")}
    )


def compute_revenue_at_close(purchases: DataFrame) -> DataFrame:
    """Compare final monthly revenue with `at_close`, the revenue as of the refresh on the first of the next month.

    Sales with a null `received_at` are treated as on time.
    """
    is_late = (
        F.datediff(F.to_date("received_at"), F.last_day(dates.key_to_date("id_data")))
        > 1
    )
    late_revenue = zero_if_null(F.sum(F.when(is_late, F.col("valor"))))
    revenue = zero_if_null(F.sum("valor"))
    return purchases.groupBy(dates.month_key("id_data").alias("id_data"), "origem").agg(
        (revenue - late_revenue).alias("at_close"),
        revenue.alias("receita_total"),
        F.count_if(is_late).alias("late_sales"),
        safe_ratio(late_revenue, revenue).alias("late_share"),
    )


def _select_monthly_amounts(
    df: DataFrame,
    amount_col: str,
    output_col: str,
    calendar: Calendar,
    *passthrough_cols: str,
    key: str = "id_data",
) -> DataFrame:
    return periods.with_calendar_month(df, calendar, key).select(
        *passthrough_cols, "id_data", F.col(amount_col).alias(output_col)
    )


def _with_profit(monthly_totals: DataFrame) -> DataFrame:
    return monthly_totals.withColumn(
        "lucro", zero_if_null("receita_total") - zero_if_null("despesas_total")
    )


def _with_ratios(report: DataFrame, scale: int, *partition_cols: str) -> DataFrame:
    return report.withColumns(
        {
            "margem_lucro": safe_ratio("lucro", "receita_total", scale),
            "evolucao_lucro": periods.period_growth(
                "lucro", *partition_cols, scale=scale
            ),
        }
    )


def _with_profit_if_complete(
    monthly_totals: DataFrame, revenue_col: str, profit_col: str
) -> DataFrame:
    """Add profit, margin and growth columns, all null for months with missing revenue or expenses."""
    return monthly_totals.withColumn(
        profit_col, F.col(revenue_col) - F.col("despesas_total")
    ).withColumns(
        {
            f"margem_{profit_col}": safe_ratio(profit_col, revenue_col),
            f"evolucao_{profit_col}": F.round(
                periods.period_growth(profit_col), _GROWTH_PLACES
            ),
        }
    )
