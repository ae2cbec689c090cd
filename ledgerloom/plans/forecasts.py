"""Compare manually entered forecasts with actuals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.ratios import label_actual_forecast, safe_ratio
from ledgerloom.operators.periods import with_calendar_month
from ledgerloom.plans.bronze import is_estimate
from ledgerloom.settings import DEFAULTS, Settings


def with_forecast_label(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add `sinal`, which labels each row as actual (closed period) or forecast."""
    return df.withColumn(
        "sinal", label_actual_forecast("id_data", settings.actuals_through)
    )


def compare_cash_to_estimates(
    forecast_lines: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare actual and estimated cash revenue per branch and month. A total with no amounts is null."""
    amount = F.col("valor_receita_estimativa")
    is_estimated = is_estimate(settings)
    monthly_totals = (
        with_calendar_month(forecast_lines, settings.calendar)
        .groupBy("branch_id", "id_data")
        .agg(
            F.sum(F.when(~is_estimated, amount)).alias("actual"),
            F.sum(F.when(is_estimated, amount)).alias("estimated"),
        )
    )
    comparison_cols = {
        "difference": F.col("actual") - F.col("estimated"),
        "attainment": safe_ratio("actual", "estimated"),
    }
    return with_forecast_label(monthly_totals.withColumns(comparison_cols), settings)
