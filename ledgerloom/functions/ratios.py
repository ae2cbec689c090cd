"""Ratios, tiers and labels shown in the reports."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions import ColumnOrName, as_column
from ledgerloom.functions.dates import py_date_to_key

FRACTION = 1
PERCENT = 100


def safe_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int = FRACTION
) -> Column:
    """Return the ratio as a fraction or percentage, or null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double") * scale,
        as_column(denominator).cast("double"),
    )


def attainment_tier(
    actual: ColumnOrName, target_1: ColumnOrName, target_2: ColumnOrName
) -> Column:
    """Return the highest target tier that `actual` meets: 2, 1, or 0 for neither."""
    actual = as_column(actual)
    return (
        F.when(actual >= as_column(target_2), 2)
        .when(actual >= as_column(target_1), 1)
        .otherwise(0)
    )


def label_actual_forecast(key: ColumnOrName, actuals_through: date) -> Column:
    """Label date keys on or before `actuals_through` as `realizada`, and later or null keys as `estimada`."""
    return F.when(
        as_column(key) <= py_date_to_key(actuals_through), "realizada"
    ).otherwise("estimada")
