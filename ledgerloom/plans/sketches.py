"""Approximate dashboard metrics from mergeable sketches, using one scan and shuffling sketches instead of rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import key_year, month_key, year_key
from ledgerloom.plans.silver import contract_sales
from ledgerloom.settings import DEFAULTS, Settings

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2**14 registers give a standard error of 0.8%.
_LOG2_REGISTERS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Keeps the error of a frequency estimate below 0.05% of the row count.
_MAX_TRACKED_NAMES = 5000


def estimate_active_customers(purchases: DataFrame) -> DataFrame:
    """Estimate distinct customers per month and year, for each unit and for 'all', using HyperLogLog sketches.

    Sketches are built once, by month and unit, and merged to produce the other groupings.
    """
    monthly_sketches = (
        purchases.filter(F.isnotnull("nome"))
        .groupBy(month_key("id_data").alias("month"), "origem")
        .agg(
            F.count("*").alias("purchases"),
            F.hll_sketch_agg("nome", _LOG2_REGISTERS).alias("buyers"),
        )
    )
    grains = F.create_map(F.lit("month"), "month", F.lit("year"), year_key("month"))
    return (
        monthly_sketches.select("*", F.explode(grains).alias("grain", "id_data"))
        .withColumn("origem", F.explode(F.array("origem", F.lit("all"))))
        .groupBy("grain", "id_data", "origem")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customers"),
        )
    )


def estimate_contract_quantiles(
    contract_lines: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the median and upper percentiles of contract value per product and year, without interpolation."""
    approx_quantiles = F.percentile_approx(
        "valor_total", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        contract_sales(contract_lines, settings)
        .groupBy("tipo_produto", key_year("id_data").alias("ano"))
        .agg(
            F.count("valor_total").alias("contracts"),
            approx_quantiles.alias("quantiles"),
        )
        .filter(F.col("contracts") > 0)
        .withColumns(
            {name: F.get("quantiles", index) for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def estimate_frequent_names(
    df: DataFrame, column: str, min_share: float = 0.0045
) -> DataFrame:
    """Return the names estimated to make up at least `min_share` of a column's non-null values.

    The default threshold finds every name with a frequency of at least 0.5%, and none below 0.4%.
    """
    k = math.ceil(1 / min_share)
    top_k = F.call_function(
        "approx_top_k", column, F.lit(k), F.lit(max(k, _MAX_TRACKED_NAMES))
    )
    return (
        df.filter(F.isnotnull(column))
        .agg(F.count("*").alias("list_rows"), top_k.alias("top"))
        .select(F.inline("top").alias("nome", "estimated_rows"), "list_rows")
        .filter(F.col("estimated_rows") >= F.col("list_rows") * min_share)
    )
