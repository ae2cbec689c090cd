"""Operators on a table's columns and their types."""

import re
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.functions.headers import INVALID_COLUMN_CHARS_PATTERN


def conform_types(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of `schema` in order and cast them to its types. Values that overflow become null."""
    fields = StructType.fromDDL(schema)
    return df.selectExpr(
        *[
            f"try_cast(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in fields
        ]
    )


def cast_by_type(df: DataFrame, source_type: str, target_type: str) -> DataFrame:
    """Cast every column of `source_type` to `target_type`."""
    return df.withColumns(
        {
            name: F.col(name).try_cast(target_type)
            for name, dtype in df.dtypes
            if dtype == source_type
        }
    )


def drop_unnamed_columns(df: DataFrame) -> DataFrame:
    """Drop the columns that Spark's CSV reader named automatically because their header was empty."""
    return df.drop(
        *[name for position, name in enumerate(df.columns) if name == f"_c{position}"]
    )


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Replace each character that is invalid in a stored column name with an underscore."""
    return df.toDF(
        *[re.sub(INVALID_COLUMN_CHARS_PATTERN, "_", name) for name in df.columns]
    )


def stamp_load_time(df: DataFrame, run_time: datetime) -> DataFrame:
    """Set `loaded_at` to the first non-null of the existing `loaded_at`, `received_at` and `run_time`."""
    timestamp_cols = [
        name for name in ("loaded_at", "received_at") if name in df.columns
    ]
    return df.withColumn(
        "loaded_at",
        F.coalesce(*timestamp_cols, F.lit(run_time.isoformat()).cast("timestamp_ntz")),
    )


def with_pushdown_barrier(
    df: DataFrame, name: str, value: Column | None = None
) -> DataFrame:
    """Add a column and block predicate pushdown on it. Use for expensive values that are filtered or joined on.

    The optimizer pushes a filter below a projection by inlining the column's expression at every
    reference, so one range check could parse a date ten times. Filters on a generator's output stay
    above it, while those on other columns still reach the scan. If `value` is omitted, the barrier
    applies to the existing column.
    """
    return df.withColumn(name, F.explode(F.array(name if value is None else value)))
