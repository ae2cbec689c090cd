"""Unions and aggregations. All aggregations use map-side partial aggregation before the shuffle."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import ColumnOrName


def union_sources(*frames: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def union_labelled(label_col: str, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, adding each one's name as the leading column `label_col`."""
    return union_sources(
        *[df.select(F.lit(name).alias(label_col), "*") for name, df in frames.items()]
    )


def sum_series(keys: Sequence[str], *series: DataFrame) -> DataFrame:
    """Align several series on `keys` and sum each non-key column. A sum with no values is null.

    This is equivalent to aggregating each series and combining them with full outer joins, but needs
    only one shuffle of partial sums.
    """
    unioned = union_sources(*series)
    return unioned.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in unioned.columns if name not in keys]
    )


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str], priority: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the entire row with the highest `priority`. Nulls rank lowest."""
    payload = F.struct(*[name for name in df.columns if name not in keys])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(payload, F.struct(*priority)).alias("kept"))
        .select(*keys, "kept.*")
    )
