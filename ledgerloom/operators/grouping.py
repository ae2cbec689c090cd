"""Aggregations over high-cardinality keys, where the number of groups grows with the table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.aggregates import union_sources
from ledgerloom.operators.joins import find_hot_keys
from ledgerloom.operators.sizing import repartition_by_keys


def aggregate_by_keys(
    df: DataFrame, num_partitions: int | None, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group by `keys` and compute `aggregates` in `num_partitions` partitions. If that is None, Spark decides.

    When most groups are small, map-side aggregation saves little and makes each task buffer nearly all
    of its input, so rows are repartitioned first. Only hot keys are aggregated map-side, since each
    of them would otherwise overload a single task.
    """
    if not num_partitions:
        return df.groupBy(*keys).agg(*aggregates)
    # Hashing handles composite and null keys. Colliding keys land in the same split but are still grouped separately.
    key_hash = F.xxhash64(*keys)
    [hot_hashes] = find_hot_keys(df.select(key_hash.alias("key")), "key")
    splits = repartition_by_keys(
        df.filter(~key_hash.isin(hot_hashes)), num_partitions, *keys
    ), df.filter(key_hash.isin(hot_hashes))
    return union_sources(*[split.groupBy(*keys).agg(*aggregates) for split in splits])
