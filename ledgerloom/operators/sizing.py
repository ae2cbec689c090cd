"""Shuffle sizing that scales the partition count with the size of the table.

Adaptive query execution coalesces small partitions, but does not split any if all are too large.
"""

from pyspark.sql import DataFrame

from ledgerloom.operators.aggregates import union_sources

# A sort, join or aggregation task may hold all of its rows in memory, at about 250 bytes per contract.
_MAX_ROWS_PER_PARTITION = 500_000


def estimate_shuffle_partitions(*dfs: DataFrame) -> int | None:
    """Return the shuffle partition count needed for `dfs`, or None if the session setting is sufficient."""
    num_partitions = (
        union_sources(*[df.select() for df in dfs]).count() // _MAX_ROWS_PER_PARTITION
        + 1
    )
    return (
        num_partitions
        if num_partitions
        > int(dfs[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
        else None
    )


def repartition_by_keys(
    df: DataFrame, num_partitions: int | None, *keys: str
) -> DataFrame:
    """Repartition by `keys` ahead of a join or aggregation. If `num_partitions` is None, leave it to Spark."""
    return df.repartition(num_partitions, *keys) if num_partitions else df
