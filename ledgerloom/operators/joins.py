"""Equi-joins that handle skewed join keys.

None of them forces a broadcast. Spark broadcasts a side if it is small enough, and otherwise
shuffles. Hot keys are then salted, or their partitions are split by adaptive query execution (AQE).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.sizing import repartition_by_keys

_MAX_HOT_KEYS = 100
_NUM_SALTS = 512

# A single task merges all sketches. This limit keeps each one small, with a count error within 0.2% of the row count.
_TRACKED_KEYS = 1_000


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping one copy of the join keys.

    Also use this to join a DataFrame to an aggregate of itself. A regular join would reuse the
    aggregate's partitioning, and AQE splits a skewed partition only if both sides are
    shuffled for the join, which null-safe keys ensure.
    """
    aliases = {key: f"_other_{key}" for key in on}
    conditions = [F.equal_null(key, alias) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_dimension_lookup(
    fact: DataFrame,
    key: str,
    dimension: DataFrame,
    match: str,
    take: str,
    hot: Sequence | None = None,
    spread_by: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Add the dimension column `take` by left-joining the fact's `key` to the dimension's `match`.

    Fact rows with a null or unmatched key are kept and get null. If `hot` is given (see `find_hot_keys`), rows
    with a hot or null key are salted across many tasks, and only their dimension rows are replicated.
    The salt is a hash of the `spread_by` columns, or of the whole row by default.

    For a salted join, `tasks` sets the partition count. Only the dimension is repartitioned explicitly: Spark
    shuffles the fact to match, or leaves it in place if the dimension is small enough to broadcast.
    """
    lookup = dimension.select(F.col(match).alias(key), take)
    if hot is None:
        return fact.join(lookup, key, "left")
    num_salts = F.when(
        F.col(key).isin(list(hot)) | F.isnull(key), _NUM_SALTS
    ).otherwise(1)
    salted_fact = fact.withColumn(
        "_salt", F.pmod(F.hash(*spread_by or fact.columns), num_salts)
    )
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_fact.join(
        repartition_by_keys(salted_lookup, tasks, key, "_salt"), [key, "_salt"], "left"
    ).drop("_salt")


def find_hot_keys(df: DataFrame, *columns: str) -> list[list]:
    """For each column, return up to 100 repeated non-null values that each cover at least 1% of rows, in one scan."""
    sketch_args = F.lit(_MAX_HOT_KEYS), F.lit(_TRACKED_KEYS)
    sketches = [
        F.call_function("approx_top_k", column, *sketch_args) for column in columns
    ]
    row_count, *top_k_lists = df.agg(F.count("*"), *sketches).first()
    min_count = max(row_count / _MAX_HOT_KEYS, 2)
    return [
        [key for key, count in top_k if key is not None and count >= min_count]
        for top_k in top_k_lists
    ]


def join_scalar_bound(df: DataFrame, column: str, bounds: DataFrame) -> DataFrame:
    """Keep the rows whose `column` is at most its maximum in `bounds`. Return no rows if `bounds` is empty."""
    return df.filter(F.col(column) <= bounds.agg(F.max(column)).scalar())
