"""Data quality checks for keys, nulls and row-level rules, since Parquet does not enforce constraints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import zero_if_null
from ledgerloom.operators.aggregates import union_labelled
from ledgerloom.operators.columns import with_pushdown_barrier
from ledgerloom.sources.tables import literal_table

# A mistyped count can give a row a huge weight, and summing a few of those overflows a long.
WEIGHT_TYPE = "decimal(38,0)"


def audit_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the key values that contain a null or are duplicated, with `row_count` and `problem`."""
    has_null = F.array_contains(F.array(*[F.isnull(key) for key in keys]), True)
    problem = F.when(has_null, "null").when(F.col("row_count") > 1, "repeated")
    key_counts = df.groupBy(*keys).agg(F.sum(weight(df)).alias("row_count"))
    violations = key_counts.withColumn("problem", problem).filter(
        F.isnotnull("problem")
    )
    return violations.withColumn("row_count", F.col("row_count").try_cast("bigint"))


def count_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Group by `columns` and return each group's row count as `rows`."""
    return df.groupBy(*columns).agg(F.count("*").alias("rows"))


def weight(df: DataFrame) -> Column:
    """Return the row weight: the `rows` column if `df` is pre-aggregated, otherwise 1."""
    return F.col("rows") if "rows" in df.columns else F.lit(1).alias("rows")


def audit_foreign_keys(
    relations: Mapping[str, tuple[DataFrame, str]], dimension: DataFrame, key: str
) -> DataFrame:
    """Count the fact rows whose foreign key is null or has no match in the dimension's unique `key` column.

    `relations` maps each relation name to its fact table and foreign key column. The result has one row per relation.
    """
    foreign_keys = {
        name: fact.select(F.col(column).alias("key"), weight(fact))
        for name, (fact, column) in relations.items()
    }
    key_counts = (
        union_labelled("relation", foreign_keys)
        .groupBy("relation", "key")
        .agg(F.sum("rows").alias("rows"))
    )
    joined = key_counts.join(
        dimension.select(F.col(key).alias("known")),
        F.col("key") == F.col("known"),
        "left",
    )
    all_relations = literal_table(
        dimension.sparkSession, [(name,) for name in relations], "relation string"
    )
    orphan_key = F.when(F.isnull("known"), F.col("key").cast("bigint"))

    def count_rows_where(condition: Column) -> Column:
        return zero_if_null(F.sum(F.when(condition, F.col("rows")))).try_cast("bigint")

    return (
        joined.unionByName(all_relations, allowMissingColumns=True)
        .groupBy("relation")
        .agg(
            count_rows_where(F.lit(True)).alias("row_count"),
            count_rows_where(F.isnull("key")).alias("null_rows"),
            count_rows_where(orphan_key.isNotNull()).alias("orphan_rows"),
            F.count(orphan_key).alias("orphan_keys"),
            F.min(orphan_key).alias("lowest_orphan"),
            F.max(orphan_key).alias("highest_orphan"),
        )
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, row count and null count, computed in a single scan."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
        )
        for name, dtype in df.dtypes
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def with_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add `reasons`, a possibly empty array naming the rules whose violation condition is true for the row."""
    flagged = df.withColumn(
        "reasons",
        F.concat_ws(
            ",", *[F.when(is_violated, name) for name, is_violated in rules.items()]
        ),
    )
    return with_pushdown_barrier(
        flagged, "reasons", F.array_remove(F.split("reasons", ","), "")
    )
