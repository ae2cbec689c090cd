"""Dense ranking within periods that may each contain a large number of rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import join_null_safe
from ledgerloom.operators.running import with_running_total
from ledgerloom.storage.scratch import materialize

# Amounts in a bucket differ by less than 0.5%, and 20,000 buckets cover all monetary values.
_BUCKETS_PER_LOG_UNIT = 256
_NULL_BUCKET = 2**31


def descending_log_bucket(measure: str) -> Column:
    """Return a log-scale block id for running aggregates over distinct amounts, descending with nulls last."""
    signed_log = F.signum(measure) * F.log1p(F.abs(measure))
    return F.coalesce(F.floor(signed_log * -_BUCKETS_PER_LOG_UNIT), F.lit(_NULL_BUCKET))


def rank_in_period(
    df: DataFrame, period: str, measure: str, rank_col: str = "ranking"
) -> DataFrame:
    """Add a dense rank within each period, ordered by `measure` descending with nulls last.

    Most rows fall in a few dozen months, so a window partitioned by period would run as a few dozen
    huge tasks. Instead, the distinct amounts are ranked in parallel in narrow buckets and the ranks
    are joined back. `df` is materialized first because it is read three times.
    """
    materialized = materialize(df, rank_col)
    amounts = materialized.select(period, measure).distinct()
    ranks = with_running_total(
        amounts,
        rank_col,
        F.lit(1),
        [period],
        descending_log_bucket(measure),
        [F.desc(measure)],
    )
    return join_null_safe(
        materialized,
        ranks.withColumn(rank_col, F.col(rank_col).try_cast("int")),
        [period, measure],
        "left",
    )
