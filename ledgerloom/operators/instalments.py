"""Monthly instalments of contracts, given by `data_primeira_parcela` (a date key) and `num_parcelas`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import dates

TERM_COLUMNS = ("data_primeira_parcela", "num_parcelas")

_FAN_OUT = 10_000
_MAX_LONG = 2**63 - 1
_MIN_ROWS_PER_TASK = 50_000
# A partitioned write first sorts all of a task's instalments, which takes about 100 bytes per row.
_MAX_ROWS_PER_TASK = 3_000_000


def _filter_schedulable(contracts: DataFrame) -> DataFrame:
    return contracts.filter(
        F.isnotnull("data_primeira_parcela") & (F.col("num_parcelas") >= 1)
    )


def _with_due_date(df: DataFrame) -> DataFrame:
    """Add the due date key `id_data` using key arithmetic. Only days after the 28th need clamping to the month end."""
    first_month = dates.month_number("data_primeira_parcela")
    day = F.col("data_primeira_parcela") % 100
    month_key = F.when(
        F.col("_step") <= dates.LAST_MONTH_NUMBER - first_month,
        dates.month_number_to_key(first_month + F.col("_step")),
    )
    due_day = F.when(day <= 28, day).otherwise(
        F.least(day, F.dayofmonth(F.last_day(dates.key_to_date("id_data"))))
    )
    due_date_key = (F.col("id_data") + due_day - 1).cast("int")
    return (
        df.withColumn("id_data", month_key)
        .withColumn("id_data", due_date_key)
        .drop("_step")
    )


def estimate_expansion_size(contracts: DataFrame) -> tuple[int, int]:
    """Return the number of partitions to use when expanding contracts, and the maximum instalment count.

    Spark sizes tasks by their input and does not account for each row exploding into dozens. Longer
    schedules get more tasks instead of larger ones.
    """
    count = F.col("num_parcelas")
    total_count, max_count = map(
        int,
        _filter_schedulable(contracts)
        .agg(F.sum(count * 1.0), F.max(count))
        .fillna(0)
        .first(),
    )
    parallelism = min(
        contracts.sparkSession.sparkContext.defaultParallelism,
        total_count // _MIN_ROWS_PER_TASK + 1,
    )
    return max(parallelism, total_count // _MAX_ROWS_PER_TASK + 1), max_count


def _repartition_by_year(
    ranges: DataFrame, num_partitions: int, keys: Sequence[str]
) -> DataFrame:
    """Split each range from `_step` to `_last` at year boundaries, then range-partition by year and `keys`."""
    first_month = dates.month_number("data_primeira_parcela")
    year = F.col("_year")
    january_step = year * 12 - first_month
    years = F.sequence(
        F.floor((first_month + F.col("_step")) / 12),
        F.floor((first_month + F.col("_last")) / 12),
    )
    return (
        ranges.withColumn("_year", F.explode(years))
        .withColumns(
            {
                "_step": F.greatest("_step", january_step),
                "_last": F.least("_last", january_step + 11),
            }
        )
        .repartitionByRange(num_partitions, year, *keys)
        .drop("_year")
    )


def expand_instalments(
    contracts: DataFrame, spread_by: Sequence[str] = (), by_year: bool = False
) -> DataFrame:
    """Explode contracts into one row per instalment, with the due date key in `id_data` (null after the year 9999).

    Each due date is offset from the first, so 31 January is followed by 28 February and 31 March.
    Contracts with no first due date or with a count below 1 produce no rows.

    A mistyped count can be enormous, so each explode yields at most `_FAN_OUT` rows per input row: longer contracts
    are first split into ranges. Before each explode, rows are repartitioned by the columns that identify a contract.

    With `by_year`, each partition holds part of a high-volume due year, or several low-volume years. This shuffles
    one row per contract and year rather than individual instalments.
    """
    num_partitions, max_count = estimate_expansion_size(contracts)
    strides = [1]
    while strides[0] * _FAN_OUT < max_count:
        strides.insert(0, strides[0] * _FAN_OUT)
    df = _filter_schedulable(contracts).withColumn("_step", F.lit(0).cast("bigint"))
    step = F.col("_step")
    keys = spread_by or contracts.columns
    for stride in strides:
        length = F.least(
            F.col("num_parcelas") - step, F.lit(min(stride * _FAN_OUT, _MAX_LONG))
        )
        ranges = df.repartition(num_partitions, *keys, step).withColumn(
            "_last", step + length - 1
        )
        if by_year and stride == 1:
            ranges = _repartition_by_year(ranges, num_partitions, keys)
        df = ranges.withColumn(
            "_step", F.explode(F.sequence(step, "_last", F.lit(stride)))
        ).drop("_last")
    return _with_due_date(df)


def count_by_due_date(contracts: DataFrame) -> DataFrame:
    """Return a pre-aggregated `expand_instalments`: one row per contract and `id_data`, with an `instalments` count.

    Instalments due after the year 9999 are grouped under the null key, so the output is bounded for any count.
    """
    dated_count = F.col("last_month") - F.col("first_month") + 1
    undated_count = F.col("num_parcelas") - dated_count
    steps = F.sequence(
        F.lit(0), F.when(undated_count > 0, dated_count).otherwise(dated_count - 1)
    )
    exploded = with_due_month_range(contracts).withColumn("_step", F.explode(steps))
    counts = exploded.withColumn(
        "instalments", F.when(F.col("_step") < dated_count, 1).otherwise(undated_count)
    )
    return _with_due_date(counts).drop("first_month", "last_month")


def with_due_month_range(contracts: DataFrame) -> DataFrame:
    """Filter to contracts with due dates and add their range as the month numbers `first_month` and `last_month`.

    Monthly reports use this range instead of expanding each contract into its instalments.
    """
    max_month = F.lit(dates.LAST_MONTH_NUMBER)
    last_month = F.least(
        F.col("first_month") + F.least("num_parcelas", max_month) - 1, max_month
    )
    return (
        _filter_schedulable(contracts)
        .withColumn("first_month", dates.month_number("data_primeira_parcela"))
        .withColumn("last_month", last_month.cast("int"))
    )
