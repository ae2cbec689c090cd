"""Payment schedule storage, partitioned by due month for date range queries."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import py_date_to_key, month_key
from ledgerloom.functions.money import MONEY
from ledgerloom.operators.columns import conform_types
from ledgerloom.operators.instalments import TERM_COLUMNS, expand_instalments
from ledgerloom.storage.folders import SharedPath

_SCHEMA = f"sheet_id bigint, row_pos bigint, valor {MONEY}, id_data int, due_month int"


def write_schedule(contract_lines: DataFrame, folder: SharedPath) -> None:
    """Write the schedule to a new folder, one row per contract (keyed by sheet and row position) and due date.

    Contracts are repartitioned by due year before they are expanded, so each task writes to few output
    partitions and the instalment rows are never shuffled.
    """
    key_columns = ["sheet_id", "row_pos"]
    contracts = contract_lines.select(
        *key_columns, F.col("valor_parcela").alias("valor"), *TERM_COLUMNS
    )
    schedule = expand_instalments(contracts, key_columns, by_year=True).withColumn(
        "due_month", month_key("id_data")
    )
    conform_types(schedule, _SCHEMA).write.parquet(folder.path, partitionBy="due_month")


def read_schedule(folder: SharedPath, start_date: date, end_date: date) -> DataFrame:
    """Read instalments due from `start_date` to `end_date`, inclusive. Other months' partitions are pruned."""
    partition_filter = F.col("due_month").between(
        py_date_to_key(start_date.replace(day=1)), py_date_to_key(end_date)
    )
    date_filter = F.col("id_data").between(
        py_date_to_key(start_date), py_date_to_key(end_date)
    )
    return (
        folder.spark.read.schema(_SCHEMA)
        .parquet(folder.path)
        .filter(partition_filter & date_filter)
    )
