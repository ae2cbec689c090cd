"""A table of monthly sales per branch, updated incrementally by streams."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import key_year
from ledgerloom.functions.money import zero_if_null, to_money
from ledgerloom.operators.aggregates import sum_series
from ledgerloom.operators.periods import with_calendar_month
from ledgerloom.settings import Calendar
from ledgerloom.storage.folders import SharedPath
from ledgerloom.storage.incremental import RUNNING_TOTAL_TYPE, IncrementalTable

_KEY_COLUMNS = ["branch_id", "id_data"]


@dataclass(frozen=True)
class MonthlyRevenue:
    """Running totals of `total_vendas` and `receita_total` per branch and calendar month."""

    folder: SharedPath
    calendar: Calendar

    @property
    def _table(self) -> IncrementalTable:
        schema = f"branch_id bigint, id_data int, total_vendas bigint, receita_total {RUNNING_TOTAL_TYPE}, ano int"
        return IncrementalTable(
            self.folder / "monthly_revenue", schema, _KEY_COLUMNS, partition="ano"
        )

    def post(self, batch_id: int, deltas_df: DataFrame) -> None:
        """Add a batch's deltas to the monthly totals. Deltas are dated by day and may be negative."""
        keyed_df = with_calendar_month(deltas_df, self.calendar).select(
            *_KEY_COLUMNS, "total_vendas", "receita_total"
        )
        self._table.accumulate(
            f"batch-{batch_id}",
            sum_series(_KEY_COLUMNS, keyed_df).withColumn("ano", key_year("id_data")),
        )

    def read(self) -> DataFrame:
        """Return the totals for each branch and month with at least one sale."""
        totals_df = self._table.read().filter(F.col("total_vendas") > 0)
        return totals_df.withColumn(
            "receita_total", to_money(zero_if_null("receita_total"))
        ).drop("ano")
