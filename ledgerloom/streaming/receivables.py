"""Streaming aggregation of contract instalments due per branch and month."""

from pyspark.sql import DataFrame

from ledgerloom.functions.dates import key_year
from ledgerloom.functions.money import to_money
from ledgerloom.plans.ledgers import CONTRACT_DEDUP_KEY
from ledgerloom.plans.receivables import due_by_month
from ledgerloom.storage.incremental import RUNNING_TOTAL_TYPE, IncrementalTable
from ledgerloom.streaming.base import Stream


class ReceivablesStream(Stream):
    """Adds each new contract's instalments to the totals for their due months.

    Contracts are deduplicated regardless of how far apart the duplicates arrive, so the state
    store holds one key for every distinct contract.
    """

    @property
    def _table(self) -> IncrementalTable:
        schema = f"branch_id bigint, id_data int, instalments bigint, parcelamentos_receber {RUNNING_TOTAL_TYPE}, ano int"
        return IncrementalTable(
            self.folder / "receivables",
            schema,
            ["branch_id", "id_data"],
            partition="ano",
        )

    def source(self) -> DataFrame:
        return self.arriving_contracts().select(*CONTRACT_DEDUP_KEY).dropDuplicates()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        receivables_df = due_by_month(batch_df, ["branch_id"], self.settings)
        self._table.accumulate(
            f"batch-{batch_id}", receivables_df.withColumn("ano", key_year("id_data"))
        )

    def result(self) -> DataFrame:
        return (
            self._table.read()
            .withColumn("parcelamentos_receber", to_money("parcelamentos_receber"))
            .drop("ano")
        )
