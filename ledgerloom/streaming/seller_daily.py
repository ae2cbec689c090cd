"""Streaming aggregation of daily contract sales per seller."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_key
from ledgerloom.functions.money import to_money
from ledgerloom.plans.silver import contract_sales
from ledgerloom.storage.incremental import RUNNING_TOTAL_TYPE, IncrementalTable
from ledgerloom.streaming.base import Stream


class SellerDailyStream(Stream):
    """Aggregates contracts by seller and payment date. `late_vendas` counts those that missed the next refresh.

    The output table is the only state: each batch's totals are added to the matching seller and date rows,
    and only the affected month partitions are rewritten.
    """

    @property
    def _table(self) -> IncrementalTable:
        schema = (
            f"vendedor string, id_data int, total_vendas bigint, valor_total {RUNNING_TOTAL_TYPE}, "
            "late_vendas bigint, month int"
        )
        return IncrementalTable(
            self.folder / "seller_daily",
            schema,
            ["vendedor", "id_data"],
            partition="month",
        )

    def source(self) -> DataFrame:
        is_late = F.datediff(F.to_date("received_at"), "data_pagamento") > 1
        sales_df = contract_sales(self.arriving_contracts(), self.settings)
        return sales_df.select(
            "vendedor", "id_data", "valor_total", is_late.alias("is_late")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_totals_df = batch_df.groupBy("vendedor", "id_data").agg(
            F.count("*").alias("total_vendas"),
            F.sum("valor_total").alias("valor_total"),
            F.count_if("is_late").alias("late_vendas"),
        )
        self._table.accumulate(
            f"batch-{batch_id}",
            daily_totals_df.withColumn("month", month_key("id_data")),
        )

    def result(self) -> DataFrame:
        return (
            self._table.read()
            .withColumn("valor_total", to_money("valor_total"))
            .drop("month")
        )
