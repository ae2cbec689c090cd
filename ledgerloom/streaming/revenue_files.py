"""Streaming aggregation of monthly cash revenue per branch from revenue export files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.jobs import tables
from ledgerloom.plans import bronze, intake, lines
from ledgerloom.sources.landing import CSV, read_landing_stream
from ledgerloom.storage.journal import Journal
from ledgerloom.storage.scratch import materialize, temporary_results
from ledgerloom.streaming.base import Stream
from ledgerloom.streaming.monthly_revenue import MonthlyRevenue


class RevenueFilesStream(Stream):
    """Ingests files from a landing directory, deduplicating them by branch and content digest.

    Every invalid or misnamed file is recorded in the `unfit_files` quarantine table without failing the stream.
    """

    @property
    def _revenue(self) -> MonthlyRevenue:
        return MonthlyRevenue(self.folder, self.settings.calendar)

    def source(self) -> DataFrame:
        validated_df = intake.validate_exports(
            intake.with_digest(
                read_landing_stream(self.spark, self.inbox.path, "revenue")
            )
        )
        keyed_df = validated_df.withColumn(
            "unfit_name", F.when(F.isnotnull("problem"), F.col("file_name"))
        )
        return keyed_df.dropDuplicates(["branch_id", "digest", "unfit_name"])

    @temporary_results()
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        exports_df = materialize(batch_df, CSV)
        quarantine = Journal(
            self.folder / "unfit_files", tables.QUARANTINE["unfit_files"].schema
        )
        quarantine.record(batch_id, intake.unfit_files(exports_df))
        sales_df = lines.sales(
            bronze.cash_sales(intake.revenue_rows(exports_df), self.settings)
        )
        metrics = {"total_vendas": F.lit(1), "receita_total": F.col("valor_venda")}
        self._revenue.post(batch_id, sales_df.withColumns(metrics))

    def result(self) -> DataFrame:
        return self._revenue.read()
