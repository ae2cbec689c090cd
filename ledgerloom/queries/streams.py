"""Queries that backfill a stream from a full table and return its final results."""

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import session_settings
from ledgerloom.sources.landing import CSV, read_archive
from ledgerloom.sources.tables import read_input
from ledgerloom.storage.scratch import scratch_folder
from ledgerloom.streaming.backfill import backfill_files, backfill_rows
from ledgerloom.streaming.base import Stream
from ledgerloom.streaming.edited_revenue import EditedRevenueStream
from ledgerloom.streaming.receivables import ReceivablesStream
from ledgerloom.streaming.revenue_files import RevenueFilesStream
from ledgerloom.streaming.seller_daily import SellerDailyStream
from ledgerloom.streaming.target_reached import TargetReachedStream

AnyStream = TypeVar("AnyStream", bound=Stream)


def stream_revenue_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly cash revenue per branch from a stream of revenue exports, deduplicating resent files."""
    return backfill_files(
        _create_stream(RevenueFilesStream, spark),
        read_archive(spark, data_dir, CSV, ["revenue"]),
    )


def stream_seller_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sales per seller from a stream of contracts, including and counting late arrivals."""
    return backfill_rows(
        _create_stream(SellerDailyStream, spark),
        read_input(spark, data_dir, "contract_rows"),
    )


def stream_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate instalments due per branch and month from a deduplicated stream of contracts."""
    return backfill_rows(
        _create_stream(ReceivablesStream, spark),
        read_input(spark, data_dir, "contract_rows"),
    )


def stream_edited_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly contract revenue per branch from a stream of edits that may arrive out of order."""
    stream = _create_stream(EditedRevenueStream, spark)
    stream.prepare(read_input(spark, data_dir, "contract_rows"))
    return backfill_rows(stream, read_input(spark, data_dir, "contract_edits"))


def stream_target_reached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each branch reaches its yearly contract targets from a stream of contracts."""
    stream = _create_stream(TargetReachedStream, spark)
    stream.prepare(read_input(spark, data_dir, "target_grid"))
    return backfill_rows(stream, read_input(spark, data_dir, "contract_rows"))


def _create_stream(stream_cls: type[AnyStream], spark: SparkSession) -> AnyStream:
    stream_dir = scratch_folder(spark, "stream")
    return stream_cls(stream_dir / "inbox", stream_dir, session_settings(spark))
