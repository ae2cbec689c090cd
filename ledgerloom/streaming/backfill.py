"""Replay historical data through a stream to bootstrap it or rebuild its tables.

The data is split into a few chunks by hash rather than by time. The stream is restarted for each
chunk, so that no single micro-batch has to process the full history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.landing import land_files
from ledgerloom.storage.folders import SharedPath
from ledgerloom.streaming.base import Stream

_DELIVERY_COLUMN = "delivery"


def backfill_rows(stream: Stream, df: DataFrame, num_chunks: int = 3) -> DataFrame:
    """Replay `df` through the stream's inbox as Parquet files and return the stream's result."""
    staging_dir = stream.folder / "outbox"
    chunked_df = df.withColumn(
        _DELIVERY_COLUMN, _delivery_number(df.columns, num_chunks)
    )
    chunked_df.write.parquet(staging_dir.path, partitionBy=_DELIVERY_COLUMN)
    return _deliver(staging_dir, stream)


def backfill_files(
    stream: Stream, files_df: DataFrame, num_chunks: int = 3
) -> DataFrame:
    """Replay the archived files in `files_df` through the stream's inbox and return the stream's result."""
    staging_dir = stream.folder / "outbox"
    land_files(
        files_df,
        staging_dir,
        F.format_string(
            f"{_DELIVERY_COLUMN}=%s", _delivery_number(["file_id"], num_chunks)
        ),
    )
    return _deliver(staging_dir, stream)


def _delivery_number(columns: list[str], num_chunks: int) -> Column:
    return F.pmod(F.xxhash64(*columns), num_chunks)


def _deliver(staging_dir: SharedPath, stream: Stream) -> DataFrame:
    stream.inbox.make_folder()
    for name in staging_dir.names():
        if name.startswith(_DELIVERY_COLUMN):
            (staging_dir / name).move_to(stream.inbox / name)
            stream.catch_up()
    return stream.result()
