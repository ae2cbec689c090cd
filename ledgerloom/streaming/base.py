"""Base class for streaming jobs: directory layout, checkpointing and query startup."""

from abc import ABC, abstractmethod
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.plans import bronze, lines
from ledgerloom.session import session_options
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.sources.landing import STREAM_OPTIONS
from ledgerloom.sources.tables import INPUT_SCHEMAS
from ledgerloom.storage.folders import SharedPath

_STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = Lock()


class Stream(ABC):
    """Ingests new files from `inbox` and incrementally updates a result stored in `folder`.

    Attributes:
        starts_from: Name of the input table, if any, that must be passed to `prepare` before the first start.
    """

    starts_from: str | None = None

    def __init__(
        self, inbox: SharedPath, folder: SharedPath, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = inbox.spark
        self.inbox = inbox
        self.folder = folder
        self.settings = settings

    def prepare(self, initial_df: DataFrame) -> None:
        """Store the stream's initial state. Once this has succeeded, further calls are no-ops."""
        raise TypeError(f"{type(self).__name__} starts from no table")

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame, with any stateful transformations applied."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the stored result. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the metrics as of the last completed micro-batch."""

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep running if given a `trigger_interval` such as '5 minutes'.

        State never expires, so it is kept off-heap in RocksDB unless the session configures a state store.
        """
        self.inbox.make_folder()
        writer = (
            self.source()
            .writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
        )
        with _START_LOCK:
            defaults = {
                key: value
                for key, value in _STATE_STORE_OPTIONS.items()
                if self.spark.conf.get(key, None) is None
            }
            with session_options(self.spark, defaults):
                return writer.start()

    def catch_up(self) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        self.start().awaitTermination()

    def arriving(self, table: str) -> DataFrame:
        """Read the inbox's Parquet files as a stream, using the declared schema of the given input table."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[table]).options(
            **STREAM_OPTIONS
        )
        return reader.parquet(self.inbox.path, recursiveFileLookup=True)

    def arriving_contracts(self) -> DataFrame:
        """Read the inbox's contract rows as a stream of contract lines."""
        return lines.contracts(bronze.contracts(self.arriving("contract_rows")))
