"""Append-only tables for streams. Writes are idempotent: replaying a batch overwrites its rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.columns import conform_types
from ledgerloom.operators.joins import join_null_safe
from ledgerloom.storage.folders import SharedPath

_NUM_BUCKETS = 4096


@dataclass(frozen=True)
class Journal:
    """An append-only table partitioned by batch ID."""

    folder: SharedPath
    schema: str

    def record(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch to its partition, overwriting any previous attempt."""
        conform_types(df, self.schema).write.parquet(
            (self.folder / f"batch={batch_id}").path, mode="overwrite"
        )


@dataclass(frozen=True)
class KeyedJournal:
    """A stream's history, compacted and clustered for efficient lookups by key.

    Compaction is leveled and follows a binary counter: level `n` holds `2 ** n` batches. Both the number of
    directories and the number of rewrites per row therefore grow logarithmically with the batch count.
    Each batch writes to a level that the preceding history does not use, so it is safe to retry.

    Attributes:
        folder: Directory containing the initial snapshot (`opening`) and the compaction levels.
        schema: Row schema as a DDL string.
        keys: Lookup key columns. Rows are clustered by a hash bucket of the first key.
        compact: Reduces rows to a smaller, equivalent set, such as the latest record per key.
    """

    folder: SharedPath
    schema: str
    keys: Sequence[str]
    compact: Callable[[DataFrame], DataFrame]

    def open(self, df: DataFrame) -> DataFrame:
        """Write the initial snapshot, which is never compacted, and return the stored rows."""
        self._write("opening", df)
        return self._read(["opening"]).drop("bucket")

    def record(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch. Batch IDs start at 0 and must be recorded in order, without gaps."""
        target_level = (batch_id ^ (batch_id + 1)).bit_length() - 1
        lower_levels_df = self._read(
            [f"level-{level}" for level in range(target_level)]
        ).drop("bucket")
        self._write(
            f"level-{target_level}",
            self.compact(lower_levels_df.unionByName(conform_types(df, self.schema))),
        )

    def rows_with_keys(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Return rows recorded prior to batch `before` whose keys are in `keys_df`. The scan skips other buckets."""
        level_dirs = [
            f"level-{level}"
            for level in range(before.bit_length())
            if before >> level & 1
        ]
        initial_dirs = ["opening"] if (self.folder / "opening").exists() else []
        buckets = keys_df.agg(F.collect_set(self._bucket())).first()[0]
        pruned_df = self._read(initial_dirs + level_dirs).filter(
            f"bucket IN ({', '.join(map(str, buckets)) or 'NULL'})"
        )
        return join_null_safe(
            pruned_df.drop("bucket"),
            keys_df.select(*self.keys).distinct(),
            self.keys,
            "semi",
        )

    def _bucket(self) -> Column:
        return F.pmod(F.hash(self.keys[0]), _NUM_BUCKETS)

    def _write(self, dir_name: str, df: DataFrame) -> None:
        bucketed_df = conform_types(df, self.schema).withColumn(
            "bucket", self._bucket()
        )
        clustered_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", *self.keys
        )
        clustered_df.write.parquet((self.folder / dir_name).path, mode="overwrite")

    def _read(self, dir_names: Sequence[str]) -> DataFrame:
        reader = self.folder.spark.read.schema(f"{self.schema}, bucket int")
        return reader.parquet(
            *[(self.folder / dir_name).path for dir_name in dir_names]
        )
