"""A partitioned Parquet table that applies changes by rewriting only the affected partitions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.aggregates import sum_series
from ledgerloom.operators.columns import conform_types
from ledgerloom.operators.joins import join_null_safe
from ledgerloom.storage.folders import SharedPath
from ledgerloom.storage.scratch import materialize, temporary_results

Merge = Callable[[DataFrame, DataFrame], DataFrame]

# Running totals use a higher precision than reported amounts to avoid intermediate overflow.
RUNNING_TOTAL_TYPE = "decimal(28,2)"

_STAGED_PREFIX = "_staged-"


@dataclass(frozen=True)
class IncrementalTable:
    """A table that applies each change exactly once, based on its change id.

    The affected partitions are fully staged before they replace the existing ones, so a job
    never overwrites its own input. If the application crashes during the overwrite, the next
    change first completes it from the staged copy. Concurrent writers are not supported.

    Attributes:
        folder: The root directory, holding the `rows`, the `staged` change and a marker for each `applied` one.
        schema: The DDL schema, including the partition column.
        keys: The key columns that identify a row, compared with null-safe equality.
        partition: A non-null, low-cardinality partition column determined by the keys, such as a
            calendar month.
    """

    folder: SharedPath
    schema: str
    keys: Sequence[str]
    partition: str

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select and cast the columns of `rows` to match the table schema."""
        return conform_types(rows, self.schema)

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if nothing has been written yet."""
        rows_dir = self.folder / "rows"
        rows_dir.make_folder()
        return self.conform(self._scan(rows_dir))

    def load(self, rows: DataFrame) -> None:
        """Run the initial load, unless it has already completed."""
        load_marker = self.folder / "loaded"
        if not load_marker.exists():
            self._replace_partitions(self.conform(rows))
            load_marker.touch()

    def upsert(self, change_id: str, rows: DataFrame) -> None:
        """Insert `rows`, replacing existing rows with matching keys."""

        def merge(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
            return join_null_safe(
                existing_df, changes_df.select(*self.keys), self.keys, "anti"
            ).unionByName(changes_df)

        self.rewrite(change_id, self.conform(rows), merge)

    def accumulate(self, change_id: str, deltas_df: DataFrame) -> None:
        """Add the values in `deltas_df` to the running totals with matching keys."""
        group_cols = list(dict.fromkeys([*self.keys, self.partition]))
        self.rewrite(
            change_id,
            deltas_df,
            lambda existing_df, changes_df: sum_series(
                group_cols, existing_df, changes_df
            ),
        )

    @temporary_results()
    def rewrite(self, change_id: str, changes_df: DataFrame, merge_fn: Merge) -> None:
        """Overwrite the partitions present in `changes_df` with `merge_fn(their existing rows, changes_df)`.

        `merge_fn` must return at least one row per affected partition, so soft-delete rows instead of dropping them.
        """
        self.finish_staged_change()
        # Materialize replayed changes too: a stream commits its state only if the micro-batch is consumed.
        changes_df = materialize(changes_df, "changes")
        affected_partitions = changes_df.agg(F.collect_set(self.partition)).first()[0]
        if not affected_partitions or (self.folder / "applied" / change_id).exists():
            return
        existing_df = self.read().filter(
            F.col(self.partition).isin(affected_partitions)
        )
        self.conform(merge_fn(existing_df, changes_df)).write.parquet(
            (self.folder / "staged").path, mode="overwrite"
        )
        (self.folder / "staged" / f"{_STAGED_PREFIX}{change_id}").touch()
        self.finish_staged_change()

    def finish_staged_change(self) -> None:
        """Commit the fully staged change, if there is one. This operation is idempotent."""
        staged_dir = self.folder / "staged"
        applied_dir = self.folder / "applied"
        for marker in staged_dir.names():
            if marker.startswith(_STAGED_PREFIX):
                self._replace_partitions(self._scan(staged_dir))
                applied_dir.make_folder()
                (staged_dir / marker).move_to(
                    applied_dir / marker.removeprefix(_STAGED_PREFIX)
                )

    def _scan(self, directory: SharedPath) -> DataFrame:
        return self.folder.spark.read.schema(self.schema).parquet(directory.path)

    def _replace_partitions(self, rows: DataFrame) -> None:
        # Rebalancing coalesces small partitions into one task and splits skewed ones across several.
        writer = rows.hint("rebalance", self.partition).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(
            (self.folder / "rows").path, mode="overwrite", partitionBy=self.partition
        )
