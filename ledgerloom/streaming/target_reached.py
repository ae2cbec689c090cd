"""Streaming job that tracks when each branch reaches its yearly contract targets."""

from functools import partial

from pyspark.sql import DataFrame

from ledgerloom.operators.aggregates import sum_series
from ledgerloom.plans import bronze, targets
from ledgerloom.storage.incremental import IncrementalTable
from ledgerloom.storage.journal import KeyedJournal
from ledgerloom.storage.scratch import materialize, temporary_results
from ledgerloom.streaming.base import Stream

_BRANCH_YEAR_KEY = ["branch_id", "ano"]


class TargetReachedStream(Stream):
    """Maintains one row per branch, year and tier, with the running contract count and when the target was met.

    Rows can arrive out of `received_at` order, and a late row can move `reached_at` earlier.
    Contract counts per timestamp are therefore stored too, and progress is recomputed from them
    for each branch and year affected by a batch.
    """

    starts_from = "target_grid"

    @property
    def _progress(self) -> IncrementalTable:
        schema = "branch_id bigint, ano int, tier int, target bigint, vendas bigint, reached_at timestamp_ntz"
        return IncrementalTable(
            self.folder / "progress",
            schema,
            [*_BRANCH_YEAR_KEY, "tier"],
            partition="ano",
        )

    @property
    def _arrivals(self) -> KeyedJournal:
        schema = "branch_id bigint, ano int, received_at timestamp_ntz, vendas bigint"
        sum_by_timestamp = partial(sum_series, [*_BRANCH_YEAR_KEY, "received_at"])
        return KeyedJournal(
            self.folder / "arrivals", schema, _BRANCH_YEAR_KEY, compact=sum_by_timestamp
        )

    def prepare(self, initial_df: DataFrame) -> None:
        self._progress.load(
            targets.with_zero_progress(
                targets.yearly_contract_targets(bronze.targets(initial_df))
            )
        )

    def source(self) -> DataFrame:
        return self.arriving_contracts().select(
            "branch_id", "data_primeira_parcela", "received_at"
        )

    @temporary_results()
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        arrivals_df = materialize(targets.arrivals(batch_df), "arrivals")
        self._arrivals.record(batch_id, arrivals_df)
        keys_df = arrivals_df.select(*_BRANCH_YEAR_KEY).distinct()
        history_df = self._arrivals.rows_with_keys(keys_df, before=batch_id + 1)
        self._progress.finish_staged_change()
        targets_df = (
            self._progress.read()
            .select(*_BRANCH_YEAR_KEY, "tier", "target")
            .join(keys_df, _BRANCH_YEAR_KEY, "semi")
        )
        self._progress.upsert(
            f"batch-{batch_id}", targets.progress(targets_df, history_df)
        )

    def result(self) -> DataFrame:
        return self._progress.read()
