"""Monthly contract revenue per branch, maintained from out-of-order updates and deletes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import MONEY
from ledgerloom.operators.columns import conform_types
from ledgerloom.plans.edits import (
    KEY_COLUMNS,
    deciding,
    build_edit_versions,
    build_initial_versions,
)
from ledgerloom.storage.journal import KeyedJournal
from ledgerloom.storage.scratch import materialize, temporary_results
from ledgerloom.streaming.base import Stream
from ledgerloom.streaming.monthly_revenue import MonthlyRevenue

_INITIAL_BATCH_ID = -1
_VERSIONS_SCHEMA = (
    "sheet_id bigint, row_pos bigint, edited_at timestamp_ntz, edit_id bigint, deleted boolean, "
    f"branch_id bigint, id_data int, valor_total {MONEY}"
)


class EditedRevenueStream(Stream):
    """Applies edits as signed deltas, retracting the superseded version and adding the new one.

    Each batch's row versions, including tombstones, are written to a narrow journal. A row's previous
    state is its latest version before the batch, so a stale edit that arrives late retracts and
    re-adds the same version, with no net effect.
    """

    starts_from = "contract_rows"

    @property
    def _revenue(self) -> MonthlyRevenue:
        return MonthlyRevenue(self.folder, self.settings.calendar)

    @property
    def _versions(self) -> KeyedJournal:
        return KeyedJournal(
            self.folder / "versions", _VERSIONS_SCHEMA, KEY_COLUMNS, compact=deciding
        )

    def prepare(self, initial_df: DataFrame) -> None:
        init_marker = self.folder / "opened"
        if not init_marker.exists():
            initial_versions_df = self._versions.open(
                build_initial_versions(initial_df)
            )
            self._revenue.post(
                _INITIAL_BATCH_ID, _build_signed_deltas(initial_versions_df, sign=1)
            )
            init_marker.touch()

    def source(self) -> DataFrame:
        return conform_types(
            build_edit_versions(self.arriving("contract_edits")), _VERSIONS_SCHEMA
        )

    @temporary_results()
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        edits_df = materialize(deciding(batch_df), "edits")
        self._versions.record(batch_id, edits_df)
        old_df = deciding(self._versions.rows_with_keys(edits_df, before=batch_id))
        new_df = deciding(old_df.unionByName(edits_df))
        self._revenue.post(
            batch_id,
            _build_signed_deltas(old_df, sign=-1).unionByName(
                _build_signed_deltas(new_df, sign=1)
            ),
        )

    def result(self) -> DataFrame:
        return self._revenue.read()


def _build_signed_deltas(versions_df: DataFrame, sign: int) -> DataFrame:
    metrics = {
        "total_vendas": F.lit(sign),
        "receita_total": F.col("valor_total") * sign,
    }
    return versions_df.filter(~F.col("deleted")).withColumns(metrics)
