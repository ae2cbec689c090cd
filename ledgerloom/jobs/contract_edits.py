"""A persisted contract ledger that supports inserts, updates and deletes."""

from dataclasses import dataclass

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
from ledgerloom.storage.folders import SharedPath
from ledgerloom.storage.replaceable import DoubleBufferedFolder

_CONTRACT_SCHEMA = (
    "sheet_id bigint, row_pos bigint, branch_id bigint, id_data int, tipo_produto string, nome string, "
    f"whatsapp string, vendedor string, num_parcelas bigint, valor_parcela {MONEY}, edit_id bigint"
)
_CONTRACT_VERSION_SCHEMA = (
    f"{_CONTRACT_SCHEMA}, edited_at timestamp_ntz, deleted boolean"
)


@dataclass(frozen=True)
class ContractLedger:
    """A merge-on-read contract table: a base snapshot plus batches of edits. Each merge writes only its own edits.

    Each row stores the timestamp and id of its latest edit, and deleted rows are retained as tombstones.
    Edits can therefore arrive out of order, span any number of loads and be replayed. Concurrent writers
    are not supported.
    """

    folder: SharedPath

    @property
    def _base(self) -> DoubleBufferedFolder:
        return DoubleBufferedFolder(self.folder / "base")

    def load(self, contract_rows: DataFrame) -> None:
        """Write the initial base snapshot if none exists."""
        if not self._base.version():
            self._replace_base(
                conform_types(
                    build_initial_versions(contract_rows), _CONTRACT_VERSION_SCHEMA
                )
            )

    def merge(self, load_id: str, edits: DataFrame) -> None:
        """Apply `edits` once per `load_id`, keeping the latest edit per row and breaking ties by highest edit id."""
        if not self._base.version():
            raise RuntimeError(f"no contracts have been loaded into {self.folder.path}")
        if not any(
            (self.folder / state / load_id).exists()
            for state in ("pending", "compacted")
        ):
            latest_edits = deciding(
                conform_types(build_edit_versions(edits), _CONTRACT_VERSION_SCHEMA)
            )
            latest_edits.write.parquet(
                (self.folder / "edits" / load_id).path, mode="overwrite"
            )
            (self.folder / "pending" / load_id).touch()

    def compact(self) -> None:
        """Compact pending loads into a new base snapshot, so reads no longer scan each load."""
        if load_ids := (self.folder / "pending").names():
            self._replace_base(self._newest_versions())
            (self.folder / "compacted").make_folder()
            for load_id in load_ids:
                (self.folder / "pending" / load_id).move_to(
                    self.folder / "compacted" / load_id
                )

    def read(self) -> DataFrame:
        """Return the current contracts, excluding deleted rows. `edit_id` is null for rows that were never edited."""
        return conform_types(
            self._newest_versions().filter(~F.col("deleted")), _CONTRACT_SCHEMA
        )

    def _newest_versions(self) -> DataFrame:
        spark = self.folder.spark
        base = spark.read.schema(f"{_CONTRACT_VERSION_SCHEMA}, edited boolean").parquet(
            self._base.current().path
        )
        pending_paths = [
            (self.folder / "edits" / load_id).path
            for load_id in (self.folder / "pending").names()
        ]
        pending_edits = spark.read.schema(_CONTRACT_VERSION_SCHEMA).parquet(
            *pending_paths
        )
        unedited = (
            base.filter("NOT edited")
            .drop("edited")
            .join(pending_edits, KEY_COLUMNS, "anti")
        )
        return unedited.unionByName(
            deciding(base.filter("edited").drop("edited").unionByName(pending_edits))
        )

    def _replace_base(self, versions: DataFrame) -> None:
        with self._base.replacing() as folder:
            flagged_versions = versions.withColumn("edited", F.isnotnull("edit_id"))
            flagged_versions.write.parquet(
                folder.path, mode="overwrite", partitionBy="edited"
            )
