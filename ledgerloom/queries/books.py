"""Shared query context that loads and prepares the input datasets of a data directory."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs import tables
from ledgerloom.plans import bronze, intake, lines, silver
from ledgerloom.session import session_settings, run_concurrently
from ledgerloom.settings import Settings
from ledgerloom.sources.landing import (
    CSV,
    XLSX,
    FileSource,
    land_files,
    landing_source,
    read_archive,
)
from ledgerloom.sources.tables import read_input
from ledgerloom.storage.scratch import materialize, scratch_folder
from ledgerloom.storage.warehouse import Warehouse


@dataclass
class QueryContext:
    """Reads query inputs from a data directory and writes published tables to the session's warehouse."""

    spark: SparkSession
    data_dir: str

    @cached_property
    def settings(self) -> Settings:
        """The session's business parameters."""
        return session_settings(self.spark)

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse that published tables are written to."""
        return Warehouse.of_session(self.spark)

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_input(self.spark, self.data_dir, name)

    def contracts(self) -> DataFrame:
        """Return the contract lines."""
        return lines.contracts(bronze.contracts(self.table("contract_rows")))

    def contract_sales(self) -> DataFrame:
        """Return one sale per contract first paid within the calendar range."""
        return silver.contract_sales(self.contracts(), self.settings)

    def numbered_contracts(self, *drop_columns: str) -> DataFrame:
        """Return the contract lines with `id_venda` assigned, pruning `drop_columns` before the sort."""
        return lines.contracts(
            bronze.contracts(
                silver.assign_contract_ids(
                    self.table("contract_rows").drop(*drop_columns)
                )
            )
        )

    def sale_rows(self) -> DataFrame:
        """Return the bronze cash sales, for queries that need no date key or amount."""
        return bronze.cash_sales(self.table("revenue_rows"), self.settings)

    def sales(self) -> DataFrame:
        """Return the cash sale lines."""
        return lines.sales(self.sale_rows())

    def billing(self) -> DataFrame:
        """Return the gateway billing lines."""
        return lines.billing(bronze.extract_gateway_billing(self.table("revenue_rows")))

    def cash_forecast(self) -> DataFrame:
        """Return the cash forecast lines: actual cash sales and estimates."""
        return lines.cash_forecast(
            bronze.cash_forecast(self.table("revenue_rows"), self.settings)
        )

    def gateway_forecast(self) -> DataFrame:
        """Return the gateway billing forecast lines, with missing dates filled in."""
        return lines.gateway_forecast(
            bronze.gateway_forecast(self.table("revenue_rows"), self.settings)
        )

    def expenses(self) -> DataFrame:
        """Return both units' expense lines."""
        return lines.expenses(
            bronze.expenses(self.table("expense_grid"), self.settings)
        )

    def purchases(self) -> DataFrame:
        """Return both units' sales within the calendar range."""
        return lines.purchases(self.sales(), self.contracts(), self.settings)

    @cached_property
    def _target_rows(self) -> DataFrame:
        return materialize(bronze.targets(self.table("target_grid")), "targets")

    def targets(self, unit: str) -> DataFrame:
        """Return one unit's cumulative and monthly targets. The sheets are parsed once for both units."""
        return silver.fact_targets(self._target_rows, unit)

    def customer_dimension(self) -> DataFrame:
        """Build the customer dimension with surrogate keys."""
        return silver.dim_customer(self.table("contract_rows"), self.sale_rows())

    def seller_dimension(self) -> DataFrame:
        """Build the seller dimension with surrogate keys."""
        return silver.dim_seller(self.table("contract_rows"))

    def expense_fact(self) -> DataFrame:
        """Build the expense fact table with surrogate keys and categories."""
        return silver.fact_expenses(
            self.expenses(), self.table("expense_rules"), self.settings
        )

    def seller_days(self) -> DataFrame:
        """Build the daily seller fact table, keyed by seller name instead of surrogate key."""
        return silver.fact_seller_daily(
            self.contracts(), self.settings, seller="vendedor"
        )

    def land(self, **kinds_by_extension: Sequence[str]) -> FileSource:
        """Extract archived files of the given kinds (all kinds if empty) into a new landing directory."""
        landing_dir = scratch_folder(self.spark, "landing")
        archives = [
            read_archive(self.spark, self.data_dir, *selection)
            for selection in kinds_by_extension.items()
        ]
        run_concurrently(
            self.spark,
            *[partial(land_files, archive, landing_dir) for archive in archives]
        )
        return landing_source(self.spark, landing_dir.path)

    def exports(self, *kinds: str) -> DataFrame:
        """Land and validate the CSV exports."""
        return intake.validate_exports(self.land(csv=kinds).read(CSV, kinds))

    def workbooks(self, *kinds: str, all_tabs: bool = False) -> DataFrame:
        """Land and validate the XLSX workbooks."""
        return intake.validate_workbooks(
            self.land(xlsx=kinds).read(XLSX, kinds), all_tabs
        )

    def set_aside_unfit(
        self, validated_files: DataFrame, only_for: str | None = None
    ) -> DataFrame:
        """Publish invalid files to `unfit_files`, optionally filtered to the reason `only_for`.

        Return all files, materialized so that they are not parsed again.
        """
        materialized_files = materialize(validated_files, "files")
        invalid_files = intake.unfit_files(materialized_files)
        self.publish(
            "unfit_files",
            (
                invalid_files.filter(invalid_files["reason"] == only_for)
                if only_for
                else invalid_files
            ),
        )
        return materialized_files

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a declared table and return the stored result."""
        return tables.publish(self.warehouse, name, df, self.settings)

    def publish_all(self, **dfs_by_table: DataFrame) -> list[DataFrame]:
        """Overwrite several declared tables concurrently and return the stored results."""
        writes = [
            partial(tables.publish, self.warehouse, *table, self.settings)
            for table in dfs_by_table.items()
        ]
        return run_concurrently(self.spark, *writes)
