"""Full refresh of the warehouse: bronze, then silver, then gold.

Each layer is a list of stages, and a stage maps table names to their builder functions. Tables
exchange data only through storage, so tables in the same stage are built concurrently, and an
interrupted run can resume without rebuilding its completed tables.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.jobs import tables
from ledgerloom.operators.aggregates import union_sources
from ledgerloom.plans import (
    bronze,
    forecasts,
    intake,
    layouts,
    lines,
    pnl,
    routes,
    sellers,
    silver,
    targets,
)
from ledgerloom.plans.categories import build_standard_rules
from ledgerloom.session import run_concurrently
from ledgerloom.settings import CASH, DEFAULTS, INSTALMENT, UNITS, Settings
from ledgerloom.sources.landing import (
    ALL_KINDS,
    CSV,
    XLSX,
    FileSource,
    KindsByExtension,
)
from ledgerloom.sources.tables import read_input
from ledgerloom.storage.run_log import RunLog
from ledgerloom.storage.scratch import materialize, temporary_results
from ledgerloom.storage.warehouse import Warehouse

TableBuilder = Callable[["Refresh"], DataFrame]
Stage = Mapping[str, TableBuilder]

# File kinds loaded by the daily refresh. Finance workbooks can duplicate exports; see `group_refresh`.
DAILY_KINDS: KindsByExtension = {CSV: ALL_KINDS[CSV], XLSX: ("contracts", "statement")}

_MAX_REASONS_SHOWN = 5


class NoValidFilesError(Exception):
    """Raised when there are no valid input files, so a refresh would empty every table."""


class Refresh:
    """A single full-refresh run of a warehouse.

    Args:
        warehouse: The target warehouse.
        rules: Expense category rules. Defaults to the standard rules.
        settings: The business parameters.
        run_id: Pass the ID of an interrupted run to build only its unfinished tables.
        allow_empty: Whether to write empty tables if no file is valid, instead of raising `NoValidFilesError`.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        rules: DataFrame | None = None,
        settings: Settings = DEFAULTS,
        run_id: str | None = None,
        allow_empty: bool = False,
    ) -> None:
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.rules = build_standard_rules(self.spark) if rules is None else rules
        self.settings = settings
        self.allow_empty = allow_empty
        self.run_id = run_id or uuid.uuid4().hex
        self.log = RunLog(warehouse.root / "runs" / self.run_id)

    def read(self, name: str) -> DataFrame:
        """Read a table. Bronze is read by path, so the first two layers can run without a shared catalog."""
        if name in tables.BRONZE:
            bronze_df = self.warehouse.scan_table_path(name, tables.BRONZE[name].schema)
            return bronze_df.withColumnRenamed("file_id", "sheet_id")
        return self.warehouse.scan_table_name(name)

    def is_finished(self, table_names: Sequence[str]) -> bool:
        """Return whether this run has already written all the given tables."""
        return set(table_names) <= self.log.finished().keys()

    def build(self, *stages: Stage) -> None:
        """Run the stages in order, building each stage's unfinished tables concurrently."""
        finished = self.log.finished()
        for stage in stages:
            pending = [
                partial(self._store, name, builder)
                for name, builder in stage.items()
                if name not in finished
            ]
            run_concurrently(self.spark, *pending)

    def _store(self, name: str, builder: TableBuilder) -> None:
        with temporary_results():
            tables.publish(self.warehouse, name, builder(self), self.settings)
        self.log.record(name)


class Sheets(NamedTuple):
    """Source sheet rows for the star schema. Expense and target rows include their sheet's layout."""

    revenue: DataFrame
    expenses: DataFrame
    targets: DataFrame
    contracts: DataFrame


def build_bronze_stage(sheets: Sheets) -> dict[str, TableBuilder]:
    """Return builders for the bronze tables that feed the star schema, regardless of ingestion route."""

    def make_expense_builder(unit: str) -> TableBuilder:
        return lambda run: bronze.unpivot_expense_cells(
            sheets.expenses, run.settings
        ).filter(F.col("origem") == unit)

    return {
        "bronze_contracts": lambda run: bronze.contracts(
            sheets.contracts
        ).withColumnRenamed("sheet_id", "file_id"),
        "bronze_cash_sales": lambda run: bronze.cash_sales(
            sheets.revenue, run.settings
        ),
        "bronze_cash_forecast": lambda run: bronze.cash_forecast(
            sheets.revenue, run.settings
        ),
        "bronze_gateway_billing": lambda run: bronze.extract_gateway_billing(
            sheets.revenue
        ),
        "bronze_gateway_forecast": lambda run: bronze.gateway_forecast(
            sheets.revenue, run.settings
        ),
        "bronze_expenses_cash": make_expense_builder(CASH),
        "bronze_expenses_instalment": make_expense_builder(INSTALMENT),
        "bronze_targets": lambda run: bronze.extract_target_lines(sheets.targets),
    }


def _build_expense_lines(run: Refresh) -> DataFrame:
    return lines.expenses(
        union_sources(*[run.read(f"bronze_expenses_{unit}") for unit in UNITS])
    )


SILVER_STAGES: list[Stage] = [
    {
        "dim_customer": lambda run: silver.dim_customer(
            run.read("bronze_contracts"), run.read("bronze_cash_sales")
        ),
        "dim_seller": lambda run: silver.dim_seller(run.read("bronze_contracts")),
        "dim_calendar": lambda run: silver.dim_calendar(run.spark, run.settings),
        "fact_targets_cash": lambda run: silver.fact_targets(
            run.read("bronze_targets"), CASH
        ),
        "fact_targets_instalment": lambda run: silver.fact_targets(
            run.read("bronze_targets"), INSTALMENT
        ),
        "fact_cash_forecast": lambda run: lines.cash_forecast(
            run.read("bronze_cash_forecast")
        ),
        "fact_gateway_forecast": lambda run: lines.gateway_forecast(
            run.read("bronze_gateway_forecast")
        ),
    },
    {
        "fact_contracts": lambda run: silver.fact_contracts(
            lines.contracts(silver.assign_contract_ids(run.read("bronze_contracts"))),
            run.read("dim_customer"),
            run.read("dim_seller"),
        ),
        "fact_cash_sales": lambda run: silver.fact_cash_sales(
            lines.sales(run.read("bronze_cash_sales")), run.read("dim_customer")
        ),
        "fact_gateway_billing": lambda run: silver.fact_gateway_billing(
            lines.billing(run.read("bronze_gateway_billing"))
        ),
        "fact_expenses": lambda run: silver.fact_expenses(
            _build_expense_lines(run), run.rules, run.settings
        ),
    },
    {
        "fact_seller_daily": lambda run: silver.fact_seller_daily(
            run.read("fact_contracts"), run.settings
        ),
        "payment_schedule": lambda run: silver.payment_schedule(
            run.read("fact_contracts")
        ),
    },
]

GOLD_STAGES: list[Stage] = [
    {
        "pnl_monthly_cash": lambda run: pnl.build_monthly_cash(
            run.read("fact_cash_sales"), run.read("fact_expenses"), run.settings
        ),
        "pnl_monthly_instalment": lambda run: pnl.build_monthly_instalment(
            run.read("fact_contracts"),
            run.read("fact_expenses"),
            run.read("fact_gateway_billing"),
            run.settings,
        ),
        "expense_statement": lambda run: run.read("fact_expenses"),
        "seller_ranking_monthly": lambda run: sellers.ranking_monthly(
            run.read("fact_seller_daily")
        ),
        "seller_ranking_month_end": lambda run: sellers.ranking_month_end(
            run.read("fact_seller_daily"), run.settings
        ),
        "seller_daily_report": lambda run: sellers.build_daily_report(
            run.read("fact_seller_daily"), run.read("dim_seller")
        ),
        "target_attainment_instalment": lambda run: targets.attainment(
            run.read("fact_targets_instalment"),
            run.read("fact_contracts"),
            "data_primeira_parcela",
        ),
        "target_attainment_cash": lambda run: targets.with_zero_attainment(
            run.read("fact_targets_cash")
        ),
        "forecast_cash": lambda run: run.read("fact_cash_forecast"),
        "forecast_gateway": lambda run: forecasts.with_forecast_label(
            run.read("fact_gateway_forecast"), run.settings
        ),
    },
    {
        "pnl_monthly_consolidated": lambda run: pnl.consolidate_monthly(
            run.read("pnl_monthly_cash"), run.read("pnl_monthly_instalment")
        ),
        "pnl_annual_cash": lambda run: pnl.aggregate_annual(
            run.read("pnl_monthly_cash")
        ),
        "pnl_annual_instalment": lambda run: pnl.aggregate_annual(
            run.read("pnl_monthly_instalment")
        ),
    },
]


@temporary_results()
def extract_files(run: Refresh, files: FileSource) -> None:
    """Load bronze from CSV and XLSX files, reading each once. Files that yield no rows go to `unfit_files`."""
    if run.is_finished([*tables.BRONZE, "unfit_files"]):
        return
    exports, workbooks = intake.open_files(run.spark, files, DAILY_KINDS)
    parsed = union_sources(exports, workbooks)
    rejected = intake.unfit_files(parsed).unionByName(
        intake.find_skipped_files(files.listing(), DAILY_KINDS)
    )
    _require_valid_file(run, parsed, rejected)
    run.build(
        build_bronze_stage(_extract_sheets_from_files(exports, workbooks))
        | _build_file_stage(workbooks, rejected)
    )


@temporary_results()
def extract_row_tables(run: Refresh, data_dir: str) -> None:
    """Load bronze from sheets already split into rows. Invalid sheets are quarantined with a reason."""
    sheets, quarantine_stage = _extract_sheets_from_row_tables(run, data_dir)
    run.build(build_bronze_stage(sheets) | quarantine_stage)


@temporary_results()
def extract_group(run: Refresh, data_dir: str, files: FileSource) -> None:
    """Load bronze from the row tables, the exports and all workbooks together.

    Unlike `extract_files`, this deduplicates resubmitted files and years that a branch submits through
    two ingestion routes. Excluded inputs are quarantined with a reason.
    """
    if run.is_finished([*tables.BRONZE, *tables.QUARANTINE]):
        return
    exports, workbooks = intake.open_files(run.spark, files, ALL_KINDS)
    parsed = union_sources(exports, workbooks)
    listing = files.listing()
    excluded = materialize(
        routes.find_excluded_sheets(
            intake.get_file_statuses(parsed), listing, run.settings
        ),
        "uncounted",
    )
    rejected = (
        excluded.drop("sheet_kind")
        .distinct()
        .unionByName(intake.find_skipped_files(listing, ALL_KINDS))
    )
    _require_valid_file(run, parsed, rejected)

    drop_excluded = partial(routes.counted_sheets, uncounted=excluded)
    tabs = [
        drop_excluded(intake.extract_finance_tab(workbooks, kind), XLSX)
        for kind in layouts.FINANCE_TABS
    ]
    file_sheets = _extract_sheets_from_files(
        union_sources(drop_excluded(exports, CSV), *tabs),
        drop_excluded(workbooks, XLSX),
    )
    row_table_sheets, quarantine_stage = _extract_sheets_from_row_tables(run, data_dir)
    sheets = Sheets(*map(union_sources, row_table_sheets, file_sheets))
    run.build(
        build_bronze_stage(sheets)
        | quarantine_stage
        | _build_file_stage(drop_excluded(workbooks, XLSX), rejected)
    )


def transform_silver(run: Refresh) -> None:
    """Build the star schema from the stored bronze tables."""
    run.build(*SILVER_STAGES)


def load_gold(run: Refresh) -> None:
    """Build the data marts from the stored star schema."""
    run.build(*GOLD_STAGES)


def daily_refresh(run: Refresh, files: FileSource) -> None:
    """Rebuild all three layers from the branches' files. Reruns on the same files are idempotent."""
    extract_files(run, files)
    transform_silver(run)
    load_gold(run)


def group_refresh(run: Refresh, data_dir: str, files: FileSource) -> None:
    """Rebuild all three layers for the whole group, across all ingestion routes."""
    extract_group(run, data_dir, files)
    transform_silver(run)
    load_gold(run)


def _require_valid_file(run: Refresh, parsed: DataFrame, rejected: DataFrame) -> None:
    if not run.allow_empty and parsed.filter(F.isnull("problem")).isEmpty():
        reasons = [
            f"; {row.file_name}: {row.reason}"
            for row in rejected.take(_MAX_REASONS_SHOWN)
        ]
        raise NoValidFilesError(
            "nothing has landed that is fit to load, so the tables are unchanged"
            + "".join(reasons)
        )


def _extract_sheets_from_files(exports: DataFrame, workbooks: DataFrame) -> Sheets:
    return Sheets(
        intake.revenue_rows(exports),
        intake.extract_expense_rows(exports),
        intake.extract_target_rows(exports),
        intake.contract_rows(workbooks),
    )


def _build_file_stage(
    workbooks: DataFrame, rejected: DataFrame
) -> dict[str, TableBuilder]:
    def build_statement_table(run: Refresh) -> DataFrame:
        income_statement = bronze.build_income_statement(
            intake.extract_statement_rows(workbooks), run.settings
        )
        return income_statement.withColumnRenamed("sheet_id", "file_id")

    return {
        "bronze_income_statement": build_statement_table,
        "unfit_files": lambda run: rejected,
    }


def _extract_sheets_from_row_tables(
    run: Refresh, data_dir: str
) -> tuple[Sheets, dict[str, TableBuilder]]:
    """Return the valid sheets and the quarantine table builders. Layouts are detected once per grid for both."""
    read = partial(read_input, run.spark, data_dir)
    expense_layouts, target_layouts = run_concurrently(
        run.spark,
        lambda: materialize(
            layouts.detect_expense_layouts(read("expense_grid")), "layouts"
        ),
        lambda: materialize(
            layouts.detect_target_layouts(read("target_grid")), "layouts"
        ),
    )
    sheets = Sheets(
        read("revenue_rows"),
        layouts.get_valid_sheet_rows(read("expense_grid"), expense_layouts),
        layouts.get_valid_sheet_rows(read("target_grid"), target_layouts),
        read("contract_rows"),
    )
    return sheets, {
        "unfit_expense_sheets": lambda run: layouts.get_invalid_sheets(expense_layouts),
        "unfit_target_sheets": lambda run: layouts.get_invalid_sheets(target_layouts),
    }
