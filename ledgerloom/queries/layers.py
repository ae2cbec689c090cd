"""Queries that rebuild entire warehouse layers and report on the loaded tables."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.jobs import reconciliation, refresh, tables
from ledgerloom.jobs.refresh import Refresh
from ledgerloom.plans import silver
from ledgerloom.queries.books import QueryContext
from ledgerloom.sources.landing import ALL_KINDS, FileSource, archive_source
from ledgerloom.sources.tables import literal_table
from ledgerloom.storage.scratch import temporary_results
from ledgerloom.storage.warehouse import Warehouse


@temporary_results()
def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all 35 tables from the landed files and return the consolidated monthly P&L."""
    ctx = QueryContext(spark, data_dir)
    run = _create_refresh(ctx)
    refresh.daily_refresh(run, ctx.land(**refresh.DAILY_KINDS))
    return run.read("pnl_monthly_consolidated")


@temporary_results()
def group_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a single warehouse from the row tables, exports and all workbooks, and return its load report."""
    ctx = QueryContext(spark, data_dir)
    # Extracted files lose their received timestamps, so take those from the archive listing.
    file_source = FileSource(
        ctx.land(**ALL_KINDS).read, archive_source(spark, data_dir).listing
    )
    refresh.group_refresh(_create_refresh(ctx), data_dir, file_source)
    return tables.build_load_report(
        ctx.warehouse, [*tables.BRONZE, *tables.SILVER, *tables.GOLD]
    )


@temporary_results()
def extract_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the nine bronze tables from the landed files, and report their row counts and control totals."""
    ctx = QueryContext(spark, data_dir)
    run = Refresh(ctx.warehouse, settings=ctx.settings, allow_empty=True)
    refresh.extract_files(run, ctx.land(**refresh.DAILY_KINDS))
    return tables.build_load_report(ctx.warehouse, tables.BRONZE)


@temporary_results()
def transform_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the thirteen star schema tables from the row tables and return their load report."""
    run = _run_through_silver(QueryContext(spark, data_dir))
    return tables.build_load_report(run.warehouse, tables.SILVER)


@temporary_results()
def load_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the row tables, then build the thirteen marts and return their load report."""
    run = _run_through_silver(QueryContext(spark, data_dir))
    refresh.load_gold(run)
    return tables.build_load_report(run.warehouse, tables.GOLD)


@temporary_results()
def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse from the row tables and reconcile nine control totals across layers to the cent."""
    run = _run_through_silver(QueryContext(spark, data_dir))
    refresh.load_gold(run)
    return reconciliation.reconcile_layers(run.warehouse, run.settings)


@temporary_results()
def resume_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure in the payment schedule build, resume, and report which attempt built each table.

    Runs in a scratch warehouse. The first attempt leaves a readable but incomplete schedule containing
    only single-instalment contracts. The second attempt recovers using only persisted state.
    """
    ctx = QueryContext(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    stages = refresh.SILVER_STAGES + refresh.GOLD_STAGES
    default_builders = {
        name: builder for stage in stages for name, builder in stage.items()
    }
    builders = {
        "dim_customer": lambda run: ctx.customer_dimension(),
        "dim_seller": lambda run: ctx.seller_dimension(),
        "fact_contracts": lambda run: silver.fact_contracts(
            ctx.numbered_contracts(), run.read("dim_customer"), run.read("dim_seller")
        ),
        **{
            name: default_builders[name]
            for name in (
                "fact_seller_daily",
                "payment_schedule",
                "seller_ranking_monthly",
            )
        },
    }

    def run_attempt(**overrides: refresh.TableBuilder) -> Refresh:
        run = Refresh(warehouse, settings=ctx.settings, run_id="drill")
        run.build(
            *[{name: builder} for name, builder in {**builders, **overrides}.items()]
        )
        return run

    def fail_after_partial_write(run: Refresh) -> DataFrame:
        single_instalment_df = run.read("fact_contracts").filter(
            F.col("num_parcelas") == 1
        )
        tables.publish(
            warehouse, "payment_schedule", silver.payment_schedule(single_instalment_df)
        )
        raise InterruptedError("stopped by the recovery drill")

    with suppress(InterruptedError):
        run_attempt(payment_schedule=fail_after_partial_write)
    completed_tables = run_attempt().log.finished()
    attempts_df = literal_table(
        spark, list(completed_tables.items()), "table_name string, attempt int"
    )
    return attempts_df.join(
        tables.build_load_report(warehouse, completed_tables), "table_name"
    )


def _create_refresh(ctx: QueryContext) -> Refresh:
    return Refresh(
        ctx.warehouse, ctx.table("expense_rules"), ctx.settings, allow_empty=True
    )


def _run_through_silver(ctx: QueryContext) -> Refresh:
    run = _create_refresh(ctx)
    refresh.extract_row_tables(run, ctx.data_dir)
    refresh.transform_silver(run)
    return run
