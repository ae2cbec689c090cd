"""Queries that write a table and then update it in place, without a full rebuild.

Each starts from an empty table in the shared scratch folder. To persist a table across runs, use
the `load` command or the functions in `ledgerloom.jobs` with your own folder.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.money import MONEY, to_money
from ledgerloom.jobs import customer_keys, late_rankings
from ledgerloom.jobs.contract_edits import ContractLedger
from ledgerloom.operators import columns
from ledgerloom.operators.aggregates import union_labelled
from ledgerloom.plans import edits, silver
from ledgerloom.queries.books import QueryContext
from ledgerloom.session import run_concurrently
from ledgerloom.sources.tables import literal_table
from ledgerloom.storage.scratch import scratch_folder, temporary_results
from ledgerloom.storage.warehouse import Warehouse


def merge_contract_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all updates, inserts and deletes into the stored contracts and return the result."""
    ctx = QueryContext(spark, data_dir)
    ledger = ContractLedger(scratch_folder(spark, "contracts"))
    ledger.load(ctx.table("contract_rows"))
    ledger.merge("edits", ctx.table("contract_edits"))
    return ledger.read()


@temporary_results()
def contract_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every contract version with its validity range and source edit (SCD Type 2).

    A merge, by contrast, keeps only the latest version.
    """
    ctx = QueryContext(spark, data_dir)
    return ctx.publish(
        "contract_history",
        edits.build_version_history(
            ctx.table("contract_rows"), ctx.table("contract_edits")
        ),
    )


def extend_customer_keys(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Load the customer dimension in two batches, preserving the surrogate keys assigned in the first.

    The first batch contains rows received before `cutoff`; the second contains all remaining rows.
    """
    ctx = QueryContext(spark, data_dir)
    table = customer_keys.customer_table(scratch_folder(spark, "customers"))
    contracts_df = ctx.table("contract_rows")
    cash_sales_df = ctx.sale_rows()
    is_before_cutoff = _received_before(cutoff)
    for batch_id, batch_filter in enumerate(
        [is_before_cutoff, ~is_before_cutoff | F.isnull("received_at")], start=1
    ):
        customer_keys.extend_customers(
            table,
            batch_id,
            contracts_df.filter(batch_filter),
            cash_sales_df.filter(batch_filter),
        )
    return table.read()


def restate_late_months(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 6, 1)
) -> DataFrame:
    """Return the stored monthly seller ranking after restating the months affected by late-arriving contracts.

    Contracts received at or after `cutoff` are considered late.
    """
    ctx = QueryContext(spark, data_dir)
    contracts_df = ctx.contracts()
    table = late_rankings.ranking_table(scratch_folder(spark, "ranking"))
    is_before_cutoff = _received_before(cutoff)
    late_rankings.start_ranking(
        table,
        contracts_df.filter(is_before_cutoff | F.isnull("received_at")),
        ctx.settings,
    )
    late_rankings.restate(
        table, "late", contracts_df.filter(~is_before_cutoff), ctx.settings
    )
    return table.read().withColumn("valor_total", to_money("valor_total"))


@temporary_results()
def stamp_load_time(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2025, 7, 1, 3)
) -> DataFrame:
    """Write the row tables with a load timestamp on every row, and count rows per table and timestamp.

    `stamped_count` counts the rows that had no `received_at` value and defaulted to `run_time`.
    """
    ctx = QueryContext(spark, data_dir)
    warehouse = Warehouse.scratch(spark)

    def write_with_load_time(name: str) -> DataFrame:
        stored_df = warehouse.overwrite_table(
            name, columns.stamp_load_time(ctx.table(name), run_time)
        )
        uses_run_time = (
            F.isnull("received_at")
            if "received_at" in stored_df.columns
            else F.lit(True)
        )
        return stored_df.select("loaded_at", uses_run_time.alias("stamped"))

    table_names = ("contract_rows", "revenue_rows", "expense_grid", "target_grid")
    dfs_by_table = dict(
        zip(
            table_names,
            run_concurrently(
                spark, *[partial(write_with_load_time, name) for name in table_names]
            ),
        )
    )
    grouped_by_load = union_labelled("table_name", dfs_by_table).groupBy(
        "table_name", "loaded_at"
    )
    return grouped_by_load.agg(
        F.count("*").alias("row_count"), F.count_if("stamped").alias("stamped_count")
    )


@temporary_results()
def recreate_declared_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a schema migration on a mart and report its schema, row count and control total after each stage.

    The daily seller mart is declared, loaded, redeclared (a no-op), and then recreated at a
    finer grain and with narrower integer types.
    """
    ctx = QueryContext(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    name = "seller_days"
    schema = f"vendedor string, id_data int, total_vendas bigint, valor_total {MONEY}"
    coarse_grain_df = silver.fact_seller_daily(
        ctx.contracts(), ctx.settings, seller="vendedor", by_instalment=False
    )
    fine_grain_df = columns.conform_types(
        ctx.seller_days(), f"{schema}, valor_parcela {MONEY}"
    )

    def describe_table(stage: int, stored_df: DataFrame) -> tuple:
        metrics = stored_df.agg(F.count("*"), to_money(F.sum("valor_total"))).first()
        return (
            stage,
            ", ".join(f"{column} {dtype}" for column, dtype in stored_df.dtypes),
            *metrics,
        )

    history = [
        describe_table(1, warehouse.declare_table(name, schema)),
        describe_table(
            2,
            warehouse.overwrite_table(
                name, columns.conform_types(coarse_grain_df, schema)
            ),
        ),
        describe_table(3, warehouse.declare_table(name, schema)),
        describe_table(
            4,
            warehouse.recreate_table(
                name, columns.cast_by_type(fine_grain_df, "bigint", "int")
            ),
        ),
    ]
    return literal_table(
        spark,
        history,
        f"stage int, table_schema string, row_count bigint, control_total {MONEY}",
    )


def _received_before(cutoff: datetime) -> Column:
    return F.col("received_at") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")
