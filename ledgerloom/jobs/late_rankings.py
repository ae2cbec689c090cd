"""A persisted monthly seller ranking, updated incrementally with new and late-arriving contracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_key
from ledgerloom.operators.aggregates import sum_series
from ledgerloom.operators.ranking import rank_in_period
from ledgerloom.plans.sellers import totals_by_period
from ledgerloom.plans.silver import contract_sales
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.storage.folders import SharedPath
from ledgerloom.storage.incremental import RUNNING_TOTAL_TYPE, IncrementalTable
from ledgerloom.storage.scratch import temporary_results

_KEY_COLUMNS = ["vendedor", "id_data"]


def ranking_table(folder: SharedPath) -> IncrementalTable:
    """Return the seller ranking table, partitioned by month."""
    schema = (
        f"vendedor string, id_data int, total_vendas bigint, valor_total {RUNNING_TOTAL_TYPE}, "
        "ranking int, previous_ranking int, restated boolean"
    )
    return IncrementalTable(folder, schema, _KEY_COLUMNS, partition="id_data")


@temporary_results()
def start_ranking(
    table: IncrementalTable, contract_lines: DataFrame, settings: Settings = DEFAULTS
) -> None:
    """Compute and store the initial seller ranking from `contract_lines`."""
    ranked = rank_in_period(
        _monthly_totals(contract_lines, settings), "id_data", "valor_total"
    )
    table.load(
        ranked.withColumns(
            {"previous_ranking": F.col("ranking"), "restated": F.lit(False)}
        )
    )


@temporary_results()
def restate(
    table: IncrementalTable,
    load_id: str,
    contract_lines: DataFrame,
    settings: Settings = DEFAULTS,
) -> None:
    """Add incoming contracts and recompute the ranking only for the months in which they were paid.

    Counts and sums are additive, so the stored totals are reused instead of rereading earlier contracts. Each row
    in a restated month records its prior rank in `previous_ranking`.
    """

    def merge_and_rerank(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        previous_totals = existing.select(
            *incoming.columns, F.col("ranking").alias("previous_ranking")
        )
        ranked = rank_in_period(
            sum_series(_KEY_COLUMNS, previous_totals, incoming),
            "id_data",
            "valor_total",
        )
        return ranked.withColumn("restated", F.lit(True))

    table.rewrite(load_id, _monthly_totals(contract_lines, settings), merge_and_rerank)


def _monthly_totals(contract_lines: DataFrame, settings: Settings) -> DataFrame:
    return totals_by_period(
        contract_sales(contract_lines, settings), month_key("id_data"), "vendedor"
    )
