"""Consolidation of sheets across ingestion routes: input tables, CSV exports and XLSX workbooks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import join_null_safe
from ledgerloom.plans.layouts import FINANCE_TABS
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.sources.landing import CSV, FILE_COLUMNS, XLSX

# Each route assigns ids independently. Flipping one high bit per route prevents collisions for ids below 2 ** 61.
_ROUTE_BITS = {CSV: 1 << 61, XLSX: 1 << 62}


def find_excluded_sheets(
    statuses: DataFrame, file_listing: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each file's sheets that are excluded from the group warehouse, with `sheet_kind` and `reason`.

    The reason is the file's status if that is not 'ok'. Otherwise, when a branch has sent one year's revenue
    or expenses both as exports and in finance workbooks, all sheets from the most recently used route are
    kept and those from the other route are superseded. Exports take precedence on a tie.
    """
    last_received = file_listing.groupBy("file_name").agg(
        F.max("received_at").alias("received_at")
    )
    is_finance_workbook = F.col("file_kind") == "finance"
    sheet_kinds = F.when(is_finance_workbook, F.lit(list(FINANCE_TABS))).otherwise(
        F.array("file_kind")
    )
    sheets = (
        statuses.join(last_received, "file_name", "left")
        .withColumns(
            {
                "year": F.coalesce("ano", F.lit(settings.default_year)),
                "on_its_own": ~is_finance_workbook,
            }
        )
        .withColumn("sheet_kind", F.explode(sheet_kinds))
    )
    join_keys = ["branch_id", "year", "sheet_kind"]
    last_route = F.max(F.struct("received_at", "on_its_own"))["on_its_own"].alias(
        "last_route"
    )
    with_last_route = join_null_safe(
        sheets,
        sheets.filter("status = 'ok'").groupBy(*join_keys).agg(last_route),
        join_keys,
        "left",
    )
    superseded_reason = F.when(
        F.col("on_its_own") != F.col("last_route"),
        F.concat("sheet_kind", F.lit("_superseded")),
    )
    reason = F.coalesce(F.nullif("status", F.lit("ok")), superseded_reason)
    return with_last_route.select(
        *FILE_COLUMNS, "sheet_kind", reason.alias("reason")
    ).filter(F.isnotnull("reason"))


def counted_sheets(
    checked: DataFrame, extension: str, uncounted: DataFrame
) -> DataFrame:
    """Exclude `uncounted` from the validated single-sheet files and make `file_id` unique across routes."""
    excluded = uncounted.select("file_name", F.col("sheet_kind").alias("file_kind"))
    included = checked.join(excluded, ["file_name", "file_kind"], "anti")
    return included.withColumn(
        "file_id", F.col("file_id").bitwiseXOR(_ROUTE_BITS[extension])
    )
