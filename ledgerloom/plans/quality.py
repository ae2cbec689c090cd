"""Data quality checks for records that the loads would silently drop, set to null or misattribute."""

from collections.abc import Callable, Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import dates
from ledgerloom.functions.money import clean_money, parse_money_cell, zero_if_null
from ledgerloom.functions.text import clean_whole
from ledgerloom.operators.aggregates import dedupe_by_key, union_labelled
from ledgerloom.operators.audits import (
    WEIGHT_TYPE,
    audit_primary_key,
    weight,
    with_rule_violations,
)
from ledgerloom.operators.instalments import TERM_COLUMNS, count_by_due_date
from ledgerloom.operators.joins import join_null_safe
from ledgerloom.plans import bronze, layouts
from ledgerloom.settings import DEFAULTS, Settings

_MONTHS = range(1, 13)


def check_contracts(
    contract_rows: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add `reasons` to each contract row, listing its failed customer, seller, date and instalment checks."""
    with_date_key = contract_rows.withColumn(
        "_day", dates.date_to_key(F.to_date("data_pagamento"))
    )
    rules = {
        "no_name": F.isnull("nome"),
        "no_seller": F.isnull("vendedor"),
        "no_day": F.isnull("_day"),
        "outside_calendar": ~dates.in_calendar("_day", settings.calendar),
        "bad_count": zero_if_null("quantidade_de_vezes") < 1,
        "bad_instalment": zero_if_null(parse_money_cell("valor_numero", "valor_texto"))
        <= 0,
    }
    return with_rule_violations(with_date_key, rules).drop("_day")


def validate_revenue(revenue: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add `reasons` to each revenue row, listing why the load would drop it or leave nulls in it."""
    sale_date = F.col("_day")
    period_matches = clean_whole("mes").eqNullSafe(F.month(sale_date)) & clean_whole(
        "ano"
    ).eqNullSafe(F.year(sale_date))
    entry_rules = {
        "no_name": F.isnull("nome"),
        "bad_day": sale_date.isNull(),
        "outside_calendar": ~dates.in_calendar(
            dates.date_to_key(sale_date), settings.calendar
        ),
        "period_mismatch": sale_date.isNotNull() & ~period_matches,
        "bad_amount": clean_money("valor_receita").isNull(),
        "bad_billing": F.isnotnull("valor") & clean_money("valor").isNull(),
    }
    is_entry = bronze.is_entry()
    rules = {
        "dropped": ~is_entry & (F.isnotnull("nome") | F.isnotnull("valor_receita")),
        **{name: is_entry & violation for name, violation in entry_rules.items()},
    }
    return with_rule_violations(
        revenue.withColumn("_day", dates.clean_dates("data_venda")), rules
    ).drop("_day")


def expense_sheet_status(grid: DataFrame) -> DataFrame:
    """Return each expense sheet's `row_count` and `status`: its first layout error, or 'ok'."""
    header_months = F.sort_array(F.array_compact("months"))
    sheets = layouts.detect_expense_layouts(grid).withColumn(
        "all_months", header_months == F.lit(list(_MONTHS))
    )
    at_expected_offset = (
        F.col("row_pos") - F.col("marker_pos") == layouts.SECOND_HEADER_OFFSET
    )
    second_header_count = F.count_if(
        at_expected_offset & (F.get("cells", 0) == layouts.EXPENSE_HEADING)
    )
    layout_error = F.when(second_header_count == 0, "shifted").when(
        ~F.col("all_months"), "bad_months"
    )
    return (
        join_null_safe(grid, sheets, ["sheet_id"])
        .groupBy("sheet_id", "problem", "all_months")
        .agg(
            F.count("*").alias("row_count"),
            F.coalesce("problem", layout_error, F.lit("ok")).alias("status"),
        )
        .select("sheet_id", "row_count", "status")
    )


def target_sheet_status(grid: DataFrame) -> DataFrame:
    """Return each target sheet's `row_count` and `status`: its first layout error, or 'ok'."""
    parsed = join_null_safe(
        grid, layouts.detect_target_layouts(grid), ["sheet_id"]
    ).select("*", *bronze.parse_target_values())
    parsed = parsed.withColumn("mes", F.when(layouts.is_target_row(), F.col("mes")))
    month_positions = [
        F.min(F.when(F.col("mes") == month, F.col("row_pos"))) for month in _MONTHS
    ]
    order_checks = F.array(
        *[earlier < later for earlier, later in pairwise(month_positions)]
    )
    has_valid_months = (F.count("mes") == len(_MONTHS)) & F.forall(
        order_checks, lambda is_ascending: is_ascending
    )
    layout_status = F.when(
        dates.date_from_parts("year", F.lit(1)).isNull(), "no_year"
    ).when(has_valid_months, "ok")
    return (
        parsed.groupBy("sheet_id", "problem", "year")
        .agg(
            F.count("*").alias("row_count"),
            F.coalesce("problem", layout_status, F.lit("bad_months")).alias("status"),
        )
        .select("sheet_id", "row_count", "status")
    )


def summarize_schedule_by_terms(contracts: DataFrame) -> DataFrame:
    """Aggregate the payment schedule into due dates (`id_data`), instalment counts (`rows`) and totals (`valor`).

    Contracts with the same first due date and instalment count share all due dates, so they are aggregated
    first and expanded once. Contracts with a null instalment amount are grouped separately.
    """
    by_terms = contracts.groupBy(
        *TERM_COLUMNS, F.isnull("valor_parcela").alias("unpriced")
    )
    schedule = count_by_due_date(
        by_terms.agg(
            F.count("*").cast(WEIGHT_TYPE).alias("rows"),
            F.sum("valor_parcela").alias("valor"),
        )
    )
    return schedule.withColumns(
        {name: F.try_multiply(name, "instalments") for name in ("rows", "valor")}
    )


def find_schedule_key_violations(contracts_with_ids: DataFrame) -> DataFrame:
    """Return the `audit_primary_key` result for the full payment schedule, without expanding valid contracts.

    A schedule key can be null or duplicated only if the contract's id is, or if its terms produce a null
    or duplicate due date. Both are audited at their own grain, which has far fewer rows.
    """

    def audit_schedule_keys(contracts: DataFrame, *key_columns: str) -> DataFrame:
        schedule = count_by_due_date(contracts).withColumn(
            "rows", F.col("instalments").cast(WEIGHT_TYPE)
        )
        return audit_primary_key(schedule, [*key_columns, "id_data"])

    contracts = contracts_with_ids.select("id_venda", *TERM_COLUMNS)
    invalid_terms = audit_schedule_keys(
        contracts.select(*TERM_COLUMNS).distinct(), *TERM_COLUMNS
    ).select(*TERM_COLUMNS)
    invalid_ids = audit_primary_key(contracts, ["id_venda"]).select("id_venda")
    candidate_ids = invalid_ids.unionByName(
        contracts.join(invalid_terms, list(TERM_COLUMNS), "semi").select("id_venda")
    )
    return audit_schedule_keys(
        join_null_safe(contracts, candidate_ids, ["id_venda"], "semi"), "id_venda"
    )


def summarize_report_outcomes(
    datasets: Mapping[str, DataFrame], settings: Settings = DEFAULTS
) -> DataFrame:
    """Count and sum each dataset's rows by `outcome`: 'usable', or why the monthly reports exclude them.

    Each dataset needs `id_data` and `valor`, plus a `rows` weight if it is pre-aggregated.
    """
    outcome = (
        F.when(F.isnull("id_data"), "no_date")
        .when(~dates.in_calendar("id_data", settings.calendar), "outside_calendar")
        .when(F.isnull("valor"), "no_amount")
        .otherwise("usable")
    )
    projected = {
        name: df.select("id_data", "valor", weight(df)) for name, df in datasets.items()
    }
    grouped = union_labelled("dataset", projected).groupBy(
        "dataset", outcome.alias("outcome")
    )
    return grouped.agg(
        F.sum("rows").alias("row_count"), F.try_sum("valor").alias("valor")
    )


def extract_month_labels(expense_layouts: DataFrame) -> DataFrame:
    """Return each amount column's header as `mes`, once per valid expense sheet."""
    labels = F.slice("header", 2, F.size("header"))
    return expense_layouts.filter(F.isnull("problem")).select(
        F.explode(labels).alias("mes")
    )


def count_unparseable_cells(
    df: DataFrame, parsers: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Count the non-null cells that parse to null, by column and `shape`.

    A shape masks each run of digits as 9 and each run of letters as A, so values in the same format, such as
    `(9,9)` for refunds, are grouped into one row. `example` is the group's lexicographically smallest value.
    """
    failures = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.when(parse(name).isNull(), F.col(name)).alias("text"),
        )
        for name, parse in parsers.items()
    ]
    shape = F.regexp_replace(
        F.regexp_replace("text", r"[\p{L}\p{M}]+", "A"), r"\d+", "9"
    )
    return (
        df.select(F.inline(F.array(*failures)))
        .filter(F.isnotnull("text"))
        .groupBy("column_name", shape.alias("shape"))
        .agg(F.count("*").alias("cells"), F.min("text").alias("example"))
    )


def compute_sheet_coverage(years_by_kind: Mapping[str, DataFrame]) -> DataFrame:
    """Count the sheets of each kind per branch and year, and list the kinds that are `missing`.

    Each input needs `sheet_id`, `branch_id` and `ano`. Years can be mistyped, so each sheet is assigned
    to the most frequent branch and year among its rows.
    """
    kinds = list(years_by_kind)
    combined = union_labelled(
        "kind",
        {
            k: df.select("sheet_id", "branch_id", "ano")
            for k, df in years_by_kind.items()
        },
    )
    row_counts = combined.filter(F.isnotnull("ano")).groupBy(*combined.columns).count()
    sheets = dedupe_by_key(
        row_counts, ["kind", "sheet_id"], ["count", "ano", "branch_id"]
    )
    sheet_counts = sheets.groupBy("branch_id", "ano").agg(
        *[F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds]
    )
    return sheet_counts.withColumn(
        "missing", F.concat_ws(",", *[F.when(F.col(kind) == 0, kind) for kind in kinds])
    )
