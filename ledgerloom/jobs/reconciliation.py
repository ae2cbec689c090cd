"""Reconciliation checks that monetary control totals match across warehouse layers after a refresh."""

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import in_calendar
from ledgerloom.functions.money import zero_if_null
from ledgerloom.jobs import tables
from ledgerloom.operators.aggregates import union_sources
from ledgerloom.settings import CASH, DEFAULTS, Settings
from ledgerloom.storage.warehouse import Warehouse

_SIDES = ["upstream", "downstream"]


class ControlTotal(NamedTuple):
    """A sum of a table's `column` (its control column by default), optionally filtered by `where`."""

    table: str
    column: str | None = None
    where: Column | None = None


def _build_checks(settings: Settings) -> dict[str, tuple[ControlTotal, ControlTotal]]:
    date_in_range = in_calendar("id_data", settings.calendar)
    first_payment_in_range = in_calendar("data_primeira_parcela", settings.calendar)
    has_schedule = F.isnotnull("data_primeira_parcela") & (F.col("num_parcelas") >= 1)
    is_cash_unit = F.col("origem") == CASH
    return {
        "sales_loaded": (
            ControlTotal("bronze_cash_sales"),
            ControlTotal("fact_cash_sales"),
        ),
        "billing_loaded": (
            ControlTotal("bronze_gateway_billing"),
            ControlTotal("fact_gateway_billing"),
        ),
        "contracts_loaded": (
            ControlTotal("bronze_contracts"),
            ControlTotal("fact_contracts", "valor_parcela"),
        ),
        "cash_expenses_loaded": (
            ControlTotal("bronze_expenses_cash"),
            ControlTotal("fact_expenses", where=is_cash_unit),
        ),
        "instalment_expenses_loaded": (
            ControlTotal("bronze_expenses_instalment"),
            ControlTotal("fact_expenses", where=~is_cash_unit),
        ),
        "contracts_scheduled": (
            ControlTotal("fact_contracts", where=has_schedule),
            ControlTotal("payment_schedule"),
        ),
        "contracts_ranked": (
            ControlTotal("fact_contracts", where=first_payment_in_range),
            ControlTotal("seller_ranking_monthly"),
        ),
        "sales_reported": (
            ControlTotal("fact_cash_sales", where=date_in_range),
            ControlTotal("pnl_annual_cash", "receita_total"),
        ),
        "cash_expenses_reported": (
            ControlTotal("fact_expenses", where=date_in_range & is_cash_unit),
            ControlTotal("pnl_annual_cash", "despesas_total"),
        ),
    }


def reconcile_layers(warehouse: Warehouse, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per check, with its `upstream` and `downstream` totals and whether they match (`balanced`).

    Each table is scanned once to compute all of its control totals.
    """
    aggs_by_table: dict[str, list[Column]] = defaultdict(list)
    for check_name, controls in _build_checks(settings).items():
        for side, control in zip(_SIDES, controls):
            amount = (
                F.col(control.column)
                if control.column
                else tables.control_amount(control.table)
            )
            total = F.sum(
                amount if control.where is None else F.when(control.where, amount)
            )
            aggs_by_table[control.table].append(
                F.struct(F.lit(check_name), F.lit(side), zero_if_null(total))
            )

    table_totals = [
        tables.read_table(warehouse, name).agg(F.array(*aggs).alias("sums"))
        for name, aggs in aggs_by_table.items()
    ]
    return (
        union_sources(*table_totals)
        .select(F.inline("sums").alias("check_name", "side", "total"))
        .groupBy("check_name")
        .pivot("side", _SIDES)
        .agg(F.max("total"))
        .withColumn("balanced", F.col("upstream") == F.col("downstream"))
    )
