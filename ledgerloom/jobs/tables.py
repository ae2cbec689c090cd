"""Warehouse table definitions: schemas and storage options."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ledgerloom.functions.dates import in_calendar, key_year
from ledgerloom.functions.money import MONEY, clean_money, to_money
from ledgerloom.operators.aggregates import union_labelled
from ledgerloom.operators.columns import conform_types
from ledgerloom.plans.finance_files import DATASETS
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.storage.warehouse import Warehouse


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage options.

    Attributes:
        schema: The DDL schema. Data is projected and cast to it on write.
        control: The money column summed as the control total after a load.
        snapshot: Whether to also write a plain Parquet snapshot.
        recreate: Whether each load drops and recreates the table.
        by_year: Whether to partition by the year of `id_data`, added as the column `ano`.
            Rows without a date in the reporting calendar go to the year 0 partition; otherwise every task would
            write a small file for each mistyped year.
    """

    schema: str
    control: str | None = None
    snapshot: bool = False
    recreate: bool = False
    by_year: bool = False


_ROW_POSITION_SCHEMA = "sheet_id bigint, row_pos bigint"
_ENTRIES_TABLE = TableSpec(
    f"{_ROW_POSITION_SCHEMA}, nome string, data_venda date, mes bigint, ano bigint, valor_receita string",
    "valor_receita",
    snapshot=True,
)
_EXPENSE_CELLS_TABLE = TableSpec(
    f"{_ROW_POSITION_SCHEMA}, col_pos int, origem string, ano int, nome_despesa string, mes string, valor string",
    "valor",
    snapshot=True,
)

BRONZE = {
    "bronze_cash_sales": _ENTRIES_TABLE,
    "bronze_cash_forecast": _ENTRIES_TABLE,
    "bronze_gateway_billing": TableSpec(
        f"{_ROW_POSITION_SCHEMA}, data_venda date, valor string", "valor", snapshot=True
    ),
    "bronze_gateway_forecast": TableSpec(
        f"{_ROW_POSITION_SCHEMA}, data_venda string, valor string",
        "valor",
        snapshot=True,
    ),
    "bronze_expenses_cash": _EXPENSE_CELLS_TABLE,
    "bronze_expenses_instalment": _EXPENSE_CELLS_TABLE,
    "bronze_targets": TableSpec(
        f"{_ROW_POSITION_SCHEMA}, branch_id bigint, ano bigint, mes bigint, meta_1_cash bigint, meta_2_cash bigint, "
        "meta_1_instalment bigint, meta_2_instalment bigint, data_meta date",
        snapshot=True,
    ),
    "bronze_contracts": TableSpec(
        "file_id bigint, row_pos bigint, branch_id bigint, data_pagamento date, tipo_produto string, nome string, "
        f"whatsapp string, quantidade_de_vezes bigint, valor_parcela {MONEY}, vendedor string, comentarios string",
        "valor_parcela",
        snapshot=True,
    ),
    "bronze_income_statement": TableSpec(
        f"file_id bigint, row_pos bigint, cod_grupo string, descricao string, valor {MONEY}",
        "valor",
    ),
}

TARGET_METRICS_SCHEMA = (
    "branch_id bigint, id_data int, meta_vendas_1_cum bigint, meta_vendas_2_cum bigint, "
    "meta_vendas_1_mes bigint, meta_vendas_2_mes bigint"
)
_TARGETS_TABLE = TableSpec(
    f"{_ROW_POSITION_SCHEMA}, origem string, {TARGET_METRICS_SCHEMA}"
)
_INSTALMENT_PLAN_SCHEMA = (
    f"num_parcelas bigint, valor_parcela {MONEY}, valor_total {MONEY}, "
    "data_primeira_parcela int, data_ultima_parcela int"
)
_EXPENSES_TABLE = TableSpec(
    f"id_despesa bigint, origem string, categoria string, nome_despesa string, valor {MONEY}, id_data int",
    "valor",
)
_ESTIMATE_COLUMN = "valor_receita_estimativa"
_CASH_FORECAST_TABLE = TableSpec(
    f"id_data int, nome string, {_ESTIMATE_COLUMN} {MONEY}", _ESTIMATE_COLUMN
)

SILVER = {
    "dim_customer": TableSpec(
        "id_cliente bigint, nome_cliente string, whatsapp string, empresa string"
    ),
    "dim_seller": TableSpec("id_vendedor bigint, nome_vendedor string"),
    "dim_calendar": TableSpec(
        "id_data int, data date, dia int, mes int, ano int, nome_mes string, dia_da_semana string, trimestre int"
    ),
    "fact_expenses": _EXPENSES_TABLE,
    "fact_gateway_billing": TableSpec(
        f"id_faturamento bigint, id_data int, valor_faturado {MONEY}", "valor_faturado"
    ),
    "fact_cash_sales": TableSpec(
        f"id_venda bigint, id_cliente bigint, id_data int, valor_venda {MONEY}",
        "valor_venda",
    ),
    "fact_contracts": TableSpec(
        f"id_venda bigint, branch_id bigint, id_cliente bigint, tipo_produto string, id_vendedor bigint, {_INSTALMENT_PLAN_SCHEMA}",
        "valor_total",
    ),
    "fact_seller_daily": TableSpec(
        f"id_vendedor bigint, id_data int, valor_parcela {MONEY}, total_vendas bigint, valor_total {MONEY}",
        "valor_total",
    ),
    "payment_schedule": TableSpec(
        f"id_venda bigint, valor {MONEY}, id_data int", "valor", by_year=True
    ),
    "fact_targets_cash": _TARGETS_TABLE,
    "fact_targets_instalment": _TARGETS_TABLE,
    "fact_cash_forecast": _CASH_FORECAST_TABLE,
    "fact_gateway_forecast": TableSpec(
        f"id_data int, {_ESTIMATE_COLUMN} {MONEY}", _ESTIMATE_COLUMN
    ),
}

PNL_METRICS_SCHEMA = (
    f"id_data int, receita_total {MONEY}, despesas_total {MONEY}, lucro {MONEY}, "
    "margem_lucro double, evolucao_lucro double"
)
ATTAINMENT_METRICS_SCHEMA = (
    "vendas_mes bigint, vendas_cum bigint, meta_cum_atingida int, meta_mes_atingida int"
)
_PNL_TABLE = TableSpec(PNL_METRICS_SCHEMA, "lucro")
_ATTAINMENT_TABLE = TableSpec(
    f"{_ROW_POSITION_SCHEMA}, {TARGET_METRICS_SCHEMA}, {ATTAINMENT_METRICS_SCHEMA}"
)
_SELLER_SALES_SCHEMA = "id_vendedor bigint, id_data int, total_vendas bigint"

GOLD = {
    "pnl_monthly_cash": _PNL_TABLE,
    "pnl_monthly_instalment": TableSpec(
        f"id_data int, receita_total {MONEY}, despesas_total {MONEY}, parcelamentos_receber {MONEY}, "
        f"faturamento_gateway {MONEY}, lucro {MONEY}, margem_lucro double, evolucao_lucro double, "
        f"lucro_pag {MONEY}, margem_lucro_pag double, evolucao_lucro_pag double",
        "lucro",
    ),
    "pnl_monthly_consolidated": _PNL_TABLE,
    "pnl_annual_cash": _PNL_TABLE,
    "pnl_annual_instalment": _PNL_TABLE,
    "expense_statement": _EXPENSES_TABLE,
    "seller_ranking_monthly": TableSpec(
        f"{_SELLER_SALES_SCHEMA}, valor_parcelas_total {MONEY}, ranking int",
        "valor_parcelas_total",
        recreate=True,
    ),
    "seller_ranking_month_end": TableSpec(
        f"{_SELLER_SALES_SCHEMA}, valor_total {MONEY}, ranking int",
        "valor_total",
        recreate=True,
    ),
    "seller_daily_report": TableSpec(
        f"{_SELLER_SALES_SCHEMA}, valor_total {MONEY}, valor_parcela {MONEY}, nome_vendedor string",
        "valor_total",
    ),
    "target_attainment_instalment": _ATTAINMENT_TABLE,
    "target_attainment_cash": _ATTAINMENT_TABLE,
    "forecast_cash": _CASH_FORECAST_TABLE,
    "forecast_gateway": TableSpec(
        f"id_data int, {_ESTIMATE_COLUMN} {MONEY}, sinal string", _ESTIMATE_COLUMN
    ),
}

QUARANTINE = {
    "unfit_files": TableSpec(
        "file_name string, file_id bigint, branch_id bigint, ano int, file_kind string, reason string"
    ),
    "unfit_expense_sheets": TableSpec("sheet_id bigint, reason string"),
    "unfit_target_sheets": TableSpec("sheet_id bigint, reason string"),
}

# Loaded on demand, not by the daily refresh.
ON_DEMAND = {
    "dim_instalment_plan": TableSpec(
        f"id_parcelamento bigint, {_INSTALMENT_PLAN_SCHEMA}"
    ),
    "pnl_annual_consolidated": _PNL_TABLE,
    "fact_lineage": TableSpec(
        f"table_name string, fact_id bigint, {_ROW_POSITION_SCHEMA}, col_pos int, branch_id bigint, origem string, id_data int, "
        f"valor {MONEY}"
    ),
    "contract_history": TableSpec(
        f"{_ROW_POSITION_SCHEMA}, version_no int, branch_id bigint, id_data int, tipo_produto string, nome string, whatsapp string, "
        f"vendedor string, num_parcelas bigint, valor_parcela {MONEY}, edit_id bigint, valid_from timestamp_ntz, "
        "valid_to timestamp_ntz"
    ),
}

_FINANCE_LINES_TABLE = TableSpec(
    "file_id bigint, dataset string, row_pos bigint, col_pos int, branch_id bigint, nome string, data_venda date, "
    f"mes bigint, ano bigint, month_label string, valor {MONEY}",
    "valor",
)
FINANCE = {f"finance_{dataset}": _FINANCE_LINES_TABLE for dataset in DATASETS}

TABLES = {**BRONZE, **SILVER, **GOLD, **QUARANTINE, **ON_DEMAND, **FINANCE}


def publish(
    warehouse: Warehouse, name: str, rows: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite a declared table with `rows` and return the stored table."""
    spec = TABLES[name]
    rows = conform_types(rows, spec.schema)
    write_table = (
        warehouse.recreate_table if spec.recreate else warehouse.overwrite_table
    )
    if spec.by_year:
        partition_year = F.when(
            in_calendar("id_data", settings.calendar), key_year("id_data")
        ).otherwise(0)
        stored_df = write_table(
            name, rows.withColumn("ano", partition_year), ["ano"]
        ).drop("ano")
    else:
        stored_df = write_table(name, rows)
    if spec.snapshot:
        warehouse.write_snapshot(name, stored_df)
    return stored_df


def read_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a table's declared columns directly from its files."""
    schema = TABLES[name].schema
    return conform_types(warehouse.scan_table_path(name, schema), schema)


def control_amount(name: str) -> Column:
    """Return a table's control column as money, parsing bronze string columns, or null if it has none."""
    spec = TABLES[name]
    if spec.control is None:
        return to_money(F.lit(None))
    is_string = StructType.fromDDL(spec.schema)[spec.control].dataType == StringType()
    return clean_money(spec.control) if is_string else F.col(spec.control)


def build_load_report(warehouse: Warehouse, table_names: Iterable[str]) -> DataFrame:
    """Read each table back from storage and report its `row_count` and `control_total` (money column sum)."""

    def compute_metrics(name: str) -> DataFrame:
        total = to_money(F.sum(control_amount(name)))
        return read_table(warehouse, name).agg(
            F.count("*").alias("row_count"), total.alias("control_total")
        )

    return union_labelled(
        "table_name", {name: compute_metrics(name) for name in table_names}
    )
