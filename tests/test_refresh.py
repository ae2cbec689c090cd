"""Test the refresh end to end, from landing to gold, using small synthetic files and hand-calculated expected results."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerloom import cli
from ledgerloom.jobs import refresh, tables
from ledgerloom.jobs.reconciliation import reconcile_layers
from ledgerloom.jobs.refresh import Refresh
from ledgerloom.plans import silver, targets
from ledgerloom.plans.layouts import CONTRACT_LABELS
from ledgerloom.settings import Calendar, Settings
from ledgerloom.sources.landing import landing_source
from ledgerloom.storage.warehouse import Warehouse
from tests.support.files import make_xlsx_bytes
from tests.support.tables import to_sorted_tuples

SETTINGS = Settings(Calendar(date(2025, 1, 1), date(2025, 5, 31)))
ALL_TABLES = [*tables.BRONZE, *tables.SILVER, *tables.GOLD]

REVENUE = """"Nome
(À vista)",Data,Mes,Ano,Valor Receita,,Faturamento,Valor
Ana,05/01/2025,1,2025,"R$ 1.000,00",,Gateway,"R$ 400,00"
Bia,10/02/2025,2,2025,"R$ 1.500,50",,Gateway,"R$ 500,00"
Estimativa,01/05/2025,5,2025,"R$ 2.000,00",,Gateway,"R$ 600,00"
,,,,,,Gateway,"R$ 700,00"
"""
EXPENSES = """À vista,,,
DESPESAS,Janeiro,Fevereiro,Março
Mecanicos,"R$ 600,00","R$ 700,50","R$ 200,00"
TOTAL,"R$ 600,00","R$ 700,50","R$ 200,00"
,,,
Parcelado,,,
DESPESAS,Janeiro,Fevereiro,Março
CRM,"R$ 100,00","R$ 100,00","R$ 100,00"
TOTAL,"R$ 100,00","R$ 100,00","R$ 100,00"
"""
TARGETS = """Metas,,,,,,
,,À vista,,,Parcelado,
Ano,Mês,Meta 1,Meta 2,,Meta 1,Meta 2
2025,1,1,2,,1,2
,2,2,4,,3,5
,3,3,6,,4,7
Total,,3,6,,4,7
"""
MISNAMED_FILES = {
    "6_1_2025_Revenue.csv": "unknown_kind",
    "7_1_2025_revenue.CSV": "unknown_kind",
    "8_1_2025_revenue (1).csv": "unknown_kind",
    "9_1_2025_finance.xlsx": "kind_not_loaded",
    "receita.csv": "bad_file_name",
}
CONTRACTS = [
    list(CONTRACT_LABELS),
    [45658, "P1", "Ana", "111", 2, "R$ 150,00", "V1"],
    ["31/01/2025", "P1", "Cris", "222", "3", "R$ 100,00", "V2"],
    [45707.5, "P2", "Davi", "333", 1, 350.0, "V1"],
]


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landing")
    for name, text in {
        "1_1_2025_revenue": REVENUE,
        "2_1__expenses": EXPENSES,
        "3_1_2025_targets": TARGETS,
    }.items():
        (landing_dir / f"{name}.csv").write_text(text, encoding="utf-8")
    (landing_dir / "4_1_2025_contracts.xlsx").write_bytes(
        make_xlsx_bytes({"Vendas": CONTRACTS})
    )
    (landing_dir / "5_1_2025_contracts.xlsx").write_bytes(b"<html>Erro</html>")
    for name in MISNAMED_FILES:
        (landing_dir / name).write_text(REVENUE, encoding="utf-8")
    return str(landing_dir)


@pytest.fixture(scope="module")
def run(spark, landing):
    initial_run = Refresh(Warehouse.scratch(spark), settings=SETTINGS)
    refresh.daily_refresh(initial_run, landing_source(spark, landing))
    return initial_run


def collect_metrics(df, *columns):
    """Return one list per column, ordered by date, with non-null values as floats rounded to six decimal places."""
    rows = df.orderBy("id_data").select(*columns).collect()
    return [
        [None if value is None else round(float(value), 6) for value in column]
        for column in zip(*rows)
    ]


def test_bronze_row_counts_and_rejected_files(run):
    assert [run.read(name).count() for name in tables.BRONZE] == [
        2,
        3,
        3,
        4,
        3,
        3,
        3,
        3,
        0,
    ]
    expected_rejections = {"5_1_2025_contracts.xlsx": "not_xlsx", **MISNAMED_FILES}
    assert to_sorted_tuples(
        run.read("unfit_files").select("file_name", "reason")
    ) == sorted(expected_rejections.items())
    assert (run.warehouse.root / "snapshots").names() == sorted(
        tables.BRONZE.keys() - {"bronze_income_statement"}
    )


def test_customer_in_both_units_is_assigned_to_instalment_unit(run):
    assert to_sorted_tuples(run.read("dim_customer"))[:2] == [
        (0, "Ana", "111", "instalment"),
        (1, "Bia", None, "cash"),
    ]


def test_standard_rules_apply_without_a_rule_table(run):
    categories = dict(
        run.read("expense_statement").select("nome_despesa", "categoria").collect()
    )
    assert categories == {
        "Mecanicos": "Custos Variáveis (CPV)",
        "CRM": "Despesas Comerciais",
    }


def test_cash_unit_pnl(run):
    assert collect_metrics(
        run.read("pnl_monthly_cash"), "lucro", "margem_lucro", "evolucao_lucro"
    ) == [
        [400, 800, -200, 0, 0],
        [0.4, 0.533156, None, None, None],
        [0, 1, -1.25, -1, None],
    ]


def test_instalment_unit_pnl_ends_at_last_due_date(run):
    pnl_df = run.read("pnl_monthly_instalment")
    assert dict(
        zip(pnl_df.columns[1:], collect_metrics(pnl_df, *pnl_df.columns[1:]))
    ) == {
        "receita_total": [600, 350, 0],
        "despesas_total": [100, 100, 100],
        "parcelamentos_receber": [250, 600, 100],
        "faturamento_gateway": [400, 500, 0],
        "lucro": [500, 250, 0],
        "margem_lucro": [0.833333, 0.714286, 0],
        "evolucao_lucro": [0, -0.5, 0],
        "lucro_pag": [300, 400, -100],
        "margem_lucro_pag": [0.75, 0.8, 0],
        "evolucao_lucro_pag": [0, 0.333333, -1.25],
    }


def test_consolidated_profit_is_summed_from_units_not_recomputed(run):
    pnl_df = run.read("pnl_monthly_consolidated")
    assert collect_metrics(
        pnl_df, "despesas_total", "lucro", "margem_lucro", "evolucao_lucro"
    ) == [
        [700, 800.5, 300, 0, 0],
        [900, 1050, -200, 0, 0],
        [56.25, 56.741421, None, None, None],
        [None, 16.666667, -119.047619, -100, None],
    ]


def test_seller_rankings(run):
    columns = ["id_data", "id_vendedor", "ranking"]
    monthly_df, month_end_df = (
        run.read(f"seller_ranking_{name}").select(columns)
        for name in ("monthly", "month_end")
    )
    assert to_sorted_tuples(monthly_df) == [
        (20250101, 0, 1),
        (20250101, 1, 1),
        (20250201, 0, 1),
    ]
    assert to_sorted_tuples(month_end_df) == [(20250131, 1, 1), (20250219, 0, 1)]


def test_default_and_corrected_target_attainment(run):
    columns = ["vendas_mes", "vendas_cum", "meta_mes_atingida", "meta_cum_atingida"]
    assert collect_metrics(run.read("target_attainment_instalment"), *columns) == [
        [1, 0, 0],
        [2, 3, 0],
        [1, 0, 0],
        [2, 1, 0],
    ]
    inputs = (
        run.read("fact_targets_instalment"),
        run.read("fact_contracts"),
        "data_primeira_parcela",
    )
    corrected_df = targets.attainment(*inputs, corrected=True)
    assert collect_metrics(corrected_df, *columns) == [
        [2, 1, 0],
        [2, 3, 3],
        [2, 0, 0],
        [2, 1, 0],
    ]


def test_undated_billing_row_becomes_a_forecast(run):
    assert to_sorted_tuples(run.read("forecast_gateway"))[-2:] == [
        (20250501, 600, "realizada"),
        (20250601, 700, "estimada"),
    ]


def test_calendar_dimension_supports_both_locales(spark):
    assert silver.dim_calendar(spark).count() == 4748
    for locale, names in {
        "pt-BR": ("março", "sábado"),
        "en": ("March", "Saturday"),
    }.items():
        row = (
            silver.dim_calendar(spark, Settings(locale=locale))
            .filter("id_data = 20250301")
            .first()
        )
        assert row == (20250301, date(2025, 3, 1), 1, 3, 2025, *names, 1)


def test_cli_refresh_is_idempotent(run, landing, capsys):
    rows_before = {name: to_sorted_tuples(run.read(name)) for name in ALL_TABLES}
    warehouse_args = [
        "--warehouse",
        run.warehouse.root.path,
        "--database",
        run.warehouse.database,
    ]
    cli.main(
        [
            "refresh",
            "--landing",
            landing,
            *warehouse_args,
            "--calendar",
            "2025-01-01/2025-05-31",
        ]
    )
    assert "pnl_monthly_consolidated" in capsys.readouterr().out
    assert len(rows_before) == 35
    assert {
        name: to_sorted_tuples(run.read(name)) for name in ALL_TABLES
    } == rows_before


def test_refresh_without_valid_files_leaves_tables_unchanged(run, tmp_path):
    (tmp_path / "1_1_2025_Revenue.csv").write_text(REVENUE, encoding="utf-8")
    warehouse_args = [
        "--warehouse",
        run.warehouse.root.path,
        "--database",
        run.warehouse.database,
    ]
    with pytest.raises(SystemExit, match="1_1_2025_Revenue.csv: unknown_kind"):
        cli.main(["refresh", "--landing", str(tmp_path), *warehouse_args])
    assert [
        run.read(name).count() for name in ("bronze_cash_sales", "fact_cash_sales")
    ] == [2, 2]


def test_reconciliation_detects_missing_instalment(run):
    schedule_df = silver.payment_schedule(run.read("fact_contracts"))
    tables.publish(
        run.warehouse, "payment_schedule", schedule_df.filter("id_data <> 20250331")
    )
    try:
        unbalanced = to_sorted_tuples(
            reconcile_layers(run.warehouse, SETTINGS).filter("NOT balanced")
        )
    finally:
        tables.publish(run.warehouse, "payment_schedule", schedule_df)
    assert unbalanced == [("contracts_scheduled", 950, 850, False)]


def test_existing_tables_are_readable_from_a_new_catalog_database(spark, run):
    reopened = Warehouse(spark, run.warehouse.root.path, database="reopened")
    assert to_sorted_tuples(reopened.scan_table_name("dim_seller")) == [
        (0, "V1"),
        (1, "V2"),
    ]
    assert (
        reopened.scan_table_name("payment_schedule").filter("ano = 2025").count() == 6
    )


def test_cli_sql_queries_the_star_schema(run, capsys):
    query = "SELECT nome_mes, sum(valor) FROM payment_schedule JOIN dim_calendar USING (id_data) GROUP BY ALL"
    cli.main(
        ["sql", query, "--warehouse", run.warehouse.root.path, "--database", "analyst"]
    )
    assert "|fevereiro|600.00" in capsys.readouterr().out


def test_failed_run_resumes_without_rewriting_finished_tables(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), database="resumed", table_format="orc")
    sheets_df = spark.range(4).selectExpr("id AS sheet_id", "'no_marker' AS reason")
    failing_df = sheets_df.filter(F.assert_true(F.col("sheet_id") < 3).isNull())
    first_stage = {"unfit_expense_sheets": lambda run: sheets_df}

    with pytest.raises(PySparkException):
        Refresh(warehouse, run_id="night").build(
            first_stage, {"unfit_target_sheets": lambda run: failing_df}
        )
    files_before = warehouse.location("unfit_expense_sheets").names()
    resumed_run = Refresh(warehouse, run_id="night")
    resumed_run.build(first_stage, {"unfit_target_sheets": lambda run: sheets_df})

    assert resumed_run.log.finished() == {
        "unfit_expense_sheets": 1,
        "unfit_target_sheets": 2,
    }
    assert warehouse.location("unfit_expense_sheets").names() == files_before
    assert to_sorted_tuples(
        resumed_run.read("unfit_target_sheets")
    ) == to_sorted_tuples(sheets_df)
