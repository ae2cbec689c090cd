"""Test refreshing one warehouse from all sources. Synthetic amounts use powers of two so each is traceable in the sums."""

import os
from datetime import datetime

import pytest

from ledgerloom import cli
from ledgerloom.plans.layouts import CONTRACT_LABELS
from ledgerloom.queries import files, layers
from ledgerloom.session import session_options
from ledgerloom.storage.warehouse import LOCATION_OPTION, Warehouse
from tests.support.files import make_csv_text, make_xlsx_bytes
from tests.support.landed import REVENUE_HEADER
from tests.support.tables import assert_same_rows, to_sorted_tuples, write_tables


def revenue(*amounts):
    return [
        REVENUE_HEADER,
        *(["Ana", "05/01/2025", "1", "2025", str(amount)] for amount in amounts),
    ]


def expenses(amount):
    header = ["DESPESAS", "Janeiro"]
    return [
        ["x"],
        header,
        ["Luz", str(amount)],
        ["TOTAL"],
        ["-"],
        ["x"],
        header,
        ["Luz", "1"],
        ["TOTAL"],
    ]


def targets(february_target):
    return [
        ["x"],
        ["x"],
        list("abcdef"),
        ["2025", "2", str(february_target)],
        ["Total"],
    ]


def finance(revenue_amounts, expense_amount):
    return make_xlsx_bytes(
        {"Receita": revenue(*revenue_amounts), "Despesas": expenses(expense_amount)}
    )


def archived(content_column, *file_specs):
    columns = [
        "file_id",
        "branch_id",
        "ano",
        "file_kind",
        "received_at",
        content_column,
    ]
    return [
        dict(zip(columns, [*spec[:4], datetime(2025, 6, spec[4]), spec[5]]))
        for spec in file_specs
    ]


def build_sheet_rows(rows):
    return [
        {"sheet_id": 1, "row_pos": row_pos, "branch_id": 1, **row}
        for row_pos, row in enumerate(rows)
    ]


# Branches 1 (sheet rows), 2 (CSV exports) and 3 (workbooks) all use ID 1. Branch 4 has the same year in two sources.
TABLES = {
    "revenue_rows": build_sheet_rows([dict(zip(REVENUE_HEADER, revenue(1_000)[1]))]),
    "expense_grid": build_sheet_rows({"cells": cells} for cells in expenses(1)),
    "target_grid": build_sheet_rows({"cells": cells} for cells in targets(10)),
    "contract_rows": build_sheet_rows(
        [
            {
                "nome": "Ana",
                "data_pagamento": datetime(2025, 1, 5),
                "quantidade_de_vezes": 1,
                "valor_texto": "100",
            }
        ]
    ),
    "csv_exports": archived(
        "file_text",
        (1, 2, 2025, "targets", 1, make_csv_text(targets(30))),
        (2, 2, 2025, "revenue", 1, make_csv_text(revenue(2_000))),
        (3, 2, 2025, "revenue", 9, make_csv_text(revenue(2_000))),
        (4, 2, 2025, "expenses", 1, make_csv_text(expenses(2))),
        (5, 4, None, "revenue", 5, make_csv_text(revenue(4_000, 4_000))),
        (6, 4, 2025, "expenses", 4, make_csv_text(expenses(16))),
        (7, 4, 2025, "expenses", 9, "<html>Erro</html>"),
    ),
    "workbooks": archived(
        "file_bytes",
        (1, 3, 2025, "finance", 1, finance([4_000], 4)),
        (
            2,
            3,
            2025,
            "contracts",
            1,
            make_xlsx_bytes(
                {"V": [list(CONTRACT_LABELS), [45662, "P", "Ana", "1", 1, 200.0]]}
            ),
        ),
        (3, 4, 2025, "finance", 5, finance([4_000, 12_000], 8)),
    ),
}


@pytest.fixture(scope="module")
def group_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("group"), TABLES)


@pytest.fixture(scope="module")
def warehouse(spark, group_dir, tmp_path_factory):
    with session_options(
        spark, {LOCATION_OPTION: str(tmp_path_factory.mktemp("warehouse"))}
    ):
        report = {
            name: metrics
            for name, *metrics in layers.group_refresh(spark, group_dir).collect()
        }
        assert len(report) == 35 and report["fact_cash_sales"] == [5, 15_000]
        return Warehouse.of_session(spark)


def test_consolidated_pnl_includes_branches_from_every_source(warehouse):
    january_df = warehouse.scan_table_name("pnl_monthly_consolidated").filter(
        "id_data = 20250101"
    )
    assert to_sorted_tuples(
        january_df.select("receita_total", "despesas_total", "lucro")
    ) == [(15_300, 19, 15_281)]


def test_sheet_ids_do_not_collide_and_customers_are_deduplicated_by_name(warehouse):
    assert to_sorted_tuples(
        warehouse.scan_table_name("fact_targets_cash").select("meta_vendas_1_mes")
    ) == [(10,), (30,)]
    assert to_sorted_tuples(warehouse.scan_table_name("dim_customer")) == [
        (0, "Ana", "1", "instalment")
    ]


def test_rejected_files_are_recorded_with_a_reason(warehouse):
    assert dict(
        warehouse.scan_table_name("unfit_files").select("file_name", "reason").collect()
    ) == {
        "3_2_2025_revenue.csv": "resent",
        "6_4_2025_expenses.csv": "expenses_superseded",
        "7_4_2025_expenses.csv": "bad_header",
        "3_4_2025_finance.xlsx": "revenue_superseded",
    }


def test_reconciles_csv_and_workbook_sources_for_a_branch(spark, group_dir):
    assert_same_rows(
        files.reconcile_finance_sources(spark, group_dir)
        .filter("branch_id = 4")
        .drop("branch_id"),
        [
            (2025, "cash_sales", 20250101, 2, 2, 1, 8_000, 16_000, 8_000),
            (2025, "expenses_cash", 20250101, 1, 1, 0, 16, 8, -8),
            (2025, "expenses_instalment", 20250101, 1, 1, 1, 1, 1, 0),
        ],
    )


def test_newer_landing_file_supersedes_older_file(spark, group_dir, tmp_path):
    (landing := tmp_path / "landing").mkdir()
    (landing / "1_2_2025_finance.xlsx").write_bytes(finance([4_000], 4))
    (landing / "1_2_2025_revenue.csv").write_text(make_csv_text(revenue(2_000)))
    os.utime(landing / "1_2_2025_revenue.csv", (0, 0))
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--database",
        "whole_group",
    ]
    cli.main(
        ["refresh", "--data", group_dir, "--landing", str(landing), *warehouse_args]
    )
    assert to_sorted_tuples(
        spark.table("whole_group.fact_cash_sales").select("valor_venda")
    ) == [(1_000,), (4_000,)]
