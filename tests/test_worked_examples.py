"""Tests that compare reports and audits on small synthetic inputs with hand-calculated results."""

from datetime import datetime

import pytest

from ledgerloom.queries import customers, finance, maintenance, quality, sales
from tests.support.tables import assert_same_rows, write_tables


def moment(iso_string):
    return iso_string and datetime.fromisoformat(iso_string)


def make_sale(sale_date, amount, name="Ana", branch=1, **overrides):
    return {
        "branch_id": branch,
        "nome": name,
        "data_venda": sale_date,
        "mes": "1",
        "valor_receita": amount,
        **overrides,
    }


def contract(payment_date, num_instalments, amount, name="Ana", branch=1, **overrides):
    terms = {
        "data_pagamento": moment(payment_date),
        "quantidade_de_vezes": num_instalments,
        "valor_texto": amount,
    }
    return {"branch_id": branch, "nome": name, **terms, **overrides}


def edit(edit_id, day, row_pos, record=None, kind="upsert"):
    metadata = {
        "edit_id": edit_id,
        "edited_at": datetime(2025, 7, day),
        "edit_kind": kind if record else "delete",
    }
    return {**metadata, "row_pos": row_pos, **(record or {"branch_id": 9})}


def grid(sheet_id, rows, branch=1, **overrides):
    return [
        {
            "sheet_id": sheet_id,
            "row_pos": i,
            "branch_id": branch,
            "cells": row,
            **overrides,
        }
        for i, row in enumerate(rows)
    ]


def target_sheet(branch, cash_targets, year="2025"):
    month_rows = [[year, str(month), *targets] for month, targets in cash_targets]
    return grid(
        branch,
        [[], [], ["Ano", "Mês", "1", "2", "1", "2"], *month_rows, ["Total"]],
        branch,
    )


def expense_sheet(sheet_id, labels, expense_rows, marker="TOTAL", **overrides):
    return grid(
        sheet_id,
        [
            [],
            ["DESPESAS", *labels],
            *expense_rows,
            [marker],
            [],
            [],
            [],
            *expense_rows,
            [marker],
        ],
        **overrides,
    )


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes input tables. Rows default to sheet 1 with sequential row positions."""

    def add_default_keys(rows):
        return [
            {"sheet_id": 1, "row_pos": row_pos, **row}
            for row_pos, row in enumerate(rows)
        ]

    return lambda **rows_by_table: write_tables(
        tmp_path, {name: add_default_keys(rows) for name, rows in rows_by_table.items()}
    )


def test_run_rate_with_blank_and_missing_months(spark, tables):
    april = (4, ["4", "8"])
    may = (5, ["5", "10"])
    december = (12, ["12", "24"])
    targets_by_branch = {
        1: [april, may, (5, ["2", "3"]), december],
        2: [april, (5, [None, None]), december],
        3: [april, december],
        4: [april, may, (9, ["9", None])],
        5: [(6, ["6", "7"]), december],
        6: [(1, ["100", "200"]), (12, ["100", "200"])],
        7: [may, december],
    }
    sale_dates = [
        "31/12/2024",
        "1/1/2025",
        "30/4/2025",
        "1/5/2025",
        "31/5/2025",
        "31/5/2025",
        "1/6/2025",
        "?",
    ]
    data_dir = tables(
        target_grid=[
            row
            for branch, targets in targets_by_branch.items()
            for row in target_sheet(branch, targets)
        ],
        revenue_rows=[
            make_sale(sale_date, None, branch=branch)
            for branch in range(1, 7)
            for sale_date in sale_dates
        ],
    )
    assert_same_rows(
        sales.target_run_rate(spark, data_dir).filter("origem = 'cash'").drop("origem"),
        [
            (1, 5, 5, 5, 5, 12, 24, 12.0, 1),
            (2, 5, 4, 2, 4, 12, 24, 6.0, 0),
            (3, 5, 4, 2, 4, 12, 24, 6.0, 0),
            (4, 5, 5, 5, 5, 12, 24, 12.0, 1),
            (5, 5, None, 0, None, 12, 24, None, None),
            (6, 5, 1, 1, 100, 100, 200, 5.0, 0),
            (7, 0, 5, 0, 5, 12, 24, 0.0, 0),
        ],
    )


def test_audit_counts_each_unparseable_cell_once(spark, tables):
    expense_rows = [["Luz", "10", "n/d", None], ["Água", "n/d", "5", "5"]]
    data_dir = tables(
        revenue_rows=[
            make_sale("31/2/2025", "(10,00)"),
            make_sale(None, "(5,5)"),
            make_sale("1/1/2025", None, ano="vinte"),
        ],
        contract_rows=[contract(None, 1, "R$ -"), contract(None, 1, "R$ 1,00")],
        expense_grid=[
            *expense_sheet(1, ["Janeiro", "Set", None], expense_rows),
            *expense_sheet(2, ["Marco", "Set"], []),
            *expense_sheet(3, ["Unfit"], expense_rows, marker="soma"),
        ],
    )
    assert_same_rows(
        quality.audit_unreadable_cells(spark, data_dir),
        [
            ("revenue_rows", "data_venda", "9/9/9", 1, "31/2/2025"),
            ("revenue_rows", "valor_receita", "(9,9)", 2, "(10,00)"),
            ("revenue_rows", "ano", "A", 1, "vinte"),
            ("contract_rows", "valor_texto", "A$ -", 1, "R$ -"),
            ("expense_grid", "mes", "A", 3, "Marco"),
            ("expense_grid", "valor", "A/A", 4, "n/d"),
        ],
    )


def test_edit_impact_attributes_each_version_to_its_branch(spark, tables):
    original = contract("2025-01-10", 2, "50")
    edits = [
        edit(1, 1, 0, contract("2025-01-10", 3, "50", branch=2)),
        edit(2, 1, 1),
        edit(4, 1, 2, contract("2025-01-10", 2, None)),
        edit(3, 1, 2),
        *[edit(5, 1, 3, contract("2025-01-10", 2, "50", name=None))] * 2,
        edit(7, 1, 4),
        edit(6, 2, 4, original),
        edit(8, 1, 10, contract(None, 1, "7")),
        edit(9, 1, 11),
        edit(10, 1, 5, contract(None, 1, "7"), kind="other"),
    ]
    assert_same_rows(
        quality.contract_edit_impact(
            spark, tables(contract_rows=[original] * 6, contract_edits=edits)
        ),
        [
            (1, "moved_out", 1, 100, 0),
            (2, "moved_in", 1, 0, 150),
            (1, "deleted", 1, 100, 0),
            (1, "terms_changed", 1, 100, 0),
            (1, "details_changed", 1, 100, 100),
            (1, "none", 1, 100, 100),
            (1, "added", 1, 0, 7),
            (9, "none", 1, 0, 0),
        ],
    )


def test_history_keeps_all_versions_and_skips_noop_edits(spark, tables):
    ana = contract("2025-01-10", 2, "50")
    bia = contract("2025-01-10", 2, "50", name="Bia")
    edits = [
        edit(9, 1, 0, ana),
        *[edit(8, 2, 0, bia)] * 2,
        edit(1, 3, 0),
        edit(2, 4, 0),
        edit(3, 5, 0, bia),
    ]
    edits += [edit(4, 5, 0, ana), edit(5, 1, 7), edit(6, 2, 7, ana)]
    history = maintenance.contract_history(
        spark, tables(contract_rows=[ana, ana], contract_edits=edits)
    )
    assert_same_rows(
        history.selectExpr(
            "row_pos",
            "version_no",
            "nome",
            "edit_id",
            "day(valid_from)",
            "day(valid_to)",
        ),
        [
            (0, 1, "Ana", None, None, 2),
            (0, 2, "Bia", 8, 2, 3),
            (0, 3, "Bia", 3, 5, 5),
            (0, 4, "Ana", 4, 5, None),
            (1, 1, "Ana", None, None, None),
            (7, 1, "Ana", 6, 2, None),
        ],
    )


def test_sheet_coverage_uses_most_frequent_year(spark, tables):
    data_dir = tables(
        revenue_rows=[
            make_sale("1/1/2025", "1"),
            make_sale("31/12/2025", None),
            make_sale("1/1/2022", "1"),
            make_sale("?", "1"),
        ],
        contract_rows=[
            *[
                contract(payment_date, 1, "1")
                for payment_date in ("2024-12-31", "2025-01-01")
            ],
            contract(None, 1, "1", sheet_id=2),
        ],
        expense_grid=[
            *expense_sheet(1, [], [], ano=None),
            *expense_sheet(2, [], [], ano=2025),
            *expense_sheet(3, [], [], ano=2024, branch=2),
            *expense_sheet(4, [], [], marker="soma", ano=2023),
        ],
        target_grid=target_sheet(1, [(1, ["1"])])
        + target_sheet(2, [(1, ["1"])], year=None),
    )
    expected = [
        (1, 2025, 1, 1, 2, 1, ""),
        (2, 2024, 0, 0, 1, 0, "revenue,contracts,targets"),
    ]
    assert_same_rows(quality.audit_sheet_coverage(spark, data_dir), expected)


def test_renewal_calls_list_customers_with_final_instalment_from_june_to_august(
    spark, tables
):
    # The phone numbers are fictitious.
    rows = [
        contract("2025-05-31", 1, "10", "Ends in May"),
        contract("2025-05-01", 2, None, "Ends in June"),
        contract(
            "2025-01-31",
            8,
            "10",
            "Ends in August",
            whatsapp="(11) 90000-0001",
            vendedor="A",
        ),
        contract(
            "2025-03-01",
            4,
            "20",
            "Ends in August",
            whatsapp="(00) 00000-0000",
            vendedor="B",
        ),
        contract("2025-03-01", 1, "40", "Ends in August", vendedor="C"),
        contract("2025-05-01", 2, "10", "Ends in September"),
        contract("2025-05-01", 5, "10", "Ends in September"),
        contract("2025-05-01", 2, "10", None),
    ]
    assert_same_rows(
        customers.renewal_calls(spark, tables(contract_rows=rows)),
        [
            ("Ends in June", 20250601, 1, None, None, None),
            ("Ends in August", 20250801, 2, 30, "11900000001", "C"),
        ],
    )


def test_customer_abc_class_boundaries(spark, tables):
    amounts = {
        "Ana": "30",
        "Bia": "7,5",
        "Cris": "7,5",
        "Davi": "5",
        "Refund": "-9",
        "Blank": None,
        None: "99",
    }
    data_dir = tables(
        revenue_rows=[
            *(make_sale("1/1/2018", amount, name) for name, amount in amounts.items()),
            make_sale("31/12/2017", "99"),
        ],
        contract_rows=[contract("2030-12-31", 5, "10")],
    )
    expected = [
        ("Ana", 80, 0.0, "A"),
        ("Bia", 7.5, 80.0, "B"),
        ("Cris", 7.5, 80.0, "B"),
        ("Davi", 5, 95.0, "C"),
    ]
    assert_same_rows(customers.customer_abc_classes(spark, data_dir), expected)


def test_sale_matches_at_most_one_refund_on_or_after_sale_date(spark, tables):
    rows = [
        *[
            make_sale("1/1/2025", "-10"),
            make_sale("2/1/2025", "10"),
            make_sale("2/1/2025", "-10"),
        ],
        *[make_sale("3/1/2025", "10"), *[make_sale("4/1/2025", "-10")] * 3],
        *[
            make_sale("1/1/2025", "20", branch=2),
            make_sale("1/1/2025", "20", "Bia"),
            make_sale("2/1/2025", "-20"),
        ],
        *[
            make_sale("1/1/2025", "5", None),
            make_sale("2/1/2025", "-5", None),
            make_sale("?", "-5"),
            make_sale("1/1/2025", None),
        ],
    ]
    expected = [
        (1, "Ana", 10, 20250101, 1, 1),
        (1, "Ana", 10, 20250104, 3, 2),
        (1, "Ana", 20, 20250102, 1, 1),
    ]
    assert_same_rows(
        quality.unmatched_refunds(spark, tables(revenue_rows=rows)), expected
    )


def test_sales_by_weekday_across_year_boundary(spark, tables):
    rows = [
        make_sale("31/12/2024", "10"),
        make_sale("7/1/2025", "10"),
        make_sale("7/1/2025", "20"),
        make_sale("14/1/2025", None),
    ]
    rows += [make_sale("21/1/2025", "99", "Estimativa"), make_sale("1/1/2031", "99")]
    data_dir = tables(
        revenue_rows=rows, contract_rows=[contract("2025-01-05 23:59", 2, None)]
    )
    assert_same_rows(
        sales.sales_by_weekday(spark, data_dir),
        [
            ("cash", 2024, "terça-feira", 1, 1, 10, 10.0),
            ("cash", 2025, "terça-feira", 2, 3, 30, 15.0),
            ("instalment", 2025, "domingo", 1, 1, 0, 0.0),
        ],
    )


def test_month_close_cutoff_is_end_of_first_day_of_next_month(spark, tables):
    arrivals = {
        "10": "2024-03-01 23:59",
        "20": None,
        "70": "2024-03-02 00:00",
        None: "2024-06-01",
    }
    data_dir = tables(
        revenue_rows=[
            make_sale("29/2/2024", amount, received_at=moment(timestamp))
            for amount, timestamp in arrivals.items()
        ],
        contract_rows=[
            contract("2024-02-01", 0, "5", received_at=moment("2024-04-01"))
        ],
    )
    expected = [
        (20240201, "cash", 30, 100, 2, 0.7),
        (20240201, "instalment", 0, 0, 1, None),
    ]
    assert_same_rows(finance.revenue_at_close(spark, data_dir), expected)


def test_audits_include_all_instalments_for_extreme_counts(spark, tables):
    counts = [31_012_025, 999_999_999, 10**14]
    data_dir = tables(
        contract_rows=[
            contract("2025-01-15", count, "2", vendedor="V") for count in counts
        ]
    )
    # From January 2025 there are 72 months to the calendar's end and 95,700 to the end of the year 9999.
    undated = sum(counts) - 3 * 95_700
    outside_calendar = 3 * (95_700 - 72)
    assert_same_rows(
        quality.reconcile_pnl_inputs(spark, data_dir)
        .filter("dataset = 'schedule'")
        .drop("dataset"),
        [
            ("usable", 216, 432),
            ("outside_calendar", outside_calendar, 2 * outside_calendar),
            ("no_date", undated, 2 * undated),
        ],
    )
    assert_same_rows(
        quality.audit_foreign_keys(spark, data_dir)
        .filter("relation LIKE 'payment%'")
        .drop("relation"),
        [
            (
                sum(counts),
                undated,
                outside_calendar,
                outside_calendar // 3,
                20310115,
                99991215,
            )
        ],
    )
    assert_same_rows(
        quality.audit_primary_keys(spark, data_dir),
        [
            ("schedule", id_venda, None, count - 95_700, "null")
            for id_venda, count in enumerate(counts, 1)
        ],
    )


def test_instalment_count_is_null_on_long_overflow(spark, tables):
    data_dir = tables(contract_rows=[contract("9999-12-01", 2**63 - 1, "1")] * 2)
    schedule = (
        quality.reconcile_pnl_inputs(spark, data_dir)
        .filter("dataset = 'schedule'")
        .drop("dataset")
    )
    assert_same_rows(schedule, [("outside_calendar", 2, 2), ("no_date", None, None)])
