"""Tests for the warehouse tables that queries write as side effects, and for reconciliation of report totals."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerloom.queries import bronze, files, finance, quality, sales, silver
from ledgerloom.sources.tables import read_input
from ledgerloom.storage.scratch import scratch_folder
from ledgerloom.storage.warehouse import LOCATION_OPTION, Warehouse
from tests.support.files import parse_xlsx_tabs
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    query_sql_spec,
    to_sorted_tuples,
    write_tables,
)


@pytest.fixture
def warehouse(spark, configure, tmp_path):
    configure({LOCATION_OPTION: str(tmp_path)})
    return Warehouse.of_session(spark)


@pytest.mark.parametrize(
    ("validate", "table"),
    [
        (quality.validate_contracts, "contract_rows"),
        (quality.validate_revenue_rows, "revenue_rows"),
    ],
)
def test_every_row_is_quarantined_or_accepted_unchanged(
    spark, awkward_dir, warehouse, validate, table
):
    invalid_keys = validate(spark, awkward_dir).select("sheet_id", "row_pos").distinct()
    quarantined_df, accepted_df = (
        warehouse.scan_table_name(f"{table}_{suffix}")
        for suffix in ("quarantine", "accepted")
    )
    stored_df = accepted_df.unionByName(quarantined_df.drop("reasons"))
    source_df = read_input(spark, awkward_dir, table)

    assert (
        stored_df.exceptAll(source_df).isEmpty()
        and source_df.exceptAll(stored_df).isEmpty()
    )
    assert_same_rows(quarantined_df.select("sheet_id", "row_pos"), invalid_keys)


@pytest.mark.parametrize(
    ("load", "kind", "table"),
    [
        (bronze.bronze_expenses, "expenses", "unfit_expense_sheets"),
        (bronze.bronze_targets, "targets", "unfit_target_sheets"),
    ],
)
def test_invalid_sheets_are_quarantined_with_reason(
    spark, awkward_dir, warehouse, load, kind, table
):
    load(spark, awkward_dir)
    invalid_sheets_sql = f"""
        SELECT sheet_id, status AS reason FROM {{}}
        WHERE sheet_kind = '{kind}' AND status IN ('bad_header', 'no_marker')"""
    assert_same_rows(
        warehouse.scan_table_name(table),
        query_sql_spec(awkward_dir, "audit_sheet_layouts", invalid_sheets_sql),
    )


def test_cell_scan_quarantines_only_unreadable_workbooks(spark, awkward_dir, warehouse):
    files.scan_workbook_cells(spark, awkward_dir)
    workbooks = read_rows(awkward_dir, "workbooks")
    corrupt_files = [
        (file["file_id"], "not_xlsx")
        for file in workbooks
        if parse_xlsx_tabs(file["file_bytes"]) is None
    ]
    assert_same_rows(
        warehouse.scan_table_name("unfit_files").select("file_id", "reason"),
        corrupt_files,
    )


def test_reload_overwrites_table_and_snapshot(
    spark, sample_dir, awkward_dir, warehouse
):
    for data_dir in (sample_dir, awkward_dir):
        bronze.bronze_gateway_billing(spark, data_dir)
    expected = query_sql_spec(awkward_dir, "bronze_gateway_billing")
    assert_same_rows(spark.table("ledgerloom.bronze_gateway_billing"), expected)
    assert_same_rows(
        spark.read.parquet(
            (warehouse.root / "snapshots" / "bronze_gateway_billing").path
        ),
        expected,
    )


def test_warehouses_with_same_database_name_are_isolated(spark, tmp_path):
    first, second = (
        Warehouse(spark, str(tmp_path / name), database="shared_name")
        for name in ("um é", "dois")
    )
    first.overwrite_table("numbers", spark.range(1))
    second.overwrite_table("numbers", spark.range(2))
    assert [
        warehouse.scan_table_name("numbers").count() for warehouse in (first, second)
    ] == [1, 2]
    assert (
        second.scan_table_name("numbers").select("shared_name.numbers.id").count() == 2
    )


@pytest.mark.parametrize(
    "replace", [Warehouse.overwrite_table, Warehouse.recreate_table]
)
def test_failed_write_preserves_existing_rows(spark, warehouse, replace):
    replace(warehouse, "numbers", spark.range(2))
    with pytest.raises(PySparkException):
        replace(
            warehouse,
            "numbers",
            spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()),
        )
    assert (
        to_sorted_tuples(spark.table("ledgerloom.numbers"))
        == to_sorted_tuples(warehouse.scan_table_path("numbers"))
        == [(0,), (1,)]
    )
    for num_rows in (3, 4):
        replace(warehouse, "numbers", spark.range(num_rows))
        assert spark.table("ledgerloom.numbers").count() == num_rows


def test_overwrite_can_change_table_format(spark, tmp_path):
    for num_rows, table_format in enumerate(["parquet", "orc"], start=1):
        Warehouse(spark, str(tmp_path), "reformatted", table_format).overwrite_table(
            "numbers", spark.range(num_rows)
        )
        assert len(spark.table("reformatted.numbers").collect()) == num_rows


def test_query_cleans_up_everything_except_output_table(spark, awkward_dir):
    scratch_root = scratch_folder(spark, "anything") / ".."
    dirs_before = scratch_root.names()
    databases_before = spark.catalog.listDatabases()
    stored_df = silver.fact_contracts(spark, awkward_dir)
    assert [
        name.split("-")[0] for name in scratch_root.names() if name not in dirs_before
    ] == ["warehouse"]
    assert spark.catalog.listDatabases() == databases_before
    assert_same_rows(stored_df, query_sql_spec(awkward_dir, "fact_contracts"))


def test_rejects_path_traversal_in_table_name(warehouse):
    with pytest.raises(ValueError, match="identifier"):
        warehouse.location("../elsewhere")


def test_payouts_sum_to_monthly_pool(spark, sample_dir):
    monthly_totals = to_sorted_tuples(
        sales.seller_profit_share(spark, sample_dir)
        .groupBy("id_data", "pool")
        .agg(F.sum("payout"))
    )
    assert monthly_totals and all(
        total_payout == pool for _, pool, total_payout in monthly_totals
    )


def test_maturity_bands_sum_to_outstanding_receivables(spark, sample_dir):
    band_totals = (
        finance.receivables_maturity(spark, sample_dir)
        .groupBy("branch_id")
        .sum("instalments", "outstanding")
    )
    outstanding_df = finance.receivables_outstanding(spark, sample_dir).filter(
        "id_data = 20250501"
    )
    assert_same_rows(
        band_totals,
        outstanding_df.select("branch_id", "instalments_left", "outstanding"),
    )


def test_decimal_sum_overflow_is_null_and_ranks_last(spark, tmp_path):
    base_row = {
        "sheet_id": 1,
        "branch_id": 1,
        "data_pagamento": datetime(2025, 1, 5),
        "quantidade_de_vezes": 1,
    }
    seller_amounts = [("A", "9" * 16), ("A", "9" * 16), ("B", "1")]
    rows = [
        {**base_row, "row_pos": i, "vendedor": seller, "valor_texto": amount}
        for i, (seller, amount) in enumerate(seller_amounts)
    ]
    ranking = sales.seller_ranking_monthly(
        spark, write_tables(tmp_path, {"contract_rows": rows})
    )
    assert to_sorted_tuples(ranking) == [
        (0, 20250101, 2, None, 2),
        (1, 20250101, 1, 1, 1),
    ]
