"""Tests for the command-line interface."""

import inspect

import pytest

from ledgerloom import cli
from ledgerloom.jobs.contract_edits import ContractLedger
from ledgerloom.jobs.customer_keys import customer_table
from ledgerloom.jobs.late_rankings import ranking_table
from ledgerloom.queries import all_queries
from ledgerloom.sources.csv_files import scan_csv
from ledgerloom.sources.tables import read_input
from ledgerloom.streaming.target_reached import TargetReachedStream
from tests.support.tables import assert_same_rows, query_sql_spec


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys()
    for query in all_queries().values():
        assert list(inspect.signature(query).parameters)[:2] == ["spark", "data_dir"]


def test_query_exports_csv(spark, awkward_dir, folder):
    cli.main(
        [
            "query",
            "audit_sheet_layouts",
            "--data",
            awkward_dir,
            "--csv",
            (folder / "out").path,
        ]
    )
    exported_df = scan_csv(
        spark,
        (folder / "out").path,
        "sheet_kind string, sheet_id long, row_count long, status string",
    )
    assert_same_rows(exported_df, query_sql_spec(awkward_dir, "audit_sheet_layouts"))


def test_stream_ingests_inbox_files(spark, awkward_dir, folder):
    read_input(spark, awkward_dir, "contract_rows").write.parquet(
        (folder / "inbox").path
    )
    command = [
        "stream",
        "target_reached",
        "--inbox",
        (folder / "inbox").path,
        "--folder",
        folder.path,
    ]
    with pytest.raises(SystemExit, match="target_grid"):
        cli.main(command)
    cli.main([*command, "--data", awkward_dir])
    result_df = TargetReachedStream(folder / "inbox", folder).result()
    assert_same_rows(result_df, query_sql_spec(awkward_dir, "stream_target_reached"))


def test_second_load_merges_edits(awkward_dir, folder):
    for load_number in ("1", "2", "1"):
        cli.main(
            [
                "load",
                "contracts",
                "--data",
                awkward_dir,
                "--folder",
                folder.path,
                "--number",
                load_number,
            ]
        )
    assert_same_rows(
        ContractLedger(folder).read(),
        query_sql_spec(awkward_dir, "merge_contract_edits"),
    )


def test_refresh_from_archive_uses_archived_expense_rules(spark, awkward_dir, folder):
    cli.main(
        [
            "refresh",
            "--archive",
            awkward_dir,
            "--warehouse",
            folder.path,
            "--database",
            "archived",
        ]
    )
    tyre_expenses_df = spark.table("archived.expense_statement").filter(
        "nome_despesa = 'Pneus'"
    )
    assert {row.categoria for row in tyre_expenses_df.collect()} == {
        "Custos Variáveis (CPV)"
    }


def test_refresh_rejects_empty_landing_dir_and_conflicting_rules(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    rules_path = tmp_path / "rules.csv"
    landing_dir.mkdir()
    command = [
        "refresh",
        "--landing",
        str(landing_dir),
        "--warehouse",
        str(tmp_path / "warehouse"),
    ]
    with pytest.raises(SystemExit, match="nothing has landed"):
        cli.main(command)

    (landing_dir / "1_1_2025_revenue.csv").write_text("a,b,c,d,e,f,g")
    rules_path.write_text(
        "nome_despesa,categoria\nCRM,Impostos\nCRM,Despesas Comerciais\n"
    )
    with pytest.raises(SystemExit, match="repeated name: 'CRM'"):
        cli.main([*command, "--rules", str(rules_path)])
    assert not (tmp_path / "warehouse" / "tables").exists()
