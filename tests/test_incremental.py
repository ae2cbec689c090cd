"""Test that incremental tables stay correct when updates are replayed, out of order or interrupted."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ledgerloom.jobs import customer_keys
from ledgerloom.jobs.contract_edits import ContractLedger
from ledgerloom.operators.aggregates import sum_series
from ledgerloom.queries.books import QueryContext
from ledgerloom.sources.tables import literal_table
from ledgerloom.storage.incremental import IncrementalTable
from ledgerloom.storage.journal import KeyedJournal
from ledgerloom.streaming.revenue_files import RevenueFilesStream
from tests.support.tables import assert_same_rows, query_sql_spec, to_sorted_tuples

SCHEMA = "name string, month int, sold bigint"


@pytest.fixture
def books(spark, awkward_dir):
    return QueryContext(spark, awkward_dir)


@pytest.fixture
def table(spark, folder):
    incremental_table = IncrementalTable(
        folder, SCHEMA, ["name", "month"], partition="month"
    )
    incremental_table.load(
        literal_table(spark, [("a", 1, 10), ("a", 2, 20), (None, 2, 30)], SCHEMA)
    )
    return incremental_table


def get_partition_files(table, partition):
    return [path for path in table.read().inputFiles() if f"/{partition}/" in path]


def test_upsert_rewrites_only_affected_partitions(spark, table):
    files_before = get_partition_files(table, "month=1")
    table.upsert("first", literal_table(spark, [(None, 2, 5), ("b", 3, 1)], SCHEMA))
    assert to_sorted_tuples(table.read()) == [
        (None, 2, 5),
        ("a", 1, 10),
        ("a", 2, 20),
        ("b", 3, 1),
    ]
    assert get_partition_files(table, "month=1") == files_before != []


def test_accumulate_is_idempotent_per_change_id(spark, table):
    for change_id in ["first", "first", "second", "first"]:
        table.accumulate(change_id, literal_table(spark, [("a", 1, 1)], SCHEMA))
    assert to_sorted_tuples(table.read().filter("month = 1")) == [("a", 1, 12)]


def test_next_change_recovers_interrupted_partition_overwrite(
    spark, table, monkeypatch
):
    replace_partitions = IncrementalTable._replace_partitions

    def fail_after_partial_write(self, df):
        replace_partitions(self, df.filter("name = 'a'"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(IncrementalTable, "_replace_partitions", fail_after_partial_write)
        table.accumulate("first", literal_table(spark, [("a", 2, 1)], SCHEMA))
    table.accumulate("second", literal_table(spark, [("a", 1, 1)], SCHEMA))
    assert to_sorted_tuples(table.read()) == [(None, 2, 30), ("a", 1, 11), ("a", 2, 21)]


@pytest.mark.parametrize("compacted_after", [[], ["new", "again"]])
def test_merge_handles_out_of_order_and_duplicate_edits(books, folder, compacted_after):
    ledger = ContractLedger(folder)
    edits_df = books.table("contract_edits")
    with pytest.raises(RuntimeError, match="no contracts"):
        ledger.merge("too early", edits_df)
    ledger.load(books.table("contract_rows"))
    for load_id, days in {"new": [3, 4], "old": [1, 2], "again": [2, 3]}.items():
        ledger.merge(load_id, edits_df.filter(F.dayofmonth("edited_at").isin(days)))
        if load_id in compacted_after:
            ledger.compact()
    assert_same_rows(
        ledger.read(), query_sql_spec(books.data_dir, "merge_contract_edits")
    )


def test_merging_edits_to_every_sheet_does_not_rewrite_base_files(books, folder):
    ledger = ContractLedger(folder)
    contracts_df = books.table("contract_rows")
    ledger.load(contracts_df)
    base_files = set(ledger.read().inputFiles())
    first_rows_df = contracts_df.groupBy("sheet_id").agg(
        F.min("row_pos").alias("row_pos")
    )
    edit_columns = {
        "edit_id": F.col("sheet_id"),
        "edited_at": F.lit("2025-07-01"),
        "edit_kind": F.lit("delete"),
    }
    ledger.merge(
        "july",
        contracts_df.join(first_rows_df, first_rows_df.columns).withColumns(
            edit_columns
        ),
    )
    assert base_files < set(ledger.read().inputFiles())
    ledger.compact()
    assert all("/base/" in path for path in ledger.read().inputFiles())
    assert ledger.read().count() == contracts_df.count() - first_rows_df.count()


def test_journal_lookup_reads_compacted_levels_instead_of_every_batch(spark, folder):
    journal = KeyedJournal(
        folder, SCHEMA, ["name"], compact=lambda df: sum_series(["name", "month"], df)
    )
    batch_df = literal_table(spark, [("a", 1, 1), (None, 1, 2), ("b", 1, 3)], SCHEMA)
    for batch_id in [0, 1, 2, 3, 3, 4, 5, 6, 7, 7, 8]:
        journal.record(batch_id, batch_df)
    history_df = journal.rows_with_keys(batch_df.filter("sold < 3"), before=9)
    assert {path.split("/")[-2] for path in history_df.inputFiles()} == {
        "level-0",
        "level-3",
    }
    assert to_sorted_tuples(history_df) == [
        (None, 1, 2),
        (None, 1, 16),
        ("a", 1, 1),
        ("a", 1, 8),
    ]


def test_customer_ids_are_stable_and_reloads_are_idempotent(books, folder):
    table = customer_keys.customer_table(folder)
    snapshots = []
    for load_id, sheet_id in enumerate([1, 2, 0, 0], start=1):
        source_dfs = [
            books.table(name).filter(F.col("sheet_id") == sheet_id)
            for name in ("contract_rows", "revenue_rows")
        ]
        customer_keys.extend_customers(table, load_id, *source_dfs)
        snapshots.append(to_sorted_tuples(table.read()))

    assert [row[0] for row in snapshots[-1]] == list(range(len(snapshots[-1])))
    assert all(
        [row[:2] for row in snapshot]
        == [row[:2] for row in snapshots[-1][: len(snapshot)]]
        for snapshot in snapshots
    )
    assert snapshots[-1] == snapshots[-2] != snapshots[-3]


def fail_and_replay_batch(stream_cls, folder):
    """Fail a micro-batch after its writes but before the checkpoint commit, then restart the stream to replay it."""

    class FailingStream(stream_cls):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise InterruptedError

    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        FailingStream(folder / "inbox", folder).catch_up()
    stream_cls(folder / "inbox", folder).catch_up()


def test_resent_files_are_deduplicated_per_branch(spark, folder, tmp_path):
    # Synthetic CSV export; the second file is a deliberately truncated copy.
    csv_text = (
        'Nome,Data,Mes,Ano,Receita,Canal,Valor\nAna,05/01/2025,1,2025,"R$ 10,00"\n'
    )
    stream = RevenueFilesStream(folder / "inbox", folder)
    stream.catch_up()
    (tmp_path / "inbox" / "1_1_2025_revenue.csv").write_text(csv_text)
    (tmp_path / "inbox" / "2_1_2025_revenue.csv").write_text(csv_text[:-4])
    fail_and_replay_batch(RevenueFilesStream, folder)
    for name, text in {
        "3_1_2025": csv_text,
        "4_2_2025": csv_text,
        "5_1_2025": csv_text + "\n",
    }.items():
        (tmp_path / "inbox" / f"{name}_revenue.csv").write_text(text)
    for name, text in {
        "6_1__revenue": csv_text[:-4],
        "7_1__Revenue": csv_text,
        "8_1__targets": csv_text,
    }.items():
        (tmp_path / "inbox" / f"{name}.csv").write_text(text)
    stream.catch_up()

    assert to_sorted_tuples(stream.result()) == [
        (1, 20250101, 2, 20),
        (2, 20250101, 1, 10),
    ]
    rejected_df = spark.read.parquet((folder / "unfit_files").path).select(
        "file_id", "reason"
    )
    assert to_sorted_tuples(rejected_df) == [
        (2, "not_csv"),
        (6, "not_csv"),
        (7, "unknown_kind"),
    ]
