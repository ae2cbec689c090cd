"""Check queries on landed files against the pure-Python reference implementation."""

from collections import Counter, defaultdict
from itertools import count

import pytest

from ledgerloom.jobs import tables
from ledgerloom.plans.finance_files import DATASETS
from ledgerloom.queries import bronze, files, finance, layers, streams
from tests.support.files import NumericCell
from tests.support.landed import (
    REVENUE_HEADER,
    LandedFiles,
    get_or_default,
    build_grid_rows,
    has_valid_layout,
    parse_amount,
    deduplicate_labels,
    revenue_rows,
    total,
    parse_int,
)
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    query_sql_spec,
    write_tables,
)

HEADER_ROWS = {"revenue": 0, "expenses": 1, "targets": 2}


@pytest.fixture(scope="module")
def landed(data_dir):
    return LandedFiles(data_dir)


@pytest.fixture(scope="module")
def sheets_dir(landed, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("sheets"), landed.row_tables())


def test_scan_revenue_csv(spark, data_dir, landed):
    columns = ["sheet_id", "row_pos", *REVENUE_HEADER]
    expected = [
        [row[column] for column in columns]
        for row in landed.row_tables()["revenue_rows"]
    ]
    assert_same_rows(files.scan_revenue_csv(spark, data_dir), expected)


def test_scan_csv_grid(spark, data_dir, landed):
    expected = []
    for file, rows in landed.exports:
        if rows and file["file_kind"] in ("expenses", "targets"):
            header_pos = HEADER_ROWS[file["file_kind"]]
            for row_pos in range(header_pos + 1, len(rows)):
                cells = enumerate(
                    zip(deduplicate_labels(rows[header_pos]), rows[row_pos])
                )
                expected += [
                    (file["file_id"], row_pos, i, name, text)
                    for i, (name, text) in cells
                    if name and text
                ]
    assert_same_rows(files.scan_csv_grid(spark, data_dir), expected)


def test_sanitize_headers(spark, data_dir, landed):
    underscore_map = str.maketrans(dict.fromkeys(" \n\t,;{}()=", "_"))
    counts = Counter(
        (kind, position, label.translate(underscore_map))
        for file, rows in landed.exports
        if rows and (kind := file["file_kind"]) in HEADER_ROWS
        for position, label in enumerate(
            deduplicate_labels(
                [cell for cell in get_or_default(rows, HEADER_ROWS[kind], []) if cell]
            )
        )
    )
    assert_same_rows(
        files.sanitize_headers(spark, data_dir),
        [(*key, count) for key, count in counts.items()],
    )


def test_scan_workbook_cells(spark, data_dir, landed):
    expected = [
        (
            file["file_id"],
            tab_pos,
            name,
            row_pos,
            i,
            *((None, float(cell)) if isinstance(cell, NumericCell) else (cell, None)),
        )
        for file, tabs in landed.workbooks
        for tab_pos, (name, rows) in enumerate(tabs.items())
        for row_pos, row in enumerate(rows)
        for i, cell in enumerate(row)
        if cell
    ]
    assert_same_rows(files.scan_workbook_cells(spark, data_dir), expected)


def test_bronze_contracts(spark, data_dir, landed):
    assert_same_rows(bronze.bronze_contracts(spark, data_dir), landed.contracts())


def test_bronze_income_statement(spark, data_dir, landed):
    expected = [(file["file_id"], *rest) for file, *rest in landed.budget()]
    assert_same_rows(bronze.bronze_income_statement(spark, data_dir), expected)


def test_ingest_finance_workbooks(spark, data_dir, landed, tmp_path):
    valid_workbooks = landed.fit_finance_workbooks()
    rows_by_table = {
        "revenue_rows": [
            row
            for file, tabs in valid_workbooks
            for row in revenue_rows(file, tabs["Receita"])
        ],
        "expense_grid": [
            row
            for file, tabs in valid_workbooks
            for row in build_grid_rows(file, tabs["Despesas"])
        ],
    }
    tables_dir = write_tables(tmp_path, rows_by_table)
    amounts = defaultdict(list)
    for row in query_sql_spec(tables_dir, "entries").to_pylist():
        amounts[
            row["sheet_id"],
            "estimates" if row["nome"] == "Estimativa" else "cash_sales",
        ].append(row["amount"])
    for row in query_sql_spec(tables_dir, "billing").to_pylist():
        amounts[row["sheet_id"], "billing"].append(row["billed"])
    for row in query_sql_spec(tables_dir, "expenses").to_pylist():
        amounts[row["sheet_id"], f"expenses_{row['origem']}"].append(row["amount"])
    keys = [
        (file["file_id"], dataset)
        for file, _ in valid_workbooks
        for dataset in DATASETS
    ]
    expected = [(*key, len(amounts[key]), total(amounts[key])) for key in keys]
    assert_same_rows(files.ingest_finance_workbooks(spark, data_dir), expected)


def build_finance_rows(tables_dir, revenue_sheets, expense_sheets):
    """Yield the expected `finance_workbook_rows` rows for these sheets, each with its sale date or booking month."""
    rows_by_table = {
        "revenue_rows": [
            row for sheet in revenue_sheets for row in revenue_rows(*sheet)
        ],
        "expense_grid": [
            row for sheet in expense_sheets for row in build_grid_rows(*sheet)
        ],
    }
    tables_dir = write_tables(tables_dir, rows_by_table)

    def make_record(row, dataset, *cells):
        return (
            row["sheet_id"],
            dataset,
            row["row_pos"],
            row.get("col_pos"),
            row["branch_id"],
            *cells,
        )

    for row in query_sql_spec(tables_dir, "entries").to_pylist():
        kind = "estimates" if row["nome"] == "Estimativa" else "cash_sales"
        sale_date = row["sold"]
        yield make_record(
            row,
            kind,
            row["nome"],
            sale_date,
            parse_int(row["mes"]),
            parse_int(row["ano"]),
            None,
            row["amount"],
        ), sale_date
        if row["valor"] is not None:
            yield make_record(
                row, "billing", None, sale_date, None, None, None, row["billed"]
            ), sale_date
    for row in query_sql_spec(tables_dir, "expenses").to_pylist():
        cells = row["nome_despesa"], None, None, row["ano"], row["mes"], row["amount"]
        yield make_record(row, f"expenses_{row['origem']}", *cells), row["booked"]


def get_finance_sheets(workbooks):
    return [
        [(file, tabs[name]) for file, tabs in workbooks]
        for name in ("Receita", "Despesas")
    ]


def deduplicate_files(parsed_files):
    unique_files = {}
    for file, content in sorted(parsed_files, key=lambda entry: entry[0]["file_id"]):
        unique_files.setdefault(
            (file["branch_id"], file.get("file_text"), file.get("file_bytes")),
            (file, content),
        )
    return list(unique_files.values())


def test_finance_workbook_rows(spark, data_dir, landed, tmp_path):
    expected = [
        record
        for record, _ in build_finance_rows(
            tmp_path, *get_finance_sheets(landed.fit_finance_workbooks())
        )
    ]
    assert_same_rows(files.finance_workbook_rows(spark, data_dir), expected)


def test_reconcile_finance_sources(spark, data_dir, landed, tmp_path):
    exports = [
        deduplicate_files(landed.fit_exports(kind)) for kind in ("revenue", "expenses")
    ]
    groups = defaultdict(lambda: ([], []))
    for source_index, sheets in enumerate(
        [exports, get_finance_sheets(deduplicate_files(landed.fit_finance_workbooks()))]
    ):
        year_by_file_id = {
            file["file_id"]: file["ano"] or 2025
            for sheet_group in sheets
            for file, _ in sheet_group
        }
        for (
            file_id,
            dataset,
            _,
            _,
            branch_id,
            name,
            *_,
            amount,
        ), entry_date in build_finance_rows(tmp_path / str(source_index), *sheets):
            month_key = (
                entry_date and entry_date.year * 10000 + entry_date.month * 100 + 1
            )
            groups[branch_id, year_by_file_id[file_id], dataset, month_key][
                source_index
            ].append((entry_date, name, amount))
    expected = []
    for key, rows_by_source in groups.items():
        sums = [sum(amount or 0 for *_, amount in rows) for rows in rows_by_source]
        matched_count = (
            Counter(rows_by_source[0]) & Counter(rows_by_source[1])
        ).total()
        expected.append(
            (*key, *map(len, rows_by_source), matched_count, *sums, sums[1] - sums[0])
        )
    assert_same_rows(files.reconcile_finance_sources(spark, data_dir), expected)


def test_budget_vs_actual_expenses(spark, data_dir, landed, sheets_dir):
    budget_amounts = defaultdict(list)
    actual_amounts = defaultdict(list)
    for file, _, _, name, amount in landed.budget():
        if name and amount and amount < 0:
            budget_amounts[file["branch_id"], file["ano"] or 2025, name].append(-amount)
    for row in query_sql_spec(sheets_dir, "expenses").to_pylist():
        if row["booked"] and row["nome_despesa"]:
            actual_amounts[row["branch_id"], row["ano"], row["nome_despesa"]].append(
                row["amount"]
            )
    sums = [
        (key, total(budget_amounts[key]), total(actual_amounts[key]))
        for key in {*budget_amounts, *actual_amounts}
    ]
    expected = [
        (*key, budget, actual, None if None in (budget, actual) else actual - budget)
        for key, budget, actual in sums
    ]
    assert_same_rows(finance.budget_vs_actual_expenses(spark, data_dir), expected)


def test_stream_revenue_files(spark, data_dir, landed, tmp_path):
    unique_exports = {
        (file["branch_id"], file["file_text"]): (file, rows)
        for file, rows in landed.fit_exports("revenue")
    }
    tables_dir = write_tables(
        tmp_path,
        {
            "revenue_rows": [
                row for sheet in unique_exports.values() for row in revenue_rows(*sheet)
            ]
        },
    )
    monthly_sql = """
        SELECT branch_id, strftime(sold, '%Y%m01')::INTEGER AS id_data, count(*) AS total_vendas,
               coalesce(sum(amount), 0) AS receita_total
        FROM {} GROUP BY ALL"""
    assert_same_rows(
        streams.stream_revenue_files(spark, data_dir),
        query_sql_spec(tables_dir, "purchases", monthly_sql),
    )


def test_extract_bronze(spark, data_dir, landed, sheets_dir):
    def query_amounts(relation, column, predicate="true"):
        cells = query_sql_spec(
            sheets_dir, relation, f"SELECT {column} FROM {{}} WHERE {predicate}"
        )
        return [parse_amount(cell) for cell in cells.column(0).to_pylist()]

    amounts = {
        "bronze_cash_sales": query_amounts("bronze_cash_sales", "valor_receita"),
        "bronze_cash_forecast": query_amounts("bronze_cash_forecast", "valor_receita"),
        "bronze_gateway_billing": query_amounts("bronze_gateway_billing", "valor"),
        "bronze_gateway_forecast": query_amounts("bronze_gateway_forecast", "valor"),
        "bronze_expenses_cash": query_amounts(
            "bronze_expenses", "valor", "origem = 'cash'"
        ),
        "bronze_expenses_instalment": query_amounts(
            "bronze_expenses", "valor", "origem = 'instalment'"
        ),
        "bronze_targets": query_amounts("bronze_targets", "NULL"),
        "bronze_contracts": [record[8] for record in landed.contracts()],
        "bronze_income_statement": [record[-1] for record in landed.budget()],
    }
    expected = [(name, len(values), total(values)) for name, values in amounts.items()]
    assert_same_rows(layers.extract_bronze(spark, data_dir), expected)


def load_group_sheets(data_dir):
    """Return the files selected for loading and all group sheets as row tables. File IDs are reassigned to avoid collisions."""
    landed = LandedFiles(data_dir)
    submissions = defaultdict(list)
    for kind in ("revenue", "expenses", "targets"):
        for file, rows in deduplicate_files(landed.fit_exports(kind)):
            submissions[file["branch_id"], file["ano"] or 2025, kind].append(
                (file["received_at"], True, file, rows)
            )
    for file, tabs in deduplicate_files(landed.fit_finance_workbooks()):
        for kind, tab in {"revenue": "Receita", "expenses": "Despesas"}.items():
            submissions[file["branch_id"], file["ano"] or 2025, kind].append(
                (file["received_at"], False, file, tabs[tab])
            )
    file_ids = count(10**15)
    landed.exports = [
        ({**file, "file_id": next(file_ids), "file_kind": kind}, rows)
        for (*_, kind), candidates in submissions.items()
        for _, is_export, file, rows in candidates
        if is_export == max(candidate[:2] for candidate in candidates)[1]
    ]
    workbooks_by_kind = [
        [entry for entry in landed.workbooks if entry[0]["file_kind"] == k]
        for k in ("contracts", "statement")
    ]
    landed.workbooks = [
        ({**file, "file_id": next(file_ids)}, tabs)
        for workbooks in workbooks_by_kind
        for file, tabs in deduplicate_files(workbooks)
    ]
    rows_by_table = {
        name: rows + read_rows(data_dir, name)
        for name, rows in landed.row_tables().items()
    }
    return landed, {**rows_by_table, "expense_rules": landed.rules}


def test_audit_landed_files(spark, data_dir, landed):
    audit_by_name = {
        row.file_name: row
        for row in files.audit_landed_files(spark, data_dir).collect()
    }
    assert len(audit_by_name) == len(landed.exports) + len(landed.workbooks)
    csv_audit_by_id = {
        row.file_id: row for name, row in audit_by_name.items() if name.endswith(".csv")
    }
    original_ids = {}
    for file, rows in sorted(landed.exports, key=lambda export: export[0]["file_id"]):
        original_id = original_ids.setdefault(
            (file["branch_id"], file["file_kind"], file["file_text"]), file["file_id"]
        )
        audit_row = csv_audit_by_id[file["file_id"]]
        assert audit_row.copy_of == (
            None if original_id == file["file_id"] else original_id
        )
        assert (
            audit_row.status == ("ok" if audit_row.copy_of is None else "resent")
        ) == has_valid_layout(file["file_kind"], rows)
    valid_finance_ids = {
        row.file_id
        for row in audit_by_name.values()
        if row.file_kind == "finance" and row.status in ("ok", "resent")
    }
    assert valid_finance_ids == {
        file["file_id"] for file, _ in landed.fit_finance_workbooks()
    }


def test_budget_by_account(spark, data_dir, landed):
    amounts = defaultdict(list)
    for file, _, account_code, _, amount in landed.budget():
        parts = account_code.split(".") if account_code and amount is not None else []
        for level in range(1, len(parts) + 1):
            amounts[
                file["branch_id"], file["ano"] or 2025, ".".join(parts[:level]), level
            ].append(amount)
    expected = [(*key, len(values), sum(values)) for key, values in amounts.items()]
    assert_same_rows(finance.budget_by_account(spark, data_dir), expected)
