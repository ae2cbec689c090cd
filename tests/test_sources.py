"""Tests for reading valid and malformed CSV and XLSX files. The corrupt files are synthetic."""

import pytest

from ledgerloom.plans import finance_files, intake
from ledgerloom.sources import landing
from ledgerloom.sources.csv_files import scan_csv, split_records, write_csv
from ledgerloom.sources.tables import literal_table
from ledgerloom.sources.xlsx_files import open_workbooks
from tests.support.files import make_csv_text, make_xlsx_bytes
from tests.support.tables import to_sorted_tuples


def opened(spark, reader, content):
    return reader(
        literal_table(spark, [(1, content)], "file_id int, content binary")
    ).first()[1]


@pytest.mark.parametrize(
    ("content", "rows"),
    [
        (
            b'\xef\xbb\xbf"a\r\nb", c ,"""q""",""\r\n\r\n,\nz',
            [["a\r\nb", " c ", '"q"', None], [None, None], ["z"]],
        ),
        (b"", []),
        (b'a,"cut off', None),
        (b'a,"b"c', None),
        (b'a,b"c', None),
        ("ação".encode("latin-1"), None),
    ],
)
def test_parses_csv_records(spark, content, rows):
    assert opened(spark, split_records, content) == rows


def test_parses_long_wide_and_heavily_quoted_csv(spark):
    rows = [['",\n' * 50_000], ["x"] * 20_000, *[["a", "b,c"]] * 50_000]
    assert opened(spark, split_records, make_csv_text(rows).encode()) == rows


def test_parses_all_workbook_cell_types(spark):
    body = """
        <row><c t="b"><v>1</v></c><c t="e"><v>#REF!</v></c><c s="1"/><c t="str"><f>A1</f><v> x </v></c></row>
        <row r="3"><c r="B3" t="n"><f>1+1</f><v>2.50</v></c>
          <c t="inlineStr"><is><t>04</t><rPh><t>guide</t></rPh></is></c></row>
        <row r="9"><c r="A9" s="1"/></row>"""
    [tab] = opened(spark, open_workbooks, make_xlsx_bytes({"Aba": body}))
    assert tab.rows == [["1", "#REF!", None, " x "], [], [None, "2.50", "04"]]
    assert tab.numbers == [[], [], [None, 2.5]]


@pytest.mark.parametrize(
    "body",
    [
        "<row>",
        '<row><c t="s"><v>7</v></c></row>',
        '<row r="9999999999"><c><v>1</v></c></row>',
        "<row><c><v>x</v></c></row>",
        '<row r="2"><c><v>1</v></c></row><row r="1"><c><v>1</v></c></row>',
        '<row r="50000"><c><v>1</v></c></row><row><c><v>x</v></c></row>',
    ],
)
def test_corrupt_tab_makes_workbook_unreadable(spark, body):
    assert (
        opened(spark, open_workbooks, make_xlsx_bytes({"Boa": [[1]], "Ruim": body}))
        is None
    )


def test_workbook_rows_are_independent_of_page_size(spark, awkward_dir):
    files = landing.read_archive(spark, awkward_dir, landing.XLSX)
    large_pages, small_pages = (
        intake.validate_workbooks(files, all_tabs=True, page_rows=size)
        for size in (1_000, 7)
    )
    assert small_pages.count() > 2 * large_pages.count()
    for extract in (
        intake.contract_rows,
        intake.workbook_cells,
        intake.unfit_files,
        finance_files.workbook_lines,
    ):
        assert (
            to_sorted_tuples(extract(small_pages))
            == to_sorted_tuples(extract(large_pages))
            != []
        )


def test_paginates_long_tabs_and_skips_unused_tabs(spark):
    content = make_xlsx_bytes(
        {"Vendas": [[row] for row in range(11)], "Notas": [["x"]] * 99}
    )
    pages = open_workbooks(
        literal_table(spark, [(content,)], "content binary"), tab_names=[], page_rows=4
    ).collect()
    sizes = [(page.skipped, [len(tab.rows) for tab in page.tabs]) for page in pages]
    assert sizes == [(0, [5, 0]), (4, [5, 0]), (8, [3, 0])]


def test_archive_round_trips_through_landing_zone(spark, awkward_dir, folder):
    landing_dir = folder / "área de entrada"
    for extension in (landing.CSV, landing.XLSX):
        archive = landing.read_archive(spark, awkward_dir, extension)
        landing.land_files(archive, landing_dir)
        expected = [
            (*metadata, content or b"\n")
            for *metadata, content in to_sorted_tuples(archive)
        ]
        actual = to_sorted_tuples(
            landing.read_landing(spark, landing_dir.path, extension)
        )
        assert [row[:4] + row[5:] for row in actual] == [
            row[:4] + row[5:] for row in expected
        ]


def test_reports_rejection_reason_for_invalid_files(spark, tmp_path):
    files = {
        "1_1_2025_revenue.csv": (b"a,b,c,d,e,f,g", None),
        "2_1__revenue.csv": (b"a,b,c,,e,f,g", "bad_header"),
        "3_1_2025_revenue.csv": (b'"', "not_csv"),
        "4_1_2025_targets.csv": (b"\n", "empty"),
        "5_1_2025_expenses.csv": (b"TOTAL\nDESPESAS\nTotal", "no_marker"),
        "6_1_2025_notes.csv": (b"a", "unknown_kind"),
        "copy of_revenue.csv": (b"a,b,c,d,e,f,g", "bad_file_name"),
        "7_1_2025_contracts.xlsx": (b"<html/>", "not_xlsx"),
        "8_1_2025_statement.xlsx": (
            make_xlsx_bytes({"DRE": [["CodGrupo", "Valor"]]}),
            "bad_header",
        ),
        "9_1_2025_finance.xlsx": (make_xlsx_bytes({"Receita": []}), "missing_tab"),
    }
    for name, (content, _) in files.items():
        (tmp_path / name).write_bytes(content)
    exports = intake.validate_exports(
        landing.read_landing(spark, str(tmp_path), landing.CSV)
    )
    workbooks = intake.validate_workbooks(
        landing.read_landing(spark, str(tmp_path), landing.XLSX)
    )
    rejected_df = intake.unfit_files(exports).union(intake.unfit_files(workbooks))
    assert dict(rejected_df.select("file_name", "reason").collect()) == {
        name: reason for name, (_, reason) in files.items() if reason
    }


def test_scan_csv_sanitizes_column_names(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        '"Nome\n(À vista)",,Valor Receita\nZé,nota,"R$ 1,00"\n', encoding="latin-1"
    )
    df = scan_csv(spark, str(tmp_path), encoding="ISO-8859-1")
    assert df.first().asDict() == {"Nome__À_vista_": "Zé", "Valor_Receita": "R$ 1,00"}


def test_csv_export_round_trips(spark, folder):
    schema = "id int, text string"
    df = literal_table(
        spark,
        list(enumerate([' a "b", c ', "x\ny", "\\", '\\"', "#1", "é", None])),
        schema,
    )
    write_csv(df, (folder / "out").path)
    assert to_sorted_tuples(
        scan_csv(spark, (folder / "out").path, schema)
    ) == to_sorted_tuples(df)
