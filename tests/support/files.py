"""Build CSV and XLSX files from rows of cells and parse them with the standard library."""

import csv
import io
import re
import zipfile
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


class NumericCell(str):
    """The raw string value of a numeric cell."""


def make_csv_text(rows, line_terminator="\r\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(
        row or [None, None] for row in rows
    )
    return buffer.getvalue()


def parse_csv_rows(text):
    """Parse CSV text into rows, with None for empty cells. Return None if the quoting is malformed."""
    try:
        records = list(
            csv.reader(
                io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline=""),
                strict=True,
            )
        )
    except csv.Error:
        return None
    return [[cell or None for cell in record] for record in records if record]


def column_letters(position):
    return (column_letters(position // 26 - 1) if position >= 26 else "") + chr(
        ord("A") + position % 26
    )


def make_xlsx_bytes(tabs, inline=False):
    """Build a workbook from a mapping of tab name to rows or raw row XML. Sheet parts are numbered in reverse."""
    shared_strings = []

    def render_cell(address, value):
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        runs = "".join(
            f"<r><t>{escape(part, {chr(13): '&#13;'})}</t></r>"
            for part in (value[:2], value[2:])
        )
        shared_strings.append(f"<si>{runs}</si>")
        if inline:
            return f'<c r="{address}" t="inlineStr"><is>{runs}</is></c>'
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number, values):
        cells = [
            render_cell(f"{column_letters(i)}{row_number}", value)
            for i, value in enumerate(values)
            if value is not None
        ]
        return f'<row r="{row_number}">{"".join(cells)}</row>' if cells else ""

    def render_relationships(*targets):
        elements = (
            f'<Relationship Id="{rel_id}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{path}"/>'
            for rel_id, rel_type, path in targets
        )
        return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{"".join(elements)}</Relationships>'

    sheet_ids = dict(zip(tabs, range(len(tabs), 0, -1)))
    sheet_elements = "".join(
        f'<sheet name="{name}" sheetId="{n}" r:id="rId{n}"/>'
        for name, n in sheet_ids.items()
    )
    parts = {
        "_rels/.rels": render_relationships(
            ("rId1", "officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><sheets>{sheet_elements}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("text", "sharedStrings", "/xl/sharedStrings.xml"),
            *[
                (f"rId{n}", "worksheet", f"worksheets/sheet{n}.xml")
                for n in sheet_ids.values()
            ],
        ),
    }
    for name, rows in tabs.items():
        rows_xml = (
            rows
            if isinstance(rows, str)
            else "".join(
                render_row(i, values) for i, values in enumerate(rows, start=1)
            )
        )
        sheet_xml = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        parts[f"xl/worksheets/sheet{sheet_ids[name]}.xml"] = sheet_xml
    parts["xl/sharedStrings.xml"] = (
        f'<sst xmlns="{SPREADSHEET_NS}">{"".join(shared_strings)}</sst>'
    )

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def parse_xlsx_tabs(content):
    """Parse a workbook into rows of strings and `NumericCell`s, keyed by tab name. Return None if it is corrupt."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            parts = {
                name: minidom.parseString(archive.read(name))
                for name in archive.namelist()
            }
    except (zipfile.BadZipFile, ExpatError):
        return None

    def find_elements(part, tag):
        return parts[part].getElementsByTagName(tag) if part in parts else []

    def get_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    column_positions = {column_letters(position): position for position in range(100)}
    tabs = {}
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        rows = tabs[sheet.getAttribute("name")] = []
        for cell in find_elements(f"xl/{targets[sheet.getAttribute('r:id')]}", "c"):
            cell_type = cell.getAttribute("t")
            raw_value = get_text(cell, "v")
            value = (
                shared_strings[int(raw_value)]
                if cell_type == "s"
                else get_text(cell, "t") if cell_type else NumericCell(raw_value)
            )
            if value:
                letters, row_number = re.fullmatch(
                    r"([A-Z]+)(\d+)", cell.getAttribute("r")
                ).groups()
                rows.extend([] for _ in range(int(row_number) - len(rows)))
                rows[-1].extend(
                    [None] * (column_positions[letters] - len(rows[-1])) + [value]
                )
    return tabs
