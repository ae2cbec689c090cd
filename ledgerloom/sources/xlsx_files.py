"""Parse XLSX workbooks on the executors.

A workbook is a ZIP of XML parts, which Spark cannot read natively. This module only extracts the
raw cell values; header detection, layout validation and type casting use Spark expressions.
"""

import posixpath
import sys
import zlib
from collections.abc import Callable, Collection, Iterator
from functools import partial
from io import BytesIO
from itertools import islice, repeat
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_ROWS = 10_000

# The text of each cell in a row, and the parsed values of the numeric cells.
Row = tuple[list[str | None], list[float | None]]

_PAGE_SCHEMA = "tabs array<struct<name: string, rows: array<array<string>>, numbers: array<array<double>>>>, skipped int"

# Worksheet size limits of the XLSX format.
_MAX_ROWS = 1_048_576
_MAX_COLUMNS = 16_384

_CORRUPT_FILE_ERRORS = (
    BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    RuntimeError,
    SyntaxError,
    LookupError,
    ValueError,
)


def open_workbooks(
    files: DataFrame,
    tab_names: Collection[str] | None = None,
    whole_tabs: Collection[str] = (),
    page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Replace each file's `content` with its parsed `tabs` in workbook order, or null if the file is corrupt.

    Each tab has a `name`, `rows` of cell text up to the last non-empty row, and `numbers`, which holds
    the values of numeric cells at the same positions. Omitted rows and cells are padded.

    Large workbooks are split into *pages*. On each page, a tab has its first row and the next `page_rows`
    rows from offset `skipped`; `whole_tabs` are included in full on every page. If `tab_names` is given, rows
    are returned only for those tabs and the first tab. The others are only checked for corruption.
    """
    page_schema = StructType.fromDDL(_PAGE_SCHEMA)
    arrow_schema = to_arrow_schema(page_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = batch.drop_columns("content")
            for file_index, content in enumerate(batch["content"]):
                for page_index, tabs in enumerate(
                    _read_pages(content.as_py(), tab_names, whole_tabs, page_rows)
                ):
                    page_batch = pa.record_batch(
                        [[tabs], [page_index * page_rows]], arrow_schema
                    )
                    columns = metadata.slice(file_index, 1).columns + page_batch.columns
                    yield pa.record_batch(
                        columns, metadata.column_names + page_batch.column_names
                    )

    return files.mapInArrow(
        parse_batches, StructType([*files.drop("content").schema, *page_schema])
    )


def _read_pages(
    content: bytes,
    tab_names: Collection[str] | None,
    whole_tabs: Collection[str],
    page_rows: int,
) -> Iterator[list[tuple] | None]:
    """Validate the entire workbook, then yield its pages. Tabs that span multiple pages are therefore read twice."""
    first_page, remaining_by_tab = [], []
    try:
        for name, read_rows in _tab_readers(ZipFile(BytesIO(content))):
            rows, is_selected = (
                read_rows(),
                not first_page or tab_names is None or name in tab_names,
            )
            row_limit = None if name in whole_tabs else 1 + page_rows
            first_page.append(
                (name, list(islice(rows, row_limit)) if is_selected else [])
            )
            has_more_rows = sum(1 for _ in rows) > 0
            remaining_by_tab.append(
                islice(read_rows(), 1 + page_rows, None)
                if is_selected and has_more_rows
                else ()
            )
    except _CORRUPT_FILE_ERRORS:
        yield None
        return
    repeated_rows = [
        (name, rows if name in whole_tabs else rows[:1]) for name, rows in first_page
    ]
    yield [_build_tab(name, rows) for name, rows in first_page]
    while any(
        chunks := [list(islice(remaining, page_rows)) for remaining in remaining_by_tab]
    ):
        yield [
            _build_tab(name, rows + chunk)
            for (name, rows), chunk in zip(repeated_rows, chunks)
        ]


def _build_tab(name: str, rows: list[Row]) -> tuple:
    return name, [texts for texts, _ in rows], [numbers for _, numbers in rows]


def _tab_readers(archive: ZipFile) -> Iterator[tuple[str, Callable[[], Iterator[Row]]]]:
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    parts = _read_relationships(archive, workbook_part)
    string_elements = (
        _iter_elements(archive, parts["sharedStrings"], "si")
        if "sharedStrings" in parts
        else ()
    )
    shared_strings = [_join_text_runs(element) for element in string_elements]
    for sheet in _iter_elements(archive, workbook_part, "sheet"):
        attributes = {_local_name(name): value for name, value in sheet.items()}
        yield attributes["name"], partial(
            _rows, archive, parts[attributes["id"]], shared_strings
        )


def _local_name(qualified_name: str) -> str:
    return qualified_name.rpartition("}")[2]


def _iter_elements(
    archive: ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream a part's elements with the given tag in any namespace, clearing each after use to free memory."""
    tag_suffix = "}" + tag
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(tag_suffix):
                yield element
                element.clear()


def _read_relationships(archive: ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of `part`, keyed by both relationship id and type."""
    directory, file_name = posixpath.split(part)
    targets = {}
    for rel in _iter_elements(
        archive, posixpath.join(directory, "_rels", f"{file_name}.rels"), "Relationship"
    ):
        target = posixpath.normpath(
            posixpath.join(directory, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _join_text_runs(element: ElementTree.Element) -> str:
    """Concatenate the runs of a rich text string, ignoring phonetic guides."""
    text = ""
    for child in element:
        if child.tag.endswith("}t"):
            text += child.text or ""
        elif child.tag.endswith(("}r", "}is")):
            text += _join_text_runs(child)
    return text


def _rows(archive: ZipFile, part: str, shared: list[str]) -> Iterator[Row]:
    row_pos = last_nonempty_pos = -1
    for row in _iter_elements(archive, part, "row"):
        row_pos = _check_bounds(_MAX_ROWS, int(row.get("r", row_pos + 2)) - 1)
        col_pos = -1
        texts, numbers = [], []
        for cell in row:
            col_pos = (
                _column_position(address) if (address := cell.get("r")) else col_pos + 1
            )
            cell_type = cell.get("t", "n")
            if text := _cell_text(cell, cell_type, shared):
                _set_cell(texts, col_pos, text)
                if cell_type == "n":
                    _set_cell(numbers, col_pos, float(text))
        if texts:
            if row_pos <= last_nonempty_pos:
                raise ValueError("rows out of order")
            yield from repeat(([], []), row_pos - last_nonempty_pos - 1)
            yield texts, numbers
            last_nonempty_pos = row_pos


def _cell_text(
    cell: ElementTree.Element, cell_type: str, shared: list[str]
) -> str | None:
    if cell_type == "inlineStr":
        return _join_text_runs(cell)
    for child in cell:
        if child.tag.endswith("}v") and child.text:
            return shared[int(child.text)] if cell_type == "s" else child.text
    return None


def _column_position(address: str) -> int:
    """Return the zero-based column index of a cell address, such as 2 for `C5` and 26 for `AA1`."""
    column_number = 0
    for letter in address.rstrip("0123456789"):
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return _check_bounds(_MAX_COLUMNS, column_number - 1)


def _check_bounds(size: int, position: int) -> int:
    if not 0 <= position < size:
        raise ValueError("cell address outside the sheet")
    return position


def _set_cell(cells: list, position: int, value: str | float) -> None:
    cells += [None] * (position + 1 - len(cells))
    cells[position] = value
