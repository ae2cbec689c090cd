"""Helpers to write input tables, query them with DuckDB and compare results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from ledgerloom.queries.sql import duckdb_sql
from ledgerloom.sources.tables import INPUT_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def build_arrow_table(name, rows):
    """Build an Arrow input table from row dictionaries. Missing columns are null."""
    fields = [column.split() for column in INPUT_SCHEMAS[name].split(", ")]
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, ARROW_TYPES[data_type]) for column, data_type in fields]),
    )


def write_tables(data_dir, rows_by_table):
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            build_arrow_table(name, rows_by_table.get(name, [])),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir, name):
    """Read an input table as a list of dictionaries."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def query_sql_spec(
    data_dir, relation, query_template="SELECT * FROM {}", replacements=None
):
    """Query a SQL spec relation over `data_dir` and return an Arrow table. `replacements` overrides SQL constants."""
    statement = duckdb_sql(relation)
    for default, replacement in (replacements or {}).items():
        statement = statement.replace(default, replacement)
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query_template.format(f"({statement})")).to_arrow_table()


def to_sorted_tuples(table):
    """Return the rows of a DataFrame, Arrow table or list as tuples, sorted with nulls first."""
    if isinstance(table, DataFrame):
        table = table.collect()
    elif isinstance(table, pa.Table):
        table = zip(*[column.to_pylist() for column in table.columns])
    return sorted(
        map(tuple, table), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(actual, expected):
    """Assert that rows match as multisets: floats within a 1e-9 tolerance, all other values exactly."""
    if isinstance(actual, DataFrame) and isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            _equal(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _equal(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
