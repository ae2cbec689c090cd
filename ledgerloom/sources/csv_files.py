"""Read, write and parse CSV exports of spreadsheets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.columns import (
    with_pushdown_barrier,
    drop_unnamed_columns,
    sanitize_column_names,
)

# RFC 4180. Possessive quantifiers keep matching linear and avoid stack overflows on large files.
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",\r\n]*+)'
_WELL_FORMED_PATTERN = rf"\A{_FIELD_PATTERN}(?:[,\r\n]{_FIELD_PATTERN})*+\z"
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+")++'
_FIELD_TEXT_PATTERN = r'"?+((?<=")(?:[^"]++|"")*+|[^,]*+)"?+,'
_BYTE_ORDER_MARK = r"\A\x{FEFF}"

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def scan_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: str | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read CSV files that all have the same header in their first record.

    Without a `schema`, columns are read as strings and named after their sanitized headers. Columns
    with an empty header are dropped.
    """
    df = spark.read.csv(paths, schema, encoding=encoding, multiLine=True, **_DIALECT)
    return sanitize_column_names(drop_unnamed_columns(df))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame in a CSV dialect compatible with spreadsheets and `scan_csv`."""
    df.write.csv(path, **_DIALECT)


def split_records(files: DataFrame) -> DataFrame:
    """Replace each file's `content` with `rows`: its parsed records in order, each an array of cells.

    Manually maintained sheets vary in column count and header position, and truncated downloads must
    be detected. Spark's CSV reader requires a fixed column count, exposes no record numbers and silently
    repairs malformed quoting, so the text is parsed with Spark's regex functions instead.

    Empty lines are skipped, and empty cells are null. `rows` is null for a file that is not
    well-formed UTF-8 CSV.
    """
    text = F.regexp_replace(
        F.try_validate_utf8(F.col("content").cast("string")), _BYTE_ORDER_MARK, ""
    )
    rows = F.transform(
        F.regexp_extract_all("content", F.lit(_RECORD_PATTERN), 0), _parse_record
    )
    decoded_df = files.withColumn("content", text)
    return with_pushdown_barrier(
        decoded_df, "rows", F.when(F.col("content").rlike(_WELL_FORMED_PATTERN), rows)
    ).drop("content")


def _parse_record(record: Column) -> Column:
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_TEXT_PATTERN), 1
    )
    return F.transform(
        fields,
        lambda field: F.when(field != "", F.replace(field, F.lit('""'), F.lit('"'))),
    )
