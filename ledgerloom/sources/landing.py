"""Read and write the landing directory, which receives the branches' exports and workbooks.

Files are named `<file_id>_<branch_id>_<year>_<kind>.<csv|xlsx>`, such as `17_4_2025_revenue.csv`;
the year may be empty. Files may be nested in subdirectories of any depth.

Files can also be stored in an *archive*: a table with one row per file. Both sources are read
into the same columns, `FILE_COLUMNS` and `content`, so every job can use either.
"""

import posixpath
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.tables import read_input
from ledgerloom.storage.folders import SharedPath

CSV = "csv"
XLSX = "xlsx"
FILE_COLUMNS = ("file_name", "file_id", "branch_id", "ano", "file_kind")

# Maps each file extension to its file kinds.
KindsByExtension = Mapping[str, Sequence[str]]
ALL_KINDS: KindsByExtension = {
    CSV: ("revenue", "expenses", "targets"),
    XLSX: ("contracts", "statement", "finance"),
}

STREAM_OPTIONS = {
    # By default, a file stream silently skips files more than a week older than the newest one.
    "maxFileAge": "36500d",
    # Split a large backlog across multiple micro-batches.
    "maxBytesPerTrigger": str(64 << 30),
}

_ARCHIVES = {CSV: ("csv_exports", "file_text"), XLSX: ("workbooks", "file_bytes")}
_BINARY_FILE_OPTIONS = {
    "format": "binaryFile",
    "schema": "path string, modificationTime timestamp, length bigint, content binary",
    "recursiveFileLookup": "true",
}
_FILE_NAME_PATTERN = r"^(-?\d+)_(-?\d+)_(-?\d*)_([^_]*)\.\w+\z"
_FILES_PER_FOLDER = 10_000


class FileSource(NamedTuple):
    """A common interface for reading a landing directory or an archive.

    Attributes:
        read: Returns the files of the given extension and kinds, with their content.
        listing: Lists every file, regardless of name, with its `received_at` timestamp, without reading content.
    """

    read: Callable[[str, Sequence[str]], DataFrame]
    listing: Callable[[], DataFrame]


def landing_source(spark: SparkSession, landing: str) -> FileSource:
    """Create a source for a landing directory, using file modification times as `received_at`."""

    def list_files() -> DataFrame:
        files_df = spark.read.load(landing, **_BINARY_FILE_OPTIONS)
        return _parse_file_metadata(
            files_df,
            F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        )

    return FileSource(partial(read_landing, spark, landing), list_files)


def archive_source(spark: SparkSession, data_dir: str) -> FileSource:
    """Create a source for the CSV and XLSX archives in a data directory."""

    def list_files() -> DataFrame:
        csv_df, xlsx_df = (
            _read_archive(spark, data_dir, ext).select(*FILE_COLUMNS, "received_at")
            for ext in _ARCHIVES
        )
        return csv_df.union(xlsx_df)

    return FileSource(partial(read_archive, spark, data_dir), list_files)


def read_landing(
    spark: SparkSession, landing: str, extension: str, kinds: Sequence[str] = ()
) -> DataFrame:
    """Read one row per landed file of the given kinds (all by default). Other files are never opened."""
    pattern = f"*_{{{','.join(kinds) or '*'}}}.{extension}"
    return _parse_file_metadata(
        spark.read.load(landing, **_BINARY_FILE_OPTIONS, pathGlobFilter=pattern),
        "content",
    )


def read_landing_stream(spark: SparkSession, landing: str, kind: str) -> DataFrame:
    """Stream new files of the given kind, plus unrecognized files so that they are not silently ignored."""
    files_df = spark.readStream.load(landing, **_BINARY_FILE_OPTIONS, **STREAM_OPTIONS)
    excluded_kinds = {
        extension: [other for other in kinds if other != kind]
        for extension, kinds in ALL_KINDS.items()
    }
    return _parse_file_metadata(
        files_df.filter(
            ~matches_file_kind(F.col("_metadata.file_name"), excluded_kinds)
        ),
        "content",
    )


def read_archive(
    spark: SparkSession, data_dir: str, extension: str, kinds: Sequence[str] = ()
) -> DataFrame:
    """Read one row per archived file of the given kinds (all by default)."""
    archive_df = _read_archive(spark, data_dir, extension).select(
        *FILE_COLUMNS, "content"
    )
    return archive_df.filter(F.col("file_kind").isin(*kinds)) if kinds else archive_df


def matches_file_kind(file_name: Column, kinds: KindsByExtension) -> Column:
    """Check whether a file name ends in one of the given kinds and its extension (case-sensitive)."""
    suffixes = [
        rf"{kind}\.{extension}" for extension in kinds for kind in kinds[extension]
    ]
    return file_name.rlike(rf"_({'|'.join(suffixes)})\z")


def land_files(
    files: DataFrame, landing: SharedPath, subfolder: Column | None = None
) -> None:
    """Extract archived files into a landing directory. Tasks write in parallel and are safe to retry.

    Spark's file sources skip zero-byte files, so an empty download is written as one blank
    line and gets reported like any other invalid file.
    """
    landing.make_folder()
    uri = quote(landing.absolute().path, safe=":/@")
    shard = F.floor(F.col("file_id") / _FILES_PER_FOLDER).cast("string")
    subdir_col = shard if subfolder is None else F.concat_ws("/", subfolder, shard)

    def write_partition(rows) -> None:
        (fs, root), created_dirs = FileSystem.from_uri(uri), set()
        for subdir, file_name, content in rows:
            if subdir not in created_dirs:
                fs.create_dir(posixpath.join(root, subdir))
                created_dirs.add(subdir)
            with fs.open_output_stream(posixpath.join(root, subdir, file_name)) as file:
                file.write(content or b"\n")

    files.select(subdir_col, "file_name", "content").foreachPartition(write_partition)


def _read_archive(spark: SparkSession, data_dir: str, extension: str) -> DataFrame:
    table, content_col = _ARCHIVES[extension]
    kind = F.regexp_replace("file_kind", "[^A-Za-z0-9]", "-")
    year = F.coalesce(F.col("ano").cast("string"), F.lit(""))
    file_name = F.format_string(
        f"%s_%s_%s_%s.{extension}", "file_id", "branch_id", year, kind
    )
    return read_input(spark, data_dir, table).withColumns(
        {"file_name": file_name, "content": F.col(content_col).cast("binary")}
    )


def _parse_file_metadata(files: DataFrame, extra_col: Column | str) -> DataFrame:
    return files.withColumn("file_name", F.substring_index("path", "/", -1)).select(
        "file_name",
        F.regexp_extract("file_name", _FILE_NAME_PATTERN, 1)
        .try_cast("bigint")
        .alias("file_id"),
        F.regexp_extract("file_name", _FILE_NAME_PATTERN, 2)
        .try_cast("bigint")
        .alias("branch_id"),
        F.regexp_extract("file_name", _FILE_NAME_PATTERN, 3)
        .try_cast("int")
        .alias("ano"),
        F.regexp_extract("file_name", _FILE_NAME_PATTERN, 4).alias("file_kind"),
        extra_col,
    )
