"""A directory of tables, registered as a database in the Spark catalog."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.session import option_name
from ledgerloom.storage.folders import SharedPath
from ledgerloom.storage.replaceable import DoubleBufferedFolder
from ledgerloom.storage.scratch import scratch_folder, register_cleanup

LOCATION_OPTION = option_name("warehouse")


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a lower-case SQL identifier")
    return name


def _has_partitions(folder: SharedPath) -> bool:
    return any("=" in name for name in folder.names())


class Warehouse:
    """Reads and overwrites whole tables, by catalog name or by location.

    The files are the source of truth. A table missing from the catalog is re-registered on access,
    since Spark's in-memory catalog does not persist between applications.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str = "ledgerloom",
        table_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.root = SharedPath(spark, location).absolute()
        self.database = _validate_identifier(database)
        self.table_format = _validate_identifier(table_format)
        # Tables are stored outside the database directory, so dropping the database does not delete their data.
        database_dir = (self.root / "catalog").path
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {{folder}}",
            folder=database_dir,
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty scratch warehouse. Its database is dropped when the enclosing `temporary_results` exits."""
        warehouse = cls(
            spark,
            scratch_folder(spark, "warehouse").path,
            f"ledgerloom_{uuid.uuid4().hex}",
        )
        register_cleanup(
            lambda: spark.sql(f"DROP DATABASE {warehouse.database} CASCADE")
        )
        return warehouse

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Warehouse":
        """Return the warehouse configured by `spark.ledgerloom.warehouse`, or a scratch warehouse if it is unset."""
        location = spark.conf.get(LOCATION_OPTION, None)
        return cls(spark, location) if location else cls.scratch(spark)

    def catalog_name(self, table: str) -> str:
        """Return the database-qualified table name."""
        return f"{self.database}.{_validate_identifier(table)}"

    def location(self, table: str) -> SharedPath:
        """Return the directory containing a table's current data files."""
        return self._files(table).current()

    def scan_table_path(
        self, table: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a table by path. Pass `schema` to skip schema inference."""
        return self.spark.read.load(
            self.location(table).path, self.table_format, schema
        )

    def scan_table_name(self, table: str) -> DataFrame:
        """Read a table through the catalog, falling back to its path if the catalog entry points elsewhere."""
        name = self.catalog_name(table)
        if not self.spark.catalog.tableExists(name):
            self.spark.catalog.createTable(
                name, self.location(table).path, self.table_format
            )
            if _has_partitions(self.location(table)):
                self.spark.catalog.recoverPartitions(name)
        is_current = self._details(name)["Location"] == self.location(table).path
        return self.spark.table(name) if is_current else self.scan_table_path(table)

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query, resolving unqualified names of this warehouse's tables through temporary views."""
        for table in set((self.root / "tables").names()) & set(
            re.findall(r"\w+", query.lower())
        ):
            self.scan_table_name(table).createOrReplaceTempView(table)
        return self.spark.sql(query)

    def declare_table(self, table: str, schema: str) -> DataFrame:
        """Create an empty table with the given schema if it does not exist."""
        self.location(table).make_folder()
        self._register(table, schema)
        return self.spark.table(self.catalog_name(table))

    def overwrite_table(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return the stored rows. If the write fails, the previous data stays readable."""
        name = self.catalog_name(table)
        stored_df = self._write(table, df, partition_by)
        if not partition_by and self._is_defined_as(name, stored_df.schema):
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION {{location}}",
                location=self.location(table).path,
            )
        else:
            self._define(table, stored_df, partition_by)
        return stored_df

    def recreate_table(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Like `overwrite_table`, but always drop and recreate the catalog entry after the write."""
        stored_df = self._write(table, df, partition_by)
        self._define(table, stored_df, partition_by)
        return stored_df

    def write_snapshot(self, table: str, df: DataFrame) -> None:
        """Write a plain Parquet copy to a fixed path, for tools that read neither the catalog nor the table format."""
        df.write.parquet(
            (self.root / "snapshots" / _validate_identifier(table)).path,
            mode="overwrite",
        )

    def _files(self, table: str) -> DoubleBufferedFolder:
        return DoubleBufferedFolder(self.root / "tables" / _validate_identifier(table))

    def _details(self, name: str) -> dict[str, str]:
        return {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        }

    def _is_defined_as(self, name: str, schema: StructType) -> bool:
        if not self.spark.catalog.tableExists(name):
            return False
        return (
            self._details(name).get("Provider") == self.table_format
            and self.spark.table(name).schema == schema
        )

    def _write(
        self, table: str, df: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        with self._files(table).replacing() as folder:
            df.write.save(
                folder.path, self.table_format, "overwrite", list(partition_by)
            )
            if partition_by and not _has_partitions(folder):
                # An empty partitioned write creates no data files, but later applications need one to infer the schema.
                df.limit(0).write.save(folder.path, self.table_format, "overwrite")
        return self.spark.read.load(folder.path, self.table_format, df.schema)

    def _define(
        self, table: str, stored_df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.catalog_name(table)}")
        self._register(table, stored_df.schema.toDDL(), partition_by)

    def _register(
        self, table: str, schema: str, partition_by: Sequence[str] = ()
    ) -> None:
        name = self.catalog_name(table)
        partitioning = (
            f"PARTITIONED BY ({', '.join(map(_validate_identifier, partition_by))})"
            if partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING {self.table_format} {partitioning} LOCATION {{place}}",
            place=self.location(table).path,
        )
        if partition_by:
            self.spark.catalog.recoverPartitions(name)
