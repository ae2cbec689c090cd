"""Schemas and readers for the input tables, each stored as `<name>.parquet` in a data directory."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SHEET_ROW_SCHEMA = "sheet_id bigint, row_pos bigint, branch_id bigint"
_CONTRACT_CELLS_SCHEMA = (
    "data_pagamento timestamp_ntz, tipo_produto string, nome string, whatsapp string, quantidade_de_vezes bigint, "
    "valor_texto string, valor_numero double, vendedor string, comentarios string"
)
_FILE_METADATA_SCHEMA = "file_id bigint, branch_id bigint, ano int, file_kind string, received_at timestamp_ntz"

INPUT_SCHEMAS = {
    "contract_rows": f"{_SHEET_ROW_SCHEMA}, {_CONTRACT_CELLS_SCHEMA}, received_at timestamp_ntz",
    "contract_edits": f"edit_id bigint, edited_at timestamp_ntz, edit_kind string, {_SHEET_ROW_SCHEMA}, {_CONTRACT_CELLS_SCHEMA}",
    "revenue_rows": (
        f"{_SHEET_ROW_SCHEMA}, nome string, data_venda string, mes string, ano string, valor_receita string, "
        "nota string, faturamento string, valor string, received_at timestamp_ntz"
    ),
    "expense_grid": f"{_SHEET_ROW_SCHEMA}, ano int, cells array<string>",
    "target_grid": f"{_SHEET_ROW_SCHEMA}, cells array<string>",
    "expense_rules": "nome_despesa string, categoria string",
    "csv_exports": f"{_FILE_METADATA_SCHEMA}, file_text string",
    "workbooks": f"{_FILE_METADATA_SCHEMA}, file_bytes binary",
}


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from a data directory using its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that the optimizer knows its size and no Python task is launched."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
