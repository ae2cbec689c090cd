"""Helpers for running vectorized code over a DataFrame's text column in size-bounded chunks."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ledgerloom.session import session_options

CHUNK_BYTES = 1 << 19
PASSAGE_CHARACTERS = 1 << 20

# Per-row overhead added to the text size. Caps the row count of a chunk of empty texts.
_ROW_BYTES = 256


def chunk_slices(sizes: Sequence[int], limit: int = CHUNK_BYTES) -> list[slice]:
    """Split rows into contiguous slices whose total size exceeds `limit` by at most their last row."""
    row_sizes = np.asarray(sizes, np.int64) + _ROW_BYTES
    starts = np.flatnonzero(
        np.diff((np.cumsum(row_sizes) - row_sizes) // limit, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(row_sizes)])
    ]


def text_chunks(texts: Sequence[str]) -> list[Sequence[str]]:
    """Split in-memory texts into size-bounded chunks, as a Spark task would."""
    return [texts[rows] for rows in chunk_slices([len(text) for text in texts])]


def split_passages(
    texts: Sequence[str], next_boundary: Callable[[str, int], int]
) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
    """Split long texts into passages and yield one or more chunks of (passages, text indices, start offsets).

    `next_boundary` returns the first offset, at or after the given one, where splitting does not affect results.
    """
    spans = []
    for text_idx, text in enumerate(texts):
        boundaries = [0]
        while len(text) - boundaries[-1] > PASSAGE_CHARACTERS:
            boundaries.append(next_boundary(text, boundaries[-1] + PASSAGE_CHARACTERS))
        spans += [
            (text_idx, start, end) for start, end in pairwise([*boundaries, len(text)])
        ]
    text_indices, starts, ends = np.array(spans, np.int64).reshape(-1, 3).T
    for rows in chunk_slices(ends - starts, PASSAGE_CHARACTERS) or [slice(0)]:
        yield [
            texts[text_idx][start:end] for text_idx, start, end in spans[rows]
        ], text_indices[rows], starts[rows]


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce the Arrow batch size from 64 MB to 4 MB, since the JVM and Python each hold a copy."""
    return session_options(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"})


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[Iterator[pa.Array]], Iterator[Sequence]],
    schema: str,
) -> DataFrame:
    """Add the columns in `schema` using an Arrow UDF. Only `source` is serialized to Python.

    `compute` receives a task's batches of `source` and yields one array per output column. Output batches
    may have any size but must preserve row order.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    @F.arrow_udf(output_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute(batches):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    temp_col = unique_column_name(df, "computed")
    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    computed_df = df.withColumn(temp_col, compute_udf.asNondeterministic()(source))
    return computed_df.withColumns(
        {name: F.col(temp_col)[name] for name in output_schema.names}
    ).drop(temp_col)


def with_text_columns(
    docs: DataFrame, compute: Callable[[list[str]], Sequence], schema: str
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to each chunk of texts."""
    return with_computed_columns(
        docs, text_bytes(), lambda batches: map(compute, read_texts(batches)), schema
    )


def count_text_buckets(
    docs: DataFrame, bucket_fn: Callable[[list[str]], np.ndarray], num_buckets: int
) -> np.ndarray:
    """Count the bucket ids returned by `bucket_fn` across all documents, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_buckets, np.int64)
        for texts in read_texts(batch["text"] for batch in batches):
            totals += np.bincount(bucket_fn(texts), minlength=num_buckets)
        nonzero_buckets = np.flatnonzero(totals)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "total": totals[nonzero_buckets]}
        )

    partial_df = docs.select(text_bytes().alias("text")).mapInArrow(
        count_partition, "bucket bigint, total bigint"
    )
    bucket_totals = (
        partial_df.groupBy("bucket").agg(F.sum("total").alias("total")).toArrow()
    )
    counts = np.zeros(num_buckets, np.int64)
    counts[bucket_totals["bucket"].to_numpy()] = bucket_totals["total"].to_numpy()
    return counts


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def read_texts(batches: Iterator[pa.Array]) -> Iterator[list[str]]:
    """Decode batches of `text_bytes` values into size-bounded chunks of strings."""
    for batch in batches:
        for rows in chunk_slices(pc.binary_length(batch)):
            yield decoded(batch[rows])


def decoded(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode `text_bytes` values to strings, replacing invalid UTF-8."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]
