"""Persistence for fitted classifiers, so that later batch and streaming jobs produce identical scores."""

from dataclasses import fields
from io import BytesIO
from typing import TypeVar

import numpy as np
from pyspark.sql import SparkSession

from ledgerloom.llm.language import LanguageModel
from ledgerloom.llm.line_quality import LineQualityModel
from ledgerloom.llm.toxicity import ToxicityModel
from ledgerloom.sources.tables import literal_table

Model = TypeVar("Model", LanguageModel, LineQualityModel, ToxicityModel)

_SCHEMA = "field string, array binary"


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a model as Parquet, one NumPy array per field, to a new directory on any Spark-supported file system."""
    rows = [
        (field.name, _serialize_field(getattr(model, field.name)))
        for field in fields(model)
    ]
    literal_table(spark, rows, _SCHEMA).coalesce(1).write.parquet(
        path, mode="errorifexists"
    )


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a model written by `save_model`. Nothing is unpickled, so a stored model cannot execute code."""
    arrays = dict(
        spark.read.schema(_SCHEMA).parquet(path).take(len(fields(model_class)) + 1)
    )
    if arrays.keys() != {field.name for field in fields(model_class)}:
        raise ValueError(f"{path} does not hold a {model_class.__name__}")
    return model_class(
        **{name: _deserialize_field(array) for name, array in arrays.items()}
    )


def _serialize_field(value: np.ndarray | tuple[str, ...] | float) -> bytes:
    buffer = BytesIO()
    np.save(buffer, value, allow_pickle=False)
    return buffer.getvalue()


def _deserialize_field(serialized: bytes) -> np.ndarray | tuple[str, ...] | float:
    array = np.load(BytesIO(serialized), allow_pickle=False)
    if array.dtype.kind == "U":
        return tuple(array.tolist())
    return array if array.ndim else array.item()
