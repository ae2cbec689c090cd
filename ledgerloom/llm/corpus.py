"""Corpus table readers, held-out fold definitions, and model training on the remaining folds."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.language import LanguageModel, fit_languages
from ledgerloom.llm.line_quality import LineQualityModel, fit_line_quality
from ledgerloom.llm.toxicity import ToxicityModel, fit_toxicity

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# (num_folds, fold_index) per model. Documents with crc32(doc_id) % num_folds == fold_index are held out of training.
LANGUAGE_FOLD = (4, 2)
TOXICITY_FOLD = (5, 0)
QUALITY_FOLD = (4, 2)

SEQUENCE_TOKENS = 2048
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from `data_dir`, including any columns not listed in `CORPUS_SCHEMAS`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def held_out(fold: tuple[int, int]) -> Column:
    """Return a boolean column that is true where `doc_id` hashes to the given fold."""
    num_folds, fold_index = fold
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds == fold_index).alias(
        "held_out"
    )


def language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train a language identification model on the documents in `data_dir`, excluding the held-out fold."""
    return fit_languages(
        read_corpus(spark, data_dir, "documents").filter(~held_out(LANGUAGE_FOLD))
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the `toxic` labels in `data_dir`, excluding the held-out fold."""
    return fit_toxicity(*_read_training_tables(spark, data_dir, "toxic", TOXICITY_FOLD))


def line_quality_model(spark: SparkSession, data_dir: str) -> LineQualityModel:
    """Train a line quality classifier on the `quality` labels in `data_dir`, excluding the held-out fold."""
    return fit_line_quality(
        *_read_training_tables(spark, data_dir, "quality", QUALITY_FOLD)
    )


def read_trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents labelled `quality = 1`, with no row limit."""
    trusted_ids = (
        read_corpus(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
        .distinct()
    )
    # Labels grow with the corpus, so they are not broadcast. A shuffle hash join avoids sorting the documents.
    return read_corpus(spark, data_dir, "documents").join(
        trusted_ids.hint("shuffle_hash"), "doc_id", "semi"
    )


def _read_training_tables(
    spark: SparkSession, data_dir: str, label: str, fold: tuple[int, int]
) -> list[DataFrame]:
    labels = (
        read_corpus(spark, data_dir, "labels")
        .filter(~held_out(fold))
        .select("doc_id", F.col(label).alias("label"))
    )
    return [read_corpus(spark, data_dir, "documents"), labels]
