"""Corpus preprocessing pipeline: language filtering, toxicity filtering, near-deduplication and sequence packing.

Each stage takes a session, the previous stage's output, and the data directory whose `documents` and `labels`
tables are used to train the models. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import corpus
from ledgerloom.llm.language import UNDETERMINED, identify_languages
from ledgerloom.llm.packing import pack_pieces
from ledgerloom.llm.simhash import SimHashConfig, drop_near_duplicates
from ledgerloom.llm.tokens import tokenize_into_pieces
from ledgerloom.llm.toxicity import score_toxicity
from ledgerloom.storage.scratch import scratch_folder, temporary_results

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are null, contain no letters, or have a language score below `MIN_LANGUAGE_SCORE`."""
    predictions = identify_languages(
        _pack_text_and_row(docs), corpus.language_model(spark, sf_dir)
    )
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return predictions.filter(is_known).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are treated as non-toxic."""
    scored = score_toxicity(
        _pack_text_and_row(docs), corpus.toxicity_model(spark, sf_dir)
    )
    return scored.filter("predicted = 0").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster. Null and empty texts form a single cluster."""
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, radius=2))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its tokens and sequence position. Null text is treated as empty."""
    chunks = tokenize_into_pieces(
        docs, corpus.tokenizer_file(corpus.WORD_TOKENIZER), corpus.SEQUENCE_TOKENS
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")), corpus.SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each stage's output as Parquet in shared storage."""
    docs = corpus.read_corpus(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark, "pipeline")
    for name, stage in STAGES:
        with temporary_results():
            stage(spark, docs, sf_dir).write.parquet((scratch_dir / name).path)
        docs = spark.read.parquet((scratch_dir / name).path)
    return docs


def _pack_text_and_row(docs: DataFrame) -> DataFrame:
    """Select `text` and the full row as a struct, so columns added by an operator cannot overwrite input columns."""
    return docs.select("text", F.struct("*").alias("row"))
