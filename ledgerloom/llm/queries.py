"""Queries that apply each operator to a full corpus table. Each takes a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import corpus
from ledgerloom.llm.batches import text_bytes
from ledgerloom.llm.corpus import held_out, read_corpus, tokenizer_file
from ledgerloom.llm.language import identify_languages
from ledgerloom.llm.line_quality import score_line_quality
from ledgerloom.llm.merge_dropout import decode_pieces, encode_pieces, read_vocabulary
from ledgerloom.llm.packing import pack_pieces
from ledgerloom.llm.quality_rules import apply_quality_rules, fit_log_ratios
from ledgerloom.llm.sharding import kd_shards
from ledgerloom.llm.simhash import SimHashConfig, near_duplicate_groups
from ledgerloom.llm.tokens import tokenize_into_pieces
from ledgerloom.llm.top_k import quantize, top_k_search
from ledgerloom.llm.toxicity import score_toxicity


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five inner-product neighbours of every 50th embedding, with vectors quantized to steps of 1/256."""
    vectors = read_corpus(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_k_search(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5, skip_own_id=True
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    scored = score_toxicity(
        read_corpus(spark, data_dir, "documents"),
        corpus.toxicity_model(spark, data_dir),
    )
    return scored.select("doc_id", held_out(corpus.TOXICITY_FOLD), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and probability, and whether it was held out from training."""
    predictions = identify_languages(
        read_corpus(spark, data_dir, "documents"),
        corpus.language_model(spark, data_dir),
    )
    return predictions.select(
        "doc_id", held_out(corpus.LANGUAGE_FOLD), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and quality flags, using documents labelled good as the trusted set."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return apply_quality_rules(
        docs, fit_log_ratios(corpus.read_trusted_documents(spark, data_dir), docs)
    ).drop("text")


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids with 10% merge dropout, and whether they round-trip to its text."""
    vocabulary = read_vocabulary(tokenizer_file(corpus.PIECE_MODEL))
    encoded = encode_pieces(
        read_corpus(spark, data_dir, "documents"), vocabulary, dropout=0.1
    )
    return decode_pieces(encoded, vocabulary).select(
        "doc_id",
        "ids",
        F.array_size("ids").alias("n_tokens"),
        F.equal_null("decoded", "text").alias("lossless"),
    )


def line_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected fraction of characters in good lines, and whether its label was held out."""
    scored = score_line_quality(
        read_corpus(spark, data_dir, "documents"),
        corpus.line_quality_model(spark, data_dir),
    )
    return scored.select(
        "doc_id",
        held_out(corpus.QUALITY_FOLD),
        "score",
        "predicted",
        F.size("bad_lines").alias("n_bad_lines"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence id, offset and token checksum of each document piece."""
    docs = read_corpus(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs, tokenizer_file(corpus.WORD_TOKENIZER), corpus.SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        corpus.SEQUENCE_TOKENS,
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_corpus(spark, data_dir, "documents"),
        SimHashConfig(shingle_words=3, radius=2),
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of near-equal byte size, split by language, source and size."""
    docs = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (F.length(text_bytes()).cast("bigint") + 8).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.xxhash64(text_bytes()).alias("content"),
    )
    sharded = kd_shards(
        docs,
        ["lang", "source", "size"],
        weight="size",
        key="doc_id",
        shards=24,
        together="content",
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )
