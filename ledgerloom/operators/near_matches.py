"""Exact search for string pairs at edit distance 1, using only grouping and an equi-join.

Two distinct strings are at edit distance 1 if and only if they share the prefix and suffix (the
*context*) around one position of the longer string. Each string is therefore indexed under its own
length and, to match insertions, under its length plus one, with the context of each position as the
join key. All strings that share a key are true matches, so the join yields no false positives.

Shuffling every position of every string would multiply the row count by the string length. Candidates
are therefore pruned in three passes: masking half of the string, then a third of that half, and
finally single positions. Strings that share the context of a subsegment also share that of its parent
segment, so one shuffle of four rows per string serves all three passes, however many strings have a
common prefix or suffix. Only positions that pass the last filter are materialized and joined.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.joins import find_hot_keys
from ledgerloom.storage.scratch import materialize

_TEXTS_PER_TASK = 100_000


def _context_columns(text: str) -> list[Column]:
    return [
        F.col("_length"),
        F.left(text, "_start"),
        F.right(text, F.col("_length") - F.col("_stop")),
    ]


def _split_sections(
    segments: DataFrame, text: str, max_parts: Column | int
) -> DataFrame:
    """Split each segment into at most `max_parts` parts and hash the context of each as `_digest`."""
    return (
        segments.withColumn(
            "_width", F.ceil((F.col("_stop") - F.col("_start")) / max_parts).cast("int")
        )
        .withColumn(
            "_start", F.explode(F.sequence("_start", F.col("_stop") - 1, "_width"))
        )
        .withColumn("_stop", F.least(F.col("_start") + F.col("_width"), "_stop"))
        .withColumn("_digest", F.xxhash64(*_context_columns(text)))
        .drop("_width")
    )


def _group_halves_by_context(rows: DataFrame, text: str) -> DataFrame:
    """Split each string in half under both lengths and repartition by the context hash, `_group`.

    To limit skew, halves with a hot key are first split into single positions.
    """
    full_segments = (
        rows.withColumn(
            "_length", F.explode(F.array(F.length(text), F.length(text) + 1))
        )
        .filter(F.col("_length") > 0)
        .withColumns({"_start": F.lit(0), "_stop": F.col("_length")})
    )
    halves = _split_sections(full_segments, text, 2)
    [hot_keys] = find_hot_keys(halves, "_digest")
    if hot_keys:
        halves = _split_sections(
            halves,
            text,
            F.when(F.col("_digest").isin(hot_keys), F.col("_length")).otherwise(1),
        )
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        rows.count() // _TEXTS_PER_TASK + 1,
    )
    return halves.withColumnRenamed("_digest", "_group").repartition(
        num_partitions, "_group"
    )


def _filter_shared_keys(segments: DataFrame, *keys: str) -> DataFrame:
    """Keep the segments whose `keys` occur more than once."""
    key_count = F.count("*").over(Window.partitionBy(*keys))
    return (
        segments.withColumn("_holders", key_count)
        .filter(F.col("_holders") > 1)
        .drop("_holders")
    )


def find_one_edit_pairs(df: DataFrame, text: str) -> DataFrame:
    """Find pairs of rows whose `text` differs by a single-character insertion, deletion or substitution.

    `text` must be unique. Each pair is returned once, as structs `a` and `b`, where `a` sorts first by `text`.
    """
    segments = _filter_shared_keys(
        _group_halves_by_context(materialize(df, "texts"), text), "_group"
    )
    for max_parts in (3, F.col("_length")):
        # Including `_group` in the window's partition keys avoids another shuffle.
        segments = _filter_shared_keys(
            _split_sections(segments, text, max_parts), "_digest", "_group"
        )
    join_keys = ["length", "before", "after"]
    indexed = materialize(
        segments.select(*_context_columns(text), F.struct(*df.columns)).toDF(
            *join_keys, "a"
        ),
        "surroundings",
    )
    pairs = indexed.join(indexed.toDF(*join_keys, "b"), join_keys).filter(
        F.col("a")[text] < F.col("b")[text]
    )
    # Deduplicate: deleting either character of a doubled letter produces the same pair.
    return pairs.select("a", "b").distinct()
