"""Bounded, deterministic sampling of labelled documents for training classifiers."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.batches import decoded, text_bytes
from ledgerloom.sources.tables import literal_table
from ledgerloom.storage.scratch import materialize, temporary_results


class Sample(NamedTuple):
    """Untruncated texts and their labels, in arbitrary order."""

    texts: list[str]
    labels: np.ndarray


def labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, equal_shares: bool = False
) -> DataFrame:
    """Sample up to `max_rows` rows of `labels` (doc_id, label) by lowest hash-based `draw`, and join their `text`.

    With `equal_shares`, the sample is class-balanced as long as each label has rows left, so that rare labels
    stay represented. Rows with a null id or label are dropped, and label rows are deduplicated. Only the
    sampled ids are broadcast, and no text is shuffled.
    """
    labels = materialize(labels.select("doc_id", "label").dropna().distinct(), "labels")
    labels = labels.withColumn("draw", F.xxhash64("doc_id") / 2.0**64 + 0.5)
    if equal_shares:
        label_counts = labels.groupBy("label").count()
        if len(rows := label_counts.take(max_rows + 1)) > max_rows:
            raise ValueError(f"a sample of {max_rows} rows cannot hold every label")
        with_counts = labels.join(
            F.broadcast(
                literal_table(docs.sparkSession, rows, label_counts.schema.toDDL())
            ),
            "label",
        )
        labels = with_counts.select(
            "doc_id", "label", (F.col("draw") * F.col("count")).alias("draw")
        )
    sampled = (
        prefilter_by_draw(labels, max_rows)
        .orderBy("draw", "doc_id", "label")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")


def prefilter_by_draw(df: DataFrame, sample_size: int) -> DataFrame:
    """Keep the `sample_size` rows with the lowest `draw`, plus all others below the same power of two.

    Returns up to about twice `sample_size` rows. Without this filter, a sort and limit makes every task send
    `sample_size` rows to a single task, whose load then grows with the table.
    """
    exponent = F.floor(F.log2(F.col("draw") + 2.0**-64))
    exponents, counts = (
        np.array(sorted(df.groupBy(exponent).count().collect()), np.int64)
        .reshape(-1, 2)
        .T
    )
    return df.filter(
        exponent.isin(exponents[np.cumsum(counts) - counts < sample_size].tolist())
    )


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    max_bytes: int,
    equal_shares: bool = False,
) -> Sample:
    """Collect `labelled_documents` to the driver, selecting rows in `draw` order up to `max_rows` and `max_bytes`.

    Rows are deduplicated. Texts larger than 1/16 of `max_bytes` are skipped, so that no single text
    dominates the byte budget.
    """
    with temporary_results():
        sampled = labelled_documents(docs, labels, max_rows, equal_shares).withColumn(
            "text", text_bytes()
        )
        sampled = sampled.withColumns(
            {"row": F.xxhash64("doc_id", "label", "text"), "bytes": F.length("text")}
        )
        sampled = materialize(
            sampled.filter(F.col("bytes") <= max_bytes // 16), "sample"
        )
        sizes = (
            sampled.select("draw", "row", "bytes")
            .distinct()
            .orderBy("draw", "row")
            .limit(max_rows)
        )
        flagged = sizes.withColumn(
            "fits", F.sum("bytes").over(Window.orderBy("draw", "row")) <= max_bytes
        )
        selected = sampled.join(
            F.broadcast(flagged.filter("fits")), "row", "semi"
        ).dropDuplicates(["row"])
        table = selected.select("row", "text", "label").toArrow().sort_by("row")
    return Sample(decoded(table["text"]), table["label"].to_numpy())
