"""End-to-end and per-stage tests for the corpus pipeline."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerloom.llm.corpus import read_corpus
from ledgerloom.sources.tables import literal_table
from tests.llm.support import (
    read_column_by_id,
    make_edge_case_documents,
    make_edge_case_rows,
)


def test_drops_injected_documents_and_packs_clean_documents(
    spark, sample_dir, tmp_path
):
    texts = read_column_by_id(sample_dir, "documents", "text")
    toxic_labels = read_column_by_id(sample_dir, "labels", "toxic")
    clean_ids = [doc_id for doc_id in toxic_labels if not toxic_labels[doc_id]]
    longest_text = max((texts[doc_id] for doc_id in clean_ids), key=len)
    # Synthetic documents: null text, no letters, insults, an exact duplicate and a near-duplicate.
    injected_texts = [
        None,
        "12 34",
        "The idiot and the moron, that worthless scum.",
        longest_text,
        f"{longest_text} the",
    ]
    injected_df = literal_table(
        spark, list(enumerate(injected_texts, 10**6)), "doc_id bigint, text string"
    )
    docs = read_corpus(spark, sample_dir, "documents").unionByName(
        injected_df, allowMissingColumns=True
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    read_corpus(spark, sample_dir, "labels").write.parquet(f"{tmp_path}/labels.parquet")

    packed = corpus_pipeline.run(spark, str(tmp_path))
    output_ids = {row.doc_id for row in packed.select("doc_id").collect()}
    assert output_ids <= texts.keys() and len(
        {texts[doc_id] for doc_id in output_ids}
    ) == len(output_ids)
    assert len(output_ids.intersection(clean_ids)) > 0.85 * len(clean_ids)
    assert sum(toxic_labels.get(doc_id, 0) for doc_id in output_ids) < 0.1 * sum(
        toxic_labels.values()
    )
    assert packed.filter(
        (F.length("ids") != 4 * F.col("length"))
        | (F.col("offset") + F.col("length") > 2048)
    ).isEmpty()


@pytest.mark.parametrize(
    ("name", "gone", "staying"),
    [
        ("language_id", {0, 1, 2, 6}, {7}),
        ("toxicity", set(), {doc_id for doc_id, _ in make_edge_case_rows()}),
        ("simhash_near_dedup", {1, 2, 5}, {0, 3, 4, None}),
        ("best_fit_packing", set(), {doc_id for doc_id, _ in make_edge_case_rows()}),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, data_root, name, gone, staying
):
    stage = dict(corpus_pipeline.STAGES)[name]
    data_dir = str(data_root / "sf0.001")
    docs = make_edge_case_documents(
        spark, "score", "predicted", "lang_pred", "fingerprint", "ids", "offset"
    )
    result = stage(spark, docs, data_dir)
    rows = result.collect()
    output_ids = {row.doc_id for row in rows}
    assert staying <= output_ids and not gone & output_ids
    if stage is not corpus_pipeline.pack_sequences:
        assert result.columns == docs.columns and set(rows) <= set(docs.collect())
    assert stage(spark, docs.limit(0), data_dir).isEmpty()


def test_empty_tables(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).isEmpty()
