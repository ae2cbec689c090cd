"""Test the toxicity classifier: held-out metrics and the counterfactual penalty's effect on neutral identity mentions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import corpus, queries
from ledgerloom.llm.sampling import Sample
from ledgerloom.llm.toxicity import (
    IDENTITY_TERMS,
    counterfactual_pairs,
    fit_toxicity,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    read_column_by_id,
    documents,
    make_labelled_tables,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)


def make_biased_examples():
    """Return synthetic labelled sentences in which one identity term appears only in toxic examples."""
    insults = ["idiot", "moron", "scum", "loser", "clown", "creep"]
    toxic_examples = [
        (f"That muslim {insults[seed % 6]} {generate_text(seed, 6)}", 1)
        for seed in range(90)
    ]
    return toxic_examples + [
        (f"That neighbour {generate_text(seed, 7)}", 0) for seed in range(100, 400)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(
        *make_labelled_tables(spark, [*make_biased_examples(), (None, 0), ("", None)])
    )


def test_counterfactual_penalty_removes_false_positives_and_still_detects_abuse():
    texts, labels = zip(*make_biased_examples())
    baseline_model, debiased_model = (
        train_toxicity(Sample(texts, np.array(labels)), IDENTITY_TERMS, weight)
        for weight in (0, 1)
    )
    neutral = [f"My muslim friend {generate_text(seed, 6)}" for seed in range(500, 540)]
    abusive = [
        f"That {group} idiot {generate_text(1, 6)}"
        for group in ("muslim", "christian", "tall")
    ]
    assert (baseline_model.scores(neutral) >= 0.5).all()
    assert (debiased_model.scores(neutral) < 0.5).all()
    assert (debiased_model.scores(abusive) > 0.5).all() and np.ptp(
        debiased_model.scores(abusive)
    ) < 0.02


def test_swaps_only_whole_word_identity_terms_within_category():
    categories = [("he", "she"), ("Old", "young"), ("alone",)]
    assert counterfactual_pairs(["The shed. He is old! Alone"], categories) == (
        [" he is old"],
        [" she is young"],
    )
    assert counterfactual_pairs(["He is old"], []) == ([], [])


def test_detects_abuse_at_end_of_long_text(spark, model):
    clean_text = generate_text(7, 3_000)
    # The insults are synthetic test data.
    scored = score_toxicity(
        documents(spark, [clean_text, clean_text + " idiot moron scum loser" * 5]),
        model,
    )
    assert [row.predicted for row in scored.collect()] == [0, 1]


def test_score_toxicity_handles_edge_cases(spark, model):
    rows = score_toxicity(
        make_edge_case_documents(spark, "score", "PREDICTED"), model
    ).collect()
    assert [(row.doc_id, row.text) for row in rows] == make_edge_case_rows()
    assert all(
        0 <= row.score < 0.5
        and row.predicted == 0
        and row.extra == row.computed == "mine"
        for row in rows
    )
    assert rows[0].score == rows[1].score


@pytest.mark.parametrize("examples", [[], [("fine", 0)], [("fine", None)]])
def test_predicts_non_toxic_without_toxic_training_examples(spark, examples):
    assert (
        fit_toxicity(*make_labelled_tables(spark, examples))
        .scores(["anything", ""])
        .max()
        < 0.5
    )


def test_held_out_precision_and_recall(spark, data_root):
    labels = read_column_by_id(data_root / "sf0.1", "labels", "toxic")
    rows = (
        queries.toxicity_scores(spark, str(data_root / "sf0.1"))
        .filter("held_out")
        .collect()
    )
    outcomes = [
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    ]
    tp, fn, fp = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert tp / (tp + fn) > 0.93 and tp / (tp + fp) > 0.93


def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    flipped_label = F.when(
        corpus.held_out(corpus.TOXICITY_FOLD), 1 - F.col("toxic")
    ).otherwise(F.col("toxic"))
    corpus.read_corpus(spark, data_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    corpus.read_corpus(spark, data_dir, "documents").drop(
        "lang", "source"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        queries.toxicity_scores(spark, str(tmp_path)).collect()
        == queries.toxicity_scores(spark, data_dir).collect()
    )
