"""Tests for language identification: held-out accuracy, sparsity and calibration."""

import zlib

import numpy as np
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.language import (
    FtrlParams,
    fit_temperature,
    fit_languages,
    identify_languages,
    train_languages,
)
from ledgerloom.llm.sampling import Sample
from ledgerloom.sources.tables import literal_table
from tests.llm.support import (
    SYLLABLES,
    read_column_by_id,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)

SCHEMA = "doc_id bigint, text string, lang string"
ROWS = [
    (doc_id, generate_text(doc_id, 40, language), language)
    for doc_id, language in enumerate(list(SYLLABLES) * 30)
]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (900, None, "aa"),
        (901, "", "bb"),
        (902, "unlabelled", None),
        (None, "ka", "aa"),
        ROWS[0],
    ]
    return fit_languages(literal_table(spark, ROWS + edge_case_rows, SCHEMA))


def test_identifies_unseen_short_texts(model):
    expected = list(SYLLABLES) * 20
    predicted, scores = model.predict(
        [
            generate_text(1_000 + i, 4, language).upper()
            for i, language in enumerate(expected)
        ]
    )
    assert predicted.tolist() == expected and scores.min() > 0.5


def test_prediction_uses_full_text(model):
    assert model.predict([generate_text(1, 10, "aa") + generate_text(2, 5_000, "cc")])[
        0
    ] == ["cc"]


def test_idf_uses_all_documents_regardless_of_sample_size(spark):
    docs_df = literal_table(spark, ROWS, SCHEMA)
    assert (
        fit_languages(docs_df, max_rows=6).idf
        == fit_languages(docs_df.repartition(3)).idf
    ).all()


def test_stronger_l1_penalty_increases_sparsity(model):
    _, texts, languages = zip(*ROWS)
    sample = Sample(texts, np.array(languages))
    dense_model, sparse_model = (
        train_languages(sample, model.idf, FtrlParams(l1=l1)) for l1 in (0, 0.5)
    )
    assert 0 < len(sparse_model.buckets) < len(dense_model.buckets) / 3
    assert sparse_model.predict(texts)[0].tolist() == list(languages)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5_000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_handles_edge_case_rows(spark, model):
    rows = identify_languages(
        make_edge_case_documents(spark, "score", "lang_pred", "lang"), model
    ).collect()
    assert [(row.doc_id, row.text) for row in rows] == make_edge_case_rows()
    for row in rows:
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in SYLLABLES and 0.33 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
        assert row.lang == "mine"


def test_breaks_ties_alphabetically(model):
    zero_weight_model = train_languages(
        Sample(["x", "y"], np.array(["bb", "aa"])), model.idf, FtrlParams(l1=99)
    )
    assert [column[0] for column in zero_weight_model.predict(["x"])] == ["aa", 0.5]


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ["und", 0]), (ROWS[:1], ["aa", 1])]
)
def test_handles_empty_or_single_language_training_data(spark, rows, expected):
    assert [
        column[0]
        for column in fit_languages(literal_table(spark, rows, SCHEMA)).predict(
            ["text"]
        )
    ] == expected


def test_held_out_accuracy(spark, sample_dir):
    labels = read_column_by_id(sample_dir, "documents", "lang")
    rows = queries.document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    is_correct, scores = np.array(
        [
            (row.lang_pred == labels[row.doc_id], row.score)
            for row in rows
            if row.held_out
        ]
    ).T
    assert is_correct.mean() > 0.98 and abs(is_correct.mean() - scores.mean()) < 0.02
