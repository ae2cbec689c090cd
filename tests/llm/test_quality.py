"""Test likelihood-ratio rules against a Python reference, and the line classifier against brute force and held-out labels."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import corpus, queries
from ledgerloom.llm.chains import forward_backward
from ledgerloom.llm.line_quality import fit_line_quality, score_line_quality
from ledgerloom.llm.quality_rules import apply_quality_rules, fit_log_ratios
from ledgerloom.llm.words import text_statistics
from tests.llm.support import (
    WORD_PATTERN,
    read_column_by_id,
    documents,
    make_labelled_tables,
    make_edge_case_documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    write_table,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    return [
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def generate_low_quality_text(seed, num_words):
    """Generate text corrupted with hash symbols, or with uppercasing and exclamation marks."""
    return (
        generate_text(seed, num_words).replace(" ", "### ")
        if seed % 2
        else generate_text(seed, num_words).upper().replace(" ", "!! ")
    )


@pytest.fixture(scope="module")
def log_ratios(spark):
    good_texts = [generate_text(seed, 300) for seed in range(300)]
    bad_texts = [generate_low_quality_text(seed, 300) for seed in range(40)]
    return fit_log_ratios(
        documents(spark, good_texts[:200]), documents(spark, good_texts + bad_texts)
    )


@pytest.fixture(scope="module")
def field(spark):
    examples = [
        (
            (generate_text(seed, 80), 1)
            if seed % 3
            else (generate_low_quality_text(seed, 80), 0)
        )
        for seed in range(150)
    ]
    return fit_line_quality(
        *make_labelled_tables(
            spark, [*examples, (None, 1), (" \n", 0), ("unlabelled", None)]
        )
    )


@settings(deadline=None)
@given(st.lists(st.text("ab é#\n\t\xa0\x1c", max_size=40), min_size=1, max_size=5))
def test_text_statistics_match_python_reference(texts):
    assert np.column_stack(text_statistics(texts)).tolist() == [
        reference_counts(text) for text in texts
    ]


def test_likelihood_ratio_rejects_only_low_quality_text_at_any_length(
    spark, log_ratios
):
    texts = [
        generate_text(900, 60),
        generate_text(901, 6_000),
        generate_low_quality_text(902, 60),
        generate_low_quality_text(903, 6_000),
    ]
    rows = apply_quality_rules(documents(spark, texts), log_ratios).collect()
    assert [(row.base_failed, row.kept) for row in rows] == [(False, True)] * 2 + [
        (False, False)
    ] * 2


def test_falls_back_to_inclusive_base_thresholds_without_trusted_documents(spark):
    def make_text(num_distinct, num_repeated):
        return " ".join([*map(str, range(num_distinct)), *["x"] * num_repeated])

    docs = documents(
        spark,
        [make_text(49, 0), make_text(50, 0), make_text(30, 30), make_text(30, 31)],
    )
    rows = apply_quality_rules(docs, fit_log_ratios(docs.limit(0), docs)).collect()
    assert [(row.log_ratio, row.kept) for row in rows] == [
        (0, False),
        (0, True),
        (0, True),
        (0, False),
    ]


def test_quality_rules_handle_edge_cases(spark, log_ratios):
    rows = apply_quality_rules(
        make_edge_case_documents(spark, "kept", "n_words"), log_ratios
    ).collect()
    assert [(row.doc_id, row.text) for row in rows] == make_edge_case_rows()
    assert [[row[name] for name in COUNT_COLUMNS] for row in rows] == [
        reference_counts(row.text) for row in rows
    ]
    assert all(
        row.kept == (row.n_words > 50) != row.base_failed and row.extra == "mine"
        for row in rows
    )


def test_trusted_documents_are_selected_without_duplicates_or_broadcast(
    spark, tmp_path
):
    write_table(
        tmp_path,
        "documents",
        {"doc_id": [1, 2, 3, 4, 5, None], "text": ["a", "b", "c", None, "e", "f"]},
    )
    data_dir = write_table(
        tmp_path,
        "labels",
        {"doc_id": [1, 1, 2, 3, 4, 9, None], "quality": [1, 1, 0, None, 1, 1, 1]},
    )
    trusted = corpus.read_trusted_documents(spark, data_dir)
    assert sorted(trusted.collect()) == [(1, "a"), (4, None)]
    assert "ShuffledHashJoin" in get_physical_plan(
        trusted
    ) and "Broadcast" not in get_physical_plan(trusted)


def test_rules_query_matches_reference_counts_and_labels(spark, sample_dir):
    texts = read_column_by_id(sample_dir, "documents", "text")
    labels = read_column_by_id(sample_dir, "labels", "quality")
    rows = queries.quality_verdicts(spark, sample_dir).collect()
    assert {row.doc_id: [row[name] for name in COUNT_COLUMNS] for row in rows} == {
        k: reference_counts(texts[k]) for k in texts
    }
    eval_rows = [row for row in rows if row.doc_id in labels and row.n_words >= 50]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) > 0.98


@pytest.mark.parametrize("seed", range(5))
def test_marginals_match_enumeration(seed):
    rng = np.random.default_rng(seed)
    lengths = np.array([3, 0, 1, 5])
    emissions = rng.normal(0, 3, 9)
    transitions = rng.normal(0, 2, (2, 2))
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0
    for chain in (emissions[:3], emissions[3:4], emissions[4:]):
        paths = np.array(list(product([0, 1], repeat=len(chain))))
        weights = np.exp(
            [
                path @ chain
                + sum(transitions[state_pair] for state_pair in pairwise(path))
                for path in paths
            ]
        )
        marginals += list(weights @ paths / weights.sum())
        log_partition += np.log(weights.sum())
        for path, probability in zip(paths, weights / weights.sum()):
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(emissions, lengths, transitions)
    assert actual.good == pytest.approx(
        marginals
    ) and actual.transitions == pytest.approx(transition_counts)
    assert actual.log_partition == pytest.approx(log_partition)


@pytest.mark.parametrize("length", [128, 129, 1024, 1025, 20_001])
def test_long_chain_marginals_match_sequential_forward_backward(length):
    rng = np.random.default_rng(length)
    emissions = rng.normal(0, 8, 3 + length + 2)
    transitions = rng.normal(0, 2, (2, 2))
    emission_weights = np.exp(np.outer(emissions[3:-2], [0, 1]))
    transition_weights = np.exp(transitions)
    forward = emission_weights.copy()
    backward = np.ones_like(emission_weights)
    for step in range(1, length):
        forward[step] *= (
            forward[step - 1] @ transition_weights / forward[step - 1].sum()
        )
        backward[-step - 1] = (
            transition_weights
            @ (emission_weights[-step] * backward[-step])
            / backward[-step].sum()
        )
    state_weights = forward * backward
    actual = forward_backward(emissions, np.array([3, length, 2]), transitions)
    assert actual.good[3:-2] == pytest.approx(
        state_weights[:, 1] / state_weights.sum(axis=1)
    )


def test_bad_lines_are_detected_and_weighted_by_length(field):
    good_lines = [
        generate_text(seed, 30).replace("\n", " ") for seed in range(500, 506)
    ]
    bad_lines = [
        generate_low_quality_text(seed, 90).replace("\n", " ") for seed in (510, 511)
    ]
    scores, bad_line_indices = field.judge(
        ["\n".join([*good_lines[:3], "", *bad_lines, *good_lines[3:]])]
    )
    assert bad_line_indices.to_pylist() == [[4, 5]]
    assert scores[0] == pytest.approx(
        len("".join(good_lines)) / len("".join(good_lines + bad_lines)), abs=0.05
    )


def test_classifier_handles_edge_cases(spark, field):
    rows = score_line_quality(
        make_edge_case_documents(spark, "score", "bad_lines"), field
    ).collect()
    assert [(row.doc_id, row.text) for row in rows] == make_edge_case_rows()
    assert [(row.score, row.bad_lines) for row in rows[:3]] == [(0, [])] * 3
    assert all(
        0 <= row.score <= 1
        and row.predicted == (row.score >= 0.7)
        and row.extra == "mine"
        for row in rows
    )
    assert max(rows, key=lambda row: len(row.text or "")).predicted == 1


def test_classifier_returns_neutral_score_without_labels(spark):
    assert fit_line_quality(*make_labelled_tables(spark, [])).judge(["a\nb"])[
        0
    ] == pytest.approx([0.5])


def test_classifier_held_out_accuracy(spark, sample_dir):
    labels = read_column_by_id(sample_dir, "labels", "quality")
    rows = queries.line_quality_scores(spark, sample_dir).filter("held_out").collect()
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if labels.get(row.doc_id) == label
                ]
            )
            > 0.9
        )
