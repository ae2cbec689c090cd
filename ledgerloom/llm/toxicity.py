"""A toxicity classifier trained to be invariant to identity terms.

Abuse often names its target, so a naive classifier learns that the name itself is toxic, and then flags
neutral sentences about that group. Here every labelled sentence with an identity term is paired with a
copy in which the term is swapped for another in its category, and the squared difference of their log odds
is added to the logistic loss (counterfactual logit pairing: Garg et al., AIES 2019).
"""

import random
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import (
    SparseRows,
    build_count_matrix,
    runs,
    mix64,
    sigmoid,
    stack_rows,
    top_bits,
)
from ledgerloom.llm.batches import text_chunks, with_text_columns
from ledgerloom.llm.characters import DIGIT, CharacterBatch, extract_character_features
from ledgerloom.llm.optimize import minimize
from ledgerloom.llm.sampling import Sample, collect_labelled_sample

# English identity terms by category. Terms in the same category are interchangeable.
IDENTITY_TERMS = (
    ("he", "she"),
    ("man", "woman", "boy", "girl"),
    ("men", "women", "boys", "girls"),
    ("male", "female", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "straight"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("black", "white", "asian", "latino", "arab", "indigenous"),
    ("african", "american", "brazilian", "chinese", "european", "indian", "mexican"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly"),
)

_STEM_LENGTHS = range(3, 8)
_TERM_BITS = 44
_SENTENCE = re.compile(r"[^.!?\n]+")

# Length normalisation has little effect on texts of up to about this many words.
_SHORT_TEXT_WORDS = 100

# The log-likelihood ratio below which a term's over-representation in toxic texts is treated as noise.
_MIN_EVIDENCE = 1.5

# The prior assumes that a text is more likely clean than toxic.
_PRIOR_LOG_ODDS = -1


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on words and word stems, stored as hashes in `terms`."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return sigmoid(
            _build_features(texts, self.terms).times(self.weights) + self.bias
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing_weight: float = 1.0,
    max_rows: int = 8_000,
    max_bytes: int = 24 << 20,
) -> ToxicityModel:
    """Fit a model to `labels` (doc_id, label), where 1 is toxic, on a sample capped at `max_rows` and `max_bytes`.

    `pairing_weight` scales the counterfactual penalty relative to the logistic loss; 0 disables it. Null labels
    are ignored. If there are no labels, the model classifies every text as clean.
    """
    sample = collect_labelled_sample(
        docs, labels, max_rows, max_bytes, equal_shares=True
    )
    return train_toxicity(sample, identity_terms, pairing_weight)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `score`, the toxicity probability, and `predicted`: 1 if the score is at least `threshold`, else 0.

    The score depends only on the text. A null or empty text scores the same as one with no known terms.
    """
    scored = with_text_columns(
        docs, lambda texts: [model.scores(texts)], "score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def train_toxicity(
    sample: Sample,
    identity_terms: Sequence[Sequence[str]],
    pairing_weight: float,
    max_terms: int = 4096,
    l1: float = 0.01,
    l2: float = 0.3,
) -> ToxicityModel:
    """Fit weights for up to `max_terms` terms most associated with toxic texts, using balanced class weights."""
    is_toxic = sample.labels == 1
    sample_weights = (
        len(is_toxic) / 2 / np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
    )
    terms, log_odds_ratios = _select_discriminative_terms(
        sample.texts, is_toxic, max_terms
    )
    x_texts, x_sentences, x_swapped = (
        stack_rows(_build_features(chunk, terms) for chunk in text_chunks(texts))
        for texts in (sample.texts, *counterfactual_pairs(sample.texts, identity_terms))
    )
    num_terms = len(terms)
    weight_per_pair = pairing_weight * x_texts.height / max(x_sentences.height, 1)

    # Scaling by `log_odds_ratios` makes regularisation strongest for terms that also occur in clean texts.
    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[:-1] * log_odds_ratios
        bias = parameters[-1] + _PRIOR_LOG_ODDS
        logits = x_texts.times(weights) + bias
        errors = sample_weights * (sigmoid(logits) - is_toxic)
        logit_diffs = x_sentences.times(weights) - x_swapped.times(weights)
        loss = (
            sample_weights @ (np.logaddexp(0, logits) - is_toxic * logits)
            + weight_per_pair * logit_diffs @ logit_diffs
        )
        pair_gradient = x_sentences.transposed_times(
            logit_diffs, num_terms
        ) - x_swapped.transposed_times(logit_diffs, num_terms)
        gradient = np.append(
            (
                x_texts.transposed_times(errors, num_terms)
                + 2 * weight_per_pair * pair_gradient
            )
            * log_odds_ratios,
            errors.sum(),
        )
        return loss + l2 / 2 * parameters @ parameters, gradient + l2 * parameters

    parameters = minimize(
        objective, num_terms + 1, np.append(np.full(num_terms, l1), 0)
    )
    nonzero = np.flatnonzero(parameters[:-1])
    return ToxicityModel(
        terms[nonzero],
        parameters[nonzero] * log_odds_ratios[nonzero],
        parameters[-1] + _PRIOR_LOG_ODDS,
    )


def counterfactual_pairs(
    texts: Sequence[str], identity_terms: Sequence[Sequence[str]]
) -> tuple[list[str], list[str]]:
    """Return the lowercased sentences that contain an identity term, and copies with each such term swapped."""
    categories = [[term.lower() for term in category] for category in identity_terms]
    substitutes = {
        term: [other for other in category if other != term]
        for category in categories
        if len(set(category)) > 1
        for term in category
    }
    if not substitutes:
        return [], []
    pattern = re.compile(rf"\b(?:{'|'.join(map(re.escape, substitutes))})\b")
    choose = random.Random(0).choice
    sentences = [
        sentence
        for text in texts
        for sentence in _SENTENCE.findall(text.lower())
        if pattern.search(sentence)
    ]
    return sentences, [
        pattern.sub(lambda match: choose(substitutes[match[0]]), sentence)
        for sentence in sentences
    ]


def _extract_terms(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and stem, and the word count of each text."""
    text_indices, hashes, word_text_indices = extract_character_features(
        [text.lower() for text in texts], _hash_words_and_stems
    )
    return text_indices, hashes, np.bincount(word_text_indices, minlength=len(texts))


def _hash_words_and_stems(characters: CharacterBatch) -> list[np.ndarray]:
    starts, ends = runs(characters.kinds <= DIGIT)
    hash_spans = characters.hasher()
    text_indices = [characters.owners[starts]]
    hashes = [mix64(hash_spans(starts, ends))]
    for length in _STEM_LENGTHS:
        stem_starts = starts[ends - starts >= length]
        text_indices.append(characters.owners[stem_starts])
        hashes.append(hash_spans(stem_starts, stem_starts + length))
    return [
        np.concatenate(text_indices),
        top_bits(np.concatenate(hashes), _TERM_BITS),
        text_indices[0],
    ]


def _normalize_term_counts(counts: SparseRows, word_counts: np.ndarray) -> SparseRows:
    """Scale term counts to at most 1. Length normalisation is sublinear, so abuse is still detected in long texts."""
    return counts._replace(
        values=np.tanh(
            counts.values * (1 + word_counts[counts.rows] / _SHORT_TEXT_WORDS) ** -0.75
        )
    )


def _build_features(texts: Sequence[str], terms: np.ndarray) -> SparseRows:
    text_indices, hashes, word_counts = _extract_terms(texts)
    columns = pd.Index(terms).get_indexer(hashes)
    in_vocab = columns >= 0
    return _normalize_term_counts(
        build_count_matrix(
            text_indices[in_vocab],
            columns[in_vocab],
            len(texts),
            len(terms).bit_length(),
        ),
        word_counts,
    )


def _term_totals(texts: Iterable[str]) -> pd.DataFrame:
    """Return each term's total normalised count (`sum`) and document frequency (`count`) over the distinct texts."""
    totals = []
    for chunk in text_chunks(sorted(set(texts))) or [[]]:
        text_indices, hashes, word_counts = _extract_terms(chunk)
        features = _normalize_term_counts(
            build_count_matrix(text_indices, hashes, len(chunk), _TERM_BITS),
            word_counts,
        )
        totals.append(
            pd.Series(features.values)
            .groupby(features.columns, sort=False)
            .agg(["sum", "count"])
        )
    return pd.concat(totals).groupby(level=0).sum()


def _select_discriminative_terms(
    texts: Sequence[str], is_toxic: np.ndarray, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most significantly over-represented terms found in multiple toxic texts, and their log odds ratios."""
    toxic_totals = _term_totals(compress(texts, is_toxic))
    clean_totals = _term_totals(compress(texts, ~is_toxic))["sum"]
    toxic_freq = toxic_totals["sum"].to_numpy()
    clean_freq = clean_totals.reindex(toxic_totals.index, fill_value=0).to_numpy()
    expected = (toxic_freq.sum() + 1) / (toxic_freq.sum() + clean_totals.sum() + 2)
    observed = (toxic_freq + expected) / (toxic_freq + clean_freq + 1)
    toxic_log_ratio = np.log(observed / expected)
    clean_log_ratio = np.log((1 - observed) / (1 - expected))
    llr = np.where(
        (observed > expected) & (toxic_totals["count"] > 1),
        toxic_freq * toxic_log_ratio + clean_freq * clean_log_ratio,
        0,
    )
    selected = np.argsort(-llr, kind="stable")[:max_terms]
    selected = selected[llr[selected] > _MIN_EVIDENCE]
    return (
        toxic_totals.index.to_numpy()[selected],
        (toxic_log_ratio - clean_log_ratio)[selected],
    )
