"""A quality classifier that labels each line good or bad with a conditional random field (CRF).

Features describe the character composition and repetition of a line and its adjacent lines. A document's
score is the expected fraction of its characters that are in good lines.

Labels are only available per document. For training, lines inherit their document's label, and segments from
different documents are concatenated so that the CRF sees both same-label and label-changing transitions.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import ragged_range, runs, mix64, sum_by
from ledgerloom.llm.batches import text_chunks, with_text_columns
from ledgerloom.llm.chains import fit_chains, forward_backward
from ledgerloom.llm.characters import (
    KINDS,
    PUNCTUATION,
    SPACE,
    CharacterBatch,
    extract_character_features,
    classify_character,
)
from ledgerloom.llm.sampling import Sample, collect_labelled_sample
from ledgerloom.llm.words import in_repeated_window

_TRAINING_RUN_LINES = 4
_TRAINING_CHAIN_LINES = 64

# Adjacent training lines usually share a label. Downweight their features so they do not dominate the line's own.
_NEIGHBOUR_SCALE = 0.3


class _LineFeatures(NamedTuple):
    """The source text index, line number, length and feature vector of each non-blank line."""

    owners: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    traits: np.ndarray


@dataclass(frozen=True)
class LineQualityModel:
    """CRF parameters: feature weights for a line and its neighbours, and state transition scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def judge(self, texts: Sequence[str]) -> tuple[np.ndarray, pa.Array]:
        """Return each text's quality score and the line numbers of its bad lines."""
        lines = _extract_line_features(texts)
        n_lines = np.bincount(lines.owners, minlength=len(texts))
        p_good = forward_backward(
            _build_features(lines.traits, n_lines) @ self.weights,
            n_lines,
            self.transitions,
        ).good
        char_counts = sum_by(lines.owners, lines.lengths, len(texts))
        scores = sum_by(lines.owners, p_good * lines.lengths, len(texts)) / np.maximum(
            char_counts, 1
        )
        is_bad = p_good < 0.5
        offsets = np.searchsorted(lines.owners[is_bad], np.arange(len(texts) + 1))
        return scores, pa.ListArray.from_arrays(offsets, lines.numbers[is_bad])


def fit_line_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = 4_000, max_bytes: int = 12 << 20
) -> LineQualityModel:
    """Train on a sample capped at `max_rows` and `max_bytes`, using `labels` (doc_id, label) where 1 means good.

    Null labels are ignored. With no labels, the model gives every line a probability of 0.5.
    """
    return train_line_quality(
        collect_labelled_sample(docs, labels, max_rows, max_bytes)
    )


def score_line_quality(
    docs: DataFrame, model: LineQualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add `score`, `bad_lines` (zero-based line numbers) and `predicted` (1 if `score >= threshold`, else 0).

    Only the `text` column is used. Blank lines are skipped, and null or entirely blank texts score 0.
    """
    scored = with_text_columns(docs, model.judge, "score double, bad_lines array<int>")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def train_line_quality(sample: Sample, l2: float = 0.1) -> LineQualityModel:
    """Fit the CRF on chains built by shuffling short segments of the sample's lines."""
    features = np.vstack(
        [
            _extract_line_features(chunk).traits
            for chunk in text_chunks(sample.texts) or [[]]
        ]
    )
    text_indices, positions = ragged_range(
        np.array([len(_non_blank_lines(text)) for text in sample.texts], int)
    )
    segment_ids = np.cumsum(positions % _TRAINING_RUN_LINES == 0, dtype=np.uint64)
    order = np.argsort(mix64(segment_ids), kind="stable")
    chain_lengths = np.bincount(np.arange(len(order)) // _TRAINING_CHAIN_LINES)
    labels = (sample.labels[text_indices[order]] == 1).astype(int)
    return LineQualityModel(
        *fit_chains(
            _build_features(features[order], chain_lengths), labels, chain_lengths, l2
        )
    )


def _non_blank_lines(text: str) -> list[tuple[int, str]]:
    return [
        (line_number, line.strip())
        for line_number, line in enumerate(text.split("\n"))
        if line.strip()
    ]


def _build_features(features: np.ndarray, chain_lengths: np.ndarray) -> np.ndarray:
    """Stack each line's features with its neighbours' (its own at chain boundaries) and a bias term."""
    chain_ids = np.repeat(np.arange(len(chain_lengths)), chain_lengths)
    rows = np.arange(len(features))
    before = rows - (np.diff(chain_ids, prepend=-1) == 0)
    after = rows + (np.diff(chain_ids, append=-1) == 0)
    return np.column_stack(
        [
            features,
            *(_NEIGHBOUR_SCALE * features[i] for i in (before, after)),
            np.ones(len(rows)),
        ]
    )


def _extract_line_features(texts: Sequence[str]) -> _LineFeatures:
    lines = [
        (text_idx, *line)
        for text_idx, text in enumerate(texts)
        for line in _non_blank_lines(text)
    ]
    text_indices, line_numbers = (
        np.array([location for *location, _ in lines], np.int32).reshape(-1, 2).T
    )
    lengths = np.array([len(line) for *_, line in lines], int)
    num_lines = len(lines)
    occurrences = Counter((text_idx, line) for text_idx, _, line in lines)

    line_indices, words, word_lengths, kind_keys, kind_counts = (
        extract_character_features(
            [line for *_, line in lines], _extract_words_and_char_kinds
        )
    )
    kind_totals = sum_by(kind_keys, kind_counts, num_lines * len(KINDS))
    words = pd.factorize(words)[0]
    line_word_keys = line_indices * len(words) + words
    word_counts = np.bincount(line_indices, minlength=num_lines)
    word_flags = [
        np.diff(line_word_keys, prepend=-1) == 0,
        pd.Index(line_word_keys).duplicated(),
        in_repeated_window(text_indices[line_indices], words),
        word_lengths == 1,
    ]
    ratios = np.column_stack(
        [
            kind_totals.reshape(num_lines, len(KINDS)) / (lengths[:, None] + 1),
            *(
                sum_by(line_indices, flags, num_lines) / word_counts
                for flags in word_flags
            ),
        ]
    )
    features = [
        ratios,
        np.sqrt(ratios),
        np.log(lengths) / 8,
        np.log(lengths / word_counts) / 4,
        [classify_character(line[-1]) == PUNCTUATION for *_, line in lines],
        [occurrences[text_idx, line] > 1 for text_idx, _, line in lines],
    ]
    return _LineFeatures(text_indices, line_numbers, lengths, np.column_stack(features))


def _extract_words_and_char_kinds(characters: CharacterBatch) -> list[np.ndarray]:
    """Return each word's line index, hash and length, followed by (line, character class) keys and their counts."""
    starts, ends = runs(characters.kinds != SPACE)
    counts = np.bincount(characters.owners * len(KINDS) + characters.kinds)
    words = [
        characters.owners[starts].astype(np.int64),
        characters.hasher()(starts, ends),
        ends - starts,
    ]
    return [*words, np.flatnonzero(counts), counts[counts > 0]]
