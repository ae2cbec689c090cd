"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Weights are trained with follow-the-regularized-leader using L1 and L2 penalties (FTRL-Proximal: McMahan et
al., KDD 2013), which leaves most n-gram weights at exactly zero. Temperature scaling, fitted on a held-out
calibration set, then converts the logits to calibrated probabilities (Guo et al., ICML 2017).
"""

import random
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import (
    GOLDEN_GAMMA,
    SparseRows,
    sum_count_matrices,
    build_count_matrix,
    sum_by,
    top_bits,
)
from ledgerloom.llm.batches import count_text_buckets, text_chunks, with_text_columns
from ledgerloom.llm.characters import UPPER, read_characters
from ledgerloom.llm.sampling import Sample, collect_labelled_sample

UNDETERMINED = "und"

_BUCKET_BITS = 18
_CALIBRATION_SHARE = 0.2
_MAX_EXCERPT_WORDS = 12


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters. The learning rate is `alpha / (beta + sqrt(sum of squared gradients))`."""

    alpha: float = 4.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 2


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. `weights` has a column per language and a row for each of the nonzero-weight `buckets`."""

    languages: tuple[str, ...]
    idf: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: Sequence[str]) -> np.ndarray:
        """Return uncalibrated logits with one row per text and one column per language."""
        features = _tf_idf(texts, self.idf)
        bucket_to_row = np.full(len(self.idf), -1, np.int32)
        bucket_to_row[self.buckets] = np.arange(len(self.buckets))
        columns = bucket_to_row[features.columns]
        active = np.flatnonzero(columns >= 0)
        active_features = SparseRows(
            features.rows[active], columns[active], features.values[active], len(texts)
        )
        return np.column_stack(
            [active_features.times(weights) for weights in self.weights.T]
        )

    def predict(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language and its probability for each text."""
        probabilities = _softmax(self.logits(texts) / self.temperature)
        has_letter = pc.match_substring_regex(
            pa.array(texts, pa.large_string()), r"\p{L}"
        )
        languages = np.where(
            has_letter,
            np.array(self.languages, object)[probabilities.argmax(axis=1)],
            UNDETERMINED,
        )
        return languages, np.where(
            languages == UNDETERMINED, 0.0, probabilities.max(axis=1)
        )


def fit_languages(
    docs: DataFrame,
    ftrl: FtrlParams = FtrlParams(),
    max_rows: int = 6_000,
    max_bytes: int = 16 << 20,
) -> LanguageModel:
    """Train a language identification model on the documents with a non-null `lang`.

    Document frequencies are computed over all labelled documents. The weights and temperature are fitted on
    a sample that is balanced across languages and capped at `max_rows` and `max_bytes`.
    """
    labelled = docs.filter(F.isnotnull("lang"))
    counts = count_text_buckets(
        labelled, _document_frequency_buckets, (1 << _BUCKET_BITS) + 1
    )
    idf = np.log((1 + counts[-1]) / (1 + counts[:-1])).astype(np.float32) + 1
    labels = labelled.select("doc_id", F.col("lang").cast("string").alias("label"))
    return train_languages(
        collect_labelled_sample(
            labelled, labels, max_rows, max_bytes, equal_shares=True
        ),
        idf,
        ftrl,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` (the most likely language) and `score` (its probability), using only the `text` column.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model was trained on
    no languages. Ties resolve to the language that sorts first.
    """
    return with_text_columns(docs, model.predict, "lang_pred string, score double")


def train_languages(sample: Sample, idf: np.ndarray, ftrl: FtrlParams) -> LanguageModel:
    """Fit the weights on a training split and the temperature on a calibration split, stratified by language."""
    languages, labels = np.unique(sample.labels, return_inverse=True)
    if not len(languages):
        return LanguageModel((UNDETERMINED,), idf, np.zeros(0, int), np.zeros((0, 1)))
    held_out = np.zeros(len(labels), bool)
    for language in range(len(languages)):
        rows = np.flatnonzero(labels == language)
        held_out[rows[: int(len(rows) * _CALIBRATION_SHARE)]] = True

    texts, split_labels = _augment_with_excerpts(sample.texts, labels, ~held_out)
    weights = _fit_ftrl(
        [_tf_idf(chunk, idf) for chunk in text_chunks(texts)],
        split_labels,
        len(languages),
        ftrl,
    )
    model = LanguageModel(tuple(languages), idf, *weights)
    if not held_out.any():
        return model
    texts, split_labels = _augment_with_excerpts(sample.texts, labels, held_out)
    logits = np.vstack([model.logits(chunk) for chunk in text_chunks(texts)])
    return replace(model, temperature=fit_temperature(logits, split_labels))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimizes the cross-entropy of the scaled `logits`.

    Labels are smoothed with one pseudo-count; otherwise a perfectly classified sample would drive it to zero.
    """
    num_samples, num_classes = logits.shape
    targets = (np.eye(num_classes)[labels] * num_samples + 1 / num_classes) / (
        num_samples + 1
    )
    low, high = 1 / 64, 64.0
    for _ in range(30):
        middle = (low * high) ** 0.5
        overconfident = np.sum((_softmax(logits / middle) - targets) * logits) > 0
        low, high = (middle, high) if overconfident else (low, middle)
    return high


def _augment_with_excerpts(
    texts: Sequence[str], labels: np.ndarray, mask: np.ndarray
) -> tuple[list[str], np.ndarray]:
    """Pair each selected text with a short random excerpt, since full texts alone generalize poorly to short ones."""
    randint, examples = random.Random(0).randint, []
    for row in np.flatnonzero(mask):
        words = texts[row].split()
        length = randint(1, _MAX_EXCERPT_WORDS)
        start = randint(0, max(len(words) - length, 0))
        examples += [texts[row], " ".join(words[start : start + length])]
    return examples, np.repeat(labels[mask], 2)


def _fit_ftrl(
    chunks: Sequence[SparseRows], labels: np.ndarray, num_classes: int, ftrl: FtrlParams
) -> tuple[np.ndarray, np.ndarray]:
    """Train with FTRL-Proximal and return the buckets with any nonzero weight, along with their weights."""
    seen = np.zeros(1 << _BUCKET_BITS, bool)
    examples = []
    for chunk in chunks:
        seen[chunk.columns] = True
        row_offsets = np.searchsorted(chunk.rows, np.arange(1, chunk.height))
        examples += zip(
            np.split(chunk.columns, row_offsets), np.split(chunk.values, row_offsets)
        )
    bucket_to_row = np.cumsum(seen) - 1
    z_sums, grad_sq_sums = np.zeros((2, seen.sum(), num_classes), np.float32)

    def compute_weights(z: np.ndarray, grad_sq: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -ftrl.l1, ftrl.l1)
        return -soft_thresholded / (
            (ftrl.beta + np.sqrt(grad_sq)) / ftrl.alpha + ftrl.l2
        )

    for _ in range(ftrl.epochs):
        for (buckets, values), label in zip(examples, labels, strict=True):
            rows = bucket_to_row[buckets]
            z, grad_sq = z_sums.take(rows, axis=0), grad_sq_sums.take(rows, axis=0)
            weights = compute_weights(z, grad_sq)
            errors = _softmax(values @ weights)
            errors[label] -= 1
            gradient = np.outer(values, errors)
            grad_sq_sums[rows] = new_grad_sq = grad_sq + gradient**2
            z_sums[rows] = (
                z
                + gradient
                - (np.sqrt(new_grad_sq) - np.sqrt(grad_sq)) / ftrl.alpha * weights
            )
    weights = compute_weights(z_sums, grad_sq_sums)
    is_nonzero = weights.any(axis=1)
    return np.flatnonzero(seen)[is_nonzero], weights[is_nonzero]


def _ngram_counts(texts: Sequence[str]) -> SparseRows:
    """Count hashed character 1- to 3-grams per text, after lowercasing and collapsing non-letter runs to one space."""
    chunk_counts = []
    codes = np.full(2, ord(" "), np.uint64)
    text_indices = np.full(1, -1, np.int32)
    for characters in read_characters([text.lower() for text in texts]):
        is_letter = characters.kinds <= UPPER
        positions = np.flatnonzero(is_letter | np.roll(is_letter, 1))
        # Each n-gram is assigned to the text of its last character and may start in the previous chunk.
        codes = np.append(
            codes[-2:], np.where(is_letter, characters.points, ord(" "))[positions]
        )
        text_indices = np.append(text_indices[-1:], characters.owners[positions])
        unigrams = codes * GOLDEN_GAMMA
        bigrams = (unigrams[:-1] ^ codes[1:]) * GOLDEN_GAMMA
        within_text = text_indices[:-1] == text_indices[1:]
        trigrams = ((bigrams[:-1] ^ codes[2:]) * GOLDEN_GAMMA)[within_text]
        rows = np.concatenate(
            [text_indices[1:], text_indices[1:], text_indices[1:][within_text]]
        )
        buckets = [
            top_bits(hashes, _BUCKET_BITS).astype(np.int32)
            for hashes in (unigrams[2:], bigrams[1:], trigrams)
        ]
        chunk_counts.append(
            build_count_matrix(rows, np.concatenate(buckets), len(texts), _BUCKET_BITS)
        )
    return sum_count_matrices(chunk_counts, _BUCKET_BITS)


def _document_frequency_buckets(texts: Sequence[str]) -> np.ndarray:
    """Return each text's distinct buckets, plus a final sentinel bucket that counts the documents."""
    return np.append(
        _ngram_counts(texts).columns, np.full(len(texts), 1 << _BUCKET_BITS)
    )


def _tf_idf(texts: Sequence[str], idf: np.ndarray) -> SparseRows:
    counts = _ngram_counts(texts)
    values = (1 + np.log(counts.values, dtype=np.float32)) * idf[counts.columns]
    norms = np.sqrt(sum_by(counts.rows, values**2, len(texts)), dtype=np.float32)
    return counts._replace(values=values / norms[counts.rows])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
