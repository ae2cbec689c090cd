"""A quality filter that compares a text's likelihood under a trusted corpus and the raw corpus.

Both are modelled as multinomials over hashed token unigrams and bigrams, as in data selection by
importance resampling (DSIR; Xie et al., NeurIPS 2023). A text's score is its log-likelihood ratio per n-gram.
A fixed threshold replaces resampling to keep the filter deterministic.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import GOLDEN_GAMMA, runs, sum_by, top_bits
from ledgerloom.llm.batches import count_text_buckets, with_text_columns
from ledgerloom.llm.characters import (
    DIGIT,
    SPACE,
    CharacterBatch,
    extract_character_features,
)
from ledgerloom.llm.words import STATISTICS_SCHEMA, text_statistics

_BUCKET_BITS = 14


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. `min_log_ratio` is in nats per n-gram; typical trusted text scores just above 0."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.25


def fit_log_ratios(
    trusted: DataFrame, raw: DataFrame, raw_weight: float = 0.01
) -> np.ndarray:
    """Return the log ratio of each n-gram bucket's probability in the `trusted` texts to that in the `raw` texts.

    Neither input is sampled. The trusted model is smoothed towards the raw model by `raw_weight`, and more
    strongly when it has few n-grams per bucket. Without any trusted text, all log ratios are 0.
    """
    num_buckets = 1 << _BUCKET_BITS
    trusted_counts, raw_counts = (
        count_text_buckets(df, lambda texts: hashed_ngrams(texts)[1], num_buckets)
        for df in (trusted, raw)
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + num_buckets)
    prior_strength = num_buckets + raw_weight * trusted_counts.sum()
    trusted_probs = (trusted_counts + prior_strength * raw_probs) / (
        trusted_counts.sum() + prior_strength
    )
    return np.log(trusted_probs / raw_probs)


def apply_quality_rules(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add text statistics, a quality score and pass/fail flags to each document.

    Words are delimited by ASCII whitespace. `n_words` and `word_chars` count words and their code points,
    `n_symbols` the characters `#*$%&|<>`, `n_dup_lines` the non-blank lines that duplicate an earlier line,
    and `n_repeat_words` the words in any word trigram that occurs more than once.

    `base_failed` flags texts that are too short or too repetitive, including null and empty ones. `log_ratio`
    is the mean of `log_ratios` over a text's n-grams, or 0 if it has none. `kept` is true if the text passes
    both checks. Thresholds are inclusive.
    """

    def compute_metrics(texts: list[str]) -> list[np.ndarray]:
        text_indices, buckets = hashed_ngrams(texts)
        ngram_counts = np.bincount(text_indices, minlength=len(texts))
        return [
            *text_statistics(texts),
            sum_by(text_indices, log_ratios[buckets], len(texts))
            / np.maximum(ngram_counts, 1),
        ]

    word_count = F.col("n_words")
    base_failed = (word_count < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    return with_text_columns(
        docs, compute_metrics, f"{STATISTICS_SCHEMA}, log_ratio double"
    ).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("log_ratio") >= rules.min_log_ratio),
        }
    )


def hashed_ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every token unigram and bigram.

    A token is a run of letters and digits, or a run of punctuation and symbols. Case is preserved because
    all-caps text is a quality signal.
    """
    text_indices, tokens = extract_character_features(texts, _hash_tokens)
    same_text = text_indices[:-1] == text_indices[1:]
    bigrams = (tokens[:-1] * GOLDEN_GAMMA + tokens[1:])[same_text]
    return np.append(text_indices, text_indices[1:][same_text]), top_bits(
        np.append(tokens, bigrams), _BUCKET_BITS
    )


def _hash_tokens(characters: CharacterBatch) -> list[np.ndarray]:
    word_spans = runs(characters.kinds <= DIGIT)
    symbol_spans = runs((characters.kinds > DIGIT) & (characters.kinds != SPACE))
    starts, ends = (
        np.sort(np.concatenate(bounds), kind="stable")
        for bounds in zip(word_spans, symbol_spans)
    )
    return [characters.owners[starts], characters.hasher()(starts, ends)]
