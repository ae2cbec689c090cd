"""Word splitting on ASCII whitespace, and exact repetition counts per text."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.arrays import sum_by

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

STATISTICS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"

_WINDOW_WORDS = 3


class Words(NamedTuple):
    """Dictionary-encoded words in order: `owners` holds each word's text index, `numbers` its `vocabulary` index."""

    owners: np.ndarray
    numbers: np.ndarray
    vocabulary: pa.Array


def split_words(texts: Sequence[str]) -> Words:
    """Split texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
    words = word_lists.flatten().dictionary_encode()
    word_ids = words.indices.to_numpy()
    non_empty = word_ids != words.dictionary.index("").as_py()
    return Words(
        pc.list_parent_indices(word_lists).to_numpy()[non_empty],
        word_ids[non_empty],
        words.dictionary,
    )


def text_statistics(texts: Sequence[str]) -> list[np.ndarray]:
    """Compute per-text statistics, as one array per column of `STATISTICS_SCHEMA`."""
    words = split_words(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.numbers]
    columns = [
        np.bincount(words.owners, minlength=len(texts)),
        sum_by(words.owners, word_lengths, len(texts)),
        [sum(map(text.count, SYMBOLS)) for text in texts],
        [_count_duplicate_lines(text) for text in texts],
        sum_by(
            words.owners, in_repeated_window(words.owners, words.numbers), len(texts)
        ),
    ]
    return [np.asarray(column, np.int64) for column in columns]


def in_repeated_window(text_indices: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a trigram occurring more than once in the same text."""
    starts = np.flatnonzero(
        text_indices[: 1 - _WINDOW_WORDS] == text_indices[_WINDOW_WORDS - 1 :]
    )
    # Factorising after each word keeps the keys small, so that distinct windows never collide.
    window_keys = text_indices[starts].astype(np.int64)
    for offset in range(_WINDOW_WORDS):
        window_keys = pd.factorize(
            window_keys * (word_ids.max(initial=0) + 1) + word_ids[starts + offset]
        )[0]
    repeated_starts = starts[np.bincount(window_keys)[window_keys] > 1]
    mask = np.zeros(len(word_ids), bool)
    for offset in range(_WINDOW_WORDS):
        mask[repeated_starts + offset] = True
    return mask


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))
