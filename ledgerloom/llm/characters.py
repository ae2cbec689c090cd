"""Code point arrays for vectorized extraction of words, lines and n-grams from text."""

import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence

import numpy as np

from ledgerloom.llm.arrays import GOLDEN_GAMMA, mix64
from ledgerloom.llm.batches import split_passages

# Character classes. Letters come first, then digits, so that either set can be selected with a range check.
LOWER, UPPER, DIGIT, PUNCTUATION, SYMBOL, SPACE = KINDS = range(6)

# Punctuation used in ordinary prose. Other marks, such as # and *, are classified as symbols.
_PROSE_PUNCTUATION = ".,;:'\"()-–—’“”«»¿¡。、，"
_AFTER_SPACE = re.compile(r"(?<=\s)")


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def classify_character(character: str) -> int:
    """Return the character's class, one of `KINDS`."""
    category = unicodedata.category(character)
    if category[0] in "LM":
        return UPPER if category == "Lu" else LOWER
    if category[0] == "N":
        return DIGIT
    if character.isspace():
        return SPACE
    return PUNCTUATION if character in _PROSE_PUNCTUATION else SYMBOL


class CharacterBatch:
    """Concatenated passages, with the code point, class and source text index of each character."""

    def __init__(self, texts: Sequence[str], text_indices: np.ndarray):
        self.points = code_points("".join(texts))
        self.owners = np.repeat(
            text_indices.astype(np.int32), [len(text) for text in texts]
        )
        char_counts = np.bincount(self.points)
        kind_lookup = np.zeros(len(char_counts), np.uint8)
        kind_lookup[char_counts > 0] = [
            classify_character(chr(code)) for code in np.flatnonzero(char_counts)
        ]
        self.kinds = kind_lookup[self.points]

    def hasher(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a function that computes the polynomial rolling hash of each [start, end) span in constant time.

        Identical spans have the same hash regardless of position.
        """
        inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
        powers, inverse_powers = (
            np.cumprod(np.full(len(self.points), base))
            for base in (GOLDEN_GAMMA, inverse)
        )
        prefix_sums = np.zeros(len(self.points) + 1, np.uint64)
        np.cumsum(powers * (self.points + 1), out=prefix_sums[1:])
        return lambda starts, ends: mix64(
            (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
        )


def read_characters(texts: Sequence[str]) -> Iterator[CharacterBatch]:
    """Yield character batches in order, appending a newline to each text. Long texts are split between words."""
    terminated = [f"{text}\n" for text in texts]
    for chunk, text_indices, _ in split_passages(
        terminated, lambda text, pos: _AFTER_SPACE.search(text, pos).start()
    ):
        yield CharacterBatch(chunk, text_indices)


def extract_character_features(
    texts: Sequence[str], extract: Callable[[CharacterBatch], Sequence[np.ndarray]]
) -> list[np.ndarray]:
    """Apply `extract` to each batch from `read_characters` and concatenate each output array across batches."""
    return [
        np.concatenate(parts) for parts in zip(*map(extract, read_characters(texts)))
    ]
