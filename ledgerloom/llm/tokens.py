"""Tokenise documents with a `tokenizers` file and split them into pieces that fit a training sequence."""

import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.arrays import ragged_range, sum_by
from ledgerloom.llm.batches import chunk_slices, decoded, text_bytes
from ledgerloom.llm.words import WHITE_SPACE, split_words

TOKEN_DTYPE = np.dtype("<u4")

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_CHUNK_BYTES = 4 << 20
_REMEMBERED_BYTES = 64 << 20

# Non-combining Latin letters, and punctuation that cannot start a contraction or special token.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(ord("İ")))))
_PUNCTUATION = '!"#$%&()*,.:;?'
_PLAIN_WORD = f"^(?P<letters>[{_LETTERS}]+)(?P<marks>[{_PUNCTUATION}]+)$"
_PLAIN_RUN = re.compile(f"[{_LETTERS}]+|[{_PUNCTUATION}]+")


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenise each document, append `eos_id`, and return one row per piece of at most `capacity` tokens.

    The output columns are `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`
    and `ids` (little-endian uint32). Other input columns are dropped. A null or empty text yields the
    single token `eos_id`. Duplicate rows and null ids are processed like any other row. The tokenizer file
    only needs to exist on the driver.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json)
        for batch in batches:
            for chunk in chunk_slices(pc.binary_length(batch["text"]), _CHUNK_BYTES):
                ids, counts = encoder.encode(decoded(batch["text"][chunk]))
                yield _build_pieces_batch(
                    batch["doc_id"][chunk],
                    np.insert(ids, np.cumsum(counts), eos_id),
                    counts + 1,
                    capacity,
                )

    return docs.select(
        F.col("doc_id").cast("bigint"), text_bytes().alias("text")
    ).mapInArrow(tokenize_batches, _PIECES_SCHEMA)


class Encoder:
    """A tokenizer wrapper with two fast paths, enabled only if they match the tokenizer's output on a probe text.

    If the tokenizer drops whitespace, a word's ids are independent of its context and are cached. If it also
    normalises runs of plain letters or punctuation character by character, those go directly to its model.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.model = self.tokenizer.model
        self.spelling = {
            ord(character): self._spelled(character)
            for character in _LETTERS + _PUNCTUATION
        }
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probe = WHITE_SPACE.join(
            [
                "",
                "It's one Word, 12",
                _LETTERS + _PUNCTUATION,
                *(f"a{token}b" for token in added_tokens),
                "",
            ]
        )
        for self.drops_white_space, self.spells_plainly in [
            (True, True),
            (True, False),
            (False, False),
        ]:
            self._forget()
            if self.encode([probe])[0].tolist() == self._text_ids(probe):
                break

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self.drops_white_space:
            ids = _to_list_array(map(self._text_ids, texts))
            return ids.values.to_numpy(), ids.value_lengths().to_numpy()
        words = split_words(texts)
        ids = self._word_ids(words.vocabulary).take(words.numbers)
        return ids.values.to_numpy(), sum_by(
            words.owners, ids.value_lengths(), len(texts)
        ).astype(np.int64)

    def _word_ids(self, words: pa.Array) -> pa.LargeListArray:
        if not self.spells_plainly:
            return self._remembered(words)
        letters, punctuation = pc.extract_regex(words, _PLAIN_WORD).flatten()
        parts = pa.concat_arrays(
            [pc.coalesce(letters, words), punctuation.fill_null("")]
        ).dictionary_encode()
        interleaved = self._remembered(parts.dictionary).take(
            parts.indices.to_numpy().reshape(2, -1).T.ravel()
        )
        return pa.LargeListArray.from_arrays(
            interleaved.offsets.to_numpy()[::2], interleaved.values
        )

    def _remembered(self, words: pa.Array) -> pa.LargeListArray:
        if self.words.nbytes + self.ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        input_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(misses))
        self.ids = pa.concat_arrays(
            [
                self.ids,
                _to_list_array(
                    map(self._part_ids, misses.to_numpy(zero_copy_only=False))
                ),
            ]
        )
        self.words = pa.concat_arrays([self.words, misses])
        return self.ids.take(cache_indices)

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.large_string()), _to_list_array([])

    def _part_ids(self, part: str) -> list[int]:
        if self.spells_plainly and _PLAIN_RUN.fullmatch(part):
            return [
                token.id for token in self.model.tokenize(part.translate(self.spelling))
            ]
        return self._text_ids(part)

    def _text_ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _spelled(self, text: str) -> str:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
        )


def _to_list_array(id_lists: Iterable[list[int]]) -> pa.LargeListArray:
    ids, offsets = array("I"), array("q", [0])
    for id_list in id_lists:
        ids.extend(id_list)
        offsets.append(len(ids))
    return pa.LargeListArray.from_arrays(
        np.asarray(offsets), np.asarray(ids, TOKEN_DTYPE)
    )


def _build_pieces_batch(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_indices, piece_indices = ragged_range(-(-counts // capacity))
    starts = piece_indices * capacity
    lengths = np.minimum(counts[doc_indices] - starts, capacity)
    tokens = pa.array(
        [piece.tobytes() for piece in np.split(ids, np.cumsum(lengths)[:-1])],
        pa.binary(),
    )
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        starts,
        lengths,
        tokens,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])
