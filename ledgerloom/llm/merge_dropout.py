"""SentencePiece encoding and decoding with deterministic BPE-dropout.

A BPE model keeps a priority queue of adjacent symbol pairs that form a piece and always merges the
highest-scoring candidate next, taking the leftmost on ties. BPE-dropout (Provilkov et al., ACL 2020) may skip
a candidate when it is popped, so a word can have many segmentations. Here that decision is a hash of the seed,
document id, position and piece, so a retried task produces the same ids.
"""

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerloom.llm.arrays import UINT64_MASK, GOLDEN_GAMMA, ragged_range, runs, mix64
from ledgerloom.llm.batches import (
    chunk_slices,
    decoded,
    split_passages,
    text_bytes,
    with_computed_columns,
)
from ledgerloom.llm.characters import code_points

_SPACE_MARK = "▁"
_NO_PIECE, _MERGED = -1, -2
_NO_RANK = np.iinfo(np.int32).max

# Segments of up to these symbol counts are batched, with one queue per matrix row; longer segments use a heap.
_AGENDA_WIDTHS = (4, 8, 16, 64)


class MergeVocabulary:
    """The pieces and merge rules of a SentencePiece BPE model with byte fallback."""

    def __init__(
        self, pieces: Sequence[bytes], scores: dict[int, float], byte_ids: Sequence[int]
    ):
        """`pieces` holds the text of each id, and `scores` holds the score of each id that merging can produce."""
        self.pieces = pa.array([*pieces, "�".encode()], pa.large_binary())
        self.byte_ids = np.array(byte_ids, np.int32)
        ids = {pieces[piece_id].decode(): piece_id for piece_id in scores}
        char_to_id = {
            ord(text): piece_id for text, piece_id in ids.items() if len(text) == 1
        }
        self.character_ids = np.full(max(char_to_id) + 2, _NO_PIECE, np.int32)
        self.character_ids[list(char_to_id)] = list(char_to_id.values())
        self.ranks = np.full(len(pieces) + 1, _NO_RANK, np.int32)
        self.ranks[list(scores)] = np.unique(
            [-score for score in scores.values()], return_inverse=True
        )[1]

        splits = [
            (text[:pos], text[pos:]) for text in ids for pos in range(1, len(text))
        ]
        splits = [
            (left, right) for left, right in splits if left in ids and right in ids
        ]
        pair_to_id = {
            (ids[left], ids[right]): ids[left + right] for left, right in splits
        }
        self.merges = {
            pair: (int(self.ranks[piece_id]), piece_id)
            for pair, piece_id in pair_to_id.items()
        }
        self.pairs = pd.Index([left << 32 | right for left, right in pair_to_id])
        self.products = np.array([*pair_to_id.values(), _NO_PIECE], np.int32)
        self.neighbours = pd.Index(
            sorted({ord(left[-1]) << 32 | ord(right[0]) for left, right in splits})
        )

    def product(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair, or `_NO_PIECE` if the pair has no merge rule."""
        return self.products[
            self.pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]

    def next_cut(self, text: str, place: int) -> int:
        """Return the first offset at or after `place` that no merge can cross, or the end of the text."""
        while (
            place < len(text)
            and ord(text[place - 1]) << 32 | ord(text[place]) in self.neighbours
        ):
            place += 1
        return place


def read_vocabulary(model_file: str) -> MergeVocabulary:
    """Load a SentencePiece model. The file only needs to exist on the driver."""
    model = SentencePieceProcessor(model_file=model_file)
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(
            f"{model_file} has no byte fallback, so it cannot encode every text"
        )
    pieces, scores = [], {}
    for piece_id in range(model.vocab_size()):
        if model.is_byte(piece_id):
            pieces.append(bytes([byte_ids.index(piece_id)]))
        elif model.is_control(piece_id) or model.is_unknown(piece_id):
            pieces.append("�".encode() if model.is_unknown(piece_id) else b"")
        else:
            pieces.append(
                model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
            )
            scores[piece_id] = model.get_score(piece_id)
    return MergeVocabulary(pieces, scores, byte_ids)


def encode_pieces(
    docs: DataFrame, vocabulary: MergeVocabulary, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Add token `ids`, skipping each candidate merge with probability `dropout`. Use a new `seed` for every epoch.

    Texts are not normalized, so they round-trip exactly through `decode_pieces`. Without dropout the ids match
    SentencePiece, except that a literal U+2581 is encoded as bytes instead of being treated as a space. Null
    text yields null ids and empty text yields an empty array. Rows with the same text and `doc_id` (including
    a null `doc_id`) get the same ids.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be between 0 and 1")

    def encode(batches: Iterator[pa.StructArray]) -> Iterator[list[pa.Array]]:
        for batch in batches:
            texts = batch.field("text")
            keys = batch.field("key").to_numpy().view(np.uint64)
            for rows in chunk_slices(pc.binary_length(texts)):
                yield [
                    encode_texts(vocabulary, decoded(texts[rows]), keys[rows], dropout)
                ]

    source = F.struct(
        text_bytes().alias("text"), F.xxhash64(F.lit(seed), "doc_id").alias("key")
    )
    encoded = with_computed_columns(docs, source, encode, "ids array<int>")
    return encoded.withColumn("ids", F.when(F.isnotnull("text"), F.col("ids")))


def decode_pieces(encoded: DataFrame, vocabulary: MergeVocabulary) -> DataFrame:
    """Decode `ids` into a `decoded` text column, which is null where `ids` is null.

    Control pieces produce no text. Null elements, unknown ids and invalid UTF-8 decode to U+FFFD.
    """

    def decode(batches: Iterator[pa.ListArray]) -> Iterator[list[list]]:
        for batch in batches:
            for rows in chunk_slices(batch.value_lengths().fill_null(0)):
                yield [decode_ids(vocabulary, batch[rows])]

    return with_computed_columns(encoded, F.col("ids"), decode, "decoded string")


def encode_texts(
    vocabulary: MergeVocabulary, texts: Sequence[str], keys: np.ndarray, dropout: float
) -> pa.ListArray:
    """Encode each text to token ids, using its key to seed the dropout."""
    ids, counts = [], np.zeros(len(texts), np.int64)
    for chunk, text_indices, starts in split_passages(
        [text and f" {text}" for text in texts], vocabulary.next_cut
    ):
        passage_keys = keys[text_indices] + starts.astype(np.uint64) * GOLDEN_GAMMA
        chunk_ids, tokens_per_passage = _encode_passages(
            vocabulary, chunk, passage_keys, dropout
        )
        ids.append(chunk_ids)
        np.add.at(counts, text_indices, tokens_per_passage)
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)), np.concatenate(ids)
    )


def decode_ids(vocabulary: MergeVocabulary, ids: pa.ListArray) -> list[str | None]:
    """Decode each list of token ids to text."""
    unknown_id = len(vocabulary.pieces) - 1
    flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
    pieces = vocabulary.pieces.take(
        np.where((flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id)
    )
    offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0)))
    piece_lists = pa.LargeListArray.from_arrays(offsets, pieces, mask=ids.is_null())
    texts = pc.binary_join(piece_lists, pa.scalar(b"", pa.large_binary())).to_pylist()
    return [
        None if text is None else text.decode(errors="replace").removeprefix(" ")
        for text in texts
    ]


def _encode_passages(
    vocabulary: MergeVocabulary, texts: Sequence[str], keys: np.ndarray, dropout: float
) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(text) for text in texts], int)
    joined = "".join(texts)
    codes, (rows, positions) = code_points(joined), ragged_range(lengths)
    merger = _SymbolMerger(
        vocabulary,
        codes,
        mix64(keys[rows] + positions.view(np.uint64) * GOLDEN_GAMMA),
        dropout,
    )

    # Merges cannot cross a character pair that occurs in no piece, so split there and give each segment its own queue.
    is_mergeable = (
        vocabulary.neighbours.get_indexer(codes[:-1].astype(np.int64) << 32 | codes[1:])
        >= 0
    )
    starts, last_indices = runs(is_mergeable & (positions[1:] > 0))
    size_buckets = np.searchsorted(_AGENDA_WIDTHS, last_indices + 1 - starts)
    for bucket, width in enumerate(_AGENDA_WIDTHS):
        merger.work_side_by_side(
            starts[size_buckets == bucket], last_indices[size_buckets == bucket], width
        )
    for segment in np.flatnonzero(size_buckets == len(_AGENDA_WIDTHS)):
        merger.work_with_heap(int(starts[segment]), int(last_indices[segment]))

    utf8_bytes = np.frombuffer(joined.encode(), np.uint8)
    byte_offsets = np.append(np.flatnonzero(utf8_bytes & 0xC0 != 0x80), len(utf8_bytes))
    ids = vocabulary.byte_ids[utf8_bytes]
    emitted = np.repeat(merger.symbols == _NO_PIECE, np.diff(byte_offsets))
    piece_starts = np.flatnonzero(merger.symbols >= 0)
    ids[byte_offsets[piece_starts]], emitted[byte_offsets[piece_starts]] = (
        merger.symbols[piece_starts],
        True,
    )
    emitted = np.flatnonzero(emitted)
    return ids[emitted], np.diff(
        np.searchsorted(emitted, byte_offsets[np.cumsum(lengths)]), prepend=0
    )


class _SymbolMerger:
    """Applies BPE merges to a doubly linked list of symbols, indexed by the position of their first character."""

    def __init__(
        self,
        vocabulary: MergeVocabulary,
        codes: np.ndarray,
        position_keys: np.ndarray,
        dropout: float,
    ):
        self.vocabulary = vocabulary
        self.place_keys = position_keys
        self.cutoff = round(dropout * 2**32)
        self.symbols = vocabulary.character_ids.take(codes, mode="clip")
        self.next = np.arange(1, len(codes) + 1, dtype=np.int32)
        self.previous = self.next - 2
        self.candidates = np.empty(len(codes), np.int32)

    def offer(self, places: np.ndarray) -> np.ndarray:
        """Record each symbol at `places` and its successor as a candidate merge, and return the merge ranks."""
        piece_ids = self.vocabulary.product(
            self.symbols[places], self.symbols[self.next[places]]
        )
        self.candidates[places] = piece_ids
        return self.vocabulary.ranks[piece_ids]

    def survives(self, places: np.ndarray) -> np.ndarray:
        """Return a mask of the candidates at `places` that hash-based dropout does not skip."""
        return (
            mix64(self.place_keys[places] + self.candidates[places].astype(np.uint64))
            >> 32
            >= self.cutoff
        )

    def merge(
        self, places: np.ndarray, last_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply candidate merges. Return the removed positions and whether each has a successor in its segment."""
        removed = self.next[places]
        self.symbols[places], self.symbols[removed] = self.candidates[places], _MERGED
        self.next[places] = successors = self.next[removed]
        has_next = successors <= last_indices
        self.previous[successors[has_next]] = places[has_next]
        return removed, has_next

    def work_side_by_side(
        self, starts: np.ndarray, last_indices: np.ndarray, width: int
    ) -> None:
        """Merge a batch of short segments, popping one candidate from each segment's queue per iteration."""
        queues = np.full((len(starts), width), _NO_RANK, np.int32)
        rows, slots = ragged_range(last_indices - starts)
        queues[rows, slots] = self.offer(starts[rows] + slots)
        active_rows = np.arange(len(starts))
        while len(active_rows):
            slots = queues.take(active_rows, axis=0).argmin(axis=1)
            nonempty = np.flatnonzero(queues[active_rows, slots] != _NO_RANK)
            active_rows = active_rows[nonempty]
            slots = slots[nonempty]
            queues[active_rows, slots] = _NO_RANK
            accepted = np.flatnonzero(self.survives(starts[active_rows] + slots))
            rows = active_rows[accepted]
            slots = slots[accepted]
            row_starts = starts[rows]
            positions = row_starts + slots
            removed, has_next = self.merge(positions, last_indices[rows])
            queues[rows, removed - row_starts] = _NO_RANK
            for changed, has_neighbour in (
                (positions, has_next),
                (self.previous[positions], slots > 0),
            ):
                indices = np.flatnonzero(has_neighbour)
                queues[rows[indices], changed[indices] - row_starts[indices]] = (
                    self.offer(changed[indices])
                )

    def work_with_heap(self, start: int, last: int) -> None:
        """Merge one long segment, popping candidates from a heap one at a time."""
        segment = slice(start, last + 1)
        merges = self.vocabulary.merges
        symbols = [*self.symbols[segment].tolist(), _NO_PIECE]
        keys = self.place_keys[segment].tolist()
        successors = list(range(1, len(symbols)))
        predecessors = list(range(-1, len(keys)))
        heap = []

        def push_candidate(place: int) -> None:
            if candidate := merges.get((symbols[place], symbols[successors[place]])):
                heapq.heappush(heap, (candidate[0], place, candidate[1]))

        for pos in range(len(keys)):
            push_candidate(pos)
        while heap:
            rank, pos, piece_id = heapq.heappop(heap)
            is_current = merges.get((symbols[pos], symbols[successors[pos]])) == (
                rank,
                piece_id,
            )
            if (
                is_current
                and mix64(keys[pos] + piece_id & UINT64_MASK) >> 32 >= self.cutoff
            ):
                removed = successors[pos]
                symbols[pos], symbols[removed] = piece_id, _MERGED
                successors[pos], predecessors[successors[removed]] = (
                    successors[removed],
                    pos,
                )
                push_candidate(pos)
                push_candidate(predecessors[pos])
        self.symbols[segment] = symbols[:-1]
