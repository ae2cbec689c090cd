"""Test tokenization against the reference tokenizer, and packing against its objective and lower bound."""

import random
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm import corpus, queries, tokens
from ledgerloom.llm.packing import (
    assemble_sequences,
    pack_lengths,
    pack_pieces,
    pack_by_sum_of_squares,
)
from ledgerloom.llm.tokens import Encoder, tokenize_into_pieces
from ledgerloom.sources.tables import literal_table
from tests.llm.support import (
    read_column_by_id,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support.tables import assert_same_rows

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"
TEXT_STRATEGY = (
    st.text()
    | st.text(st.characters(max_codepoint=0x17F))
    | st.text("aB's.1 \t\n\u0301\xa0Σ")
)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(
        Path(corpus.tokenizer_file(corpus.WORD_TOKENIZER)).read_text(encoding="utf-8")
    )


def reference_pieces(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(corpus.tokenizer_file(tokenizer_name))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, piece, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def sequence_lengths(rows):
    """Return the token count of each sequence, asserting that its pieces have no gaps or overlaps."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


@settings(deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_cached_word_encoding_matches_full_text_tokenization(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    ids, counts = encoder.encode(texts)
    assert encoder.drops_white_space and encoder.spells_plainly
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_word_cache_resets_when_full(encoder, monkeypatch):
    expected = encoder.encode([generate_text(1, 200)])[0].tolist()
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 100)
    encoder.encode(["two words"])
    assert set(encoder.words.to_pylist()) - {""} == {"two", "words"}
    assert encoder.encode([generate_text(1, 200)])[0].tolist() == expected


@pytest.mark.parametrize("name", [corpus.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_tokenize_into_pieces_handles_edge_cases(spark, name):
    pieces = tokenize_into_pieces(
        make_edge_case_documents(spark, "piece", "length"),
        corpus.tokenizer_file(name),
        capacity=50,
    )
    assert_same_rows(pieces, list(reference_pieces(make_edge_case_rows(), name, 50)))


@settings(deadline=None)
@given(st.lists(st.integers(1, 9), max_size=40))
def test_each_placement_minimizes_sum_of_squares_with_best_fit_tiebreak(lengths):
    gaps = []
    for length, chosen in zip(
        lengths, pack_by_sum_of_squares(np.array(lengths, int), 9)
    ):
        costs = {}
        for sequence, gap in enumerate([*gaps, 9]):
            if gap >= length:
                counts = Counter(
                    [*gaps[:sequence], gap - length, *gaps[sequence + 1 :]]
                )
                costs[sequence] = (
                    sum(count**2 for remaining, count in counts.items() if remaining),
                    gap - length,
                )
        assert costs[chosen] == min(costs.values())
        gaps[chosen : chosen + 1] = [costs[chosen][1]]


def test_equal_length_pieces_pack_near_optimally():
    assert pack_lengths(np.full(1_000, 700), 2048).max() + 1 <= 501


def test_multi_group_packing_is_dense_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, 0, 40 if doc_id % 3 == 0 else rng.randint(1, 60))
        for doc_id in range(3_000)
    ]
    pieces = literal_table(spark, rows, PIECES_SCHEMA)
    packed = pack_pieces(pieces, 100, group_pieces=500).collect()
    seq_lengths = sequence_lengths(packed)
    assert (
        max(seq_lengths) <= 100
        and len(seq_lengths) <= 1.02 * sum(length for *_, length in rows) / 100
    )
    assert_same_rows(pack_pieces(pieces.repartition(5), 100, group_pieces=500), packed)


def test_duplicate_pieces_are_distributed_across_groups(spark):
    packed = pack_pieces(
        literal_table(spark, [(None, 0, 5)] * 2_000, PIECES_SCHEMA),
        10,
        group_pieces=200,
    ).collect()
    assert max(Counter(row.sequence_id >> 32 for row in packed).values()) < 300
    assert len(sequence_lengths(packed)) <= 1_005


def test_pack_pieces_handles_edge_cases(spark):
    rows = [(1, 0, 5), (1, 0, 5), (None, None, 10), (2, 0, None), (3, 0, 0), (4, 0, 11)]
    pieces = literal_table(spark, rows, PIECES_SCHEMA).withColumns(
        {"OFFSET": F.lit("x"), "extra": F.lit("mine")}
    )
    packed = pack_pieces(pieces, 10).select("doc_id", "sequence_id", "offset", "extra")
    placements = [
        (1, 1, 0),
        (1, 1, 5),
        (None, 0, 0),
        (2, None, None),
        (3, None, None),
        (4, None, None),
    ]
    assert_same_rows(packed, [(*placement, "mine") for placement in placements])


def test_assemble_sequences_concatenates_pieces(spark):
    rows = [(1, 0, 1, b"cccc"), (2, 0, 2, b"aaaabbbb"), (3, 0, 3, b"x" * 12)]
    sequences = assemble_sequences(
        pack_pieces(literal_table(spark, rows, f"{PIECES_SCHEMA}, ids binary"), 3)
    )
    assert_same_rows(
        sequences, [(0, b"x" * 12, [3], [0]), (1, b"aaaabbbbcccc", [2, 1], [0, 2])]
    )


def test_query_preserves_all_tokens_and_packs_near_optimally(spark, sample_dir):
    rows = queries.packed_pieces(spark, sample_dir).collect()
    expected = reference_pieces(
        read_column_by_id(sample_dir, "documents", "text").items(),
        corpus.WORD_TOKENIZER,
        2048,
    )
    assert_same_rows(
        [row[:5] for row in rows],
        [(*piece, zlib.crc32(ids)) for *piece, ids in expected],
    )
    seq_lengths = sequence_lengths(rows)
    assert (
        max(seq_lengths) <= 2048 and len(seq_lengths) <= 1.01 * sum(seq_lengths) / 2048
    )
