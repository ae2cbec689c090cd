"""Tests for BPE merge dropout: parity with SentencePiece and encode/decode round trips."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from ledgerloom.llm import corpus, merge_dropout, queries
from ledgerloom.llm.merge_dropout import (
    decode_ids,
    decode_pieces,
    encode_pieces,
    encode_texts,
    read_vocabulary,
)
from ledgerloom.sources.tables import literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(corpus.tokenizer_file(corpus.PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=corpus.tokenizer_file(corpus.PIECE_MODEL))


def encode(vocabulary, texts, dropout):
    return encode_texts(
        vocabulary, texts, np.arange(len(texts), dtype=np.uint64), dropout
    )


def test_ids_match_sentencepiece_without_dropout(vocabulary, library, sample_dir):
    edge_cases = [text.replace("▁", "") for text in EDGE_CASE_TEXTS[1:]] + [
        " " * width + "x" for width in range(1, 90)
    ]
    texts = [
        *edge_cases,
        *list(read_column_by_id(sample_dir, "documents", "text").values())[:300],
    ]
    assert encode(vocabulary, texts, 0).to_pylist() == library.encode(texts)


@settings(deadline=None)
@given(
    st.lists(st.text() | st.text("ab ▁\n"), min_size=1, max_size=4),
    st.sampled_from([0, 0.1, 0.5, 1]),
)
def test_any_text_round_trips_with_decode_ids_and_sentencepiece(
    vocabulary, library, texts, dropout
):
    ids = encode(vocabulary, texts, dropout)
    assert (
        decode_ids(vocabulary, ids)
        == texts
        == [library.decode(token_ids) for token_ids in ids.to_pylist()]
    )


def test_heap_and_matrix_encoders_drop_same_merges(vocabulary, monkeypatch):
    texts = [generate_text(1, 300), "internationalization " * 20, "=" * 60 + " " * 50]
    matrix_ids = encode(vocabulary, texts, 0.3)
    monkeypatch.setattr(merge_dropout, "_AGENDA_WIDTHS", ())
    assert encode(vocabulary, texts, 0.3) == matrix_ids


@pytest.mark.parametrize("dropout", [0, 0.1, 0.5, 1])
def test_merge_skip_rate_matches_dropout_probability(vocabulary, dropout):
    is_unmerged = (
        encode(vocabulary, ["a"] * 20_000, dropout).value_lengths().to_numpy() == 2
    )
    assert is_unmerged.mean() == pytest.approx(dropout, abs=0.01)


def test_segmentations_vary_with_seed_and_document_but_not_with_partitioning(
    spark, vocabulary
):
    docs_df = documents(spark, [generate_text(3, 200)] * 6)

    def collect_token_ids(df, seed):
        return [
            tuple(row.ids)
            for row in sorted(encode_pieces(df, vocabulary, seed=seed).collect())
        ]

    baseline_ids = collect_token_ids(docs_df, 0)
    assert baseline_ids == collect_token_ids(docs_df.repartition(2), 0)
    assert len({*baseline_ids, *collect_token_ids(docs_df, 1)}) == 12


def test_handles_edge_case_rows(spark, vocabulary):
    rows = decode_pieces(
        encode_pieces(
            make_edge_case_documents(spark, "ids", "decoded", "key"), vocabulary
        ),
        vocabulary,
    ).collect()
    assert [(row.doc_id, row.decoded) for row in rows] == make_edge_case_rows()
    assert (rows[0].ids, rows[1].ids, rows[4].ids, rows[0].key) == (
        None,
        [],
        rows[-2].ids,
        "mine",
    )


def test_invalid_ids_decode_to_replacement_characters(spark, vocabulary, library):
    # The token IDs are deliberately corrupted.
    ids = [
        library.bos_id(),
        *library.encode("ok"),
        None,
        -1,
        10**6,
        library.unk_id(),
        library.piece_to_id("<0xFF>"),
    ]
    assert (
        decode_pieces(literal_table(spark, [(ids,)], "ids array<int>"), vocabulary)
        .first()
        .decoded
        == "ok" + "�" * 5
    )


def test_sampled_segmentations_query_is_lossless(spark, sample_dir, library):
    rows = queries.sampled_segmentations(spark, sample_dir).collect()
    assert {row.doc_id: library.decode(row.ids) for row in rows} == read_column_by_id(
        sample_dir, "documents", "text"
    )
    assert all(row.lossless and row.n_tokens == len(row.ids) for row in rows)
