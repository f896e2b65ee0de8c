"""Tests for sequence packing: lossless round trips of token ids and low padding overhead."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strainscope.llm import queries, tokens
from strainscope.llm.packing import (
    TOKEN_ID_DTYPE,
    PackingConfig,
    pack_documents,
    piece_lengths,
)
from strainscope.llm.tables import read_table
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)

FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u2003\u2028\u3000aé漢😀7.,!$",
    "  ",
    "'s",
    "word",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
    min_size=1,
)


def unpack(sequences):
    """Reconstruct (doc_id, token ids) pairs from packed sequences, validating offsets and lengths."""
    pieces_by_doc = defaultdict(list)
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.token_ids, TOKEN_ID_DTYPE).tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            offset += piece.length
            doc_key = piece.doc_id, piece.copy, piece.doc_tokens
            pieces_by_doc[doc_key].append((piece.start, ids[piece.offset : offset]))
        assert offset == len(ids) == sequence.n_tokens
    return [
        (key[0], [token_id for _, ids in sorted(pieces) for token_id in ids])
        for key, pieces in pieces_by_doc.items()
    ]


@pytest.mark.parametrize("vocabulary", [tokens.DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED", 50)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], vocabulary).read_text(
        encoding="utf-8"
    )
    encoder = tokens.CachingEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @given(TEXTS)
    @settings(max_examples=300, deadline=None)
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_encodings_match()


@given(st.integers(1, 10_000), st.integers(1, 3000), st.sampled_from([0, 0.03, 0.2, 1]))
def test_piece_lengths_keep_padding_within_slack(n_tokens, capacity, slack):
    lengths = list(
        piece_lengths(n_tokens, PackingConfig(capacity=capacity, slack=slack))
    )
    assert sum(lengths) == n_tokens
    assert all(
        0 < length <= capacity and capacity % length <= slack * capacity
        for length in lengths
    )
    if slack == 1:
        assert len(lengths) == -(-n_tokens // capacity)


def test_round_trip_with_edge_case_rows(spark, encode):
    rows = [
        (n, generate_text(n, 1 + 7 * n % 90)) for n in range(150)
    ] + edge_case_rows()
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    config = PackingConfig(128, docs_per_lane=40)
    sequences = pack_documents(docs_df, config).collect()
    assert sort_rows(unpack(sequences)) == sort_rows(
        (row[0], encode(row[1])) for row in rows
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for sequence in sequences:
        assert sequence.n_tokens <= 128
        if size_class := sequence.size_class:
            assert [128 // piece.length for piece in sequence.pieces] == [
                size_class
            ] * size_class
    assert sort_rows(
        pack_documents(docs_df.repartition(7), config).collect()
    ) == sort_rows(sequences)


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(create_documents_df(spark, [])).collect() == []


def test_query_packs_all_tokens_with_low_padding(spark, sample_dir, encode):
    token_ids_by_doc = {
        row.doc_id: encode(row.text)
        for row in read_table(spark, sample_dir, "documents").collect()
    }
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in queries.packed_pieces(spark, sample_dir).orderBy("start").collect():
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids_by_doc[piece.doc_id]),
        )
        expected = np.array(
            token_ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(expected.tobytes())
        doc_offsets[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() > 0.98 * 2048 * len(sequence_lengths)
