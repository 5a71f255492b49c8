"""Test sequence packing against token IDs from the reference tokenizer."""

import os
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from termwarp.llm import tokenizing
from termwarp.llm.packing import assemble_sequences, pack_documents, plan_slots
from termwarp.llm.tokenizing import WordCachingTokenizer
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text, table
from tests.support import assert_rows_equal


def build_tokenizers(filename="byte_bpe_50k.json"):
    """Return a reference encode function and the equivalent caching tokenizer."""
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], filename).read_text("utf-8")
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)

    def encode(text):
        return reference_tokenizer.encode(text or "", add_special_tokens=False).ids

    return encode, WordCachingTokenizer(tokenizer_json)


def check_layout(pieces, capacity):
    """Assert that pieces cover sequences and documents contiguously; return the sequence lengths."""
    by_sequence = defaultdict(list)
    by_document = defaultdict(list)
    for piece in pieces:
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))
        by_document[piece.doc_id, piece.doc_tokens].append((piece.start, piece.length))
    for spans in (*by_sequence.values(), *by_document.values()):
        starts, lengths = zip(*sorted(spans))
        assert min(lengths) > 0 and list(starts) == list(
            accumulate(lengths[:-1], initial=0)
        )
    assert all(
        sum(n for _, n in spans) == doc_tokens
        for (_, doc_tokens), spans in by_document.items()
    )
    sequence_lengths = [
        sum(n for _, n in by_sequence[i]) for i in range(len(by_sequence))
    ]
    assert all(0 < length <= capacity for length in sequence_lengths)
    return sequence_lengths


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_tokenizer_matches_reference(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "CACHE_WORDS", 16)
    monkeypatch.setattr(tokenizing, "CACHE_IDS", 200)
    encode, caching_tokenizer = build_tokenizers(name)
    fragments = [
        *"  \n\n\t\r\x1c\x85\xa0\u2003\u3000'<7é😀!",
        "the",
        "'s",
        "s",
        "<|endoftext|>",
    ]

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(fragments), max_size=14).map("".join), max_size=6
        )
    )
    def check_encoding(texts):
        ids, counts = caching_tokenizer.encode(pa.array(texts, pa.string()))
        expected = list(map(encode, texts))
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    check_encoding()


def test_packs_every_token_once_with_minimal_padding(spark):
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(i, i % 50) for i in range(300)]
        + [generate_text(0, 20)] * 200
    )
    packed_df = pack_documents(documents(spark, texts), capacity=64, end_id=9)
    pieces, (encode, _) = packed_df.collect(), build_tokenizers()
    expected = [[*encode(text), 9] for text in texts]
    assert {p.doc_id: p.doc_tokens for p in pieces} == dict(
        enumerate(map(len, expected))
    )
    sequence_lengths = check_layout(pieces, 64)
    assert sum(64 - length for length in sequence_lengths[:-1]) <= 0.002 * sum(
        sequence_lengths
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 64, 7).collect()
    }
    for piece in pieces:
        row = sequences[piece.sequence_id]
        ids = np.frombuffer(row.ids, "<u4").tolist()
        expected_ids = expected[piece.doc_id][piece.start : piece.start + piece.length]
        assert ids[piece.offset : piece.offset + piece.length] == expected_ids
        assert (piece.doc_id, piece.offset) in zip(row.doc_ids, row.offsets)
        assert ids[row.n_tokens :] == [7] * (64 - row.n_tokens) * (
            row.n_tokens.bit_count() > 1
        )


def test_packs_rows_with_null_and_duplicate_ids(spark):
    rows = [(1, "one"), (1, "one"), (None, "two"), (2, None)]
    pieces = pack_documents(table(spark, rows, "doc_id int, text string")).collect()
    assert_rows_equal(
        [(p.doc_id, p.length) for p in pieces], [(1, 2), (1, 2), (None, 2), (2, 1)]
    )
    positions = [(p.sequence_id, p.offset + i) for p in pieces for i in range(p.length)]
    assert sorted(positions) == [(0, i) for i in range(7)]


def test_replaces_invalid_utf8(spark):
    docs = spark.sql("SELECT 1 AS doc_id, cast(X'61FF62' AS string) AS text")
    ids = np.frombuffer(pack_documents(docs).first().ids, "<u4")
    assert ids.tolist() == [*build_tokenizers()[0]("a\ufffdb"), 0]


def test_remainders_are_not_split_when_packing_patterns_fill_sequences():
    plan = plan_slots({600: 1000, 424: 1000}, 1024, 0.0)
    assert [(slots.address, slots.stride) for slots in plan] == [(600, 1024), (0, 1024)]
    assert [slots.stride for slots in plan_slots({600: 1000}, 1024, 0.0)] == [600]
