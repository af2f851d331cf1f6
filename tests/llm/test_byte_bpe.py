"""Test byte-level BPE for parity with tiktoken and lossless round trips."""

import base64
import os
import sys
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tendershare.llm import byte_bpe, characters
from tendershare.llm.pretokenizer import Pretokenizer
from tendershare.llm.queries import VOCABULARY_FILE, load_tokenizer
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TRICKY_TEXT = st.text("''  \n\xa0\x1cstrvelLaé字1²!\U0001f60a", max_size=30)
PRETOKENIZER = Pretokenizer()


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def library():
    lines = Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(TRICKY_TEXT, min_size=1, max_size=4))
def test_pretokenizer_matches_reference_regex(texts):
    pieces, offsets = PRETOKENIZER.split(texts)
    actual = [
        [piece.decode() for piece in pieces[start:end].to_pylist()]
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [regex.findall(PATTERN, text) for text in texts]


@pytest.mark.parametrize(
    ("pattern", "table"),
    [
        (r"\p{L}", characters.letters),
        (r"\p{N}", characters.numbers),
        (r"\s", characters.white_space),
    ],
)
def test_character_classes_match_tiktoken_for_all_code_points(pattern, table):
    all_chars = "".join(
        chr(cp) for cp in range(sys.maxunicode + 1) if not 0xD800 <= cp < 0xE000
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    assert np.flatnonzero(table()).tolist() == list(
        map(ord, bytes(matcher.encode_ordinary(all_chars)).decode())
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    TRICKY_TEXT
    | st.text()
    | st.text("ab", max_size=200)
    | st.text("thein", min_size=20, max_size=60)
)
def test_token_ids_match_tiktoken(tokenizer, library, text):
    assert tokenizer.encode([text])[0].tolist() == library.encode_ordinary(text)


def test_encoding_is_correct_after_cache_eviction(library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_CACHE_BYTES", 1)
    small_cache_tokenizer = load_tokenizer()
    for text in ("zxqv wkjh", "zxqv plmn"):
        assert small_cache_tokenizer.encode([text])[
            0
        ].tolist() == library.encode_ordinary(text)


def test_decode_raises_on_unknown_token_id(tokenizer):
    with pytest.raises(IndexError):
        tokenizer.decode(np.array([10**6]), np.array([0, 1]))


def test_encoding_and_decoding_on_spark(spark, tokenizer, library):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "<|endoftext|> we'll  see\n\n"),
        (2, "a" * 20_000 + " " * 3000),
    ]
    docs = documents(spark, rows)
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]

    encoded_df = byte_bpe.encode(docs, tokenizer)
    assert to_multiset(
        (row.doc_id, row.n_tokens, *row.ids, *row.offsets)
        for row in encoded_df.collect()
    ) == to_multiset(
        (
            doc_id,
            len(ids),
            *ids,
            *list(accumulate(map(len, library.decode_tokens_bytes(ids)), initial=0))[
                :-1
            ],
        )
        for doc_id, ids, _ in expected
    )
    assert to_multiset(byte_bpe.decode(encoded_df, tokenizer)) == to_multiset(
        (doc_id, text) for doc_id, _, text in expected
    )
    assert to_multiset(byte_bpe.round_trip(docs, tokenizer)) == to_multiset(
        (doc_id, len(ids), np.array(ids, "<u4").tobytes(), text)
        for doc_id, ids, text in expected
    )
