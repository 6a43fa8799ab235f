"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from fraudsieve.llm import chunks
from fraudsieve.llm.batches import unpack_binary_array
from fraudsieve.llm.byte_pairs import (
    Vocabulary,
    decode_documents,
    encode_documents,
    merge_pairs,
)
from fraudsieve.llm.queries import RANKS_FILENAME
from fraudsieve.sources.tables import create_local_table
from tests.llm.brute_force import tiktoken_encoding, vocabulary_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    to_row_multiset,
    join_passages,
)

EDGE_CASE_FRAGMENTS = [
    *"aslé中1².'_ \n\t\r\x0b\x00\x1c\x7f\x85\xa0\u2003\u3000—😀",
    "  ",
    "'ll",
    " the",
]
TEXT_BATCH_STRATEGY = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=4,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(Path(vocabulary_file(RANKS_FILENAME)).read_bytes())


def as_bytes(texts):
    return pa.array([text.encode() for text in texts], pa.binary())


def encoded(vocabulary, texts):
    ids, offsets = vocabulary.encode(as_bytes(texts))
    assert vocabulary.decode(ids, offsets) == as_bytes(texts)
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    ranks = {b"a": 0, b"b": 1, b"ab": 2, b"aa": 3}
    assert merge_pairs(b"aaaaa", ranks) == [3, 3, 0]
    assert merge_pairs(b"aaaab", ranks) == [3, 0, 2]


@given(TEXT_BATCH_STRATEGY)
@settings(max_examples=1_000, deadline=None, database=None)
def test_safe_split_offsets_preserve_regex_matches(texts):
    data, offsets = unpack_binary_array(as_bytes(texts))
    segments = [
        data[start:end].tobytes().decode()
        for start, end in pairwise(chunks.find_safe_split_offsets(data, offsets))
    ]
    pretokenize = regex.compile(chunks.SPLIT_PATTERN).findall
    assert sum(map(pretokenize, segments), []) == sum(map(pretokenize, texts), [])


@given(texts=TEXT_BATCH_STRATEGY)
@settings(max_examples=300, deadline=None, database=None)
def test_token_ids_match_tiktoken(vocabulary, texts):
    assert encoded(vocabulary, texts) == [
        tiktoken_encoding(RANKS_FILENAME).encode_ordinary(text) for text in texts
    ]


def test_long_pretokens_are_merged_without_splitting(vocabulary):
    texts = [
        "a" * 20_001,
        " " * 9_999 + "x",
        "".join(random.Random(0).choices("etaoinshré", k=20_000)),
    ]
    assert encoded(vocabulary, texts) == [
        tiktoken_encoding(RANKS_FILENAME).encode_ordinary(text) for text in texts
    ]


def test_full_cache_does_not_affect_token_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(chunks, "CACHE_CHUNKS", 20)
    for seed in (0, 1, 0, 2, 1):
        text = join_passages(generate_words(seed, 15))
        assert encoded(vocabulary, [text]) == [
            tiktoken_encoding(RANKS_FILENAME).encode_ordinary(text)
        ]


def test_invalid_utf8_round_trips(vocabulary):
    invalid_utf8 = pa.array([b"\xff a\xc3 \x80\x80 b"], pa.binary())
    assert vocabulary.decode(*vocabulary.encode(invalid_utf8)) == invalid_utf8


@pytest.mark.parametrize(
    "pattern", [chunks.SPLIT_PATTERN, r"\S+\s*|\s+"], ids=["usual", "other"]
)
def test_encode_decode_round_trips_every_row(spark, pattern):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "no id"),
        (9, join_passages(generate_words(0, 500) * 400)),
    ]
    encoded_df = encode_documents(
        documents(spark, rows), vocabulary_file(RANKS_FILENAME), pattern
    )
    expected = [
        (
            doc_id,
            np.array(
                tiktoken_encoding(RANKS_FILENAME, pattern).encode_ordinary(text or ""),
                "<u4",
            ),
        )
        for doc_id, text in rows
    ]
    assert to_row_multiset(encoded_df, "*") == Counter(
        (doc_id, len(ids), ids.tobytes()) for doc_id, ids in expected
    )
    decoded_df = decode_documents(encoded_df, vocabulary_file(RANKS_FILENAME))
    assert to_row_multiset(decoded_df, "*") == Counter(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )


def test_null_ids_decode_to_empty_bytes_and_unknown_id_raises(spark):
    def decode_row(ids):
        df = create_local_table(spark, [(1, ids)], "doc_id long, ids binary")
        return decode_documents(df, vocabulary_file(RANKS_FILENAME)).first()

    assert decode_row(None).decoded == b""
    with pytest.raises(PythonException, match="not in the vocabulary"):
        decode_row(b"\xff\xff\xff\x00")


def test_empty_input_returns_empty_result(spark):
    assert encode_documents(
        documents(spark, []), vocabulary_file(RANKS_FILENAME)
    ).isEmpty()
