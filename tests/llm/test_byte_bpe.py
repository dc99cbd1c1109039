"""Tests that byte-level BPE produces the same token ids as tiktoken and round-trips losslessly."""

import base64
import hashlib
import random
import re
import string
import sys
import time
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from homeledger.llm import jobs
from homeledger.llm.byte_bpe import (
    SPLIT_PATTERN,
    Codec,
    decode_documents,
    encode_documents,
    spelt_out,
)
from homeledger.llm.token_ids import CachedWordEncoder
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_text
from tests.support.tables import assert_same_rows

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000",
    *"aAé東😀1²'.",
    "\u0301",
    "'s",
    "'ll",
    "the",
    "  ",
    "ing",
    "\x00",
]


def make_tiktoken_encoder(ranks):
    rank_by_token = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks.splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=rank_by_token, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def ranks_file(tokenizer_dir):
    return Path(tokenizer_dir, jobs.BYTE_RANKS_FILE)


@pytest.fixture(
    scope="module", params=[jobs.BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def assert_like_the_library(request, tokenizer_dir):
    ranks = Path(tokenizer_dir, request.param).read_bytes()
    codec = Codec(ranks, spelt_out())
    encode = make_tiktoken_encoder(ranks)

    def assert_matches_tiktoken(texts):
        ids = codec.encode(pa.array(texts, pa.string()))
        assert ids.to_pylist() == list(map(encode, texts))
        assert codec.decode(ids) == [text.encode() for text in texts]

    return assert_matches_tiktoken


def test_sample_corpus_matches_tiktoken(spark, sample_dir, sample_texts, ranks_file):
    encode = make_tiktoken_encoder(ranks_file.read_bytes())
    expected = []
    for doc_id, text in sample_texts.items():
        ids = np.array(encode(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert_same_rows(jobs.byte_bpe_digests(spark, sample_dir).collect(), expected)


@settings(database=None, deadline=None, max_examples=25)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join),
        min_size=10,
        max_size=30,
    )
)
def test_mixed_whitespace_and_scripts(assert_like_the_library, texts):
    assert_like_the_library(texts)


def test_very_long_words(assert_like_the_library):
    rng = random.Random(0)
    random_words = [
        "".join(rng.choices(alphabet, k=400))
        for alphabet in ("ab", "aet", "01", "-=", string.ascii_letters)
    ]
    assert_like_the_library(
        [
            "a" * 200_001,
            " " * 3_000 + "x",
            "ha" * 5_000,
            "東京" * 2_000,
            "." * 999,
            *random_words,
        ]
    )


def test_long_random_words_encode_in_linear_time(assert_like_the_library):
    rng = random.Random(1)
    for alphabet in (string.ascii_lowercase, string.digits):
        start_time = time.process_time()
        assert_like_the_library(["".join(rng.choices(alphabet, k=200_000))])
        assert time.process_time() - start_time < 15


def test_repeated_runs_misaligned_with_chunk_boundaries(assert_like_the_library):
    rng = random.Random(2)
    mixed_runs = "".join(rng.choice("-=*_") * rng.randint(1, 300) for _ in range(40))
    assert_like_the_library(
        [
            "x" + "a" * 50_000,
            "!" + "-" * 9_999,
            "7" + "01" * 4_000,
            "a" + "the" * 3_000,
            mixed_runs,
        ]
    )


def make_ranks(*tokens):
    vocabulary = [*(bytes([byte]) for byte in range(256)), *tokens]
    return b"\n".join(
        b"%s %d" % (base64.b64encode(token), rank)
        for rank, token in enumerate(vocabulary)
    )


@pytest.mark.parametrize("seed", range(6))
def test_non_monotonic_merge_ranks(seed):
    rng = random.Random(seed)
    candidate_tokens = [
        bytes(letters)
        for length in range(2, 6)
        for letters in product(b"ab", repeat=length)
    ]
    ranks = (
        make_ranks(*rng.sample(candidate_tokens, 35))
        if seed
        else make_ranks(b"aba", b"ab")
    )
    texts = ["ab" * count for count in (3, 64, 65, 200)] + ["b" + "a" * 301]
    texts += ["".join(rng.choices("ab", k=rng.randint(1, 300))) for _ in range(60)]
    assert Codec(ranks, spelt_out()).encode(pa.array(texts)).to_pylist() == list(
        map(make_tiktoken_encoder(ranks), texts)
    )


def test_code_point_classification_matches_tiktoken():
    # With these ranks, a character merges with the next letter, digit or symbol only if both are in the same word.
    encode = make_tiktoken_encoder(
        make_ranks(
            *[bytes([byte, suffix]) for byte in range(0x80, 0xC0) for suffix in b"a1!"]
        )
    )
    characters = [
        chr(code_point)
        for code_point in range(0x80, sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    for suffix in "a1!":
        text = "".join(f"{character}{suffix}\n" for character in characters)
        ids = np.array(encode(text))
        in_same_word = [
            len(word) > 1
            for word in re.findall(spelt_out(), text)
            if word.endswith(suffix)
        ]
        assert np.array_equal(
            in_same_word, ids[np.flatnonzero(ids == ord("\n")) - 1] > 255
        )


def test_recently_added_unicode_characters(assert_like_the_library):
    assert_like_the_library(
        ["\U000323b0's", "\U0001e5d0's", "a\u1c89\U00011db0 1\U00011de0"]
    )


def test_cache_eviction_does_not_change_token_ids():
    def encode_as_lengths(texts):
        return pa.array([[len(text)] for text in texts], pa.list_(pa.int32()))

    small_cache_encoder = CachedWordEncoder(encode_as_lengths, cache_bytes=2_000)
    for seed in (1, 2, 1, 3):
        texts = pa.array([make_text(300, seed)])
        assert small_cache_encoder.encode(texts) == CachedWordEncoder(
            encode_as_lengths
        ).encode(texts)


def test_edge_case_documents(odd_documents, ranks_file):
    encode = make_tiktoken_encoder(ranks_file.read_bytes())
    encoded_df = encode_documents(odd_documents, str(ranks_file))
    assert_same_rows(
        encoded_df.collect(),
        [(doc_id, encode(text or "")) for doc_id, text in EDGE_CASE_DOCUMENTS],
    )
    decoded_rows = decode_documents(encoded_df, str(ranks_file)).collect()
    assert_same_rows(
        decoded_rows,
        [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_DOCUMENTS],
    )


def test_decodes_null_and_unknown_token_ids(table, ranks_file):
    encoded_df = table("encoded", [(1, None), (2, []), (3, [64, None, 10**6, -5, 65])])
    decoded_rows = decode_documents(encoded_df, str(ranks_file)).collect()
    assert_same_rows(
        decoded_rows, [(1, b""), (2, b""), (3, "a\ufffd\ufffd\ufffdb".encode())]
    )


def test_empty_input(no_documents, ranks_file):
    assert decode_documents(
        encode_documents(no_documents, str(ranks_file)), str(ranks_file)
    ).isEmpty()
