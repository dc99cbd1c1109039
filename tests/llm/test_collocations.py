"""Tests that collocations match a brute-force n-gram count. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from homeledger.llm import collocations, jobs
from homeledger.llm.collocations import dice_score, top_collocations
from homeledger.llm.count_automata import Automata, Phrases, PrefixRanges
from homeledger.llm.jobs_sql import PHRASE_COLLOCATIONS
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, duckdb_from_dataframes, words
from tests.support.tables import assert_matches_sql, assert_same_rows


def extract_ngrams(tokens, min_n, max_n):
    return [
        tokens[start : start + n]
        for n in range(min_n, max_n + 1)
        for start in range(len(tokens) - n + 1)
    ]


def reference_collocations(rows, top=2000, min_count=30, max_words=4):
    counts_by_lang = defaultdict(Counter)
    for _, text, lang, _ in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            counts_by_lang["und" if lang is None else lang].update(
                extract_ngrams(tuple(re.findall(rb"[^ \t]+", segment)), 1, max_words)
            )
    for lang, counts in counts_by_lang.items():
        frequent = {
            phrase
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= min_count
        }
        nested = {
            ngram
            for phrase in frequent
            for ngram in extract_ngrams(phrase, 2, len(phrase) - 1)
            if 100 * counts[phrase] >= 80 * counts[ngram]
        }
        total_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        scored = []
        for phrase in frequent - nested:
            split_counts = [
                (counts[phrase[:split]], counts[phrase[split:]])
                for split in range(1, len(phrase))
            ]
            part_counts = min(
                split_counts, key=lambda pair: 2_000_000 * counts[phrase] // sum(pair)
            )
            scored.append(
                (
                    -(2_000_000 * counts[phrase] // sum(part_counts)),
                    -counts[phrase],
                    b" ".join(phrase),
                    part_counts,
                )
            )
        for rank, (neg_score, neg_count, phrase, part_counts) in enumerate(
            sorted(scored)[:top], 1
        ):
            yield lang, rank, phrase.decode(), -neg_count, *part_counts, total_words, -neg_score


def make_repetitive_documents(num_documents, seed):
    """Generate documents with a small vocabulary and many separators, so that phrases overlap, nest and tie."""
    rng = random.Random(seed)
    vocabulary = [
        "a",
        "a",
        "a",
        "B",
        "b",
        "É",
        "é",
        "a\x01",
        "#656E",
        "new york city",
        "ho ho ho ho ho",
        "東京\xa0x",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\x0b", "?! "]
    languages = ["en", "en", None, "und", "", "two words"]
    return [
        (
            doc_id,
            "".join(rng.choice(vocabulary) + rng.choice(separators) for _ in range(60)),
            rng.choice(languages),
            None,
        )
        for doc_id in range(num_documents)
    ]


@pytest.mark.parametrize(
    ("options", "range_chars"),
    [
        ({}, 2**22),
        ({"min_count": 3}, 400),
        ({"top": 7, "max_words": 2}, 900),
        ({"min_count": 5, "max_words": 6}, 3000),
    ],
)
def test_matches_reference_regardless_of_range_boundaries(
    table, settings, options, range_chars
):
    rows = make_repetitive_documents(150, seed=1)
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "9"}):
        actual = top_collocations(
            table("sourced_documents", rows), range_chars=range_chars, **options
        ).collect()
    assert actual
    assert_same_rows(actual, reference_collocations(rows, **options))


def test_edge_case_documents(table):
    rows = [(doc_id, text, "xx", None) for doc_id, text in EDGE_CASE_DOCUMENTS] + [
        (11, "x" * 70_000 + " y", "xx", None)
    ] * 2
    actual = top_collocations(table("sourced_documents", rows), min_count=2).collect()
    assert_same_rows(actual, reference_collocations(rows, min_count=2))


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None, None, None), (2, " .,", "en", None)],
        [(1, "one", "en", None)] * 40,
    ],
)
def test_input_without_phrases_returns_no_rows(table, rows):
    assert top_collocations(table("sourced_documents", rows), range_chars=128).isEmpty()


def test_sample_corpus_matches_sql(spark, sample_dir):
    connection = duckdb_from_dataframes(
        documents=spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    assert (
        assert_matches_sql(
            jobs.phrase_collocations(spark, sample_dir), connection, PHRASE_COLLOCATIONS
        )
        > 100
    )


def test_skewed_bigram_prefix_is_balanced_across_ranges(table):
    rows = [
        (doc_id, " ".join(f"of the {word}" for word in words(400, doc_id)), "en", None)
        for doc_id in range(100)
    ]
    texts_df = collocations._tag_texts_with_language(table("sourced_documents", rows))
    ranges = PrefixRanges(
        collocations._compute_range_boundaries(texts_df, 4, 20_000), 4
    )
    phrases, _ = collocations._extract_longest_phrases(
        texts_df.toArrow().combine_chunks().to_batches()[0], 4
    )
    range_sizes = np.bincount(ranges.holding(ranges.codes(phrases)))
    assert range_sizes.max() < 0.07 * range_sizes.sum()


def make_phrase_counter(*phrases):
    parsed = Phrases.parse(pa.array([f"#label {phrase} " for phrase in phrases]), 4)
    return collocations._build_count_automata(np.zeros(len(phrases), np.int32), parsed)


def spelt(automata):
    paths = [
        pair
        for keys, counts in automata.paths()
        for pair in zip(keys.to_pylist(), counts.tolist())
    ]
    return {key.decode().removeprefix("#label").strip(): count for key, count in paths}


def test_equivalent_states_are_merged():
    automaton = make_phrase_counter(
        "red old car", "blue old car", "green old car", "green old car"
    )
    assert automaton.sizes[:, 0].tolist() == [1, 1, 2, 2, 1]
    assert (spelt(automaton)["blue old car"], spelt(automaton)["green old car"]) == (
        1,
        2,
    )


def test_union_sums_counts_and_compose_looks_up_phrases():
    shards = [
        pa.table(make_phrase_counter(*phrases).packed())
        for phrases in (["a b c", "a b", "z"], ["a b c", "a d"])
    ]
    union = Automata.unpack(pa.concat_tables(shards), 4).union(
        2, PrefixRanges(np.empty(0, np.int64), 3)
    )
    assert spelt(union) == {"": 5, "a": 4, "a b": 3, "a b c": 2}
    assert spelt(union.compose(make_phrase_counter("a b", "q"))) == {
        "": 5,
        "a": 4,
        "a b": 3,
    }


def test_dice_score_is_exact_beyond_64_bits(spark):
    phrase_count = 2**62 + 1
    left_count = 2**63 - 1
    right_count = 2**63 - 3
    counts_df = spark.createDataFrame(
        [(phrase_count, left_count, right_count)], "a bigint, l bigint, r bigint"
    )
    assert counts_df.select(dice_score("a", "l", "r")).first()[
        0
    ] == 2_000_000 * phrase_count // (left_count + right_count)
