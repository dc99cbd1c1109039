"""Tests that the containment search matches a brute-force comparison of all benchmark items and documents."""

import random

from homeledger.llm import decontamination, jobs
from homeledger.llm.bloom import split_by_membership
from homeledger.llm.corpus import read_corpus_table
from homeledger.llm.decontamination import (
    drop_contaminated,
    find_contained_items,
    flag_contaminated,
)
from homeledger.llm.jobs_sql import BENCHMARK_CONTAMINATION
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    replace_words,
    has_native_plan,
    make_text,
    duckdb_from_dataframes,
)
from tests.support.tables import assert_matches_sql, assert_same_rows

EDGE_CASE_ITEMS = [
    (1, None),
    (2, ""),
    (3, "?!"),
    (4, "Two, words!"),
    (5, " ".join(LONG_TEXT.split()[-9:])),
    (6, make_text(40, "twice")),
    (6, make_text(40, "twice")),
    (7, make_text(40, "nameless")),
    (None, "largest id"),
]


def shingles(text):
    tokens = text.split()
    return set(zip(*(tokens[offset:] for offset in range(5))))


def test_sample_corpus_matches_sql(spark, sample_dir):
    tables = {
        name: read_corpus_table(spark, sample_dir, name)
        for name in ("documents", "benchmark")
    }
    flagged_df = jobs.benchmark_contamination(spark, sample_dir)
    assert_matches_sql(
        flagged_df, duckdb_from_dataframes(**tables), BENCHMARK_CONTAMINATION
    )
    assert (
        has_native_plan(flagged_df) and not flagged_df.filter("contaminated").isEmpty()
    )


def test_no_false_positives_or_negatives_near_threshold(table, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SHINGLES", 0)
    rng = random.Random(1)
    items = {
        item_id: make_text(length, item_id)
        for item_id, length in enumerate([5, 9, 14, 20, 21, 29, 36, 37, 90, 400])
    }
    documents = {}
    for doc_id in range(300):
        tokens = rng.choice(list(items.values())).split()
        truncated = " ".join(
            tokens[: len(tokens) - rng.randrange(len(tokens) // 4 + 1)]
        )
        excerpt = rng.choice(
            [truncated, replace_words(" ".join(tokens), rng.randrange(len(tokens)))]
        )
        documents[doc_id] = (
            f"{make_text(rng.choice([0, 3, 500]), -doc_id - 1)} {excerpt}"
        )
    expected = [
        (doc_id, item_id, len(overlap) / len(shingles(item)))
        for doc_id, text in documents.items()
        for item_id, item in items.items()
        if 5 * len(overlap := shingles(item) & shingles(text))
        >= 4 * len(shingles(item))
    ]
    matches_df = find_contained_items(
        table("documents", documents.items()), table("benchmark", items.items())
    )
    assert_same_rows(matches_df.collect(), expected)
    assert 100 < len(expected) < 280 and any(
        containment == 0.8 for _, _, containment in expected
    )


def test_bloom_filter_reduces_shuffle_when_items_exceed_broadcast_limit(
    table, monkeypatch
):
    splits = {}

    def split_spy(df, members, key):
        splits[key] = split_by_membership(df, members, key)
        return splits[key]

    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SHINGLES", 0)
    monkeypatch.setattr(decontamination, "split_by_membership", split_spy)
    items = {item_id: make_text(5, item_id) for item_id in range(200)}
    documents = {
        doc_id: f"{make_text(1_000, f'around {doc_id}')} {items[doc_id]}"
        for doc_id in range(20)
    }
    matches_df = find_contained_items(
        table("documents", documents.items()), table("benchmark", items.items())
    )
    assert_same_rows(
        matches_df.collect(), [(doc_id, doc_id, 1.0) for doc_id in documents]
    )
    pruned_df, shuffled_df = splits["hash"]
    assert (
        has_native_plan(shuffled_df) and 100 * shuffled_df.count() < pruned_df.count()
    )


def test_boilerplate_is_sketched_only_for_mostly_boilerplate_item(table):
    boilerplate = make_text(34, "stock phrase")
    items = {
        item_id: f"{boilerplate} {make_text(12, item_id)}" for item_id in range(100)
    } | {100: f"{boilerplate} {make_text(2, 100)}"}
    documents = {
        doc_id: f"{make_text(30, 1_000 + doc_id)} {boilerplate}" for doc_id in range(50)
    } | {50: items[7]}
    benchmark_df = table("benchmark", items.items())

    sketch_rows = (
        decontamination._build_item_index(benchmark_df, threshold=0.8, shingle_words=5)
        .filter("in_sketch")
        .collect()
    )
    assert {
        row.item_id
        for row in sketch_rows
        if tuple(row.shingle.split()) in shingles(boilerplate)
    } == {100}
    matches_df = find_contained_items(
        table("documents", documents.items()), benchmark_df
    )
    assert_same_rows(
        matches_df.collect(),
        [(50, 7, 1.0), *((doc_id, 100, 30 / 32) for doc_id in documents)],
    )


def test_edge_case_documents_and_items(table, odd_documents):
    benchmark_df = table("benchmark", EDGE_CASE_ITEMS)
    flagged_rows = flag_contaminated(odd_documents, benchmark_df).collect()
    assert sorted(row.doc_id for row in flagged_rows if row.contaminated) == [
        5,
        6,
        7,
        8,
        10,
    ]
    assert len(flagged_rows) == len(EDGE_CASE_DOCUMENTS) - 2 and {
        row.n_items for row in flagged_rows
    } == {0, 1}

    clean_df = drop_contaminated(odd_documents, benchmark_df)
    assert clean_df.columns == odd_documents.columns
    assert {row.doc_id for row in clean_df.collect()} == {
        1,
        2,
        3,
        4,
        9,
        -(2**63),
        2**63 - 1,
        None,
    }


def test_empty_inputs(table, odd_documents, no_documents):
    assert flag_contaminated(
        no_documents, table("benchmark", EDGE_CASE_ITEMS)
    ).isEmpty()
    assert find_contained_items(odd_documents, table("benchmark", [])).isEmpty()
