"""SimHash fingerprints and connected components match a brute-force, all-pairs Python reference."""

import random
from itertools import combinations

import pytest
import xxhash

from homeledger.llm import jobs
from homeledger.llm.simhash import (
    find_similar_fingerprint_pairs,
    drop_near_duplicates,
    find_near_duplicate_components,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS_BY_ID,
    replace_words,
    make_text,
    find_connected_components,
)
from tests.support.tables import assert_same_rows

ALL_BITS = 2**64 - 1


def fingerprint(text):
    words = text.encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    bits = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def distance(left, right):
    return ((left ^ right) & ALL_BITS).bit_count()


def expected_components(texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*map(fingerprints.get, pair)) <= 3
    ]
    return [
        (doc_id, fingerprints[doc_id], component_id)
        for doc_id, component_id in find_connected_components(
            fingerprints, edges
        ).items()
    ]


def test_sample_corpus_matches_reference(spark, sample_dir, sample_texts):
    expected = [
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in expected_components(sample_texts)
    ]
    assert_same_rows(jobs.simhash_components(spark, sample_dir).collect(), expected)


def test_near_duplicates_are_clustered_transitively(table):
    texts = {}
    for i in range(120):
        texts[-i] = (
            replace_words(texts[1 - i], i * 7 % 500) if i % 40 else make_text(500, i)
        )
    expected = expected_components(texts)
    actual = find_near_duplicate_components(table("documents", texts.items())).collect()
    assert_same_rows(
        [(row.doc_id, row.fingerprint & ALL_BITS, row.component_id) for row in actual],
        expected,
    )
    assert any(
        distance(bits, fingerprint(texts[component_id])) > 3
        for _, bits, component_id in expected
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4])
def test_pairs_connect_only_fingerprints_within_hamming_distance(table, max_distance):
    rng, fingerprints = random.Random(max_distance), set()
    for centre in [0, ALL_BITS, 2**63, *(rng.getrandbits(64) for _ in range(150))]:
        fingerprints |= {
            centre,
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))),
        }
    dense_cluster = {0x5555_0000_5555_0000 | rng.getrandbits(11) for _ in range(150)}
    signed = [bits - (bits >> 63 << 64) for bits in fingerprints | dense_cluster]

    pairs = find_similar_fingerprint_pairs(
        table("fingerprints", zip(signed)), max_distance
    ).collect()
    reference_pairs = [
        pair for pair in combinations(signed, 2) if distance(*pair) <= max_distance
    ]
    assert all(0 < distance(*pair) <= max_distance for pair in pairs)
    assert find_connected_components(signed, pairs) == find_connected_components(
        signed, reference_pairs
    )


def test_edge_case_documents(odd_documents):
    actual = find_near_duplicate_components(odd_documents).collect()
    unsigned = [
        (row.doc_id, row.fingerprint & ALL_BITS, row.component_id) for row in actual
    ]
    assert_same_rows(unsigned, expected_components(EDGE_CASE_TEXTS_BY_ID))

    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert_same_rows(
        deduplicated_df.select("doc_id").collect(),
        zip([1, 4, 5, 7, 9, 10, -(2**63), 2**63 - 1, None]),
    )


def test_empty_table(no_documents):
    assert find_near_duplicate_components(no_documents).isEmpty()
