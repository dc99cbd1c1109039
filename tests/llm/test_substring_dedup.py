"""Duplicate paragraphs and passages are removed from all but the first document; other text is preserved."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from homeledger.llm import jobs
from homeledger.llm.paragraphs import Banding, compute_segment_signatures
from homeledger.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    replace_words,
    make_text,
    find_connected_components,
)
from tests.support.tables import assert_same_rows

OUTPUT_COLUMNS = ["doc_id", "text", "removed_words"]


def extract_shingles(text, length):
    tokens = text.encode().lower().split()
    return set(zip(*(tokens[offset:] for offset in range(length))))


def is_similar(left, right):
    return 5 * len(left & right) >= 4 * len(left | right)


def reference_removed_words(texts, min_words=50, min_chars=20):
    """Return each document's word indices in duplicate paragraphs and duplicate n-grams, computed without hashing."""
    lines = []
    lines_by_shingle = defaultdict(list)
    seen = set()
    removals = {}
    for doc_id, text in sorted(texts.items()):
        tokens = []
        for line in text.encode().lower().split(b"\n"):
            positions = range(len(tokens), len(tokens := tokens + line.split()))
            if positions and len(b" ".join(line.split()).decode()) >= min_chars:
                lines.append(
                    (
                        doc_id,
                        positions,
                        extract_shingles(line.decode(), min(5, len(positions))),
                    )
                )
        ngrams = [
            tuple(tokens[start : start + min_words])
            for start in range(len(tokens) - min_words + 1)
        ]
        starts = [start for start, ngram in enumerate(ngrams) if ngram in seen]
        removals[doc_id] = set(), {
            start + offset for start in starts for offset in range(min_words)
        }
        seen.update(ngrams)
    for line_id, (_, _, shingles) in enumerate(lines):
        for shingle in shingles:
            lines_by_shingle[shingle].append(line_id)
    pairs = {
        pair
        for line_ids in lines_by_shingle.values()
        for pair in combinations(line_ids, 2)
    }
    edges = [
        (left, right)
        for left, right in pairs
        if is_similar(lines[left][2], lines[right][2])
    ]
    for line_id, component_id in find_connected_components(
        range(len(lines)), edges
    ).items():
        if lines[line_id][0] != lines[component_id][0]:
            removals[lines[line_id][0]][0].update(lines[line_id][1])
    return removals


def assert_removals_match_reference(rows, texts, **options):
    expected = reference_removed_words(texts, **options)
    assert len(rows) == len(expected)
    for row in rows:
        word_offsets = [
            match.start() for match in re.finditer(r"\S+", texts[row.doc_id], re.ASCII)
        ]
        removed = {
            i
            for start, stop in row.removed_spans
            for i, offset in enumerate(word_offsets)
            if start <= offset < stop
        }
        paragraph_indices, passage_indices = expected[row.doc_id]
        assert removed == paragraph_indices | passage_indices, row.doc_id
        assert (row.paragraph_words, row.passage_words) == (
            len(paragraph_indices),
            len(passage_indices - paragraph_indices),
        )


def test_small_vocabulary_texts_with_zero_min_chars(table):
    rng = random.Random(3)
    token_lists = [
        rng.choices(["a ", "a ", "A ", "é ", "b\n"], k=rng.randrange(150))
        for _ in range(80)
    ]
    texts = dict(enumerate(map("".join, token_lists)))
    rows = remove_repeated_passages(
        table("documents", texts.items()), min_words=11, min_chars=0
    ).collect()
    assert_removals_match_reference(rows, texts, min_words=11, min_chars=0)


def test_sample_corpus_matches_reference(spark, sample_dir, sample_texts):
    seen_shingles, n_modified = set(), 0
    rows = sorted(jobs.cut_repeated_passages(spark, sample_dir).collect())
    assert_removals_match_reference(rows, sample_texts)
    for row in rows:
        original = sample_texts[row.doc_id]
        boundaries = [
            0,
            *(boundary for span in row.removed_spans for boundary in span),
            len(original),
        ]
        segments = [
            original[start:stop]
            for start, stop in zip(boundaries[::2], boundaries[1::2])
        ]
        assert "".join(segments) == row.text
        assert len(row.text.encode().split()) + row.removed_words == len(
            original.encode().split()
        )
        assert not any(
            extract_shingles(segment, 51) & seen_shingles for segment in segments
        )
        seen_shingles |= extract_shingles(original, 51)
        n_modified += row.removed_words > 0
    assert 0 < n_modified < len(sample_texts) / 2


def test_removes_exact_passage_span_at_any_offset(table):
    rng = random.Random(6)
    documents = []
    expected = []
    for doc_id in range(90):
        length = [31, 51, 120, 49, 50][doc_id % 5]
        passage = make_text(length, f"passage {doc_id % 30}")
        before = make_text(rng.randint(60, 99), f"before {doc_id}")
        after = make_text(rng.randint(60, 99), f"after {doc_id}")
        documents.append(
            (
                doc_id,
                f"Title\n{before} b{doc_id} {passage.title()} a{doc_id} {after}\nThe end",
            )
        )
        is_removed = length >= 50 and doc_id >= 30
        remaining = (
            f"Title\n{before} b{doc_id} a{doc_id} {after}\nThe end"
            if is_removed
            else documents[-1][1]
        )
        expected.append((doc_id, remaining, length * is_removed))
    assert_same_rows(
        remove_repeated_passages(table("documents", documents))
        .select(OUTPUT_COLUMNS)
        .collect(),
        expected,
    )


def test_removes_entire_multiline_passage(table):
    documents, expected = [], []
    for passage_id in range(20):
        lines = [
            make_text(4, f"passage {passage_id} line {line}") for line in range(20)
        ]
        passage = "\n".join(lines)
        # For half of the passages, an even earlier document contains all but the first and last lines.
        inserted_texts = ["\n".join(lines[1:-1]) * (passage_id % 2), passage, passage]
        for doc_id, text in enumerate(inserted_texts, 3 * passage_id):
            before = f"{make_text(30, f'before {doc_id}')} b{doc_id}"
            after = f"a{doc_id} {make_text(30, f'after {doc_id}')}"
            documents.append((doc_id, f"{before} {text} {after}"))
        expected += [(*documents[-3], 0), (doc_id, f"{before} {after}", 80)]
    result_df = remove_repeated_passages(table("documents", documents)).filter(
        "doc_id % 3 != 1"
    )
    assert_same_rows(result_df.select(OUTPUT_COLUMNS).collect(), expected)


def test_removes_entire_duplicate_run_of_one_word(table):
    documents = [
        (1, f"first {'la ' * 150}{make_text(40, 'tail')}"),
        (2, f"second {'la ' * 90}"),
        (3, f"{'la ' * 300}end"),
    ]
    result_df = remove_repeated_passages(table("documents", documents)).select(
        "doc_id", "removed_words"
    )
    assert_same_rows(result_df.collect(), [(1, 0), (2, 90), (3, 300)])


def test_removes_short_duplicate_paragraphs(table):
    short = make_text(5, "short")
    longer = make_text(31, "longer")
    documents = [
        (1, f"{short}\n{longer}"),
        (2, f"one\n{replace_words(longer, 30)}\ntwo\n{short}"),
        (3, short),
    ]
    documents += [(4, f"within {short} a line"), (5, replace_words(longer, 15))]
    documents += [
        (doc_id, f"{'東京都' * 212}\nAll rights reserved worldwide\nYes.")
        for doc_id in (6, 7)
    ]
    remaining = {2: "one\ntwo", 3: "", 7: "Yes."}
    result_df = remove_repeated_passages(table("documents", documents)).select(
        "doc_id", "text"
    )
    assert_same_rows(
        result_df.collect(),
        [(doc_id, remaining.get(doc_id, text)) for doc_id, text in documents],
    )


def test_clusters_in_large_lsh_buckets_match_all_pairs_reference(table, monkeypatch):
    # This banding makes all variants of a paragraph collide, and every document is too short for a passage match.
    monkeypatch.setattr(Banding, "tuned", lambda threshold: Banding(bands=12, rows=1))
    rng, paragraphs = random.Random(7), []
    for doc_id in range(240):
        parent = make_text(70, doc_id) if doc_id < 3 else rng.choice(paragraphs)
        paragraphs.append(
            replace_words(parent, *rng.sample(range(70), rng.choice([0, 1, 1, 2, 3])))
        )
    rng.shuffle(paragraphs)
    shingle_sets = [extract_shingles(paragraph, 5) for paragraph in paragraphs]
    edges = [
        (i, j)
        for i, j in combinations(range(len(shingle_sets)), 2)
        if is_similar(shingle_sets[i], shingle_sets[j])
    ]
    canonical_ids = set(
        find_connected_components(range(len(shingle_sets)), edges).values()
    )

    documents = [
        (doc_id, f"own {doc_id}\n\n{text}\nend {doc_id}")
        for doc_id, text in enumerate(paragraphs)
    ]
    expected = [
        (doc_id, text if doc_id in canonical_ids else f"own {doc_id}\n\nend {doc_id}")
        for doc_id, text in documents
    ]
    result_df = remove_repeated_passages(
        table("documents", documents), min_words=89
    ).select("doc_id", "text")
    assert_same_rows(result_df.collect(), expected)
    assert 30 < len(canonical_ids) < len(set(paragraphs)) - 30


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1])
def test_bands_are_tuned_for_recall(threshold):
    banding = Banding.tuned(threshold)
    assert (
        banding.collision_chance(threshold) >= 0.995
        and banding.collision_chance(threshold / 4) < 0.3
    )


def test_pairs_at_similarity_threshold_share_a_bucket(table):
    originals = [make_text(49, seed) for seed in range(1_000)]
    assert (
        len(
            extract_shingles(originals[0], 5)
            ^ extract_shingles(replace_words(originals[0], 20), 5)
        )
        == 10
    )
    documents = table(
        "documents",
        enumerate(f"{text}\n{replace_words(text, 20)}" for text in originals),
    )
    signatures = compute_segment_signatures(
        documents.select("doc_id", "text"), Banding.tuned(0.8), 5, 32
    ).dropna(subset="digest")
    buckets = [set(row.buckets) for row in sorted(signatures.collect())]
    assert (
        sum(bool(left & right) for left, right in zip(buckets[::2], buckets[1::2]))
        >= 990
    )


def test_edge_case_documents(table):
    repetitive_text = " ".join(["round and round"] * 400)
    extra_rows = [
        (11, f"New start\n{LONG_TEXT}"),
        (12, repetitive_text),
        (13, f"{make_text(40, 'own')}\n" * 2),
        (14, make_text(40, "nameless")),
    ]
    remaining = {8: "", 11: "New start"}
    expected = [
        (doc_id, remaining.get(doc_id, text or ""))
        for doc_id, text in EDGE_CASE_DOCUMENTS + extra_rows
    ]
    result_df = remove_repeated_passages(
        table("documents", EDGE_CASE_DOCUMENTS + extra_rows)
    ).select("doc_id", "text")
    assert_same_rows(result_df.collect(), expected)


def test_empty_table(no_documents):
    assert remove_repeated_passages(no_documents).isEmpty()
