"""Tests for the quality classifier, evaluated on held-out documents."""

import codecs
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from homeledger.llm import jobs, quality
from homeledger.llm.attention import TERM_BITS, Bags, GatedAttention
from homeledger.llm.corpus import read_corpus_table
from homeledger.llm.quality import (
    PASSAGE_WORDS,
    extract_passage_features,
    score_documents,
    train_quality_model,
)
from homeledger.llm.words import Words, splitmix64
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, words
from tests.support.tables import assert_same_rows

PASSAGES = 8


def make_corrupted_document(seed, passage_index):
    """Generate a synthetic document, corrupting the passage at `passage_index` if there is one."""
    tokens = words(PASSAGES * PASSAGE_WORDS, seed)
    return " ".join(
        f"{word}$$$" if i // PASSAGE_WORDS == passage_index else word
        for i, word in enumerate(tokens)
    )


@pytest.fixture(scope="module")
def lessons(table):
    documents = [
        (
            doc_id,
            make_corrupted_document(
                doc_id, None if doc_id % 2 else doc_id // 2 % PASSAGES
            ),
        )
        for doc_id in range(200)
    ]
    return table("documents", documents), table(
        "labels", [(doc_id, doc_id % 2) for doc_id in range(200)]
    )


@pytest.fixture(scope="module")
def model(lessons):
    return train_quality_model(*lessons)


def test_held_out_accuracy_without_label_leakage(
    spark, table, sample_dir, sample_texts, tmp_path
):
    labels = {
        row.doc_id: row.quality
        for row in read_corpus_table(spark, sample_dir, "labels").collect()
    }
    scored = jobs.quality_scores(spark, sample_dir).collect()
    held_out = {
        doc_id for doc_id in sample_texts if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert (
        len(scored) == len(sample_texts)
        and {row.doc_id for row in scored if row.held_out} == held_out
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in scored
                if row.doc_id in held_out & {*labels}
            ]
        )
        > 0.95
    )

    table("documents", sample_texts.items(), tmp_path)
    table(
        "labels",
        [(doc_id, label ^ (doc_id in held_out)) for doc_id, label in labels.items()],
        tmp_path,
    )
    assert_same_rows(jobs.quality_scores(spark, str(tmp_path)).collect(), scored)


def test_attention_locates_corrupted_passage_at_any_position(table, model):
    documents = [
        (position, make_corrupted_document(1_000 + position, position))
        for position in range(PASSAGES + 1)
    ]
    *corrupted, clean = sorted(
        score_documents(table("documents", documents), model).collect()
    )
    assert clean.score > 0.9 and clean.n_passages == PASSAGES
    assert all(
        row.score < 0.1 and row.top_passage == row.doc_id and row.top_attention > 0.5
        for row in corrupted
    )


def test_drop_low_quality_scores_rows_independently_and_preserves_columns(table, model):
    clean = make_corrupted_document(2_000, None)
    corrupted = make_corrupted_document(2_001, 3)
    documents = table(
        "documents", [(1, clean), (1, corrupted), (2, corrupted), (3, clean)]
    ).withColumnRenamed("words", "odd.name")
    filtered_df = quality.drop_low_quality(documents, model)
    assert filtered_df.schema == documents.schema
    assert_same_rows(
        filtered_df.collect(), [row for row in documents.collect() if row.text == clean]
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bags = Bags(
        rng.normal(size=(9, 4)),
        np.array([1, 5, 3]),
        rng.integers(20, size=36),
        np.arange(9),
    )
    labels = np.array([1.0, 0.0, 1.0])
    network = GatedAttention.fit(bags, labels[:0])
    for name in ("head", "embedding"):
        network.weights[name] += rng.normal(size=network.weights[name].shape)

    def compute_perturbed_loss(weight, step):
        weight += step
        scores = network.apply(bags).scores
        weight -= step
        return -np.mean(np.log(np.where(labels > 0, scores, 1 - scores)))

    for name, gradient in network.gradients(bags, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = compute_perturbed_loss(
            network.weights[name], step
        ) - compute_perturbed_loss(network.weights[name], -step)
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-5), name


def test_features_are_independent_of_other_texts_in_batch():
    texts = [text or "" for _, text in EDGE_CASE_DOCUMENTS]
    unbatched_features = Bags.joined(
        extract_passage_features(pa.array([text])) for text in texts
    )
    assert all(
        map(
            np.array_equal,
            extract_passage_features(pa.array(["", *texts])[1:]),
            unbatched_features,
        )
    )


def test_term_features_distinguish_rot13_copies(table, sample_texts):
    # ROT13 corrupts the text without changing any word-shape features.
    texts = [
        text for text in sample_texts.values() if len(re.findall("[a-z]+", text)) >= 30
    ]
    rows = list(
        enumerate(
            variant
            for text in texts
            for variant in (codecs.encode(text, "rot13"), text)
        )
    )
    train_rows, held_out = rows[:1_200], rows[1_200:]
    model = train_quality_model(
        table("documents", train_rows),
        table("labels", [(i, i % 2) for i, _ in train_rows]),
    )
    scored = score_documents(table("documents", held_out), model).collect()
    assert (
        len(scored) > 300
        and np.mean([(row.score > 0.5) == row.doc_id % 2 for row in scored]) > 0.98
    )


def reference_passages(text):
    """Yield each passage's numeric features and term IDs, computed one word at a time."""

    def classify_byte(byte):
        return next(
            (name for name, members in quality.BYTE_CLASSES.items() if byte in members),
            "symbol",
        )

    def hash_terms(word):
        suffix = np.array([int.from_bytes(word.rjust(3, word[:1])[-3:])], np.uint64)
        return [
            int(value[0]) >> 64 - TERM_BITS
            for value in (Words(pa.array([word])).hashes(), splitmix64(suffix))
        ]

    matches = list(re.finditer(rb"\S+", text.encode()))
    tokens = [match[0].lower() for match in matches]
    n_passages = max(math.ceil(len(matches) / PASSAGE_WORDS), 1)
    trigrams = [tuple(tokens[max(i - 2, 0) : i + 1]) for i in range(len(tokens))]
    for passage_index in range(n_passages):
        indices = [
            i
            for i in range(len(matches))
            if i * n_passages // len(matches) == passage_index
        ]
        class_counts = Counter(
            map(
                classify_byte,
                (
                    text.encode()[
                        matches[indices[0]].start() : matches[indices[-1]].end()
                    ]
                    if indices
                    else b""
                ),
            )
        )
        word_features = [
            [
                math.log(len(word)),
                len(word) <= 3,
                len(word) > 20,
                classify_byte(word[0]) == "capital",
            ]
            + [
                classify_byte(word[-1]) == "letter",
                i > 0 and tokens[i] == tokens[i - 1],
            ]
            + [
                tokens[indices[0] : indices[-1] + 1].count(tokens[i]) > 1,
                trigrams.count(trigrams[i]) > 1,
            ]
            for i, word in ((i, matches[i][0]) for i in indices)
        ]
        byte_features = [
            math.sqrt(class_counts[name] / max(class_counts.total(), 1))
            for name in quality.BYTE_CLASSES
        ]
        features = [
            *byte_features,
            *np.mean(word_features or [[0] * 8], 0),
            math.log1p(len(indices)),
        ]
        yield np.array(features), [
            term for i in indices for term in hash_terms(matches[i][0])
        ]


def reference_score(text, model):
    weights = model.weights
    encodings = []
    attention_weights = []
    for features, terms in reference_passages(text):
        pre_activation = (features - model.mean) / model.spread @ weights[
            "encoder"
        ] + weights["encoder_bias"]
        for term in terms:
            pre_activation = pre_activation + weights["embedding"][:, term] @ weights[
                "term_encoder"
            ] / len(terms)
        encodings.append(np.tanh(pre_activation))
        gated = np.tanh(encodings[-1] @ weights["content"]) / (
            1 + np.exp(-encodings[-1] @ weights["gate"])
        )
        attention_weights.append(math.exp(gated @ weights["attention"]))
    pooled = np.average(encodings, 0, attention_weights)
    return 1 / (1 + math.exp(-pooled @ weights["head"] - weights["head_bias"][0]))


def test_scores_match_reference_implementation(table, model, sample_texts):
    texts = [
        text or ""
        for _, text in [*EDGE_CASE_DOCUMENTS, *list(sample_texts.items())[:40]]
        if len(text or "") < 9_000
    ]
    scored = sorted(
        score_documents(table("documents", enumerate(texts)), model).collect()
    )
    assert [row.score for row in scored] == pytest.approx(
        [reference_score(text, model) for text in texts], rel=1e-4
    )


def test_top_passage_ties_resolve_to_first_occurrence(table, model):
    clean = " ".join(words(PASSAGE_WORDS, 1))
    corrupted = " ".join(f"{word}$$$" for word in words(PASSAGE_WORDS, 2))
    [row] = score_documents(
        table("documents", [(1, f"{clean} {corrupted} " * 3)]), model
    ).collect()
    assert (row.n_passages, row.top_passage) == (6, 1) and row.top_attention <= 1 / 3


def test_training_sample_respects_document_and_passage_limits(lessons, monkeypatch):
    monkeypatch.setattr(GatedAttention, "fit", lambda bags, labels: list(bags.sizes))
    assert train_quality_model(*lessons, max_documents=7) == [PASSAGES] * 7
    assert (
        train_quality_model(*lessons, max_passages=3 * PASSAGES + 1) == [PASSAGES] * 3
    )


def test_edge_case_documents_and_labels(table, odd_documents, model):
    labels = table(
        "labels",
        [
            (1, 0),
            (2, 0),
            (3, None),
            (7, 1),
            (7, 1),
            (8, 1),
            (9, 0),
            (9, 1),
            (99, 0),
            (None, 1),
        ],
    )
    scored = score_documents(
        odd_documents, train_quality_model(odd_documents, labels)
    ).collect()
    assert_same_rows(
        [(row.doc_id,) for row in scored], [row[:1] for row in EDGE_CASE_DOCUMENTS]
    )
    scores = {row.doc_id: row.score for row in scored}
    assert 0 <= scores[1] == scores[2] == scores[3] < scores[7] == scores[8] <= 1

    filtered_df = quality.drop_low_quality(odd_documents, model, min_score=2)
    assert filtered_df.columns == odd_documents.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [None]


def test_empty_tables(table, odd_documents, no_documents):
    untrained_model = train_quality_model(no_documents, table("labels", []))
    assert {
        row.score for row in score_documents(odd_documents, untrained_model).collect()
    } == {0.5}
    assert score_documents(no_documents, untrained_model).isEmpty()
