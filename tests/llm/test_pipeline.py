"""Each pipeline stage applies its filter and passes the remaining documents to the next stage."""

import hashlib
from pathlib import Path

import numpy as np

import corpus_pipeline
from homeledger.llm.jobs import BYTE_RANKS_FILE
from homeledger.sources.scratch import materialize
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_text
from tests.llm.test_byte_bpe import make_tiktoken_encoder

LEAKED_TEXT = make_text(25, "leak")


def make_corrupted_text(seed):
    """Generate deliberately corrupted test text."""
    return make_text(80, seed).replace(" ", "### ")


def test_each_stage_drops_only_its_target_documents(spark, table, tmp_path):
    clean = {doc_id: make_text(300, doc_id) for doc_id in range(40)}
    drops_by_stage = {
        "quality_classifier": {
            doc_id: make_corrupted_text(doc_id) for doc_id in range(40, 60)
        },
        "exact_dedup": {60: clean[1], 61: clean[2].replace(" ", "", 1)},
        "simhash_near_dedup": {62: clean[3].replace("a", "A", 1)},
        "benchmark_decontamination": {
            63: f"{make_text(200, 63)} {LEAKED_TEXT} {make_text(50, 64)}"
        },
    }
    texts = clean | {
        doc_id: text
        for group in drops_by_stage.values()
        for doc_id, text in group.items()
    }
    df = input_df = table("documents", texts.items(), tmp_path)
    table("labels", [(doc_id, int(doc_id < 40)) for doc_id in range(20, 55)], tmp_path)
    table("benchmark", [(1, LEAKED_TEXT)], tmp_path)

    expected_ids = set(texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        df, expected_ids = materialize(
            stage(spark, df, str(tmp_path))
        ), expected_ids - set(drops_by_stage[name])
        assert df.columns == input_df.columns
        assert sorted((row.doc_id, row.text) for row in df.collect()) == [
            (i, texts[i]) for i in sorted(expected_ids)
        ], name


def test_edge_case_documents_are_deduplicated(spark, table, tmp_path):
    table("documents", EDGE_CASE_DOCUMENTS, tmp_path)
    table("labels", [], tmp_path)
    table("benchmark", [(1, "one")], tmp_path)
    texts = dict(EDGE_CASE_DOCUMENTS)
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(map(repr, (row.doc_id for row in rows))) == sorted(
        map(repr, set(texts) - {1, 2, 4, 6, 8})
    )
    assert all(
        row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        for row in rows
    )
    assert all(len(row.packed_ids) == 4 * row.n_tokens for row in rows)


def test_edge_case_documents_are_filtered_and_encodings_match_tiktoken(
    spark, table, tokenizer_dir, tmp_path
):
    train_rows = [
        (doc_id, make_corrupted_text(doc_id) if doc_id % 2 else make_text(80, doc_id))
        for doc_id in range(100, 160)
    ]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id, _ in train_rows] + [
        (1, 0),
        (3, 0),
        (4, None),
        (None, 0),
    ]
    table("documents", EDGE_CASE_DOCUMENTS + train_rows, tmp_path)
    table("labels", [*labels, (7, 1), (9, 1)], tmp_path)
    table("benchmark", [], tmp_path)
    encode = make_tiktoken_encoder(Path(tokenizer_dir, BYTE_RANKS_FILE).read_bytes())
    texts = dict(EDGE_CASE_DOCUMENTS + train_rows)
    encoded = {
        row.doc_id: row.packed_ids
        for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert {None, 7, 9, 10, 100} <= set(encoded) and not {1, 2, 3, 8, 101} & set(
        encoded
    )
    assert all(
        np.frombuffer(ids, "<u4").tolist() == encode(texts[doc_id])
        for doc_id, ids in encoded.items()
    )


def test_empty_tables(spark, table, tmp_path):
    for table_name in ("documents", "labels", "benchmark"):
        table(table_name, [], tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
