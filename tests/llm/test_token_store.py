"""Token IDs read from a store match the `tokenizers` library's encoding of each full text."""

import zlib
from pathlib import Path

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from homeledger.llm import jobs
from homeledger.llm.token_store import (
    DICTIONARY_FILE,
    INDEX_ENTRY,
    read_token_store,
    write_token_store,
)
from tests.llm.corpora import EDGE_CASE_DOCUMENTS
from tests.support.tables import assert_same_rows


def expected_rows(documents, tokenizer_file, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    offset = 0
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in documents if doc_id is not None
    ):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        yield doc_id, offset, len(ids), ids
        offset += len(ids)


@pytest.fixture(scope="module")
def sample_rows(sample_texts, tokenizer_dir):
    return list(
        expected_rows(
            sample_texts.items(), f"{tokenizer_dir}/{jobs.WORD_TOKENIZER_FILE}", 1
        )
    )


@pytest.fixture(scope="module")
def sample_store(spark, sample_dir, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("store")
    return store_dir, jobs.store_token_ids(spark, sample_dir, str(store_dir)).collect()


def test_sample_corpus_matches_reference(sample_store, sample_rows):
    assert_same_rows(
        sample_store[1],
        [(*row[:3], zlib.crc32(np.array(row[3], "<u4"))) for row in sample_rows],
    )


def test_reads_individual_documents_by_offset(spark, sample_store, sample_rows):
    result_df = read_token_store(
        spark, str(sample_store[0]), [sample_rows[-1][0], sample_rows[17][0], -5]
    )
    assert_same_rows(result_df.collect(), [sample_rows[17], sample_rows[-1]])


def test_dictionary_improves_compression_of_short_documents(sample_store, sample_rows):
    entries = np.concatenate(
        [
            np.fromfile(index, INDEX_ENTRY)
            for index in sorted(sample_store[0].glob("*.index"))
        ]
    )
    assert list(entries["doc_id"]) == [row[0] for row in sample_rows]
    baseline_sizes = [
        len(zstandard.compress(np.array(ids, "<u2").tobytes()))
        for *_, ids in sample_rows
        if len(ids) < 500
    ]
    assert entries["size"][entries["n_tokens"] < 500].sum() < 0.9 * sum(baseline_sizes)


@pytest.mark.parametrize(
    ("vocabulary", "end_id", "wordwise"),
    [
        (jobs.WORD_TOKENIZER_FILE, 1, True),
        ("byte_bpe_50k.json", 70_000, True),
        ("byte_bpe_50k.json", 0, False),
    ],
)
def test_edge_case_documents_round_trip_across_shards(
    spark,
    settings,
    odd_documents,
    tokenizer_dir,
    tmp_path,
    vocabulary,
    end_id,
    wordwise,
):
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_store(
            odd_documents,
            str(tmp_path),
            f"{tokenizer_dir}/{vocabulary}",
            end_id,
            wordwise,
        )
    expected = expected_rows(
        EDGE_CASE_DOCUMENTS, f"{tokenizer_dir}/{vocabulary}", end_id
    )
    assert_same_rows(read_token_store(spark, str(tmp_path)).collect(), expected)
    assert len(list(tmp_path.glob("*.tokens"))) > 3


def test_dictionary_mismatch_raises(spark, table, tokenizer_dir, tmp_path):
    documents = table("documents", [(1, "a text")])
    write_token_store(
        documents, str(tmp_path), f"{tokenizer_dir}/{jobs.WORD_TOKENIZER_FILE}", 1
    )
    Path(tmp_path, DICTIONARY_FILE).write_bytes(b"a made-up dictionary")
    with pytest.raises(PythonException, match="not written with the dictionary"):
        read_token_store(spark, str(tmp_path)).collect()


def test_empty_table(spark, table, tmp_path):
    table("documents", [], tmp_path)
    assert jobs.store_token_ids(spark, str(tmp_path)).isEmpty()
