import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import CLASHING_COLUMNS, EDGE_CASE_DOCUMENTS

_COLUMNS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
    "sourced_documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    },
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "blocked_urls": {"url": pa.string()},
    "archives": {"path": pa.string()},
    "fingerprints": {"fingerprint": pa.int64()},
    "encoded": {"doc_id": pa.int64(), "token_ids": pa.list_(pa.int32())},
    "conversations": {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    },
}


@pytest.fixture(scope="session")
def table(spark, tmp_path_factory):
    """Return a factory for Parquet-backed DataFrames with extra columns that collide with internal operator columns."""

    def create_table(kind, rows, folder=None):
        schema = pa.schema(_COLUMNS[kind])
        arrow_table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        for name in [name for name in CLASHING_COLUMNS if name not in schema.names]:
            arrow_table = arrow_table.append_column(
                name, pa.array([name] * len(arrow_table), pa.string())
            )
        path = (folder or tmp_path_factory.mktemp(kind)) / f"{kind}.parquet"
        pq.write_table(arrow_table, path)
        return spark.read.parquet(str(path))

    return create_table


@pytest.fixture(scope="session")
def odd_documents(table):
    return table("documents", EDGE_CASE_DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(table):
    return table("documents", [])


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder of the vocabulary files", pytrace=False
        )
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    """Sample documents as tuples matching the ``sourced_documents`` schema."""
    rows = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=list(_COLUMNS["sourced_documents"])
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
