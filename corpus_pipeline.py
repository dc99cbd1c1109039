"""Corpus pipeline: quality filtering, exact and near deduplication, benchmark decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output and the data directory, which also contains the
``labels`` and ``benchmark`` tables. Every stage except the last filters documents and preserves all columns.

Null text is treated as empty, and text is never truncated. Exact deduplication also removes duplicate rows.
Rows with a null ``doc_id`` cannot be identified, so no stage drops them. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from homeledger.llm.byte_bpe import encode_and_decode
from homeledger.llm.corpus import read_corpus_table
from homeledger.llm.decontamination import drop_contaminated
from homeledger.llm.exact_dedup import drop_exact_copies
from homeledger.llm.jobs import (
    BYTE_RANKS_FILE,
    fit_quality_model,
    resolve_tokenizer_file,
    with_token_digests,
)
from homeledger.llm.quality import drop_low_quality
from homeledger.llm.simhash import drop_near_duplicates
from homeledger.sources.scratch import ScratchSpace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_low_quality(docs, fit_quality_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``packed_ids`` (little-endian uint32), with digests of the IDs and decoded text."""
    return with_token_digests(
        encode_and_decode(docs, resolve_tokenizer_file(BYTE_RANKS_FILE))
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to Parquet before deleting the previous one."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_scratch = ScratchSpace(spark)
    for _, stage in STAGES:
        scratch = ScratchSpace(spark)
        docs = scratch.keep(stage(spark, docs, sf_dir))
        previous_scratch.clear()
        previous_scratch = scratch
    return docs
