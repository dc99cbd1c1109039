"""Tests that tree-merge deduplication produces the same duplicate groups as the reference SQL."""

import random

import pytest
from pyspark.sql import functions as F

from homeledger.llm import jobs
from homeledger.llm.corpus import read_corpus_table
from homeledger.llm.exact_dedup import drop_exact_copies, find_exact_duplicate_groups
from homeledger.llm.jobs_sql import EXACT_COPIES
from tests.llm.corpora import has_native_plan, duckdb_from_dataframes
from tests.support.tables import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def crowded(table):
    """Skewed table of short texts with random whitespace. About half are identical apart from whitespace."""
    rng = random.Random(3)
    numbers = [str(rng.choice([777, rng.randrange(400)])) for _ in range(1_500)]
    texts = [
        "".join(digit + rng.choice(["", "", " ", "\n\t"]) for digit in number)
        for number in numbers
    ]
    return table("documents", enumerate(texts))


def test_sample_corpus_matches_sql(spark, sample_dir):
    groups_df = jobs.exact_copies(spark, sample_dir)
    assert_matches_sql(
        groups_df,
        duckdb_from_dataframes(
            documents=read_corpus_table(spark, sample_dir, "documents")
        ),
        EXACT_COPIES,
    )
    assert has_native_plan(groups_df) and not groups_df.filter("NOT kept").isEmpty()


@pytest.mark.parametrize(("partitions", "fan_in"), [(1, 4), (5, 2), (20, 8)])
def test_groups_are_independent_of_partition_count_and_fan_in(
    settings, crowded, partitions, fan_in
):
    with settings({"spark.sql.shuffle.partitions": str(partitions)}):
        groups_df = find_exact_duplicate_groups(crowded, fan_in).drop("n_rows")
    assert_matches_sql(
        groups_df, duckdb_from_dataframes(documents=crowded), EXACT_COPIES
    )


def test_hash_collisions_do_not_merge_distinct_texts(crowded):
    def hash_by_first_digit(text):
        return F.struct(F.left(text, F.lit(1)).cast("binary").alias("sha256"))

    groups_df = find_exact_duplicate_groups(
        crowded, digest_of=hash_by_first_digit
    ).drop("n_rows", "text_sha256")
    assert_matches_sql(
        groups_df,
        duckdb_from_dataframes(documents=crowded),
        f"SELECT * EXCLUDE (text_sha256) FROM ({EXACT_COPIES})",
    )


def test_edge_case_documents(odd_documents):
    assert_matches_sql(
        find_exact_duplicate_groups(odd_documents).drop("n_rows"),
        duckdb_from_dataframes(documents=odd_documents),
        EXACT_COPIES,
    )
    deduplicated_df = drop_exact_copies(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert_same_rows(
        deduplicated_df.select("doc_id").collect(),
        zip([3, 4, 5, 6, 7, 9, 10, -(2**63), 2**63 - 1, None]),
    )


def test_empty_input(no_documents):
    assert drop_exact_copies(no_documents).isEmpty()
