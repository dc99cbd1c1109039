"""ID lists too large to broadcast change the query plan but not the results."""

import pytest
from pyspark.sql import functions as F

from homeledger.llm import bloom
from homeledger.llm.corpus import join_by_id
from homeledger.llm.decontamination import drop_contaminated
from homeledger.llm.exact_dedup import drop_exact_copies
from homeledger.llm.substring_dedup import remove_repeated_passages
from homeledger.operators import skew
from tests.llm.corpora import has_native_plan, make_text
from tests.support.tables import assert_same_rows


def test_bloom_filter_rejects_nearly_all_unmatched_rows(spark):
    df = spark.range(50_000)
    members = spark.range(0, 50_000, 10)
    misses, possible_hits = bloom.split_by_membership(df, members, "id")
    candidate_ids = {row.id for row in possible_hits.collect()}
    assert (
        candidate_ids >= set(range(0, 50_000, 10)) and len(candidate_ids) < 5_000 + 150
    )
    assert misses.count() + len(candidate_ids) == 50_000


@pytest.mark.parametrize("max_blocks", [bloom.MAX_BLOCKS, 0])
def test_joins_are_exact_even_with_saturated_bloom_filter(
    table, monkeypatch, max_blocks
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    ids = [None, 3, 4, *range(3_000)]
    source_df = table("documents", [(doc_id, str(doc_id)) for doc_id in ids])
    documents = source_df.select(
        "text", F.col("doc_id").cast("int"), "block", F.lit(1).alias("partner_id")
    )
    labels = table(
        "labels", [(None, 0), *((doc_id, 1) for doc_id in range(0, 4_000, 3))]
    ).select("doc_id", "quality")

    rows = [(str(doc_id), doc_id, "block", 1) for doc_id in ids]
    matched = [row for row in rows if row[1] in range(0, 4_000, 3)]
    expected = {
        "semi": matched,
        "inner": [(*row, 1) for row in matched],
        "anti": [r for r in rows if r not in matched],
    }
    for how, expected_rows in expected.items():
        joined = join_by_id(documents, labels, how)
        assert joined.columns[:4] == documents.columns and has_native_plan(joined)
        assert_same_rows(joined.collect(), expected_rows)


def test_operators_return_same_rows_with_and_without_broadcast(
    table, odd_documents, monkeypatch
):
    benchmark = table("benchmark", [(1, make_text(40, "twice"))])
    operators = [
        drop_exact_copies,
        remove_repeated_passages,
        lambda df: drop_contaminated(df, benchmark),
    ]
    broadcast_results = [operator(odd_documents).collect() for operator in operators]
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    for operator, expected in zip(operators, broadcast_results, strict=True):
        assert_same_rows(operator(odd_documents).collect(), expected)
