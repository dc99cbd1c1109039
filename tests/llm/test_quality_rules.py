"""Metrics and verdicts match a sort-based pure Python reference implementation. All texts are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from homeledger.llm import jobs, quantile_sketch
from homeledger.llm.quality_rules import (
    METRIC_COLUMNS,
    RULES,
    drop_failing_documents,
    evaluate_quality_rules,
    compute_text_metrics,
    sketch_signals,
)
from homeledger.llm.quantile_sketch import RELATIVE_ERROR
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_text, words
from tests.support.tables import assert_same_rows


def reference_measures(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        len(lines),
    )


def sketched_quantile(values, probability):
    """Return the exact quantile, rounded to the midpoint of its sketch bucket."""
    exact = sorted(values)[math.ceil(probability * len(values)) - 1]
    gamma = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
    return exact and 2 * gamma ** math.ceil(math.log(exact, gamma)) / (1 + gamma)


def reference_verdicts(rows, min_group_documents):
    metric_rows = [
        (doc_id, (lang, source), reference_measures(text or ""))
        for doc_id, text, lang, source in rows
    ]
    metrics_by_scope = defaultdict(list)
    for _, group, metrics in metric_rows:
        for prefix_length in range(3 * bool(metrics[0])):
            metrics_by_scope[group[:prefix_length]].append(
                dict(zip(METRIC_COLUMNS, metrics))
            )
    for doc_id, group, metrics in metric_rows:
        doc_metrics = dict(zip(METRIC_COLUMNS, metrics))
        failed_rules = []
        peers = next(
            (
                metrics_by_scope[key]
                for key in (group, group[:1])
                if len(metrics_by_scope[key]) >= min_group_documents
            ),
            metrics_by_scope[()],
        )
        for rule in RULES * bool(doc_metrics["n_words"]):
            signals = [peer[rule.part] / peer[rule.whole] for peer in peers]
            q1 = sketched_quantile(signals, 0.25)
            q3 = sketched_quantile(signals, 0.75)
            margin = rule.reach * max(q3 - q1, rule.min_spread)
            signal = doc_metrics[rule.part] / doc_metrics[rule.whole]
            failed_rules += [rule.name] * (
                signal > q3 + margin or rule.is_two_sided and signal < q1 - margin
            )
        base_failed = (
            doc_metrics["n_words"] < 50
            or 100 * doc_metrics["n_repeat_words"] > 50 * doc_metrics["n_words"]
        )
        yield doc_id, *metrics, base_failed, not base_failed and not failed_rules, failed_rules


def test_edge_case_documents(table):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "é#",
        "<|>",
        "\xa0",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t\x0c",
        "\x1f",
    ]
    noise = [
        (100 + i, "".join(rng.choices(fragments, k=rng.randrange(60))))
        for i in range(300)
    ]
    rows = [
        (*row, rng.choice([None, "", "en"]), rng.choice([None, "web"]))
        for row in [*EDGE_CASE_DOCUMENTS, *noise]
    ]
    verdicts = evaluate_quality_rules(
        table("sourced_documents", rows), min_group_documents=50
    )
    assert_same_rows(verdicts.drop("scope").collect(), reference_verdicts(rows, 50))


def test_rules_use_source_language_and_corpus_scopes(table, sample_documents):
    verdicts = evaluate_quality_rules(
        table("sourced_documents", sample_documents), min_group_documents=30
    )
    assert_same_rows(
        verdicts.drop("scope").collect(), reference_verdicts(sample_documents, 30)
    )
    with_rare_group_df = table(
        "sourced_documents", [*sample_documents, (-1, make_text(60, 1), "rare", "rare")]
    )
    scopes = {
        row.scope
        for row in evaluate_quality_rules(
            with_rare_group_df, min_group_documents=20
        ).collect()
    }
    assert scopes == {"source", "language", "corpus"}


def test_outlier_thresholds_separate_low_and_high_quality_documents(spark, sample_dir):
    verdicts = jobs.quality_rule_verdicts(spark, sample_dir).filter("NOT base_failed")
    labelled = verdicts.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labelled.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.3


def make_price_list(seed):
    return " ".join(f"${word}" for word in words(80, seed))


def test_thresholds_are_computed_per_source(table):
    rows = [(doc_id, make_text(80, doc_id), "en", "news") for doc_id in range(300)]
    rows += [
        (doc_id, make_price_list(doc_id), "en", "shop") for doc_id in range(300, 600)
    ]
    documents = table(
        "sourced_documents", [*rows, (600, make_price_list(300), "en", "news")]
    )
    [rejected] = evaluate_quality_rules(documents).filter("NOT kept").collect()
    assert (rejected.doc_id, rejected.failed_rules) == (600, ["symbols"])
    filtered_df = drop_failing_documents(documents)
    assert filtered_df.columns == documents.columns and filtered_df.count() == 600


def test_incremental_batch_with_stored_sketches_matches_full_run(
    table, sample_documents
):
    documents = table("sourced_documents", sample_documents)
    stored_sketches = sketch_signals(
        compute_text_metrics(documents.filter("doc_id % 10 > 0"))
    )
    batch_verdicts = evaluate_quality_rules(
        documents.filter("doc_id % 10 = 0"), earlier_sketches=stored_sketches
    )
    assert_same_rows(
        batch_verdicts.collect(),
        evaluate_quality_rules(documents).filter("doc_id % 10 = 0").collect(),
    )


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = spark.range(20_000).selectExpr(
        "id % 7 AS shard", "if(id < 500, 0, exp(randn(1) * 4)) AS value"
    )
    probabilities = {"lowest": 0.01, "median": 0.5, "highest": 1.0}
    merged = quantile_sketch.merge(
        quantile_sketch.build_sketches(values, ["shard"], "value"), []
    )
    estimates = quantile_sketch.estimate_quantiles(merged, probabilities).first()
    sorted_values = sorted(row.value for row in values.collect())
    for name, probability in probabilities.items():
        assert estimates[name] == pytest.approx(
            sorted_values[math.ceil(probability * len(sorted_values)) - 1],
            rel=RELATIVE_ERROR,
        )


def test_empty_table_and_null_text(table):
    assert evaluate_quality_rules(table("sourced_documents", [])).isEmpty()
    [verdict] = evaluate_quality_rules(
        table("sourced_documents", [(1, None, None, None)])
    ).collect()
    assert tuple(verdict) == (1, 0, 0, 0, 0, 0, 0, True, False, [], None)
