"""Exact deduplication using a tree merge of sorted digest runs.

Texts are duplicates if they are identical after removing ASCII whitespace. Each group keeps one canonical document:
the one with the most characters, with ties broken by the smallest ``doc_id``.

Each partition starts with a sorted run of its documents' digests. In every round, groups of ``fan_in`` partitions
exchange their runs, as in a binomial tree. Each partition takes one slice of the digest space and merges what it
receives, keeping the best identifier and a count per digest. As a result, no task ever holds the whole merged run or
receives more than ``fan_in`` rows per digest, regardless of the number of duplicates.

At every level, entries are merged only if a secondary hash and the length also match. Before a document is dropped,
its text is compared with the canonical document's; any mismatches are regrouped by their full text.

Null text is treated as empty, and long texts are not truncated. Duplicate rows count once, rows with a null
``doc_id`` are ignored, and an empty table produces an empty result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.llm.corpus import (
    WHITE_SPACE,
    select_texts_with_id,
    join_by_id,
    select_kept_documents,
)
from homeledger.operators.skew import join_summary
from homeledger.sources.scratch import materialize

FAN_IN = 4
# Target number of duplicates per salt bucket. The canonical text is replicated to each bucket.
DUPLICATES_PER_TASK = 256


def text_digest(text: Column) -> Column:
    """Return a struct of the text's SHA-256 and two independent collision checks: xxHash64 and byte length."""
    sha256 = F.unhex(F.sha2(text, 256))
    return F.struct(
        sha256.alias("sha256"),
        F.xxhash64(text).alias("witness"),
        F.octet_length(text).alias("bytes"),
    )


def find_exact_duplicate_groups(
    documents: DataFrame,
    fan_in: int = FAN_IN,
    digest_of: Callable[[Column], Column] = text_digest,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``n_rows``.

    ``n_rows`` is the number of times the document's row occurs in the input. ``fan_in`` must be a power of two.
    """
    if fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError("fan_in must be 2, 4, 8 or a higher power of two")
    texts = select_texts_with_id(documents)
    stripped = texts.withColumn("bare", _remove_whitespace())
    digests = materialize(
        stripped.select(
            "doc_id",
            F.length("text").alias("chars"),
            digest_of(stripped.bare).alias("digest"),
        )
    )

    n_runs = (
        1
        << (
            int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")) - 1
        ).bit_length()
    )
    partitioned = _repartition_by_run(
        digests, F.pmod(F.xxhash64("doc_id"), F.lit(n_runs)), n_runs
    )
    entries = partitioned.groupBy("run", "digest", "doc_id", "chars").agg(
        F.count("*").alias("n_rows")
    )
    entries = entries.withColumn(
        "identifier", F.struct((-F.col("chars")).alias("shortness"), "doc_id")
    )
    merged = _merge_runs(entries, n_runs, fan_in)

    grouped = _resolve_hash_collisions(
        materialize(join_summary(entries.drop("run"), merged, ["digest"])), texts
    )
    return grouped.select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.translate(F.hex("digest.sha256"), "ABCDEF", "abcdef").alias("text_sha256"),
        "n_rows",
    )


def drop_exact_copies(documents: DataFrame) -> DataFrame:
    """Keep only the canonical document of each duplicate group, preserving all columns."""
    return select_kept_documents(documents, find_exact_duplicate_groups(documents))


def _remove_whitespace() -> Column:
    return F.regexp_replace("text", WHITE_SPACE, "")


def _repartition_by_run(entries: DataFrame, run_id: Column, n_runs: int) -> DataFrame:
    return entries.withColumn("run", run_id.cast("int")).repartitionById(n_runs, "run")


def _merge_runs(entries: DataFrame, n_runs: int, fan_in: int) -> DataFrame:
    """Tree-merge the runs and return ``digest``, ``keep_id`` and ``group_size`` for each digest.

    After a round, every ``span`` consecutive partitions hold one merged run, hash-partitioned by digest.
    """

    def merge_by_digest(df: DataFrame) -> DataFrame:
        by_digest = df.sortWithinPartitions("run", "digest").groupBy("run", "digest")
        return by_digest.agg(
            F.min("identifier").alias("identifier"),
            F.sum("group_size").alias("group_size"),
        )

    merged = merge_by_digest(entries.withColumn("group_size", F.lit(1)))
    span = 1
    while span < n_runs:
        span = min(span * fan_in, n_runs)
        target_run = (
            F.col("run")
            - F.col("run") % span
            + F.pmod(F.xxhash64("digest"), F.lit(span))
        )
        merged = merge_by_digest(_repartition_by_run(merged, target_run, n_runs))
    return merged.select(
        "digest", F.col("identifier.doc_id").alias("keep_id"), "group_size"
    )


def _resolve_hash_collisions(grouped: DataFrame, texts: DataFrame) -> DataFrame:
    """Compare each duplicate with its canonical document, and split groups where different texts share a digest."""
    member_ids = materialize(
        grouped.filter(F.col("group_size") > 1).select(
            "doc_id", "keep_id", "group_size"
        )
    )
    members = materialize(
        join_by_id(texts, member_ids).withColumn("text", _remove_whitespace())
    )
    is_canonical = F.col("doc_id") == F.col("keep_id")
    n_salts = F.ceil(F.col("group_size") / DUPLICATES_PER_TASK)
    canonical = (
        members.filter(is_canonical).select("keep_id", "text", "group_size").distinct()
    )
    canonical = canonical.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    duplicates = members.filter(~is_canonical).withColumn(
        "salt", F.pmod(F.xxhash64("doc_id"), n_salts)
    )
    mismatched = duplicates.join(canonical, ["keep_id", "salt", "text"], "left_anti")
    collisions = materialize(
        mismatched.select("doc_id", F.array("text").alias("own_text")).distinct()
    )
    if collisions.isEmpty():
        return grouped

    keys = ["digest", "own_text"]
    rekeyed = grouped.drop("keep_id", "group_size").join(collisions, "doc_id", "left")
    rekeyed = rekeyed.withColumn("own_text", F.coalesce("own_text", F.array()))
    keep_id = F.min("identifier")["doc_id"].alias("keep_id")
    group_size = F.count("*").alias("group_size")
    return join_summary(rekeyed, rekeyed.groupBy(*keys).agg(keep_id, group_size), keys)
