"""Shared helpers for corpus operators: text selection, tokenization, shingling and document filtering."""

import string
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.llm.bloom import split_by_membership
from homeledger.operators.skew import repartition_if_small, is_small
from homeledger.sources.scratch import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, treating null text as empty. Small inputs are repartitioned to use all cores."""
    text = F.coalesce("text", F.lit(""))
    return repartition_if_small(
        documents.select(F.col("doc_id").cast("bigint"), text.alias("text"))
    )


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Apply ``select_texts`` and drop rows with a null ``doc_id``, since results cannot reference them."""
    return select_texts(documents).filter(F.col("doc_id").isNotNull())


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, separator: str = WHITE_SPACE) -> Column:
    return F.array_remove(F.split(text, separator), "")


def shingle_starts(words: Column, width: int) -> Column:
    """Return the start offsets of all ``width``-word shingles.

    An array with fewer than ``width`` words yields one shorter shingle, and an empty array yields null.
    """
    return F.when(
        F.size(words) > 0,
        F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0))),
    )


def shingle_at(words: Column, start: Column, width: int) -> Column:
    return F.concat_ws(" ", *[F.get(words, start + offset) for offset in range(width)])


def explode_shingles(df: DataFrame, width: int) -> DataFrame:
    """Explode ``words`` into one row per shingle, adding ``start`` (null if there are no words) and ``shingle``."""
    words = F.col("words")
    with_starts = df.withColumn("start", F.explode_outer(shingle_starts(words, width)))
    return with_starts.withColumn("shingle", shingle_at(words, F.col("start"), width))


def ceil_fraction(fraction: float, count: Column) -> Column:
    """Return ``ceil(fraction * count)``, with a tolerance for floating-point error."""
    return F.ceil(count * fraction - 1e-6)


def join_by_id(
    documents: DataFrame,
    lookup: DataFrame,
    how: Literal["inner", "semi", "anti"] = "inner",
) -> DataFrame:
    """Join documents to a materialized lookup table on ``doc_id``, shuffling as little text as possible.

    A small table is broadcast. For a larger one, a Bloom filter is broadcast instead and only the documents that
    pass it are shuffled. The document columns come first, in their original order.
    """
    renamed_lookup = lookup.withColumnRenamed("doc_id", "partner_id")

    def join_on_id(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right, left["doc_id"] == right["partner_id"], how).drop(
            right["partner_id"]
        )

    if is_small(lookup):
        return join_on_id(documents, F.broadcast(renamed_lookup))
    unmatched, candidates = split_by_membership(documents, lookup, "doc_id")
    joined = join_on_id(candidates, renamed_lookup)
    return unmatched.union(joined) if how == "anti" else joined


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded``, preserving all columns."""
    return join_by_id(documents, materialize(excluded.select("doc_id")), "anti")


def select_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row per document marked as kept, plus all rows with a null ``doc_id``.

    ``decisions`` must have the columns ``doc_id``, ``kept`` and ``n_rows``.
    """
    affected = materialize(
        decisions.filter(~F.col("kept") | (F.col("n_rows") > 1)).select(
            "doc_id", "kept"
        )
    )
    unaffected = join_by_id(documents, affected, "anti")
    duplicate_ids = affected.filter("kept")
    if duplicate_ids.isEmpty():
        return unaffected
    duplicate_rows = join_by_id(documents, duplicate_ids, "semi")
    return unaffected.union(duplicate_rows.dropDuplicates(["doc_id"]))


def join_materialized(df: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on arbitrary keys using the ``join_by_id`` strategy. The first key should be highly selective."""
    if is_small(lookup):
        return df.join(F.broadcast(lookup), keys)
    return split_by_membership(df, lookup, keys[0])[1].join(lookup, keys)
