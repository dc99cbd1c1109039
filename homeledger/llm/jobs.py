"""Command-line jobs, each of which runs one operator over a full table in a data directory."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.llm import (
    byte_bpe,
    chat,
    conversation_repair,
    quality,
    quality_rules,
    token_store,
    warc,
)
from homeledger.llm.attention import GatedAttention
from homeledger.llm.collocations import top_collocations
from homeledger.llm.corpus import lower_ascii, read_corpus_table
from homeledger.llm.decontamination import flag_contaminated
from homeledger.llm.exact_dedup import find_exact_duplicate_groups
from homeledger.llm.simhash import find_near_duplicate_components
from homeledger.llm.substring_dedup import remove_repeated_passages
from homeledger.llm.url_filter import Rule, classify_urls
from homeledger.sources.scratch import new_folder

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
FOLDS = 5


def resolve_tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    base_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not base_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(base_dir, name)


def is_held_out() -> Column:
    """Return whether a document is in the holdout set, the 20% of documents excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def fit_quality_model(spark: SparkSession, data_dir: str) -> GatedAttention:
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return quality.train_quality_model(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains benchmark items."""
    documents, items = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return flag_contaminated(documents, items)


def judge_pages(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Classify each page's URL as allowed or blocked using ``rules`` and the ``blocked_urls`` table."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, read_corpus_table(spark, data_dir, "blocked_urls"), rules
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate component."""
    components = find_near_duplicate_components(
        read_corpus_table(spark, data_dir, "documents")
    )
    fingerprint_hex = F.lpad(lower_ascii(F.hex("fingerprint")), 16, "0")
    return components.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC, make the archives seekable, and return the records read back through the index."""
    archive_dir = output_dir or new_folder(spark, "archives")
    streams = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), f"{archive_dir}/streams"
    )
    corrupt = (
        warc.normalize_archives(streams, f"{archive_dir}/indexed")
        .filter(F.col("error").isNotNull())
        .first()
    )
    if corrupt:
        raise OSError(
            f"{corrupt.source} was damaged after it was written: {corrupt.error}"
        )
    records = warc.read_pages(warc.read_index(spark, f"{archive_dir}/indexed"))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality model on labels outside the holdout set, then score every document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scores = quality.score_documents(documents, fit_quality_model(spark, data_dir))
    predicted = (F.col("score") >= quality.MIN_SCORE).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return find_exact_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("n_rows")


def byte_bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded bytes."""
    documents = read_corpus_table(spark, data_dir, "documents")
    round_trip = byte_bpe.encode_and_decode(
        documents, resolve_tokenizer_file(BYTE_RANKS_FILE, tokenizer_dir)
    )
    return with_token_digests(round_trip).drop("packed_ids")


def with_token_digests(round_trip: DataFrame) -> DataFrame:
    """Add ``ids_sha256`` and replace the decoded bytes with ``decoded_sha256``."""
    digests = {
        "ids_sha256": F.sha2("packed_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return round_trip.withColumns(digests).drop("decoded")


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that already appear in an earlier document."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))


def training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations as windows with a loss mask."""
    return chat.format_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the windows back, and hash each conversation's turns and targets.

    SHA-256 can't be combined from partial digests, so unlike formatting, this check collects each conversation into
    a single row.
    """

    def digest(column: str) -> Column:
        sorted_windows = F.sort_array(F.collect_list(F.struct("window_index", column)))
        return F.sha2(F.array_join(sorted_windows[column], ""), 256)

    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    windows = chat.parse_windows(chat.format_conversations(turns))
    return (
        windows.withColumns(
            {"said": F.array_join(lines, ""), "learnt": F.array_join("targets", "")}
        )
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            digest("said").alias("turns_sha256"),
            F.sum(F.length("learnt")).alias("loss_chars"),
            digest("learnt").alias("loss_sha256"),
            F.sum(F.length("text")).alias("formatted_chars"),
            F.count("*").alias("n_windows"),
        )
    )


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids to a token store, then read back their offsets, token counts and checksums."""
    store_dir = output_dir or new_folder(spark, "token-store")
    documents = read_corpus_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_file(WORD_TOKENIZER_FILE, tokenizer_dir)
    token_store.write_token_store(
        documents, store_dir, tokenizer_path, END_ID, wordwise=True
    )
    stored = token_store.read_token_store(spark, store_dir, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair all conversations so that roles alternate and no turns are blank, duplicated or truncated."""
    return conversation_repair.repair_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )


def conversation_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's faults and the minimum-cost edits that repair it."""
    return conversation_repair.audit_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each language's frequent phrases by collocation strength."""
    return top_collocations(read_corpus_table(spark, data_dir, "documents"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics, marking documents as kept if within the outlier bounds for their language and source."""
    return quality_rules.evaluate_quality_rules(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("n_lines")
