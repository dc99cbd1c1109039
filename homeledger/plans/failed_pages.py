"""Quarantine failed pages to help debug the crawler and the portal layout definitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.operators.cleaning import with_reject_reason
from homeledger.operators.ordered import with_next_event_time
from homeledger.operators.pages import (
    fetch_succeeded,
    read_ad_texts,
    prepare_for_parsing,
)
from homeledger.operators.portals import PORTALS
from homeledger.operators.scraping import FETCH_FAILED, UNREADABLE
from homeledger.plans.quarantine import FAILED_PAGES
from homeledger.plans.scraping import read_crawl
from homeledger.sources.store import TableStore

_FETCH_COLUMNS = [
    "fetch_id",
    "platform",
    "kind",
    "url",
    "fetched_at",
    "reason",
    "fetch_error",
    "read_error",
]


def classify_fetches(pages: DataFrame, feeds: DataFrame) -> DataFrame:
    """Parse all page kinds in one pass and add a failure ``reason``, which is null on success."""
    precheck_reason = (
        F.when(F.col("fetch_error").isNotNull(), FETCH_FAILED)
        .when(F.col("html").isNull(), "no_html")
        .when(
            ~F.coalesce(F.col("platform").isin(*PORTALS), F.lit(False)), "unknown_feed"
        )
    )
    prepared = prepare_for_parsing(
        pages.drop("final_url"), feeds, "deal_type", "property_type"
    )
    prepared = prepared.withColumns(
        {"unusable": precheck_reason, "html": F.when(fetch_succeeded(), F.col("html"))}
    )
    parse_reason = F.when(F.col("read_error").isNotNull(), UNREADABLE).when(
        F.col("kind") == "detail", F.col("reason")
    )
    validated = with_reject_reason(read_ad_texts(prepared, "search", "recheck"))
    return validated.withColumn("reason", F.coalesce("unusable", parse_reason)).select(
        _FETCH_COLUMNS
    )


def quarantine_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each failed search, detail and recheck page to a quarantine table, with its reason and error.

    ``recovered_at`` is the time of the next successful fetch with the same kind and URL, if any. A page that raises
    an error during parsing is marked 'unreadable', and the table stores the error as ``read_error``. Rows from
    earlier crawls are retained.
    """
    store = TableStore(spark, output_dir)
    with store.transaction():
        fetches = store.stage(classify_fetches(*read_crawl(spark, data_dir)))
        failed = (
            fetches.dropna(subset="reason")
            .distinct()
            .withColumn("recovered_at", F.lit(None))
        )
        if FAILED_PAGES in store.tables:
            failed = failed.unionByName(
                store.read(FAILED_PAGES).join(fetches, "fetch_id", "left_anti")
            )
        with_next_success = with_next_event_time(
            failed,
            fetches.filter(F.col("reason").isNull()),
            ["kind", "url"],
            "fetched_at",
            "next",
        )
        with_recovery_time = with_next_success.withColumn(
            "recovered_at", F.least("recovered_at", "next")
        ).drop("next")
        written = store.replace(FAILED_PAGES, with_recovery_time)
        store.report("quarantine", failed_pages=written.count)
    return written.rows.drop("read_error")
