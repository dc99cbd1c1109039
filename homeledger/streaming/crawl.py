"""Streaming jobs over fetched pages: record extraction, link discovery and fetch health metrics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from homeledger.operators.cleaning import PHOTO_FILTERS, PhotoFilters
from homeledger.operators.keys import filter_new_rows
from homeledger.operators.links import LINK_KEYS, extract_link_occurrences
from homeledger.operators.pages import with_feed
from homeledger.operators.scraping import (
    REJECT_SCHEMA,
    compute_page_outcomes,
    select_records,
    select_rejects,
)
from homeledger.plans.quarantine import REJECTED_PAGES
from homeledger.session import run_concurrently
from homeledger.sources.schemas import LANDING_COLUMNS, SCHEMAS
from homeledger.sources.store import TableStore
from homeledger.sources.tables import read_table, read_tables
from homeledger.sources.warehouse import Warehouse
from homeledger.streaming.sink import (
    append_new_rows,
    build_exactly_once_writer,
    newest,
    unseen,
    upsert_rows,
)
from homeledger.streaming.source import Delivery, drain_table

PAGE_RECORDS = "page_records"
FRONTIER = "link_frontier"
FETCH_HEALTH = "fetch_health"
_SEEN_FETCHES = "seen_fetches"

_HEALTH_KEY = ["hour_start", "platform", "kind"]
_HEALTH_COUNTS = ["fetches", "failed", "empty", "redirected"]


def extract_pages(
    pages: DataFrame,
    store: TableStore,
    feeds: DataFrame,
    photo_tests: PhotoFilters = PHOTO_FILTERS,
) -> DataStreamWriter:
    """Write each incoming detail page once, either to page_records or to rejected_pages with a reason."""
    record_schema = f"feed_id bigint, fetch_id bigint, {SCHEMAS['raw_listings']}"
    store.declare({PAGE_RECORDS: record_schema, REJECTED_PAGES: REJECT_SCHEMA})

    def process_batch(batch_df: DataFrame) -> None:
        outcomes = store.stage(
            compute_page_outcomes(batch_df, feeds, photo_tests).distinct()
        )
        run_concurrently(
            store.spark,
            lambda: append_new_rows(
                store,
                PAGE_RECORDS,
                select_records(outcomes),
                ["fetch_id"],
                "scraped_on",
            ),
            lambda: append_new_rows(
                store, REJECTED_PAGES, select_rejects(outcomes), ["fetch_id"]
            ),
        )

    return build_exactly_once_writer(pages, store, "extract_pages", process_batch)


def announce_links(
    pages: DataFrame, store: TableStore, feeds: DataFrame, landed: DataFrame
) -> DataStreamWriter:
    """Append each feed's newly discovered links to link_frontier, skipping URLs already in ``landed``."""
    store.declare(
        {FRONTIER: "feed_id bigint, url string, platform string, found_in bigint"}
    )

    def process_batch(batch_df: DataFrame) -> None:
        links = (
            extract_link_occurrences(batch_df, feeds)
            .groupBy(*LINK_KEYS, "platform")
            .agg(F.min("fetch_id").alias("found_in"))
        )
        append_new_rows(
            store,
            FRONTIER,
            filter_new_rows(store.stage(links), landed, ["url"]),
            LINK_KEYS,
        )

    return build_exactly_once_writer(pages, store, "announce_links", process_batch)


def count_fetches(
    pages: DataFrame, store: TableStore, feeds: DataFrame
) -> DataStreamWriter:
    """Upsert total, failed, empty and redirected fetch counts into fetch_health by hour, platform and kind."""
    count_fields = ", ".join(f"{name} bigint" for name in _HEALTH_COUNTS)
    schema = f"hour_start timestamp_ntz, platform string, kind string, {count_fields}, failed_share double, version bigint"
    store.declare({FETCH_HEALTH: schema, _SEEN_FETCHES: "fetch_id bigint, day date"})

    def merge_counts(partial_counts: DataFrame) -> DataFrame:
        totals = partial_counts.groupBy(*_HEALTH_KEY).agg(
            *[F.sum(name).alias(name) for name in _HEALTH_COUNTS]
        )
        return totals.withColumn("failed_share", totals.failed / totals.fetches)

    def process_batch(batch_df: DataFrame) -> None:
        fetches = batch_df.distinct().withColumn(
            "day", F.col("hour_start").cast("date")
        )
        new_fetches = store.stage(
            unseen(store, _SEEN_FETCHES, fetches, ["fetch_id"], "day")
        )
        run_concurrently(
            store.spark,
            lambda: store.append(_SEEN_FETCHES, new_fetches.select("fetch_id", "day")),
            lambda: upsert_rows(
                store,
                FETCH_HEALTH,
                new_fetches.drop("fetch_id", "day"),
                _HEALTH_KEY,
                merge_counts,
            ),
        )

    return build_exactly_once_writer(
        _extract_fetch_metrics(pages, feeds), store, "count_fetches", process_batch
    )


def read_fetch_health(store: TableStore) -> DataFrame:
    """Return the latest counts written by ``count_fetches``."""
    return newest(store.read(FETCH_HEALTH), _HEALTH_KEY).drop("version")


def _extract_fetch_metrics(pages: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return each page's grouping keys and 0/1 indicators for the hourly counts."""
    ts = F.col("fetched_at")
    is_failed = F.col("fetch_error").isNotNull()
    hour_start = F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.lit(0), F.lit(0)
    )
    conditions = {
        "fetches": F.lit(True),
        "failed": is_failed,
        "empty": ~is_failed & (F.coalesce("html", F.lit("")) == ""),
        "redirected": F.coalesce("final_url", "url") != F.col("url"),
    }
    return with_feed(pages, feeds).select(
        "fetch_id",
        hour_start.alias("hour_start"),
        F.coalesce("platform", F.lit("unknown")).alias("platform"),
        "kind",
        *[
            condition.cast("bigint").alias(name)
            for name, condition in conditions.items()
        ],
    )


def stream_extract_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliver: Delivery = drain_table,
) -> DataFrame:
    """Stream fetched pages through ``extract_pages`` and return each detail page's outcome and record.

    ``outcome`` is 'record', 'fetch_failed' or the rejection reason. Pages are included even if no
    search page links to them.
    """
    job = partial(extract_pages, feeds=read_table(spark, data_dir, "feeds"))
    store = deliver(Warehouse(spark, output_dir), data_dir, "fetched_pages", job)
    outcomes = store.read(PAGE_RECORDS).unionByName(
        store.read(REJECTED_PAGES), allowMissingColumns=True
    )
    return outcomes.select(
        "fetch_id",
        F.coalesce("reason", F.lit("record")).alias("outcome"),
        *LANDING_COLUMNS,
    )


def stream_link_frontier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliver: Delivery = drain_table,
) -> DataFrame:
    """Stream fetched pages through ``announce_links`` and return the crawl frontier.

    ``found_in`` is the fetch id of a search page from the first micro-batch that contained the link.
    """
    feeds, raw_listings = read_tables(spark, data_dir, "feeds", "raw_listings")
    job = partial(announce_links, feeds=feeds, landed=raw_listings)
    return deliver(Warehouse(spark, output_dir), data_dir, "fetched_pages", job).read(
        FRONTIER
    )


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliver: Delivery = drain_table,
) -> DataFrame:
    """Stream fetched pages through ``count_fetches``. Fetch failures are monitored because they close listings."""
    job = partial(count_fetches, feeds=read_table(spark, data_dir, "feeds"))
    return read_fetch_health(
        deliver(Warehouse(spark, output_dir), data_dir, "fetched_pages", job)
    )
