"""Jobs that import fetched pages, extract links and parse detail pages into records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.operators.cleaning import PHOTO_FILTERS, PhotoFilters
from homeledger.operators.links import aggregate_links, find_unfetched_links
from homeledger.operators.pages import (
    extract_portal_texts,
    parse_recheck_pages,
    with_feed,
)
from homeledger.operators.portals import PORTAL_A, PORTAL_B, PORTAL_C
from homeledger.operators.scraping import (
    count_link_outcomes,
    resolve_link_outcomes,
    parse_feed_pages,
    select_records,
    select_rejects,
)
from homeledger.plans.quarantine import BROKEN_LINES, REJECTED_PAGES, quarantine_rows
from homeledger.session import run_concurrently
from homeledger.sources.page_dumps import read_page_dump
from homeledger.sources.schemas import get_column_names
from homeledger.sources.store import TableStore
from homeledger.sources.tables import read_tables


def read_crawl(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the ``fetched_pages`` and ``feeds`` tables."""
    return read_tables(spark, data_dir, "fetched_pages", "feeds")


def import_page_dump(
    spark: SparkSession, dump_dir: str, feeds: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Load a crawler's JSON Lines files into ``fetched_pages`` and quarantine malformed lines.

    The HTML is written without a shuffle, so the table is not deduplicated. Each file is sorted by ``kind``,
    which enables data skipping for jobs that filter on it. Returns the distinct fetches with their feed
    attributes and a checksum in place of the HTML.
    """
    store = TableStore(spark, output_dir)
    with store.transaction():
        lines = store.stage(read_page_dump(spark, dump_dir))
        valid_lines = lines.filter(F.col("reason").isNull()).select(
            get_column_names("fetched_pages")
        )
        valid_lines = valid_lines.sortWithinPartitions("kind")
        malformed_lines = lines.filter(F.col("reason").isNotNull()).select(
            "file", "line", "reason"
        )
        pages, quarantined = run_concurrently(
            spark,
            lambda: store.replace("fetched_pages", valid_lines),
            lambda: store.replace(BROKEN_LINES, malformed_lines),
        )
        store.report("import", pages=pages.count, broken_lines=quarantined.count)
    fetches = (
        pages.rows.withColumn("html_sha256", F.sha2("html", 256))
        .drop("html")
        .distinct()
    )
    feed_columns = ["deal_type", "property_type"]
    return with_feed(fetches, feeds, *feed_columns).select(
        *fetches.columns, "platform", *feed_columns
    )


def harvest_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct listing links from each feed's search pages.

    Relative links are prefixed with the feed's base URL; nothing else is normalised. ``pages`` counts the search
    pages that contained the link between ``first_seen`` and ``last_seen``.
    """
    return aggregate_links(*read_crawl(spark, data_dir))


def fetch_backlog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the crawler's backlog: the links that still lack a usable detail page.

    ``attempts`` counts the failed fetches per link and feed. The timestamp and error of the latest attempt are
    included so that the crawler can back off.
    """
    pages, feeds = read_crawl(spark, data_dir)
    return TableStore(spark, output_dir).publish(
        "fetch_backlog", find_unfetched_links(aggregate_links(pages, feeds), pages)
    )


def page_texts_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw text fields from portal A's detail pages."""
    return extract_portal_texts(*read_crawl(spark, data_dir), PORTAL_A)


def page_texts_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw text fields from portal B's detail pages, locating them by label."""
    return extract_portal_texts(*read_crawl(spark, data_dir), PORTAL_B)


def page_texts_c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw text fields from portal C's detail pages, in either its standard or fallback markup."""
    return extract_portal_texts(*read_crawl(spark, data_dir), PORTAL_C)


def probe_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the ad on each refetched page as removed, live without a price or live with a price.

    Returns one row per recheck fetch. See ``parse_recheck_pages`` for ``state`` and ``observed_price``.
    """
    rechecks = parse_recheck_pages(*read_crawl(spark, data_dir))
    return rechecks.select("fetch_id", "url", "state", "observed_price").distinct()


def scrape_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's links by outcome: never fetched, rejected, or parsed into a record.

    A link's earliest successful fetch determines its outcome. Every feed has a row, so a feed that produced no
    links appears with zero counts.
    """
    return count_link_outcomes(*read_crawl(spark, data_dir))


def scrape_portal(
    spark: SparkSession,
    data_dir: str,
    portal: str,
    output_dir: str | None,
    photo_tests: PhotoFilters,
) -> DataFrame:
    """Write one record per link in a portal's feeds, and quarantine failed and rejected pages.

    The records are validated and merged later, in the landing stage.
    """
    pages, feeds = read_crawl(spark, data_dir)
    store = TableStore(spark, output_dir)
    with store.transaction():
        outcomes = resolve_link_outcomes(
            store.stage(
                parse_feed_pages(
                    pages, feeds.filter(F.col("platform") == portal), photo_tests
                )
            )
        )
        records, rejects = run_concurrently(
            spark,
            lambda: store.replace(f"{portal}_records", select_records(outcomes)),
            lambda: quarantine_rows(
                store, REJECTED_PAGES, select_rejects(outcomes), "fetch_id"
            ),
        )
        store.report(
            f"scrape {portal}", records=records.count, rejected_pages=rejects.count
        )
    return records.rows


def scrape_portal_a(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    photo_tests: PhotoFilters = PHOTO_FILTERS,
) -> DataFrame:
    """Scrape portal A, deriving the deal type and property type from the breadcrumbs."""
    return scrape_portal(spark, data_dir, PORTAL_A, output_dir, photo_tests)


def scrape_portal_b(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    photo_tests: PhotoFilters = PHOTO_FILTERS,
) -> DataFrame:
    """Scrape portal B's sale and rent feeds."""
    return scrape_portal(spark, data_dir, PORTAL_B, output_dir, photo_tests)


def scrape_portal_c(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    photo_tests: PhotoFilters = PHOTO_FILTERS,
) -> DataFrame:
    """Scrape portal C's feeds, each of which has a fixed deal type and property type."""
    return scrape_portal(spark, data_dir, PORTAL_C, output_dir, photo_tests)
