"""Transform fetched search and detail pages into listing records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.functions.homes import fingerprint
from homeledger.operators.cleaning import PHOTO_FILTERS, PhotoFilters, clean_ads
from homeledger.operators.keys import first_per_key
from homeledger.operators.links import LINK_KEYS, extract_link_occurrences, linked_urls
from homeledger.operators.pages import (
    fetch_succeeded,
    filter_by_kind,
    read_ad_texts,
    prepare_for_parsing,
)
from homeledger.sources.schemas import LANDING_COLUMNS

FETCH_FAILED = "fetch_failed"
UNREADABLE = "unreadable"
RECORD_COLUMNS = ["feed_id", "fetch_id", *LANDING_COLUMNS]
REJECT_SCHEMA = """
    fetch_id bigint, feed_id bigint, url string, fetched_at timestamp_ntz, fetch_error string, read_error string,
    reason string"""

_OUTCOME_COLUMNS = [
    *RECORD_COLUMNS,
    "fetched_at",
    "fetch_error",
    "read_error",
    "reason",
]
# The fingerprint doesn't compress and can be derived from the other columns, so it is added after the shuffle.
_READ_COLUMNS = [column for column in _OUTCOME_COLUMNS if column != "fingerprint"]


def _parse_and_clean_pages(
    feed_pages: DataFrame, photo_filters: PhotoFilters, *other_kinds: str
) -> DataFrame:
    fetches = feed_pages.withColumns(
        {"fetched": fetch_succeeded(), "html": F.when(fetch_succeeded(), F.col("html"))}
    )
    reason = F.when(~F.col("fetched"), FETCH_FAILED).when(
        F.col("read_error").isNotNull(), UNREADABLE
    )
    ads = clean_ads(
        read_ad_texts(fetches.drop("final_url"), *other_kinds), photo_filters
    )
    return ads.withColumn(
        "reason", reason.when(F.col("kind") == "detail", F.col("reason"))
    )


def compute_page_outcomes(
    pages: DataFrame, feeds: DataFrame, photo_filters: PhotoFilters = PHOTO_FILTERS
) -> DataFrame:
    """Return the record and any rejection ``reason`` for each detail page row, without deduplicating."""
    details = prepare_for_parsing(
        filter_by_kind(pages, "detail"), feeds, "deal_type", "property_type"
    )
    return _parse_and_clean_pages(details, photo_filters).select(_OUTCOME_COLUMNS)


def parse_feed_pages(
    pages: DataFrame,
    feeds: DataFrame,
    photo_filters: PhotoFilters = PHOTO_FILTERS,
    per: Sequence[str] = (),
) -> DataFrame:
    """Parse the feeds' search and detail pages in one scan and one shuffle, for ``resolve_link_outcomes``.

    The result has one row for each link, each URL's earliest successful detail fetch, and each failed page. Pages
    are parsed before they are deduplicated and filtered. The reverse order would avoid parsing the few refetched
    or unlinked pages, but would shuffle all the HTML to join it to the selected ids. The ``per`` columns are
    added to the deduplication key.
    """
    is_search = F.col("kind") == "search"
    selected_pages = filter_by_kind(pages, "search", "detail").filter(
        ~is_search | fetch_succeeded()
    )
    feed_pages = prepare_for_parsing(
        selected_pages, feeds, "base_url", "deal_type", "property_type"
    ).filter(F.col("platform").isNotNull())
    urls = F.when(is_search & F.col("read_error").isNull(), linked_urls()).otherwise(
        F.array("url")
    )
    parsed_pages = _parse_and_clean_pages(
        feed_pages, photo_filters, "search"
    ).withColumn("url", F.explode(urls))
    return earliest_per_link(parsed_pages.select(*_READ_COLUMNS, "kind", *per), per)


def earliest_per_link(parsed_pages: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Keep each link's first occurrence, first successful detail fetch and all failures. Can run incrementally."""
    keyed_pages = parsed_pages.withColumn(
        "_failure",
        F.when(F.col("reason").isin(FETCH_FAILED, UNREADABLE), F.col("fetch_id")),
    )
    return first_per_key(
        keyed_pages, [*per, *LINK_KEYS, "kind", "_failure"], ["fetched_at", "fetch_id"]
    ).drop("_failure")


def resolve_link_outcomes(parsed_pages: DataFrame) -> DataFrame:
    """Return outcomes for linked detail pages and unreadable searches from materialized ``parse_feed_pages`` output."""
    searches = filter_by_kind(parsed_pages, "search")
    linked_details = filter_by_kind(parsed_pages, "detail").join(
        searches.filter(F.col("reason").isNull()).select(LINK_KEYS),
        LINK_KEYS,
        "left_semi",
    )
    outcomes = linked_details.unionByName(searches.filter(F.col("reason").isNotNull()))
    return outcomes.withColumn("fingerprint", fingerprint()).select(_OUTCOME_COLUMNS)


def select_records(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(F.col("reason").isNull()).select(RECORD_COLUMNS)


def select_rejects(outcomes: DataFrame) -> DataFrame:
    rejected = outcomes.filter(F.col("reason").isNotNull())
    return rejected.select(
        "fetch_id",
        "feed_id",
        "url",
        "fetched_at",
        "fetch_error",
        "read_error",
        "reason",
    )


def count_link_outcomes(pages: DataFrame, feeds: DataFrame) -> DataFrame:
    """Count search pages and links per feed, with the links broken down by outcome."""
    searches = filter_by_kind(pages, "search").filter(fetch_succeeded())
    search_counts = searches.groupBy("feed_id").agg(
        F.count_distinct("fetch_id").alias("search_pages")
    )
    is_accepted = F.min_by(
        F.col("reason").isNull(), F.struct("fetched_at", "fetch_id")
    ).alias("accepted")
    fetch_outcomes = (
        compute_page_outcomes(pages.filter(fetch_succeeded()), feeds)
        .groupBy(*LINK_KEYS)
        .agg(is_accepted)
    )
    links = extract_link_occurrences(pages, feeds).select(LINK_KEYS).distinct()
    link_counts = (
        links.join(fetch_outcomes, LINK_KEYS, "left")
        .groupBy("feed_id")
        .agg(
            F.count("*").alias("links"),
            F.count_if(F.col("accepted").isNull()).alias("unfetched"),
            F.count_if(~F.col("accepted")).alias("rejected"),
            F.count_if("accepted").alias("records"),
        )
    )
    counts = (
        feeds.select("feed_id")
        .join(search_counts, "feed_id", "left")
        .join(link_counts, "feed_id", "left")
    )
    return counts.fillna(0)
