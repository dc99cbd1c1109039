"""Extract listing links from search pages, and find those the crawler has yet to fetch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.functions.text import starts_with_any
from homeledger.operators.pages import (
    fetch_succeeded,
    filter_by_kind,
    read_fields,
    prepare_for_parsing,
    with_feed,
)
from homeledger.operators.portals import SEARCH_PAGE

LINK_KEYS = ["feed_id", "url"]


def linked_urls() -> Column:
    """Resolve a search page's ``hrefs`` to distinct absolute URLs."""

    def to_absolute_url(href: Column) -> Column:
        return F.when(starts_with_any(href, ("http://", "https://")), href).otherwise(
            F.concat("base_url", href)
        )

    return F.array_distinct(F.transform(F.array_remove("hrefs", ""), to_absolute_url))


def extract_link_occurrences(pages: DataFrame, feeds: DataFrame) -> DataFrame:
    """Explode each search page row into one row per distinct listing link, with the link's absolute URL."""
    search_pages = (
        prepare_for_parsing(filter_by_kind(pages, "search"), feeds, "base_url")
        .filter(fetch_succeeded() & F.col("platform").isin(*SEARCH_PAGE))
        .select(
            "feed_id", "fetch_id", "fetched_at", "kind", "platform", "base_url", "html"
        )
    )
    return read_fields(search_pages, "search").select(
        "feed_id",
        F.explode(linked_urls()).alias("url"),
        "platform",
        "fetch_id",
        "fetched_at",
    )


def aggregate_links(pages: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return one row per feed and link, with its search page count and first and last seen timestamps."""
    links = (
        extract_link_occurrences(pages, feeds)
        .groupBy(*LINK_KEYS)
        .agg(
            F.count_distinct("fetch_id").alias("pages"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    return with_feed(links, feeds, "deal_type", "property_type").select(
        *LINK_KEYS,
        "platform",
        "deal_type",
        "property_type",
        "pages",
        "first_seen",
        "last_seen",
    )


def find_unfetched_links(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the links without a successful detail fetch, with a summary of their failed attempts."""
    attempts = (
        filter_by_kind(pages, "detail")
        .groupBy(*LINK_KEYS)
        .agg(
            F.bool_or(fetch_succeeded()).alias("fetched"),
            F.count_distinct("fetch_id").alias("attempts"),
            F.max(F.struct("fetched_at", "fetch_id", "fetch_error")).alias("last"),
        )
    )
    return (
        links.join(attempts, LINK_KEYS, "left")
        .filter(~F.coalesce("fetched", F.lit(False)))
        .select(
            *LINK_KEYS,
            "first_seen",
            F.coalesce("attempts", F.lit(0)).alias("attempts"),
            F.col("last.fetched_at").alias("last_attempt_at"),
            F.col("last.fetch_error").alias("last_error"),
        )
    )
