"""Report on whether the crawler polls each feed often enough to capture every ad."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.operators.links import LINK_KEYS, extract_link_occurrences
from homeledger.operators.ordered import OrderedGroups
from homeledger.operators.skew import join_summary
from homeledger.session import run_concurrently
from homeledger.sources.scratch import materialize
from homeledger.sources.tables import read_tables

MIN_PROMOTED_POLLS = 10

_POLL_ORDER = ["fetched_at", "fetch_id"]


def compare_consecutive_polls(occurrences: DataFrame) -> DataFrame:
    """Compare each poll with its feed's previous poll. Expects deduplicated, materialized link ``occurrences``."""
    polls = occurrences.groupBy("feed_id", *_POLL_ORDER).agg(
        F.count("*").alias("links")
    )
    first_fetch_id = F.min(F.struct(*_POLL_ORDER))["fetch_id"].alias("fetch_id")
    links = occurrences.groupBy(*LINK_KEYS).agg(
        F.count("*").alias("shown"), first_fetch_id
    )
    polls, links = run_concurrently(
        occurrences.sparkSession, lambda: materialize(polls), lambda: materialize(links)
    )

    fetched_at = F.col("fetched_at")
    epoch_minute = (
        F.unix_date(fetched_at.cast("date")).cast("bigint") * 24 + F.hour(fetched_at)
    ) * 60 + F.minute(fetched_at)
    polls_with_prev = materialize(
        OrderedGroups(polls, ["feed_id"], _POLL_ORDER, epoch_minute).annotate(
            polls, _POLL_ORDER
        )
    )

    poll_counts = polls.groupBy("feed_id").agg(F.count("*").alias("polls"))
    is_promoted = (F.col("shown") >= MIN_PROMOTED_POLLS) & (
        2 * F.col("shown") > F.col("polls")
    )
    recurring_organic_links = join_summary(
        links.filter(F.col("shown") > 1), poll_counts, ["feed_id"]
    ).filter(~is_promoted)
    recurring = occurrences.join(
        recurring_organic_links.select(LINK_KEYS), LINK_KEYS, "left_semi"
    ).select("fetch_id", "url")
    shared_counts = (
        recurring.join(
            polls_with_prev.select(
                "fetch_id", F.col("previous.fetch_id").alias("previous_id")
            ),
            "fetch_id",
        )
        .join(recurring.toDF("previous_id", "url"), ["previous_id", "url"], "left_semi")
        .groupBy("fetch_id")
        .agg(F.count("*").alias("shared_links"))
    )
    new_counts = links.groupBy("fetch_id").agg(F.count("*").alias("new_links"))
    poll_stats = (
        polls_with_prev.join(new_counts, "fetch_id", "left")
        .join(shared_counts, "fetch_id", "left")
        .fillna(0)
    )
    return poll_stats.select(
        *["fetch_id", "feed_id", "fetched_at"],
        F.col("previous.fetched_at").alias("previous_at"),
        *["links", "new_links", "shared_links"],
        (F.col("previous").isNotNull() & (F.col("shared_links") == 0)).alias("gap"),
    )


def search_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag polls where the crawler may have missed ads since the feed's previous poll.

    A poll is a fetched search page that contains links. The crawler reads only a feed's newest results, so
    consecutive polls should overlap; ``gap`` is set when they don't. Promoted ads (those in at least ten polls and
    more than half of a feed's polls) are not evidence of continuous coverage and don't count as shared.
    ``new_links`` counts links not seen in any earlier poll.
    """
    occurrences = extract_link_occurrences(
        *read_tables(spark, data_dir, "fetched_pages", "feeds")
    )
    return compare_consecutive_polls(
        materialize(occurrences.select(*LINK_KEYS, *_POLL_ORDER).distinct())
    )
