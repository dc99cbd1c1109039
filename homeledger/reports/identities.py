"""Reports on fingerprint quality and on what is lost by deduplicating on fingerprint during landing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.functions.homes import IDENTITY_FIELDS, identity_form
from homeledger.functions.lists import ordered_pairs
from homeledger.operators.history import summarize_history
from homeledger.operators.keys import first_per_key
from homeledger.operators.landing import arrival_order, valid_records
from homeledger.operators.ordered import OrderedGroups
from homeledger.sources.schemas import INACTIVE
from homeledger.sources.scratch import materialize
from homeledger.sources.tables import read_table, read_tables


def find_collisions(records: DataFrame) -> DataFrame:
    """Return fingerprints whose valid records have more than one distinct URL."""
    arrival_struct = F.struct(*arrival_order(), "url", "price")
    deduplicated = (
        valid_records(records)
        .select("fingerprint", "platform", *arrival_order(), "url", "price")
        .distinct()
    )
    fingerprint_stats = deduplicated.groupBy("fingerprint").agg(
        F.count("*").alias("records"),
        F.count_distinct("url").alias("urls"),
        F.size(F.collect_set("platform")).cast("bigint").alias("platforms"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min(arrival_struct)["url"].alias("first_url"),
        F.min(arrival_struct)["price"].alias("first_price"),
    )
    return fingerprint_stats.filter(F.col("urls") > 1)


def compare_portals(records: DataFrame) -> DataFrame:
    """Compare overlap and prices per platform pair, pre-aggregating homes by their platforms and price ranks."""
    latest_price = F.max_by("price", F.struct("scraped_on", "record_id")).alias("price")
    offers = valid_records(records).groupBy("fingerprint", "platform").agg(latest_price)
    sorted_offers = F.sort_array(F.collect_list(F.struct("platform", "price")))
    homes = offers.groupBy("fingerprint").agg(sorted_offers.alias("offers"))

    def rank_offer(offer: Column) -> Column:
        cheaper_offers = F.filter(
            "offers", lambda other: other["price"] < offer["price"]
        )
        return F.struct(
            offer["platform"].alias("platform"), F.size(cheaper_offers).alias("rank")
        )

    pattern_counts = materialize(
        homes.groupBy(F.transform("offers", rank_offer).alias("offers")).count()
    )
    platform_cols = [
        F.col("first.platform").alias("platform_1"),
        F.col("second.platform").alias("platform_2"),
    ]
    home_count = F.col("count")
    rank_diff = F.col("second.rank") - F.col("first.rank")
    overlaps = (
        pattern_counts.select("count", F.inline(ordered_pairs(F.col("offers"))))
        .groupBy(*platform_cols)
        .agg(
            F.sum(home_count).alias("shared"),
            F.sum(F.when(rank_diff > 0, home_count)).alias("cheaper_1"),
            F.sum(F.when(rank_diff < 0, home_count)).alias("cheaper_2"),
        )
    )
    platform_counts = (
        pattern_counts.select("count", F.inline("offers"))
        .groupBy("platform")
        .agg(F.sum("count").alias("homes"))
    )
    platforms = platform_counts.agg(
        F.sort_array(F.collect_list(F.struct("platform", "homes"))).alias("platforms")
    )
    pairs = platforms.select(F.inline(ordered_pairs(F.col("platforms")))).select(
        *platform_cols,
        F.col("first.homes").alias("homes_1"),
        F.col("second.homes").alias("homes_2"),
    )
    jaccard = F.col("shared") / (F.col("homes_1") + F.col("homes_2") - F.col("shared"))
    pair_stats = pairs.join(overlaps, ["platform_1", "platform_2"], "left").fillna(0)
    return pair_stats.select(
        *pairs.columns, "shared", jaccard.alias("jaccard"), "cheaper_1", "cheaper_2"
    )


def find_relistings(
    records: DataFrame, landed: DataFrame, listings: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the first valid record scraped after each listing's last deactivation date.

    Records are deduplicated before the join, so a listing matches at most one record per day.
    """
    deactivations = summarize_history(history.filter(F.col("status") == INACTIVE))
    deactivated_listings = (
        listings.join(deactivations, "listing_id")
        .select(
            "listing_id",
            "fingerprint",
            F.col("price").alias("old_price"),
            F.col("last_gone_on").alias("gone_on"),
        )
        .join(
            landed.select("fingerprint", F.col("url").alias("landed_url")),
            "fingerprint",
            "left",
        )
    )
    candidate_records = valid_records(records).select(
        "fingerprint", *arrival_order(), "url", "price"
    )
    daily_records = first_per_key(
        candidate_records, ["fingerprint", "scraped_on"], arrival_order()
    )
    relistings = (
        deactivated_listings.join(daily_records, "fingerprint")
        .filter(F.col("scraped_on") > F.col("gone_on"))
        .select(
            "listing_id",
            "record_id",
            "gone_on",
            F.col("scraped_on").alias("back_on"),
            F.datediff("scraped_on", "gone_on").alias("days_away"),
            "old_price",
            F.col("price").alias("new_price"),
            F.col("url").eqNullSafe(F.col("landed_url")).alias("same_url"),
        )
    )
    return first_per_key(relistings, ["listing_id"], ["back_on"])


def find_edits(landed: DataFrame) -> DataFrame:
    """Compare each landing row with the previous row for the same URL."""
    ads = landed.filter(F.col("url").isNotNull()).select(
        "fingerprint",
        "url",
        "scraped_on",
        "price",
        *[identity_form(name).alias(name) for name in IDENTITY_FIELDS],
    )
    # The day number plus the fingerprint's leading bytes as a fraction is monotonic in each URL's sort order.
    leading_bytes = F.conv(F.rpad(F.hex("fingerprint"), 8, "0"), 16, 10).cast("double")
    position = F.unix_date("scraped_on") + leading_bytes / 2**32
    versions = OrderedGroups(
        ads, ["url"], ["scraped_on", "fingerprint"], position
    ).annotate(ads, previous=["fingerprint", "scraped_on", "price", *IDENTITY_FIELDS])
    changed_fields = [
        F.when(F.col(name) != F.col(f"previous.{name}"), name)
        for name in IDENTITY_FIELDS
    ]
    return versions.filter(F.col("previous").isNotNull()).select(
        "fingerprint",
        "url",
        F.col("previous.fingerprint").alias("previous_fingerprint"),
        F.datediff("scraped_on", "previous.scraped_on").alias("days_between"),
        F.col("previous.price").alias("old_price"),
        F.col("price").alias("new_price"),
        F.concat_ws(",", *changed_fields).alias("changed_fields"),
    )


def fingerprint_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fingerprints shared by different ads, which landing deduplicates to a single ad.

    A wide gap between ``min_price`` and ``max_price`` suggests different homes. ``first_url`` identifies the ad
    that landing would keep.
    """
    return find_collisions(read_table(spark, data_dir, "scraped_listings"))


def portal_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many homes each pair of portals shares and how often each portal has the lower price.

    Homes are identified by fingerprint and priced from their latest valid record on each portal. Pairs with no
    overlap are included.
    """
    return compare_portals(read_table(spark, data_dir, "scraped_listings"))


def relisted_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deactivated listings that are advertised again, which landing would drop as duplicates.

    ``back_on`` and ``new_price`` come from the first record after the listing's last deactivation. ``same_url``
    distinguishes a reactivated ad from a new one.
    """
    tables = read_tables(
        spark,
        data_dir,
        "scraped_listings",
        "raw_listings",
        "listings",
        "listing_history",
    )
    return find_relistings(*tables)


def ad_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ads that were landed again because an edit changed their fingerprint.

    Returns one row per landing row that has a predecessor with the same URL. ``changed_fields`` lists the
    identity fields that differ.
    """
    return find_edits(read_table(spark, data_dir, "raw_listings"))
