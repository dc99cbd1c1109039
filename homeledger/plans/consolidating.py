"""Consolidate all listings of the same home into a single record."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger.reports.photos import cluster_listings
from homeledger.sources.schemas import INACTIVE
from homeledger.sources.store import TableStore
from homeledger.sources.tables import read_tables

_COALESCED_COLUMNS = [
    "locality_id",
    "property_type_id",
    "area_m2",
    "floor",
    "build_year",
    "layout",
]


def days_on_offer(history: DataFrame, home_listings: DataFrame) -> DataFrame:
    """Count the distinct days covered by the history periods of each home's listings.

    Periods are aggregated into a daily net change in open periods, which limits each home to one row per day.
    """
    max_date = history.select(F.max(F.greatest("valid_from", "valid_to"))).scalar()
    periods = history.withColumn("valid_to", F.coalesce("valid_to", max_date)).filter(
        "valid_from < valid_to"
    )
    deltas = F.stack(F.lit(2), "valid_from", F.lit(1), "valid_to", F.lit(-1)).alias(
        "day", "opened"
    )
    daily_deltas = (
        periods.join(home_listings, "listing_id")
        .select("home_id", deltas)
        .groupBy("home_id", "day")
        .sum("opened")
    )
    window = Window.partitionBy("home_id").orderBy("day")
    covered_days = F.when(
        F.sum("sum(opened)").over(window) > 0,
        F.datediff(F.lead("day").over(window), "day"),
    )
    return (
        daily_deltas.withColumn("covered", covered_days)
        .groupBy("home_id")
        .agg(F.sum("covered").alias("days_on_offer"))
    )


def merge_listings(
    listings: DataFrame, home_listings: DataFrame, landed: DataFrame, history: DataFrame
) -> DataFrame:
    """Return one row per home in ``home_listings``, preferring live listings, then the most recently published."""
    inactive = (
        history.filter(F.col("status") == INACTIVE)
        .select("listing_id", F.lit(True).alias("gone"))
        .distinct()
    )
    is_live = F.col("gone").isNull()
    priority = F.struct(is_live, "published_on", "listing_id")

    def first_non_null_by_priority(name: str) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), priority)).alias(name)

    homes = (
        listings.join(home_listings, "listing_id")
        .join(inactive, "listing_id", "left")
        .join(landed.select("fingerprint", "platform"), "fingerprint", "left")
        .groupBy("home_id")
        .agg(
            F.count("*").alias("listings"),
            F.count_if(is_live).alias("live_listings"),
            F.sort_array(F.collect_set("platform")).alias("platforms"),
            F.max_by("listing_id", priority).alias("main_listing_id"),
            *[
                F.max_by(name, priority).alias(name)
                for name in ("price", "deal_type_id")
            ],
            *map(first_non_null_by_priority, _COALESCED_COLUMNS),
            F.min("published_on").alias("first_published_on"),
        )
    )
    return homes.join(days_on_offer(history, home_listings), "home_id", "left").fillna(
        0, "days_on_offer"
    )


def consolidate_homes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one record per home and map each listing to a ``home_id``, its cluster ID in ``same_home_clusters``.

    Price and deal type come from the home's main listing. Other attributes take the highest-priority non-null
    value. ``days_on_offer`` counts each day once, even when the home's listings overlap.
    """
    tables = ("listings", "raw_listings", "listing_images", "listing_history")
    listings, landed, images, history = read_tables(spark, data_dir, *tables)
    clusters = cluster_listings(listings, landed, images).select(
        "listing_id", F.col("cluster_id").alias("home_id")
    )
    store = TableStore(spark, output_dir)
    with store.transaction():
        home_listings = store.replace("home_listings", clusters).rows
        return store.replace(
            "homes", merge_listings(listings, home_listings, landed, history)
        ).rows
