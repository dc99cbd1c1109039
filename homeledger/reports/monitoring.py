"""Crawl monitoring reports: field completeness, recheck coverage, price reconciliation and false deactivations."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger.operators.keys import filter_by_batch_keys
from homeledger.operators.refresh import (
    CHECK_ORDER,
    DEACTIVATE,
    get_latest_daily_observations,
    live_listings,
    replay,
)
from homeledger.sources.scratch import materialize
from homeledger.sources.tables import read_table, read_tables

MONITORED_FIELDS = (
    *("county", "city", "area_m2", "floor", "build_period", "build_year"),
    *("layout", "rooms", "price", "deal_type", "property_type", "image_urls"),
)

DAYS_PER_WEEK = 7

# 2**14 HyperLogLog registers give a standard error below 1% at 16 kB per sketch.
SKETCH_BITS = 14


def compute_daily_completeness(records: DataFrame) -> DataFrame:
    """Compute field completeness per feed and day, flagging fill rates below half the previous seven days' rate."""
    group_keys = ["feed_id", "scraped_on"]
    filled_flags = [
        F.coalesce(F.col(name).cast("string") != "", F.lit(False)).alias(name)
        for name in MONITORED_FIELDS
    ]
    counts = (
        records.select("record_id", *group_keys, *filled_flags)
        .distinct()
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("records"),
            *[F.count_if(name).alias(name) for name in MONITORED_FIELDS],
        )
        .unpivot([*group_keys, "records"], list(MONITORED_FIELDS), "field", "filled")
    )
    baseline_window = (
        Window.partitionBy("feed_id", "field")
        .orderBy(F.unix_date("scraped_on"))
        .rangeBetween(-DAYS_PER_WEEK, -1)
    )
    baseline_filled = F.sum("filled").over(baseline_window)
    baseline_total = F.sum("records").over(baseline_window)
    # Cast to decimal because the product of two large counts can overflow a 64-bit integer.
    filled = F.col("filled").cast("decimal(19, 0)")
    total = F.col("records").cast("decimal(19, 0)")
    return counts.select(
        *group_keys,
        "field",
        "records",
        "filled",
        (baseline_filled / baseline_total).alias("baseline_share"),
        F.coalesce(
            2 * filled * baseline_total < total * baseline_filled, F.lit(False)
        ).alias("alarm"),
    )


def estimate_coverage(observations: DataFrame) -> DataFrame:
    """Estimate distinct URLs per day and trailing week in a single scan by merging daily HyperLogLog sketches."""
    url_hash = F.xxhash64("url")
    daily_sketches = observations.groupBy(
        F.col("checked_at").cast("date").alias("checked_on")
    ).agg(
        F.hll_sketch_agg(url_hash, SKETCH_BITS).alias("urls"),
        F.hll_sketch_agg(
            F.when(F.col("observed_price").isNotNull(), url_hash), SKETCH_BITS
        ).alias("live_urls"),
    )

    def estimate_distinct(sketch: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch))

    is_check_day = F.col("day") == F.col("checked_on")
    exploded_sketches = daily_sketches.withColumn(
        "day",
        F.explode(
            F.sequence("checked_on", F.date_add("checked_on", DAYS_PER_WEEK - 1))
        ),
    )
    estimates = exploded_sketches.groupBy("day").agg(
        F.bool_or(is_check_day).alias("has_checks"),
        estimate_distinct(F.when(is_check_day, F.col("urls"))).alias("urls_day"),
        estimate_distinct(F.col("urls")).alias("urls_week"),
        estimate_distinct(F.col("live_urls")).alias("live_urls_week"),
    )
    return estimates.filter("has_checks").drop("has_checks")


def match_last_seen_prices(records: DataFrame, observations: DataFrame) -> DataFrame:
    """As-of join records to the latest observed price for their URL.

    Matches are computed once per URL and day, so a hot URL's cost is bounded by its number of distinct days.
    """
    priced_records = records.filter(F.col("price") > 0).select(
        "record_id", "price", "url", F.col("scraped_on").alias("day")
    )
    check = F.struct(*CHECK_ORDER, "observed_price").alias("check")
    checked_on = F.col("checked_at").cast("date").alias("day")
    checks = observations.filter(F.col("observed_price") > 0).select(
        "url", checked_on, check
    )
    latest_checks = (
        checks.unionByName(
            priced_records.select("url", "day"), allowMissingColumns=True
        )
        .groupBy("url", "day")
        .agg(
            F.max("check").alias("check"),
            F.bool_or(F.col("check").isNull()).alias("is_asked"),
        )
        .withColumn(
            "check", F.max("check").over(Window.partitionBy("url").orderBy("day"))
        )
        .filter("is_asked")
    )
    return (
        priced_records.distinct()
        .join(latest_checks, ["url", "day"], "left")
        .select(
            "record_id",
            "price",
            "check.check_id",
            "check.observed_price",
            F.datediff("day", F.col("check.checked_at").cast("date")).alias("age_days"),
            (F.col("price") - F.col("check.observed_price")).alias("price_gap"),
        )
    )


def find_false_deactivations(
    candidates: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return listings that a replay deactivates even though their URL is observed live on a later day.

    Later checks are counted only for the deactivated listings' URLs, once per URL and day.
    """
    changes = replay(
        candidates, get_latest_daily_observations(observations.drop("fetch_error"))
    )
    deactivations = materialize(
        changes.filter(F.col("action") == DEACTIVATE).select("listing_id", "url", "day")
    )
    is_live = F.col("observed_price").isNotNull()
    sort_key = F.struct(*CHECK_ORDER)
    daily_checks = (
        filter_by_batch_keys(observations, deactivations, ["url"])
        .groupBy("url", F.col("checked_at").cast("date").alias("day"))
        .agg(
            F.max_by("fetch_error", sort_key).alias("fetch_error"),
            F.min(F.when(is_live, F.col("checked_at"))).alias("alive_at"),
            F.count_distinct(F.when(is_live, F.col("check_id"))).alias("alive_checks"),
        )
    )
    later_window = (
        Window.partitionBy("url")
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_live_checks = daily_checks.withColumns(
        {
            "alive_at": F.min("alive_at").over(later_window),
            "alive_checks": F.sum("alive_checks").over(later_window),
        }
    )
    return deactivations.join(
        later_live_checks.dropna(subset="alive_at"), ["url", "day"]
    ).select(
        "listing_id",
        "url",
        F.col("day").alias("closed_on"),
        "fetch_error",
        "alive_at",
        "alive_checks",
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report field completeness per feed and day to detect changes in a portal's markup.

    ``baseline_share`` is the field's fill rate over the feed's previous seven days. ``alarm`` is set when the
    daily fill rate drops below half of that baseline.
    """
    return compute_daily_completeness(read_table(spark, data_dir, "scraped_listings"))


def approx_recheck_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct ads were rechecked, and how many were live, per day and trailing week."""
    return estimate_coverage(read_table(spark, data_dir, "observations"))


def reconcile_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scraped price with the latest recheck price for its URL as of the scrape date.

    ``age_days`` is the age of that observation, and ``price_gap`` is the scraped price minus the observed price.
    Both are null if no observation matches.
    """
    return match_last_seen_prices(
        *read_tables(spark, data_dir, "scraped_listings", "observations")
    )


def false_deactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listings that daily refreshes would permanently deactivate while still live, e.g. after a failed fetch.

    ``fetch_error`` comes from the check that triggered the deactivation. ``alive_at`` is the time of the first
    live check on a later day, and ``alive_checks`` is the number of such checks.
    """
    candidates = live_listings(
        *read_tables(spark, data_dir, "listings", "raw_listings", "listing_history")
    )
    return find_false_deactivations(
        candidates, read_table(spark, data_dir, "observations")
    )
