"""Listing history reports: price changes, inventory over time and time on market."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger.operators.history import summarize_history, group_history_by_listing
from homeledger.reports.markets import read_listings_with_dimensions
from homeledger.sources.schemas import ACTIVE
from homeledger.sources.tables import read_table

_REGION_KEYS = ["county", "deal_type"]
_LISTING_TYPE_KEYS = ["deal_type", "property_type"]


def find_price_moves(history: DataFrame) -> DataFrame:
    """Return one row per history record whose price differs from the listing's previous record."""
    by_listing = group_history_by_listing(history)
    prices = history.select("history_id", "listing_id", "price", "valid_from")
    price = F.col("price")
    old_price = F.col("previous.price")
    price_starts = (
        by_listing.annotate(prices, previous=["price"])
        .filter(~price.eqNullSafe(old_price))
        .drop("previous")
    )
    changes = by_listing.annotate(
        price_starts,
        previous=["price", "valid_from"],
        sums_before={"move_number": F.lit(1)},
    )
    return changes.filter(old_price.isNotNull()).select(
        "history_id",
        "listing_id",
        F.col("move_number").cast("int"),
        F.col("valid_from").alias("changed_on"),
        old_price.alias("old_price"),
        price.alias("new_price"),
        F.when(price < old_price, "drop").otherwise("rise").alias("direction"),
        F.when(old_price > 0, price / old_price).alias("price_ratio"),
        F.datediff("valid_from", "previous.valid_from").alias("days_at_old_price"),
    )


def find_top_price_drops(
    listings: DataFrame, history: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` price drops per county and deal type. Each task shuffles only its local top N."""
    first_price = F.col("first_price")
    current_price = F.col("current_price")
    discounted = summarize_history(history).filter(
        (F.col("status") == ACTIVE)
        & (current_price > 0)
        & (current_price < first_price)
    )
    rank_window = Window.partitionBy(*_REGION_KEYS).orderBy(
        F.desc("drop_share"), "listing_id"
    )
    return (
        listings.join(discounted, "listing_id")
        .withColumn("drop_share", (first_price - current_price) / first_price)
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n)
        .select(
            *_REGION_KEYS,
            "rank",
            "listing_id",
            first_price,
            current_price,
            "drop_share"
        )
    )


def _latest_period_start(history: DataFrame) -> Column:
    """Return the latest ``valid_from`` as a scalar subquery. The history is unreliable after that date."""
    return history.select(F.max("valid_from")).scalar()


def _filter_valid_periods(history: DataFrame) -> DataFrame:
    """Drop periods with zero or negative duration."""
    return history.filter(
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    )


def build_month_end_snapshots(history: DataFrame) -> DataFrame:
    """Build snapshots by exploding each period into its month ends, avoiding a range join with a calendar table."""
    start = F.col("valid_from")
    end = F.col("last_day")
    months = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    month_ends = (
        _filter_valid_periods(history)
        .withColumn(
            "last_day",
            F.least(F.date_sub("valid_to", 1), _latest_period_start(history)),
        )
        .withColumn("months_on", F.explode(F.sequence(F.lit(0), months)))
        .withColumn("snapshot_on", F.last_day(F.add_months(start, F.col("months_on"))))
        .filter(F.col("snapshot_on") <= end)
    )
    snapshots = month_ends.groupBy("snapshot_on", "listing_id").agg(
        F.max("history_id").alias("history_id"),
        F.max_by("price", "history_id").alias("price"),
    )
    listing_dates = summarize_history(history).select("listing_id", "listed_on")
    days_listed = F.datediff("snapshot_on", "listed_on").alias("days_listed")
    return snapshots.join(listing_dates, "listing_id").select(
        *snapshots.columns, days_listed
    )


def compute_daily_inventory(listings: DataFrame, history: DataFrame) -> DataFrame:
    """Compute inventory with a sweep line over period boundaries, without exploding each listing into daily rows."""
    bounds = F.stack(
        F.lit(2), F.col("valid_from"), F.lit(1), F.col("valid_to"), F.lit(-1)
    ).alias("day", "step")
    events = (
        _filter_valid_periods(history)
        .select("listing_id", bounds)
        .filter(F.col("day") <= _latest_period_start(history))
        .groupBy("listing_id", "day")
        .agg(F.sum("step").alias("step"))
        .withColumn(
            "open_periods",
            F.sum("step").over(Window.partitionBy("listing_id").orderBy("day")),
        )
    )
    is_active = F.col("open_periods") > 0
    was_active = F.col("open_periods") > F.col("step")
    region_window = Window.partitionBy(*_REGION_KEYS).orderBy("day")
    turnover = (
        events.filter(is_active != was_active)
        .join(listings, "listing_id")
        .groupBy(*_REGION_KEYS, "day")
        .agg(
            F.count_if(is_active).alias("entered"),
            F.count_if(was_active).alias("exited"),
        )
        .withColumn(
            "on_offer", F.sum(F.col("entered") - F.col("exited")).over(region_window)
        )
        .withColumn(
            "quiet_until",
            F.coalesce(
                F.date_sub(F.lead("day").over(region_window), 1),
                _latest_period_start(history),
            ),
        )
    )

    def zero_fill_gaps(column: str) -> Column:
        return (
            F.when(F.col("each_day") == F.col("day"), F.col(column))
            .otherwise(0)
            .alias(column)
        )

    return (
        turnover.withColumn("each_day", F.explode(F.sequence("day", "quiet_until")))
        .select(
            F.col("each_day").alias("day"),
            *_REGION_KEYS,
            "on_offer",
            zero_fill_gaps("entered"),
            zero_fill_gaps("exited")
        )
        .filter((F.col("on_offer") > 0) | (F.col("exited") > 0))
    )


def compute_survival_curves(listings: DataFrame, history: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves. Listings are pre-aggregated so the windows process one row per duration."""
    censoring_date = history.select(
        F.max(F.greatest("valid_from", "valid_to"))
    ).scalar()
    days = F.greatest(
        F.datediff(F.coalesce("first_gone_on", censoring_date), "listed_on"), F.lit(0)
    )
    type_window = Window.partitionBy(*_LISTING_TYPE_KEYS)
    return (
        listings.join(summarize_history(history), "listing_id")
        .withColumn("days", days)
        .groupBy(*_LISTING_TYPE_KEYS, "days")
        .agg(F.count("*").alias("ending"), F.count("first_gone_on").alias("exits"))
        .withColumn(
            "at_risk", F.sum("ending").over(type_window.orderBy(F.desc("days")))
        )
        .filter(F.col("exits") > 0)
        .withColumn(
            "survival",
            F.product(1 - F.col("exits") / F.col("at_risk")).over(
                type_window.orderBy("days")
            ),
        )
        .select(*_LISTING_TYPE_KEYS, "days", "at_risk", "exits", "survival")
    )


def price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every price change, with its size and the number of days at the previous price.

    ``move_number`` numbers a listing's changes from 1. ``price_ratio`` is the new price divided by the old
    price, or null if the old price isn't positive.
    """
    return find_price_moves(read_table(spark, data_dir, "listing_history"))


def top_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten active listings per county and deal type with the largest drop from their first price.

    ``drop_share`` is the reduction as a fraction of the first price. Ties are broken by listing id.
    """
    return find_top_price_drops(
        read_listings_with_dimensions(spark, data_dir, *_REGION_KEYS),
        read_table(spark, data_dir, "listing_history"),
    )


def month_end_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the listings active at each month end, with their price and days listed as of that date.

    If a listing's periods overlap, the latest record is used. No snapshots are produced after the latest
    ``valid_from`` in the history.
    """
    return build_month_end_snapshots(read_table(spark, data_dir, "listing_history"))


def daily_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active listings, market entries and exits per day, county and deal type.

    A listing is active on a day if any of its periods covers that day. Days with no active listings and no
    exits are omitted.
    """
    return compute_daily_inventory(
        read_listings_with_dimensions(spark, data_dir, *_REGION_KEYS),
        read_table(spark, data_dir, "listing_history"),
    )


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of listings still active after each duration, right-censoring those that haven't exited.

    Returns one row per deal type, property type and duration with at least one exit. ``at_risk`` counts the
    listings that reached that duration, and ``exits`` counts those that left the market at it.
    """
    return compute_survival_curves(
        read_listings_with_dimensions(spark, data_dir, *_LISTING_TYPE_KEYS),
        read_table(spark, data_dir, "listing_history"),
    )
