"""Apply changes to the price and status history (SCD Type 2), and read it in order.

A period runs from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). A change on a period's start
date leaves a zero-length period, so rows are ordered by history_id and never by date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeledger.operators.ordered import OrderedGroups
from homeledger.operators.refresh import DEACTIVATE, REPRICE
from homeledger.sources.schemas import ACTIVE, INACTIVE, SUPERSEDED


def _status_after(action: Column) -> Column:
    """Return the status of a period closed by ``action``, or null if there is no action."""
    return F.when(action == DEACTIVATE, INACTIVE).when(action == REPRICE, SUPERSEDED)


def close_periods(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Close each changed listing's active period using its earliest change."""
    first_changes = (
        changes.filter(F.col("active_history_id").isNotNull())
        .groupBy(F.col("active_history_id").alias("history_id"))
        .agg(
            F.min("day").alias("ended_on"), F.min_by("action", "day").alias("ended_by")
        )
    )
    updates = {
        "status": F.coalesce(_status_after(F.col("ended_by")), "status"),
        "valid_to": F.coalesce("ended_on", "valid_to"),
    }
    return (
        history.join(first_changes, "history_id", "left")
        .withColumns(updates)
        .select(history.columns)
    )


def build_new_periods(changes: DataFrame) -> DataFrame:
    """Build the history rows opened by ``changes``, without ids. Each is valid until the listing's next change."""
    window = Window.partitionBy("listing_id").orderBy("day")
    periods = changes.select(
        "listing_id",
        "price",
        F.coalesce(
            F.lead(_status_after(F.col("action"))).over(window), F.lit(ACTIVE)
        ).alias("status"),
        F.col("day").alias("valid_from"),
        F.lead("day").over(window).alias("valid_to"),
        "action",
    )
    return periods.filter(F.col("action") != DEACTIVATE).drop("action")


def with_current_prices(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """Update each repriced listing to its latest price."""
    price_changes = changes.filter(F.col("action") == REPRICE)
    return with_new_prices(
        listings,
        price_changes.groupBy("listing_id").agg(
            F.max_by("price", "day").alias("new_price")
        ),
    )


def with_new_prices(listings: DataFrame, prices: DataFrame) -> DataFrame:
    updated = listings.join(prices, "listing_id", "left").withColumn(
        "price", F.coalesce("new_price", "price")
    )
    return updated.select(listings.columns)


def group_history_by_listing(history: DataFrame) -> OrderedGroups:
    """Group history rows by listing, ordered from oldest to newest."""
    return OrderedGroups(history, ["listing_id"], ["history_id"])


def with_versions(history: DataFrame) -> DataFrame:
    """Add a 1-based ``version`` number to each listing's history rows."""
    numbered = group_history_by_listing(history).annotate(
        history, sums_before={"version": F.lit(1)}
    )
    return numbered.withColumn("version", (F.col("version") + 1).cast("int"))


def summarize_history(history: DataFrame) -> DataFrame:
    """Aggregate the history to one row per listing. Spark prunes any aggregates the caller doesn't select."""
    return history.groupBy("listing_id").agg(
        F.count("*").alias("history_rows"),
        F.min("valid_from").alias("listed_on"),
        F.min_by("price", "history_id").alias("first_price"),
        F.max_by("price", "history_id").alias("current_price"),
        F.max_by("status", "history_id").alias("status"),
        F.max_by("valid_from", "history_id").alias("valid_from"),
        F.min(F.when(F.col("status") == INACTIVE, F.col("valid_to"))).alias(
            "first_gone_on"
        ),
        F.max(F.when(F.col("status") == INACTIVE, F.col("valid_to"))).alias(
            "last_gone_on"
        ),
    )
