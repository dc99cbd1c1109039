"""Derive listing changes from observations of ad URLs.

The observed price is null if the ad was removed or the check failed, 0 if the ad is live but no price
was parsed, and otherwise the parsed price. The final output is a set of *changes*, with at most one
row per listing and day, which ``operators.history`` applies.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeledger.operators.keys import last_per_key
from homeledger.operators.skew import join_summary
from homeledger.sources.schemas import ACTIVE, INACTIVE

UNCHECKED = "unchecked"
SKIP = "skip"
KEEP = "keep"
REPRICE = "reprice"
DEACTIVATE = "deactivate"
REOPEN = "reopen"

CHECK_ORDER = ["checked_at", "check_id"]


def live_listings(
    listings: DataFrame, landed: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the listings to recheck: those that have a URL and have never been marked inactive.

    ``active_history_id`` identifies the listing's latest active history row, if any.
    """
    status = F.col("status")
    listing_states = (
        history.filter(status.isin(ACTIVE, INACTIVE))
        .groupBy("listing_id")
        .agg(
            F.max(F.when(status == ACTIVE, F.col("history_id"))).alias(
                "active_history_id"
            ),
            F.bool_or(status == INACTIVE).alias("gone"),
        )
    )
    source_urls = landed.filter(F.col("url").isNotNull()).select(
        "fingerprint", "url", "platform"
    )
    return (
        listings.join(source_urls, "fingerprint")
        .join(listing_states, "listing_id", "left")
        .filter(~F.coalesce("gone", F.lit(False)))
        .select(
            "listing_id", "url", "platform", "price", "active_history_id", "fingerprint"
        )
    )


def _derive_action(
    observed_price: Column, old_price: Column, is_active: Column
) -> Column:
    return (
        F.when(observed_price.isNull(), F.when(is_active, DEACTIVATE).otherwise(KEEP))
        .when((observed_price != 0) & (observed_price != old_price), REPRICE)
        .when(~is_active, REOPEN)
        .otherwise(KEEP)
    )


def check_failed() -> Column:
    return F.col("observed_price").isNull() & F.col("fetch_error").isNotNull()


def classify_listings(
    candidates: DataFrame, observations: DataFrame, ignore_errors: bool = False
) -> DataFrame:
    """Join each live listing to the latest observation of its URL and derive its ``action``.

    With ``ignore_errors``, a listing whose latest check failed is skipped, regardless of earlier observations.
    """
    required_columns = [
        "url",
        "observed_price",
        *CHECK_ORDER,
        *["fetch_error"] * ignore_errors,
    ]
    latest_observations = last_per_key(
        observations.select(required_columns), ["url"], CHECK_ORDER
    )
    action = _derive_action(
        F.col("observed_price"),
        F.col("old_price"),
        F.col("active_history_id").isNotNull(),
    )
    if ignore_errors:
        action = F.when(check_failed(), SKIP).otherwise(action)
    joined = join_summary(
        candidates.withColumnRenamed("price", "old_price"),
        latest_observations,
        ["url"],
        "left",
    )
    return joined.withColumn(
        "action", F.when(F.col("check_id").isNull(), UNCHECKED).otherwise(action)
    )


def build_dated_changes(actions: DataFrame, day: date | Column) -> DataFrame:
    """Return a change row dated ``day`` for each reprice, deactivate or reopen action, with the resulting price."""
    action = F.col("action")
    return actions.filter(action.isin(REPRICE, DEACTIVATE, REOPEN)).select(
        "listing_id",
        "url",
        "active_history_id",
        F.lit(day).cast("date").alias("day"),
        "action",
        "old_price",
        F.when(action == REPRICE, F.col("observed_price"))
        .otherwise(F.col("old_price"))
        .alias("price"),
    )


def action_counts() -> list[Column]:
    """Return aggregate expressions that count the output rows of ``classify_listings`` by action."""
    action = F.col("action")
    return [
        F.count("*").alias("candidates"),
        F.count_if(action != UNCHECKED).alias("checked"),
        F.count_if(action == REPRICE).alias("repriced"),
        F.count_if(action == DEACTIVATE).alias("deactivated"),
        F.count_if(action == REOPEN).alias("reopened"),
        F.count_if(action == KEEP).alias("kept"),
        F.count_if(
            (action == REPRICE) & (F.col("observed_price") < F.col("old_price"))
        ).alias("price_drops"),
    ]


def get_latest_daily_observations(observations: DataFrame) -> DataFrame:
    """Return the latest observation per URL and ``day``. This operation is idempotent."""
    dated_observations = observations.withColumn(
        "day", F.col("checked_at").cast("date")
    )
    return last_per_key(dated_observations, ["url", "day"], CHECK_ORDER)


def replay(
    candidates: DataFrame,
    daily_observations: DataFrame,
    tracking_start: Column | None = None,
) -> DataFrame:
    """Compute the changes that a daily refresh would produce, for all days in a single pass.

    No loop is needed, because a listing's state on any day can be derived from its earlier observations:
    its price is the last one parsed, and it is active once observed live. Each listing has one row per day,
    however often its URL was checked. Days before ``tracking_start`` are ignored.
    """
    # An observation identical to the previous one is a no-op, unless the previous one predates tracking.
    observed_price = F.col("observed_price")
    previous = F.lag(F.struct("day", "observed_price")).over(
        Window.partitionBy("url").orderBy("day")
    )
    should_process = F.col("before").isNull() | ~observed_price.eqNullSafe(
        F.col("before.observed_price")
    )
    if tracking_start is not None:
        is_first_tracked = F.coalesce(
            F.col("before.day") < tracking_start, F.lit(False)
        )
        should_process = (should_process | is_first_tracked) & F.coalesce(
            F.col("day") >= tracking_start, F.lit(True)
        )
    listing_days = join_summary(
        candidates, daily_observations.withColumn("before", previous), ["url"]
    ).filter(should_process)

    prior_days_window = (
        Window.partitionBy("listing_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_known_price = F.last(
        F.nullif(observed_price, F.lit(0)), ignorenulls=True
    ).over(prior_days_window)
    is_active = F.col("active_history_id").isNotNull() | (
        F.count(observed_price).over(prior_days_window) > 0
    )
    actions = (
        listing_days.withColumns(
            {"old_price": F.coalesce(last_known_price, "price"), "is_active": is_active}
        )
        .withColumn(
            "action",
            _derive_action(observed_price, F.col("old_price"), F.col("is_active")),
        )
        .withColumn(
            "closings",
            F.count_if(F.col("action") == DEACTIVATE).over(prior_days_window),
        )
    )
    return build_dated_changes(actions.filter(F.col("closings") == 0), F.col("day"))
