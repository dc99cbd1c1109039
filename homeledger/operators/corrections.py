"""Correct stored history for late-arriving checks by replaying each listing from the late check's date.

An as-of join finds the period that was active at the start of that day. The replay starts there, and its output is
compared with the history written since, period by period. Only differences are written: unchanged and updated periods
keep their ids, and the rest are deleted or inserted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeledger.operators.history import (
    close_periods,
    build_new_periods,
    with_current_prices,
)
from homeledger.operators.skew import join_summary
from homeledger.sources.schemas import ACTIVE, INACTIVE

PERIOD_COLUMNS = ["price", "status", "valid_from", "valid_to"]
ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"


def periods_as_of(watched: DataFrame, history: DataFrame) -> DataFrame:
    """Join watched listings to their history, adding each row's as-of state ``then`` (null if it didn't exist yet).

    ``watched`` has ``listing_id``, the replay start date ``since`` and, if a check ever changed the listing,
    ``start``: its active row and price before the first change, and the last history id in use at that time.
    """
    start, since = F.col("start"), F.col("since")
    created_by_check = F.coalesce(
        F.col("history_id") > start.last_history_id, F.lit(False)
    )
    is_closable = created_by_check | (F.col("history_id") == start.active_history_id)
    closed_since = (
        is_closable & (F.col("status") != ACTIVE) & (F.col("valid_to") >= since)
    )
    original_valid_to = F.when(~created_by_check, start.active_until)
    reopened = (
        _period_struct()
        .withField("status", F.lit(ACTIVE))
        .withField("valid_to", original_valid_to)
    )
    as_of_period = (
        F.when(created_by_check & (F.col("valid_from") >= since), None)
        .when(closed_since, reopened)
        .otherwise(_period_struct())
    )
    # Union in a placeholder row per listing instead of using an outer join, as an inner join can split a skewed key.
    periods = join_summary(history, watched, ["listing_id"]).unionByName(
        watched, allowMissingColumns=True
    )
    return periods.withColumns({"by_a_check": created_by_check, "then": as_of_period})


def states_as_of(periods: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Rebuild the ``live_listings`` result as of the replay start from the output of ``periods_as_of``."""
    as_of_period = F.col("then")
    history_id = F.col("history_id")
    states = periods.groupBy(
        "listing_id", "url", "listing_price", "start", *passthrough_columns
    ).agg(
        F.max(F.when(as_of_period.status == ACTIVE, history_id)).alias(
            "active_history_id"
        ),
        F.count_if(as_of_period.status == INACTIVE).alias("closings"),
        F.count_if(as_of_period.isNull()).alias("later_periods"),
        F.max_by(
            "price", F.when(F.col("by_a_check") & as_of_period.isNotNull(), history_id)
        ).alias("last_price"),
    )
    as_of_price = F.when(
        F.col("later_periods") > 0, F.coalesce("last_price", "start.start_price")
    )
    live = states.filter(F.col("closings") == 0).withColumn(
        "price", F.coalesce(as_of_price, "listing_price")
    )
    return live.select(
        "listing_id",
        "url",
        "price",
        "active_history_id",
        "listing_price",
        *passthrough_columns,
    )


def compute_history_corrections(periods: DataFrame, changes: DataFrame) -> DataFrame:
    """Diff the stored history against the result of replaying ``changes`` on top of ``periods_as_of``.

    Rows have ``listing_id``, ``history_id`` and the ``old`` and ``new`` period. Inserts lack ``history_id`` and ``old``.
    """
    as_of_period = F.col("then")
    keys = ["listing_id", "history_id", "old"]
    stored = periods.withColumn("old", _period_struct())
    active_at_start = close_periods(
        stored.filter(as_of_period.status == ACTIVE).select(*keys, "then.*"), changes
    )

    def with_step_number(df: DataFrame, order_by: str) -> DataFrame:
        return df.withColumn(
            "step",
            F.row_number().over(Window.partitionBy("listing_id").orderBy(order_by)),
        )

    old_periods = with_step_number(
        stored.filter(as_of_period.isNull()).select(keys), "history_id"
    )
    new_periods = with_step_number(build_new_periods(changes), "valid_from").select(
        "listing_id", "step", _period_struct().alias("new")
    )
    later_periods = old_periods.join(
        new_periods, ["listing_id", "step"], "full"
    ).select(*keys, "new")
    return (
        active_at_start.select(*keys, _period_struct().alias("new"))
        .union(later_periods)
        .filter(~F.col("old").eqNullSafe(F.col("new")))
    )


def compute_price_corrections(states: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``listing_id`` and ``new_price`` where the price after ``changes`` differs from the stored price."""
    repriced = with_current_prices(states, changes).filter(
        F.col("price") != F.col("listing_price")
    )
    return repriced.select("listing_id", F.col("price").alias("new_price"))


def compare_histories(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per added, removed or changed ``listing_id`` and ``version``, with old and new values."""
    join_keys = ["listing_id", "version"]
    sides = {"old": old, "new": new}
    old, new = (
        history.select(*join_keys, _period_struct().alias(side))
        for side, history in sides.items()
    )
    change_type = (
        F.when(F.col("old").isNull(), ADDED)
        .when(F.col("new").isNull(), REMOVED)
        .otherwise(CHANGED)
    )
    value_columns = [
        F.col(side)[name].alias(f"{side}_{name}")
        for side in sides
        for name in PERIOD_COLUMNS
    ]
    diff = old.join(new, join_keys, "full").filter(
        ~F.col("old").eqNullSafe(F.col("new"))
    )
    return diff.select(*join_keys, change_type.alias("change"), *value_columns)


def _period_struct() -> Column:
    return F.struct(*PERIOD_COLUMNS)
