"""Replay log of applied checks, used to apply late-arriving checks as of their event date.

The log holds the last check per URL and day, whether or not it changed anything, and each listing's state before a
check first changed it. Both tables are append-only. Together with the history, they can reconstruct any day's state.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homeledger.operators.keys import (
    last_per_key,
    filter_new_rows,
    filter_by_batch_keys,
)
from homeledger.operators.refresh import CHECK_ORDER, SKIP, UNCHECKED
from homeledger.sources.schemas import ACTIVE, get_column_names
from homeledger.sources.warehouse import Warehouse

DAILY_CHECKS = "daily_checks"
STARTS = "replay_starts"
LANDING_DAYS = "landing_days"
LOG_COLUMNS = [*get_column_names("observations"), "day"]


def last_of_each_day(logged: DataFrame) -> DataFrame:
    return last_per_key(logged, ["url", "day"], CHECK_ORDER)


def get_checks_to_replay(
    warehouse: Warehouse,
    incoming_checks: DataFrame,
    new_landing_rows: DataFrame | None = None,
) -> DataFrame:
    """Return each URL's daily checks, starting from the first day with a new check in ``incoming_checks``.

    New checks have ``is_known`` false. ``new_landing_rows`` identifies listings that have not yet had any of the
    checks logged since their scrape date applied.
    """
    day = F.col("day")
    is_known = F.col("is_known")
    url_window = Window.partitionBy("url").orderBy("day")
    checks = incoming_checks.withColumns(
        {"is_known": F.lit(False), "since": F.lit(None).cast("date")}
    )
    if new_landing_rows is not None:
        first_scrape_dates = (
            new_landing_rows.groupBy("url")
            .agg(F.min("scraped_on").alias("day"))
            .withColumn("since", day)
        )
        checks = checks.unionByName(first_scrape_dates, allowMissingColumns=True)
    first_day = F.date_from_unix_date(
        F.lit(checks.agg(F.unix_date(F.min(day))).first()[0])
    )
    logged_checks = filter_by_batch_keys(
        warehouse.read(DAILY_CHECKS).filter(day >= first_day), checks, ["url"]
    )
    checks = checks.unionByName(
        logged_checks.withColumn("is_known", F.lit(True)), allowMissingColumns=True
    )

    checks = checks.withColumn(
        "since", F.min("since").over(Window.partitionBy("url"))
    ).dropna(subset="check_id")
    daily_checks = last_per_key(checks, ["url", "day"], [*CHECK_ORDER, "is_known"])
    # A refresh applies a URL's latest check regardless of age, so skip checks superseded by a newer one as of that day.
    is_latest = F.struct(*CHECK_ORDER) == F.max(F.struct(*CHECK_ORDER)).over(url_window)
    is_affected = F.bool_or(~is_known).over(url_window) | F.coalesce(
        day >= F.col("since"), F.lit(False)
    )
    return (
        daily_checks.withColumn("counts", is_latest & is_affected)
        .filter("counts")
        .select(*LOG_COLUMNS, "is_known")
    )


def note_starts(
    warehouse: Warehouse, changes: DataFrame, history: DataFrame, last_history_id: int
) -> None:
    """Log the initial state of listings changed for the first time. ``history`` is the table before ``changes``."""
    initial_states = changes.groupBy("listing_id", "url", "active_history_id").agg(
        F.min_by("old_price", "day").alias("start_price"),
        F.lit(last_history_id).cast("bigint").alias("last_history_id"),
    )
    active_with_end_date = history.filter(
        (F.col("status") == ACTIVE) & F.col("valid_to").isNotNull()
    )
    end_dates = active_with_end_date.select("history_id", "valid_to").toDF(
        "active_history_id", "active_until"
    )
    if STARTS in warehouse.tables:
        initial_states = filter_new_rows(
            initial_states, warehouse.read(STARTS), ["listing_id"]
        )
    warehouse.append(
        STARTS, initial_states.join(end_dates, "active_history_id", "left")
    )


def note_refresh(warehouse: Warehouse, actions: DataFrame, day: date) -> None:
    """Log the checks a refresh applied under its run date. A failed fetch treated as a removal is logged as one."""
    applied = actions.filter(~F.col("action").isin(UNCHECKED, SKIP))
    checks = applied.withColumns(
        {"day": F.lit(day), "fetch_error": F.lit(None).cast("string")}
    ).select(LOG_COLUMNS)
    if DAILY_CHECKS in warehouse.tables:
        checks = checks.subtract(
            warehouse.read(DAILY_CHECKS).filter(F.col("day") == day).select(LOG_COLUMNS)
        )
    warehouse.append(DAILY_CHECKS, checks.distinct())
