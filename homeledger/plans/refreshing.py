"""Stage 3: update listing history and current prices from observations of ad URLs."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from homeledger.operators.corrections import (
    compute_history_corrections,
    periods_as_of,
    compute_price_corrections,
    states_as_of,
)
from homeledger.operators.history import (
    close_periods,
    build_new_periods,
    with_current_prices,
    with_new_prices,
    with_versions,
)
from homeledger.operators.keys import last_per_key
from homeledger.operators.pages import filter_by_kind, parse_recheck_pages
from homeledger.operators.refresh import (
    CHECK_ORDER,
    REPRICE,
    SKIP,
    UNCHECKED,
    action_counts,
    build_dated_changes,
    check_failed,
    classify_listings,
    get_latest_daily_observations,
    live_listings,
    replay,
)
from homeledger.operators.skew import is_small, join_summary
from homeledger.plans import replay_log
from homeledger.plans.quarantine import SKIPPED_LISTINGS
from homeledger.plans.scraping import read_crawl
from homeledger.plans.views import PERIOD_COLUMNS, read_history_with_prices
from homeledger.session import run_concurrently
from homeledger.sources.layouts import ranges_of
from homeledger.sources.schemas import ACTIVE, get_column_names
from homeledger.sources.store import TableStore
from homeledger.sources.tables import read_table, read_tables
from homeledger.sources.warehouse import Warehouse

REFRESH_TABLES = ("listings", "raw_listings", "listing_history")


def read_refresh_candidates(warehouse: Warehouse) -> DataFrame:
    return live_listings(*map(warehouse.read, REFRESH_TABLES))


def rewrite_with(warehouse: Warehouse, changes: DataFrame) -> None:
    """Apply staged changes by rewriting the active history rows and prices in the affected id ranges."""
    table = "listing_history"

    def write_history() -> None:
        writes = [
            lambda: warehouse.insert(
                table, build_new_periods(changes), ["listing_id", "valid_from"]
            )
        ]
        if active := warehouse.excerpt(
            table, ranges_of(changes.dropna(subset="active_history_id"))
        ):
            writes.append(
                lambda: warehouse.settle(
                    table, close_periods(active.rows, changes), active.folders
                )
            )
        run_concurrently(warehouse.spark, *writes)

    def write_prices() -> None:
        if listings := warehouse.excerpt(
            "listings", ranges_of(changes.filter(F.col("action") == REPRICE))
        ):
            warehouse.update(listings, with_current_prices(listings.rows, changes))

    run_concurrently(
        warehouse.spark,
        _make_start_state_logger(warehouse, changes),
        write_history,
        write_prices,
    )


def _make_start_state_logger(
    warehouse: Warehouse, changes: DataFrame
) -> Callable[[], None]:
    """Return a callable that logs the listings' pre-update state, even if run concurrently with the update."""
    history = warehouse.read_unsettled("listing_history")
    last_id = warehouse.last_ids()["history_id"]
    return partial(replay_log.note_starts, warehouse, changes, history, last_id)


def refresh(
    warehouse: Warehouse,
    observations: DataFrame,
    run_date: date | None = None,
    ignore_errors: bool = False,
) -> None:
    """Apply each URL's latest observation, effective on ``run_date`` (default: the date of the latest check).

    A failed check closes its listings. With ``ignore_errors``, they are left unchanged and recorded in
    the skipped_listings table, which the next such refresh overwrites.
    """
    run_date = run_date or observations.agg(F.max("checked_at").cast("date")).first()[0]
    if run_date is None:
        return
    metrics = Observation()
    is_skipped = F.col("action") == SKIP
    actions = classify_listings(
        read_refresh_candidates(warehouse).drop("fingerprint", "platform"),
        observations,
        ignore_errors,
    )
    actions = actions.observe(
        metrics, *action_counts(), F.count_if(is_skipped).alias("skipped")
    )
    actions = actions.filter(F.col("action") != UNCHECKED)
    with warehouse.transaction():
        actions, _ = run_concurrently(
            warehouse.spark, partial(warehouse.stage, actions), warehouse.last_ids
        )
        if ignore_errors:
            skipped = actions.filter(is_skipped).select(
                "listing_id", "url", "check_id", "checked_at", "fetch_error"
            )
            warehouse.replace(SKIPPED_LISTINGS, skipped)
        run_concurrently(
            warehouse.spark,
            partial(replay_log.note_refresh, warehouse, actions, run_date),
            partial(rewrite_with, warehouse, build_dated_changes(actions, run_date)),
        )
        warehouse.report("refresh", **metrics.get)


def as_observations(probes: DataFrame) -> DataFrame:
    return probes.withColumnsRenamed(
        {"fetch_id": "check_id", "fetched_at": "checked_at", "error": "fetch_error"}
    )


def get_latest_probes(
    store: TableStore, pages: DataFrame, feeds: DataFrame
) -> tuple[DataFrame, date | None]:
    """Return observations covering at least each URL's latest recheck page, and the latest fetch date.

    Must run inside a transaction. The latest pages are selected on a narrow projection. If their ids are too
    large to broadcast, all recheck pages are parsed, which is cheaper than shuffling their HTML.
    """
    rechecks = filter_by_kind(pages, "recheck")
    metrics = Observation()
    order_columns = ["fetched_at", "fetch_id"]
    latest_fetches = last_per_key(
        rechecks.select("url", *order_columns), ["url"], order_columns
    )
    max_fetch_date = F.max("fetched_at").cast("date").cast("string").alias("day")
    latest_fetch_ids = store.stage(
        latest_fetches.observe(metrics, max_fetch_date).select("fetch_id")
    )
    if is_small(latest_fetch_ids):
        rechecks = rechecks.join(F.broadcast(latest_fetch_ids), "fetch_id", "left_semi")
    run_date = metrics.get["day"] and date.fromisoformat(metrics.get["day"])
    return as_observations(parse_recheck_pages(rechecks, feeds)), run_date


def refresh_from_pages(
    warehouse: Warehouse,
    pages: DataFrame,
    feeds: DataFrame,
    ignore_errors: bool = False,
) -> None:
    """Refresh from refetched pages. An unreadable page closes its listing unless ``ignore_errors`` is set."""
    with warehouse.transaction():
        refresh(warehouse, *get_latest_probes(warehouse, pages, feeds), ignore_errors)


def replay_days(
    warehouse: Warehouse,
    observations: DataFrame,
    ignore_errors: bool = False,
    landed: DataFrame | None = None,
) -> DataFrame:
    """Update history and prices as if a refresh had run each day over these and all earlier observations.

    ``landed`` holds newly loaded landing rows; their listings ignore observations before their scrape date.
    Returns the ``listing_id``s whose history changed, readable within an enclosing transaction.
    """
    spark = warehouse.spark
    daily_checks = get_latest_daily_observations(
        observations.select(get_column_names("observations"))
    )

    def stage_changes(candidates: DataFrame, checks: DataFrame) -> DataFrame:
        tracking_start_date = None
        if replay_log.LANDING_DAYS in warehouse.tables:
            candidates = candidates.join(
                warehouse.read(replay_log.LANDING_DAYS), "fingerprint", "left"
            )
            tracking_start_date = F.col("scraped_on")
        applicable_checks = checks.filter(~check_failed()) if ignore_errors else checks
        return warehouse.stage(
            replay(candidates, applicable_checks, tracking_start_date)
        )

    with warehouse.transaction():
        if landed is not None:
            warehouse.append(
                replay_log.LANDING_DAYS, landed.select("fingerprint", "scraped_on")
            )
        if replay_log.DAILY_CHECKS not in warehouse.tables:
            append_result, _ = run_concurrently(
                spark,
                lambda: warehouse.append(replay_log.DAILY_CHECKS, daily_checks),
                warehouse.last_ids,
            )
            changes = stage_changes(
                read_refresh_candidates(warehouse), append_result.rows
            )
            rewrite_with(warehouse, changes)
            return changes.select("listing_id")

        checks = warehouse.stage(
            replay_log.get_checks_to_replay(
                warehouse, warehouse.stage(daily_checks), landed
            )
        )
        new_checks = checks.filter(~F.col("is_known")).select(replay_log.LOG_COLUMNS)
        periods, *_ = run_concurrently(
            spark,
            partial(_read_checked_periods, warehouse, checks),
            partial(warehouse.append, replay_log.DAILY_CHECKS, new_checks),
            warehouse.last_ids,
        )
        states = states_as_of(periods, "fingerprint")
        return _apply_corrections(
            warehouse, periods, states, stage_changes(states, checks)
        ).select("listing_id")


def _read_checked_periods(warehouse: Warehouse, checks: DataFrame) -> DataFrame:
    """Read the history of the checked listings as of each URL's earliest check date.

    Each step is staged so Spark can decide whether to broadcast it. The history scan is pruned to their id ranges.
    """
    first_check_dates = checks.groupBy("url").agg(F.min("day").alias("since"))
    landing_rows = join_summary(
        warehouse.read("raw_listings").select("fingerprint", "url"),
        first_check_dates,
        ["url"],
    )
    listings = warehouse.read("listings").select(
        "listing_id", "fingerprint", F.col("price").alias("listing_price")
    )
    listings = warehouse.stage(
        listings.join(warehouse.stage(landing_rows), "fingerprint")
    )

    start_struct = F.struct(
        "active_history_id", "active_until", "start_price", "last_history_id"
    ).alias("start")
    start_states = (
        warehouse.read(replay_log.STARTS)
        .select("listing_id", start_struct)
        .join(listings, "listing_id", "left_semi")
    )
    history = warehouse.read_ranges("listing_history", ranges_of(listings)).join(
        listings, "listing_id", "left_semi"
    )
    return warehouse.stage(
        periods_as_of(listings.join(start_states, "listing_id", "left"), history)
    )


def _apply_corrections(
    warehouse: Warehouse, periods: DataFrame, states: DataFrame, changes: DataFrame
) -> DataFrame:
    """Apply ``changes`` on top of the listings' earlier ``states`` and return the history corrections."""
    table = "listing_history"
    history_id = F.col("history_id")

    def write_history() -> DataFrame:
        corrections = warehouse.stage(compute_history_corrections(periods, changes))
        stale_rows = corrections.filter(history_id.isNotNull())
        upserts = corrections.filter(F.col("new").isNotNull()).select(
            history_id, "listing_id", "new.*"
        )

        def drop_stale_rows(history: DataFrame) -> DataFrame:
            return history.join(
                stale_rows.select(history_id), "history_id", "left_anti"
            )

        closed = stale_rows.filter(F.col("old.status") != ACTIVE)
        stale_ranges, closed_ranges = run_concurrently(
            warehouse.spark, partial(ranges_of, stale_rows), partial(ranges_of, closed)
        )
        writes = [
            lambda: warehouse.insert(
                table, upserts.filter(history_id.isNull()), ["listing_id", "valid_from"]
            )
        ]
        if archived := warehouse.excerpt(table, closed_ranges, archived=True):
            writes.append(
                lambda: warehouse.update(archived, drop_stale_rows(archived.rows))
            )
        if stale_ranges:
            rows, replaced_folders = upserts.filter(history_id.isNotNull()), []
            if active := warehouse.excerpt(table, stale_ranges):
                rows, replaced_folders = (
                    drop_stale_rows(active.rows).unionByName(rows),
                    active.folders,
                )
            writes.append(lambda: warehouse.settle(table, rows, replaced_folders))
        run_concurrently(warehouse.spark, *writes)
        return corrections

    def write_prices() -> None:
        prices = warehouse.stage(compute_price_corrections(states, changes))
        if listings := warehouse.excerpt("listings", ranges_of(prices)):
            warehouse.update(listings, with_new_prices(listings.rows, prices))

    return run_concurrently(
        warehouse.spark,
        write_history,
        write_prices,
        _make_start_state_logger(warehouse, changes),
    )[0]


def refresh_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ignore_errors: bool = False,
) -> DataFrame:
    """Refresh live listings from refetched pages, closing removed ads and recording price changes.

    Uses the latest page per URL. Returns the full history, where ``version`` numbers each listing's
    periods and ``listing_price`` is its current price.
    """
    warehouse = Warehouse(spark, output_dir).start_from(data_dir, *REFRESH_TABLES)
    refresh_from_pages(warehouse, *read_crawl(spark, data_dir), ignore_errors)
    return read_history_with_prices(warehouse)


def refresh_ignoring_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh from refetched pages, skipping listings whose latest fetch failed.

    Returns the same columns as ``refresh_prices``, plus the ``state`` of each listing's latest page.
    """
    warehouse = Warehouse(spark, output_dir).start_from(data_dir, *REFRESH_TABLES)
    candidates = read_refresh_candidates(warehouse)
    with warehouse.transaction():
        probes, run_date = get_latest_probes(warehouse, *read_crawl(spark, data_dir))
        latest_probes = warehouse.replace(
            "last_probes", last_per_key(probes, ["url"], CHECK_ORDER)
        ).rows
        refresh(warehouse, latest_probes, run_date, ignore_errors=True)
    page_states = candidates.join(latest_probes, "url").select("listing_id", "state")
    return read_history_with_prices(warehouse).join(page_states, "listing_id", "left")


def recheck_candidates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the listings whose pages the crawler must refetch.

    A listing qualifies if its landing row has a URL and it has never been closed.
    """
    candidates = live_listings(*read_tables(spark, data_dir, *REFRESH_TABLES))
    return TableStore(spark, output_dir).publish(
        "recheck_candidates", candidates.drop("fingerprint")
    )


def _compute_refresh_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    candidates = live_listings(*read_tables(spark, data_dir, *REFRESH_TABLES))
    return classify_listings(candidates, read_table(spark, data_dir, "observations"))


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a refresh and return the action for each live listing, based on its latest observation.

    ``action`` is 'deactivate' for a removed ad, 'reprice' for a price change, 'reopen' for a live ad
    without an active period, 'unchecked' if there is no observation, and 'keep' otherwise.
    """
    return _compute_refresh_actions(spark, data_dir).select(
        "listing_id", "check_id", "old_price", "observed_price", "action"
    )


def refresh_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings a refresh would check, reprice, close and reopen, per platform."""
    return (
        _compute_refresh_actions(spark, data_dir)
        .fillna("unknown", "platform")
        .groupBy("platform")
        .agg(*action_counts())
    )


def merge_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ignore_errors: bool = False,
) -> DataFrame:
    """Refresh from the observations table and return the history with added and closed rows labeled.

    A price change closes the active period and opens a new one (SCD Type 2); a removed ad only closes it.
    Listing prices are updated in the same commit.
    """
    warehouse = Warehouse(spark, output_dir).start_from(data_dir, *REFRESH_TABLES)
    old_statuses = warehouse.read("listing_history").select(
        "history_id", F.col("status").alias("stored_status")
    )
    refresh(
        warehouse,
        read_table(spark, data_dir, "observations"),
        ignore_errors=ignore_errors,
    )
    old_status = F.col("stored_status")
    change_type = (
        F.when(old_status.isNull(), "added")
        .when(old_status != F.col("status"), "closed")
        .otherwise("none")
    )
    history = with_versions(warehouse.read("listing_history")).join(
        old_statuses, "history_id", "left"
    )
    return history.select("listing_id", *PERIOD_COLUMNS, change_type.alias("change"))


def update_listing_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ignore_errors: bool = False,
) -> DataFrame:
    """Refresh from the observations table and return each listing's previous, current and landing price.

    Only the latest observation is used, even if it has no price. The history is updated in the same commit.
    """
    warehouse = Warehouse(spark, output_dir).start_from(data_dir, *REFRESH_TABLES)
    old_prices = warehouse.read("listings").select(
        "listing_id", F.col("price").alias("old_price")
    )
    landing_prices = warehouse.read("raw_listings").select(
        "fingerprint", F.col("price").alias("first_price")
    )
    refresh(
        warehouse,
        read_table(spark, data_dir, "observations"),
        ignore_errors=ignore_errors,
    )
    listings = (
        warehouse.read("listings")
        .join(old_prices, "listing_id")
        .join(landing_prices, "fingerprint", "left")
    )
    price_changed = F.col("price") != F.col("old_price")
    return listings.select(
        "listing_id",
        "old_price",
        "price",
        price_changed.alias("changed"),
        "first_price",
    )


def replay_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ignore_errors: bool = False,
) -> DataFrame:
    """Backfill history and prices from multiple days of observations, as if refreshed daily.

    Uses the latest observation per URL and day. Once a listing is closed, later observations are ignored.
    Rerunning with the same ``output_dir`` also applies late-arriving observations.
    """
    warehouse = Warehouse(spark, output_dir).start_from(data_dir, *REFRESH_TABLES)
    replay_days(warehouse, read_table(spark, data_dir, "observations"), ignore_errors)
    return with_versions(warehouse.read("listing_history")).select(
        "listing_id", *PERIOD_COLUMNS
    )
