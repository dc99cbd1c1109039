"""Streaming jobs over observations: listing history, URL status and price drop alerts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from homeledger.operators.keys import filter_by_batch_keys
from homeledger.operators.refresh import CHECK_ORDER, live_listings
from homeledger.operators.skew import join_summary
from homeledger.plans.refreshing import REFRESH_TABLES, replay_days
from homeledger.plans.replay_log import DAILY_CHECKS, last_of_each_day
from homeledger.plans.views import read_history_with_prices
from homeledger.session import run_concurrently
from homeledger.sources.store import TableStore
from homeledger.sources.tables import read_tables
from homeledger.sources.warehouse import Warehouse
from homeledger.streaming.sink import (
    append_new_rows,
    build_exactly_once_writer,
    compact_batches,
    newest,
    unseen,
    upsert_rows,
)
from homeledger.streaming.source import Delivery, drain_table

URL_STATUS = "url_status"
ALERTS = "price_drop_alerts"

# State tables for the streaming jobs.
_SEEN_CHECKS = "seen_checks"
_SEEN_PRICES = "seen_prices"
_ALERT_PRICES = "alert_prices"

_ALERT_SCHEMA = "listing_id bigint, observed_price bigint, url string, stored_price bigint, drop_share double"

# Approximate number of listings per salt in the price join, so a skewed URL can be spread across tasks.
LISTINGS_PER_SALT = 100


def track_history(
    observations: DataFrame, warehouse: Warehouse, ignore_errors: bool = False
) -> DataStreamWriter:
    """Incrementally update history and prices to match a full replay of all observations so far.

    Each micro-batch rewrites only the id range partitions of affected listings: active history rows, listings
    if a price changed, and closed history rows if a late observation corrects one.
    """

    def process_batch(batch_df: DataFrame) -> None:
        replay_days(warehouse, batch_df, ignore_errors)
        compact_batches(warehouse, DAILY_CHECKS, last_of_each_day)

    return build_exactly_once_writer(
        observations, warehouse, "track_history", process_batch
    )


def track_url_status(observations: DataFrame, store: TableStore) -> DataStreamWriter:
    """Upsert each URL's status into url_status, merging by event time so late rows can't overwrite newer values."""
    check_type = "struct<checked_at: timestamp_ntz, check_id: bigint, state: string, price: bigint>"
    schema = f"url string, checks bigint, first_checked_at timestamp_ntz, last {check_type}, priced {check_type}, version bigint"
    store.declare({_SEEN_CHECKS: "check_id bigint, day date", URL_STATUS: schema})

    def merge_statuses(statuses: DataFrame) -> DataFrame:
        return statuses.groupBy("url").agg(
            F.sum("checks").alias("checks"),
            F.min("first_checked_at").alias("first_checked_at"),
            F.max("last").alias("last"),
            F.max("priced").alias("priced"),
        )

    def process_batch(batch_df: DataFrame) -> None:
        checks = batch_df.distinct().withColumn("day", F.col("checked_at").cast("date"))
        new_checks = store.stage(
            unseen(store, _SEEN_CHECKS, checks, ["check_id"], "day")
        )
        run_concurrently(
            store.spark,
            lambda: store.append(_SEEN_CHECKS, new_checks.select("check_id", "day")),
            lambda: upsert_rows(
                store,
                URL_STATUS,
                _observations_to_status(new_checks),
                ["url"],
                merge_statuses,
            ),
        )

    return build_exactly_once_writer(
        observations, store, "track_url_status", process_batch
    )


def read_url_status(store: TableStore) -> DataFrame:
    """Return the latest status written by ``track_url_status``, one row per URL."""
    return newest(store.read(URL_STATUS), ["url"]).select(
        "url",
        "checks",
        "first_checked_at",
        F.col("last.checked_at").alias("last_checked_at"),
        "last.state",
        F.col("priced.price").alias("last_price"),
    )


def _observations_to_status(observations: DataFrame) -> DataFrame:
    """Convert each observation to a URL status row representing that single check."""
    price = F.col("observed_price")
    state = (
        F.when(price == 0, "unpriced")
        .when(price.isNotNull(), "priced")
        .when(F.col("fetch_error").isNotNull(), "error")
        .otherwise("gone")
    )
    check = F.struct(*CHECK_ORDER, state.alias("state"), price.alias("price"))
    return observations.select(
        "url",
        F.lit(1).alias("checks"),
        F.col("checked_at").alias("first_checked_at"),
        check.alias("last"),
        F.when(price != 0, check).alias("priced"),
    )


def alert_on_drops(
    observations: DataFrame, store: TableStore, watched: DataFrame, percent: int = 5
) -> DataStreamWriter:
    """Append one alert per ``watched`` listing and observed price at least ``percent`` percent below the stored price.

    Listings and their prices are snapshotted when the stream first starts. A (URL, price) pair can therefore
    only trigger alerts the first time it is seen, so pairs are deduplicated before the join with listings.
    """
    if ALERTS not in store.tables:
        with store.transaction():
            store.declare(
                {
                    ALERTS: _ALERT_SCHEMA,
                    _SEEN_PRICES: "url string, observed_price bigint",
                }
            )
            listings = store.stage(
                watched.select(
                    "listing_id", "url", F.col("price").alias("stored_price")
                )
            )
            salt_counts = listings.groupBy("url").agg(
                F.ceil(F.count("*") / LISTINGS_PER_SALT).alias("salts")
            )
            salt = F.pmod(F.xxhash64("listing_id"), F.col("salts"))
            store.replace(
                _ALERT_PRICES,
                join_summary(listings, salt_counts, ["url"]).withColumn("salt", salt),
            )

    observed_price = F.col("observed_price")
    stored_price = F.col("stored_price")
    decimal_type = "decimal(20, 0)"
    is_price_drop = observed_price.cast(decimal_type) * 100 <= stored_price.cast(
        decimal_type
    ) * (100 - percent)

    def process_batch(batch_df: DataFrame) -> None:
        new_prices = append_new_rows(
            store, _SEEN_PRICES, batch_df.distinct(), ["url", "observed_price"]
        )
        price_drops = join_listings_with_prices(
            store.read(_ALERT_PRICES), new_prices
        ).filter(is_price_drop)
        store.append(
            ALERTS,
            price_drops.withColumn("drop_share", 1 - observed_price / stored_price),
        )

    return build_exactly_once_writer(
        observations.filter(observed_price > 0).select("url", observed_price),
        store,
        "alert_on_drops",
        process_batch,
    )


def join_listings_with_prices(
    salted_listings: DataFrame, prices: DataFrame
) -> DataFrame:
    """Join listings to prices with a salted join on URL, replicating each price across its URL's salts.

    The partition count is fixed because Spark would size tasks by the join's input, which is far smaller than its output.
    """
    listings = filter_by_batch_keys(salted_listings, prices, ["url"])
    salted_prices = join_summary(
        prices, listings.select("url", "salts").distinct(), ["url"]
    )
    salted_prices = salted_prices.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    num_partitions = int(prices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = ["url", "salt"]
    left, right = (
        df.drop("salts").repartition(num_partitions, *join_keys)
        for df in (listings, salted_prices)
    )
    return left.join(right, join_keys).drop("salt")


def stream_price_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliver: Delivery = drain_table,
    ignore_errors: bool = False,
) -> DataFrame:
    """Stream observations through ``track_history`` and return the history with current prices."""
    warehouse = Warehouse(spark, output_dir).start_from(data_dir, *REFRESH_TABLES)
    job = partial(track_history, ignore_errors=ignore_errors)
    return read_history_with_prices(deliver(warehouse, data_dir, "observations", job))


def stream_url_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliver: Delivery = drain_table,
) -> DataFrame:
    """Stream observations through ``track_url_status`` and return each URL's check count, state and last price.

    ``state`` is 'priced', 'unpriced', 'gone' or 'error', based on the latest check. ``last_price`` is carried
    forward across checks without a price.
    """
    return read_url_status(
        deliver(
            Warehouse(spark, output_dir), data_dir, "observations", track_url_status
        )
    )


def stream_price_drop_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliver: Delivery = drain_table,
) -> DataFrame:
    """Stream observations through ``alert_on_drops`` for all active listings and return the alerts.

    ``drop_share`` is the price reduction as a fraction of the stored price.
    """
    job = partial(
        alert_on_drops,
        watched=live_listings(*read_tables(spark, data_dir, *REFRESH_TABLES)),
    )
    return deliver(Warehouse(spark, output_dir), data_dir, "observations", job).read(
        ALERTS
    )
