"""Backfill missed days, producing the same result as daily runs at the cost of a single run.

Landing and normalising many days at once is equivalent to running day by day, since the earliest record
per fingerprint is kept either way. Two things depend on a row's landing date. First, observations before
that date must not be applied to its listing. Second, a row without a property type is classified as 'other'
only if that value is already in the dimension, so the days before it first appears are batched separately.
"""

from bisect import bisect_left
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.functions.homes import OTHER, classify_property_type
from homeledger.operators.history import with_versions
from homeledger.operators.landing import new_landing_rows, sift_records
from homeledger.plans.landing import land
from homeledger.plans.normalizing import normalize, read_pending_rows
from homeledger.plans.refreshing import replay_days
from homeledger.plans.views import PERIOD_COLUMNS, flag_new_rows
from homeledger.sources.tables import read_tables
from homeledger.sources.warehouse import Warehouse

# Informational only: shown by the status command and never affects processing.
_BACKFILLED_THROUGH = "backfilled_through"


def backfill(
    warehouse: Warehouse,
    records: DataFrame,
    observations: DataFrame,
    days_per_commit: int = 31,
    ignore_errors: bool = False,
) -> None:
    """Process all days in order, in transactions of up to ``days_per_commit`` days, so each day is applied atomically.

    Previously applied records and observations are no-ops, and late-arriving ones take effect on their own date.
    The exception is that a landed row is never replaced, even if an older record for the same home arrives.
    """
    scraped_on = F.col("scraped_on")
    checked_on = F.col("checked_at").cast("date")
    distinct_days = (
        records.select(scraped_on).union(observations.select(checked_on)).distinct()
    )
    days = sorted(day for (day,) in distinct_days.collect())
    split_index = bisect_left(
        days, _find_other_class_first_day(warehouse, records) or date.min
    )
    for batch in [
        *batched(days[:split_index], days_per_commit),
        *batched(days[split_index:], days_per_commit),
    ]:
        first_day, last_day = batch[0], batch[-1]
        with warehouse.transaction():
            landed = land(
                warehouse, records.filter(scraped_on.between(first_day, last_day))
            )
            normalize(warehouse)
            replay_days(
                warehouse,
                observations.filter(checked_on.between(first_day, last_day)),
                ignore_errors,
                landed,
            )
            warehouse.marks[_BACKFILLED_THROUGH] = max(
                last_day.isoformat(), warehouse.marks.get(_BACKFILLED_THROUGH, "")
            )


def _find_other_class_first_day(
    warehouse: Warehouse, records: DataFrame
) -> date | None:
    """Return the day a record first introduces property type 'other'; None if it already exists or never appears."""
    raw_type = F.col("property_type")
    is_other = raw_type.isNotNull() & (classify_property_type(raw_type) == OTHER)
    existing_lookup = warehouse.read("lookups").filter(
        (F.col("dimension") == "property_type") & (F.col("name") == OTHER)
    )
    if (
        not existing_lookup.select("name")
        .union(read_pending_rows(warehouse).filter(is_other).select(raw_type))
        .isEmpty()
    ):
        return None
    new_rows = new_landing_rows(sift_records(records), warehouse.read("raw_listings"))
    return new_rows.filter(is_other).agg(F.min("scraped_on")).first()[0]


def backfill_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ignore_errors: bool = False,
) -> DataFrame:
    """Land, normalise and refresh all days of scraped records and observations, and return the listing history.

    ``version`` numbers each listing's periods from 1, and ``stored_id`` is null for listings added by the
    backfill.
    """
    warehouse = Warehouse(spark, output_dir).complete_from(data_dir)
    existing_listings = warehouse.read("listings")
    backfill(
        warehouse,
        *read_tables(spark, data_dir, "scraped_listings", "observations"),
        ignore_errors=ignore_errors
    )
    listing_keys = flag_new_rows(
        warehouse.read("listings").select("listing_id", "fingerprint"),
        existing_listings,
        "listing_id",
    )
    history = with_versions(warehouse.read("listing_history")).join(
        listing_keys, "listing_id"
    )
    return history.select("stored_id", "fingerprint", *PERIOD_COLUMNS)
