"""Stage 2: normalize pending landing rows into dimension members, listings, history and images.

The ``add_*`` steps only insert missing rows. Each step reads the output of earlier steps in the same
transaction, so ids are assigned once and stay consistent downstream.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.operators.dimensions import (
    find_new_counties,
    find_new_localities,
    find_new_lookup_members,
)
from homeledger.operators.facts import (
    build_initial_history,
    flag_processed,
    get_listings_for_pending_rows,
    build_new_images,
    build_new_listings,
    pending_rows,
)
from homeledger.plans.views import (
    flag_new_rows,
    read_listing_summaries,
    read_named_listings,
)
from homeledger.session import run_concurrently
from homeledger.sources.schemas import LOOKUP_DIMENSIONS
from homeledger.sources.store import WriteResult
from homeledger.sources.warehouse import Warehouse

DIMENSION_TABLES = ("counties", "localities", "lookups")
NAME_COLUMNS = ["county", "city", *LOOKUP_DIMENSIONS]
LOADED_COLUMNS = [
    "fingerprint",
    *NAME_COLUMNS,
    "floor",
    "price",
    "published_on",
    "history_rows",
    "image_rows",
]


def read_pending_rows(warehouse: Warehouse) -> DataFrame:
    return pending_rows(warehouse.read_unsettled("raw_listings"))


def add_counties(warehouse: Warehouse, pending: DataFrame) -> WriteResult:
    return warehouse.insert(
        "counties", find_new_counties(pending, warehouse.read("counties")), ["county"]
    )


def add_locations(warehouse: Warehouse, pending: DataFrame) -> dict[str, int]:
    """Insert new counties, then new localities, which reference them."""
    counties_result = add_counties(warehouse, pending)
    new_localities = find_new_localities(
        pending, warehouse.read("counties"), warehouse.read("localities")
    )
    localities_result = warehouse.insert(
        "localities", new_localities, ["city", "county_id"]
    )
    return {"counties": counties_result.count, "localities": localities_result.count}


def add_lookup_members(warehouse: Warehouse, pending: DataFrame) -> WriteResult:
    return warehouse.insert(
        "lookups",
        find_new_lookup_members(pending, warehouse.read("lookups")),
        ["name", "dimension"],
    )


def add_listings(warehouse: Warehouse, pending: DataFrame) -> dict[str, int]:
    """Insert new members into all dimensions, then insert the new listings."""
    location_counts, lookups_result = run_concurrently(
        warehouse.spark,
        lambda: add_locations(warehouse, pending),
        lambda: add_lookup_members(warehouse, pending),
    )
    rows = build_new_listings(
        pending, *map(warehouse.read, ("listings", *DIMENSION_TABLES))
    )
    listings_result = warehouse.insert("listings", rows, ["fingerprint"])
    return {
        **location_counts,
        "lookups": lookups_result.count,
        "listings": listings_result.count,
    }


def add_history(warehouse: Warehouse, loaded: DataFrame) -> WriteResult:
    rows = build_initial_history(loaded, warehouse.read("listing_history"))
    return warehouse.insert("listing_history", rows, ["listing_id"])


def add_images(warehouse: Warehouse, loaded: DataFrame) -> WriteResult:
    rows = build_new_images(loaded, warehouse.read("listing_images"))
    return warehouse.insert("listing_images", rows, ["listing_id", "position"])


def load_rows(warehouse: Warehouse, pending: DataFrame) -> DataFrame:
    """Run all load steps for ``pending`` and return its listings, readable until the transaction ends."""
    counts = add_listings(warehouse, pending)
    loaded = warehouse.stage(
        get_listings_for_pending_rows(pending, warehouse.read("listings"))
    )
    history_result, images_result = run_concurrently(
        warehouse.spark,
        lambda: add_history(warehouse, loaded),
        lambda: add_images(warehouse, loaded),
    )
    warehouse.report(
        "normalize",
        **counts,
        listing_history=history_result.count,
        listing_images=images_result.count,
    )
    return loaded


def normalize(warehouse: Warehouse) -> None:
    """Load all pending landing rows and mark them as processed in a single transaction."""
    with warehouse.transaction():
        pending = read_pending_rows(warehouse)
        if not pending.isEmpty():
            mark_loaded(warehouse, load_rows(warehouse, pending))


def mark_loaded(warehouse: Warehouse, listings: DataFrame) -> None:
    """Mark pending landing rows as processed if they have a match in ``listings``."""
    flagged = flag_processed(warehouse.read_unsettled("raw_listings"), listings)
    archived_result, pending_result = warehouse.settle("raw_listings", flagged)
    warehouse.report(
        "flag", archived=archived_result.count, still_pending=pending_result.count
    )


def _open(
    spark: SparkSession, data_dir: str, output_dir: str | None, *tables: str
) -> tuple[Warehouse, DataFrame]:
    warehouse = Warehouse(spark, output_dir).start_from(
        data_dir, "raw_listings", *tables
    )
    return warehouse, read_pending_rows(warehouse)


def normalize_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all pending landing rows into the warehouse and return a summary of every listing.

    ``stored_id`` is null for newly inserted listings, and ``processed`` is null for listings without a
    landing row.
    """
    warehouse = Warehouse(spark, output_dir).complete_from(data_dir)
    existing = warehouse.read("listings")
    normalize(warehouse)
    processed_flags = warehouse.read("raw_listings").select("fingerprint", "processed")
    listings = flag_new_rows(read_listing_summaries(warehouse), existing, "listing_id")
    return listings.join(processed_flags, "fingerprint", "left").select(
        "stored_id", *LOADED_COLUMNS, "processed"
    )


def load_counties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the county dimension from pending landing rows, preserving existing ids.

    Names are standardized first, so spellings that differ in case or diacritics map to the same county.
    """
    warehouse, pending = _open(spark, data_dir, output_dir, "counties")
    existing = warehouse.read("counties")
    with warehouse.transaction():
        warehouse.report(
            "load counties", counties=add_counties(warehouse, pending).count
        )
    counties = flag_new_rows(warehouse.read("counties"), existing, "county_id")
    return counties.select("county", "county_id", "stored_id", "is_new")


def load_localities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the locality dimension from pending landing rows, linking each locality to its county.

    The same city name in two counties yields two localities. Returns the full dimension, with ``is_new``
    marking the inserted rows.
    """
    warehouse, pending = _open(spark, data_dir, output_dir, "counties", "localities")
    existing = warehouse.read("localities")
    with warehouse.transaction():
        warehouse.report("load localities", **add_locations(warehouse, pending))
    localities = flag_new_rows(warehouse.read("localities"), existing, "locality_id")
    localities_with_county = localities.join(
        warehouse.read("counties"), "county_id", "left"
    )
    return localities_with_county.select(
        "county", "city", "stored_id", "locality_id", "is_new"
    )


def load_lookups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new property types, deal types, building periods and layouts, preserving existing ids.

    Property types are mapped to their class. Other values are inserted verbatim, and nulls are skipped.
    """
    warehouse, pending = _open(spark, data_dir, output_dir, "lookups")
    existing = warehouse.read("lookups")
    with warehouse.transaction():
        warehouse.report(
            "load lookups", lookups=add_lookup_members(warehouse, pending).count
        )
    members = flag_new_rows(warehouse.read("lookups"), existing, "member_id")
    return members.select("dimension", "name", "member_id", "stored_id", "is_new")


def load_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the missing listings for pending landing rows and return them with their dimension names.

    Dimensions are loaded first. ``stored_locality_id`` is null if the listing's locality is also
    new.
    """
    warehouse, pending = _open(
        spark, data_dir, output_dir, "listings", *DIMENSION_TABLES
    )
    existing_listings = warehouse.read("listings")
    existing_localities = warehouse.read("localities")
    with warehouse.transaction():
        warehouse.report("load facts", **add_listings(warehouse, pending))
    new_listings = read_named_listings(warehouse).join(
        existing_listings, "listing_id", "left_anti"
    )
    return flag_new_rows(
        new_listings, existing_localities, "locality_id", "stored_locality_id"
    ).select(
        "fingerprint",
        "listing_id",
        "stored_locality_id",
        *NAME_COLUMNS,
        *["area_m2", "floor", "build_year", "price", "published_on"],
    )


def open_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert an initial history row for each listing with a pending landing row, and return the new rows.

    The row is active, has the listing's price and is valid from its publication date. Listings that already
    have history are skipped.
    """
    new_history = _run_listing_load_step(spark, data_dir, output_dir, add_history)
    return new_history.select(
        "fingerprint", "stored_id", "price", "status", "valid_from", "valid_to"
    )


def load_images(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode the image URLs of pending landing rows into image rows, and return the inserted rows.

    Positions are zero-based. URLs that a listing already has are skipped but still count toward the position.
    """
    new_images = _run_listing_load_step(spark, data_dir, output_dir, add_images)
    return new_images.select("fingerprint", "stored_id", "position", "image_url")


def _run_listing_load_step(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    step: Callable[[Warehouse, DataFrame], WriteResult],
) -> DataFrame:
    """Run a load step for a child table of listings. New listings are loaded first so foreign keys resolve."""
    warehouse = Warehouse(spark, output_dir).complete_from(data_dir)
    pending = read_pending_rows(warehouse)
    existing = warehouse.read("listings")
    with warehouse.transaction():
        counts = add_listings(warehouse, pending)
        result = step(
            warehouse,
            warehouse.stage(
                get_listings_for_pending_rows(pending, warehouse.read("listings"))
            ),
        )
        warehouse.report("load", **counts, added_rows=result.count)
    listing_keys = flag_new_rows(
        warehouse.read("listings").select("listing_id", "fingerprint"),
        existing,
        "listing_id",
    )
    return result.rows.join(listing_keys, "listing_id")


def mark_processed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mark pending landing rows that already have a listing as processed, without loading anything.

    Returns each landing row's processing status before and after the update.
    """
    warehouse, pending = _open(spark, data_dir, output_dir, "listings")
    with warehouse.transaction():
        mark_loaded(warehouse, warehouse.read("listings"))
    landing_rows = flag_new_rows(warehouse.read("raw_listings"), pending, "fingerprint")
    return landing_rows.select(
        "fingerprint", (~F.col("is_new")).alias("was_pending"), "processed"
    )
