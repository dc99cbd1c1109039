"""Find new dimension members in landing rows, and map between member names and ids.

Dimensions grow with the data, since locations get misspelt and layouts are free text. A dimension is
therefore broadcast only while its files are small; larger ones use a shuffle join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.functions.homes import classify_property_type, normalize_floor
from homeledger.functions.places import normalize_place_name
from homeledger.operators.skew import broadcast_if_small, join_summary
from homeledger.sources.schemas import LOOKUP_DIMENSIONS

LOCATION_COLUMNS = ["county", "city"]


def standardize(df: DataFrame) -> DataFrame:
    """Convert county, city, property_type and floor to the warehouse's canonical forms."""
    return _standardize_locations(df).withColumns(
        {
            "property_type": classify_property_type(F.col("property_type")),
            "floor": normalize_floor(F.col("floor")),
        }
    )


def _standardize_locations(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: normalize_place_name(F.col(name)) for name in LOCATION_COLUMNS}
    )


def count_locations(df: DataFrame) -> DataFrame:
    """Count landing rows per standardized location, as ``rows``. Each distinct spelling is normalized once."""
    raw_counts = df.groupBy(*LOCATION_COLUMNS).count()
    return (
        _standardize_locations(raw_counts)
        .groupBy(*LOCATION_COLUMNS)
        .agg(F.sum("count").alias("rows"))
    )


def find_new_counties(pending: DataFrame, counties: DataFrame) -> DataFrame:
    raw_names = pending.select("county").dropna().distinct()
    normalized_names = raw_names.select(
        normalize_place_name(F.col("county")).alias("county")
    ).distinct()
    return normalized_names.join(counties, "county", "left_anti")


def find_new_localities(
    pending: DataFrame, counties: DataFrame, localities: DataFrame
) -> DataFrame:
    """Return the (county_id, city) pairs not yet stored. ``counties`` must already include any new counties."""
    locations = count_locations(pending.dropna(subset=LOCATION_COLUMNS)).join(
        counties, "county"
    )
    return locations.select("county_id", "city").join(
        localities, ["county_id", "city"], "left_anti"
    )


def find_new_lookup_members(pending: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return non-null lookup values not yet stored. Property types are classified; the rest are kept verbatim."""
    raw_type = F.col("property_type")
    classified = pending.withColumn(
        "property_type", F.when(raw_type.isNotNull(), classify_property_type(raw_type))
    )
    members = (
        classified.unpivot([], list(LOOKUP_DIMENSIONS), "dimension", "name")
        .dropna()
        .distinct()
    )
    return members.join(lookups, ["dimension", "name"], "left_anti")


def get_dimension_members(lookups: DataFrame, dimension: str) -> DataFrame:
    """Return one lookup dimension, ready to join, with the columns ``<dimension>_id`` and ``<dimension>``."""
    members = broadcast_if_small(lookups).filter(F.col("dimension") == dimension)
    return members.select(
        F.col("member_id").alias(f"{dimension}_id"), F.col("name").alias(dimension)
    )


def with_dimension_ids(
    df: DataFrame, counties: DataFrame, localities: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Add dimension ids to standardized rows. Rows with no matching location are dropped; other ids may be null.

    Duplicate localities resolve to the lowest id to avoid join fan-out.
    """
    unique_localities = localities.groupBy("county_id", "city").agg(
        F.min("locality_id").alias("locality_id")
    )
    with_ids = df.join(broadcast_if_small(counties), "county")
    with_ids = join_summary(
        with_ids, broadcast_if_small(unique_localities), ["county_id", "city"]
    )
    for dimension in LOOKUP_DIMENSIONS:
        with_ids = with_ids.join(
            get_dimension_members(lookups, dimension), dimension, "left"
        )
    return with_ids


def with_location_names(
    listings: DataFrame, counties: DataFrame, localities: DataFrame
) -> DataFrame:
    """Look up city and county by locality_id, leaving them null when there is no match."""
    with_locality = listings.join(broadcast_if_small(localities), "locality_id", "left")
    return with_locality.join(broadcast_if_small(counties), "county_id", "left").drop(
        "county_id"
    )


def with_member_names(
    listings: DataFrame, lookups: DataFrame, *dimensions: str
) -> DataFrame:
    """Look up the member name by id for each of ``dimensions``, leaving it null when there is no match."""
    for dimension in dimensions:
        listings = listings.drop(dimension).join(
            get_dimension_members(lookups, dimension), f"{dimension}_id", "left"
        )
    return listings
