"""Shared report helpers for enriching listings with market dimensions and unit prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.operators.dimensions import with_member_names, with_location_names
from homeledger.sources.schemas import LOOKUP_DIMENSIONS
from homeledger.sources.tables import read_table, read_tables

UNKNOWN = "unknown"

MARKET_KEYS = ["county", "property_type", "deal_type"]


def read_listings_with_dimensions(
    spark: SparkSession, data_dir: str, *dimensions: str
) -> DataFrame:
    """Read listings joined to ``dimensions``, such as county or deal_type, filling missing names with 'unknown'."""
    listings = read_table(spark, data_dir, "listings")
    if "county" in dimensions:
        listings = with_location_names(
            listings, *read_tables(spark, data_dir, "counties", "localities")
        )
    lookup_dimensions = [name for name in dimensions if name in LOOKUP_DIMENSIONS]
    return with_member_names(
        listings, read_table(spark, data_dir, "lookups"), *lookup_dimensions
    ).fillna(UNKNOWN, dimensions)


def with_unit_price(listings: DataFrame) -> DataFrame:
    """Filter to listings with a positive price and area, and add the price per square metre as ``unit_price``."""
    price, area = F.col("price"), F.col("area_m2")
    return listings.filter((price > 0) & (area > 0)).withColumn(
        "unit_price", F.try_divide(price, area)
    )
