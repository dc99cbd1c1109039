"""Denormalised views of the warehouse, returned by the jobs as their result."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.operators.dimensions import with_member_names, with_location_names
from homeledger.operators.history import summarize_history, with_versions
from homeledger.sources.schemas import LOOKUP_DIMENSIONS
from homeledger.sources.warehouse import Warehouse

PERIOD_COLUMNS = ["version", "price", "status", "valid_from", "valid_to"]


def read_named_listings(warehouse: Warehouse) -> DataFrame:
    """Read the listings with their dimension ids resolved to names."""
    with_locations = with_location_names(
        *map(warehouse.read, ("listings", "counties", "localities"))
    )
    return with_member_names(
        with_locations, warehouse.read("lookups"), *LOOKUP_DIMENSIONS
    )


def read_listing_summaries(warehouse: Warehouse) -> DataFrame:
    """Read the listings with their dimension names, history summary and image count."""
    image_counts = (
        warehouse.read("listing_images")
        .groupBy("listing_id")
        .agg(F.count("*").alias("image_rows"))
    )
    return (
        read_named_listings(warehouse)
        .join(
            summarize_history(warehouse.read("listing_history")), "listing_id", "left"
        )
        .join(image_counts, "listing_id", "left")
        .fillna(0, ["history_rows", "image_rows"])
    )


def read_history_with_prices(warehouse: Warehouse) -> DataFrame:
    """Read every history row with its version number and its listing's current price."""
    prices = warehouse.read("listings").select(
        "listing_id", F.col("price").alias("listing_price")
    )
    history = with_versions(warehouse.read("listing_history"))
    return history.join(prices, "listing_id", "left").select(
        "listing_id", *PERIOD_COLUMNS, "listing_price"
    )


def flag_new_rows(
    df: DataFrame, existing_df: DataFrame, key: str, alias: str = "stored_id"
) -> DataFrame:
    """Flag rows whose ``key`` is not in ``existing_df`` as ``is_new``, and copy existing keys to column ``alias``."""
    existing_keys = existing_df.select(key, F.col(key).alias(alias))
    return df.join(existing_keys, key, "left").withColumn(
        "is_new", F.col(alias).isNull()
    )
