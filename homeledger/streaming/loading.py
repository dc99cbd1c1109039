"""Streaming ingestion and normalization, reusing the logic of the batch stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from homeledger.operators.facts import pending_rows
from homeledger.plans.landing import land, landing_table
from homeledger.plans.normalizing import DIMENSION_TABLES, LOADED_COLUMNS, load_rows
from homeledger.plans.views import read_listing_summaries
from homeledger.sources.warehouse import Warehouse
from homeledger.streaming.sink import build_exactly_once_writer
from homeledger.streaming.source import Delivery, drain_table


def land_continuously(records: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Ingest micro-batches of scraped records into the landing table. Stored fingerprints never expire or change."""
    return build_exactly_once_writer(
        records, warehouse, "land", lambda batch_df: land(warehouse, batch_df)
    )


def normalize_continuously(landed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Incrementally load the pending landing rows from each micro-batch into the warehouse."""
    return build_exactly_once_writer(
        pending_rows(landed),
        warehouse,
        "normalize",
        lambda batch_df: load_rows(warehouse, warehouse.stage(batch_df)),
    )


def stream_land_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliver: Delivery = drain_table,
) -> DataFrame:
    """Stream scraped records through ``land_continuously`` and return the updated landing table."""
    warehouse = Warehouse(spark, output_dir).start_from(data_dir, "raw_listings")
    existing_rows = warehouse.read("raw_listings")
    return landing_table(
        deliver(warehouse, data_dir, "scraped_listings", land_continuously),
        existing_rows,
    )


def stream_normalize(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliver: Delivery = drain_table,
) -> DataFrame:
    """Stream landing rows through ``normalize_continuously`` and return summaries of the new listings."""
    tables = (*DIMENSION_TABLES, "listings", "listing_history", "listing_images")
    warehouse = Warehouse(spark, output_dir).start_from(data_dir, *tables)
    existing_listings = warehouse.read("listings")
    listings = read_listing_summaries(
        deliver(warehouse, data_dir, "raw_listings", normalize_continuously)
    )
    return listings.join(existing_listings, "listing_id", "left_anti").select(
        LOADED_COLUMNS
    )
