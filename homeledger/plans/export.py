"""Export the warehouse as one denormalized table that can be queried without joins."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.functions.text import fold_diacritics
from homeledger.operators.dimensions import with_member_names, with_location_names
from homeledger.operators.history import summarize_history
from homeledger.sources.files import SharedPath
from homeledger.sources.schemas import LOOKUP_DIMENSIONS
from homeledger.sources.scratch import new_folder
from homeledger.sources.tables import read_table, read_tables

EXPORT_COLUMNS = [
    *[
        "listing_id",
        "county",
        "city",
        *LOOKUP_DIMENSIONS,
        "area_m2",
        "floor",
        "price",
        "published_on",
    ],
    *["url", "platform", "rooms", "first_price", "status", "images"],
]

# Allowed characters and maximum length for directory names that are safe on any file system.
_PLAIN, _LONGEST_NAME = r"A-Za-z0-9 ,.\-", 80


def folder_name(county: Column) -> Column:
    """Return short, path-safe names unchanged. Sanitize and truncate others, appending a hash for uniqueness."""
    sanitized = F.left(
        F.regexp_replace(fold_diacritics(county), f"[^{_PLAIN}]", "_"),
        F.lit(_LONGEST_NAME),
    )
    hashed = F.concat(sanitized, F.lit("~"), F.left(F.sha2(county, 256), F.lit(16)))
    return F.when(
        county.rlike(rf"\A[{_PLAIN}]{{1,{_LONGEST_NAME}}}\z"), county
    ).otherwise(hashed)


def build_wide_listings(
    listings: DataFrame, landed: DataFrame, history: DataFrame, images: DataFrame
) -> DataFrame:
    """Return one row per denormalized listing, with its source, first price, status and ordered image URLs."""
    sortable_image = F.struct(
        F.col("position").isNull(), "position", "image_id", "image_url"
    )
    galleries = images.groupBy("listing_id").agg(
        F.sort_array(F.collect_list(sortable_image))["image_url"].alias("images")
    )
    return (
        listings.join(
            landed.select("fingerprint", "url", "platform", "rooms"),
            "fingerprint",
            "left",
        )
        .join(summarize_history(history), "listing_id", "left")
        .join(galleries, "listing_id", "left")
        .withColumn("images", F.coalesce("images", F.array()))
        .select(EXPORT_COLUMNS)
    )


def export_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the wide listings table partitioned by county, replacing any previous export.

    The export is written to a staging directory and then renamed to ``<output_dir>/listing_export``, so any Parquet
    reader sees each listing once. The previous export is kept under ``_exports`` as a backup.

    Partition directory names are sanitized, so the files also store the original name as ``county_name``.
    Rebalancing writes one file for a small county and spreads a large one across many tasks.
    """
    with_locations = with_location_names(
        *read_tables(spark, data_dir, "listings", "counties", "localities")
    )
    denormalized = with_member_names(
        with_locations, read_table(spark, data_dir, "lookups"), *LOOKUP_DIMENSIONS
    )
    wide = build_wide_listings(
        denormalized,
        *read_tables(
            spark, data_dir, "raw_listings", "listing_history", "listing_images"
        ),
    )
    output = wide.withColumns(
        {"county_name": F.col("county"), "county": folder_name(F.col("county"))}
    )

    root = output_dir or new_folder(spark, "output")
    staging_path = f"{root}/_exports/{uuid.uuid4().hex}"
    export_path = SharedPath(spark, f"{root}/listing_export")
    output.hint("rebalance", "county").write.parquet(staging_path, partitionBy="county")
    if export_path.exists():
        export_path.move_to(SharedPath(spark, f"{staging_path}-previous"))
    SharedPath(spark, staging_path).move_to(export_path)
    export = spark.read.schema(output.schema).parquet(export_path.uri())
    return export.withColumn("county", F.col("county_name")).select(EXPORT_COLUMNS)
