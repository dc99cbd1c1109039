"""Build listings, initial history rows and image rows from pending landing rows.

Each builder returns only the missing rows, before surrogate ids are assigned, so loading is
idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.operators.dimensions import standardize, with_dimension_ids
from homeledger.operators.keys import filter_new_rows, filter_by_batch_keys
from homeledger.sources.schemas import ACTIVE


def pending_rows(landed: DataFrame) -> DataFrame:
    return landed.filter(~F.col("processed"))


def build_new_listings(
    pending: DataFrame,
    listings: DataFrame,
    counties: DataFrame,
    localities: DataFrame,
    lookups: DataFrame,
) -> DataFrame:
    """Build a listing for each pending row with a new fingerprint. The dimensions must be loaded first."""
    new_rows = filter_new_rows(pending, listings, ["fingerprint"])
    with_ids = with_dimension_ids(standardize(new_rows), counties, localities, lookups)
    return with_ids.withColumnRenamed("scraped_on", "published_on")


def get_listings_for_pending_rows(pending: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each listing that matches a pending row, with its price, start date and the row's image_urls."""
    pending_fields = pending.select("fingerprint", "scraped_on", "image_urls")
    return listings.join(pending_fields, "fingerprint").select(
        "listing_id",
        "fingerprint",
        "price",
        F.coalesce("published_on", "scraped_on").alias("since"),
        "image_urls",
    )


def build_initial_history(loaded_listings: DataFrame, history: DataFrame) -> DataFrame:
    """Build an open period for each listing from ``get_listings_for_pending_rows`` that has no history."""
    return filter_new_rows(loaded_listings, history, ["listing_id"]).select(
        "listing_id",
        "price",
        F.lit(ACTIVE).alias("status"),
        F.col("since").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
    )


def build_new_images(loaded_listings: DataFrame, images: DataFrame) -> DataFrame:
    """Explode image_urls and return the URLs not yet stored for each listing, with their original positions."""
    with_images = loaded_listings.filter(F.col("image_urls") != "")
    exploded = with_images.select(
        "listing_id",
        F.posexplode(F.split("image_urls", ";")).alias("position", "image_url"),
    )
    stored = (
        filter_by_batch_keys(images, with_images, ["listing_id"])
        .select("listing_id", "image_url")
        .distinct()
    )
    return exploded.join(stored, ["listing_id", "image_url"], "left_anti")


def flag_processed(landed: DataFrame, listings: DataFrame) -> DataFrame:
    """Set ``processed`` on the landing rows whose fingerprint has a listing; the others keep their flag.

    Unmatched rows are found using only the key column. After a load there are none, so the full-row join is skipped.
    """
    unmatched_keys = filter_new_rows(
        pending_rows(landed).select("fingerprint"), listings, ["fingerprint"]
    )
    if unmatched_keys.isEmpty():
        return landed.withColumn("processed", F.lit(True))
    flagged = landed.join(
        unmatched_keys.withColumn("unlisted", F.lit(True)), "fingerprint", "left"
    )
    return flagged.withColumn("processed", F.col("unlisted").isNull()).select(
        landed.columns
    )
