"""Jobs that run on stored ad texts, so cleaning rules can be rerun and inspected without the HTML."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.functions.numbers import parse_price
from homeledger.operators import cleaning
from homeledger.operators.cleaning import PHOTO_FILTERS, PhotoFilters
from homeledger.operators.pages import with_feed
from homeledger.operators.skew import repartition_if_small
from homeledger.plans.quarantine import REJECTED_ADS
from homeledger.session import run_concurrently
from homeledger.sources.schemas import LANDING_COLUMNS
from homeledger.sources.store import TableStore
from homeledger.sources.tables import read_table, read_tables


def _read_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    ad_texts, feeds = read_tables(spark, data_dir, "ad_texts", "feeds")
    return with_feed(ad_texts, feeds, "deal_type", "property_type")


def _deduplicate_ads(ads: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``text_id`` and ``columns``, then deduplicate, so only the required columns are shuffled."""
    return ads.select("text_id", *columns).distinct()


def _select_rejected_ads(ads: DataFrame) -> DataFrame:
    return ads.filter(F.col("reason").isNotNull()).select("text_id", "url", "reason")


def assemble_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    photo_filters: PhotoFilters = PHOTO_FILTERS,
) -> DataFrame:
    """Write either a complete listing record or a rejection reason for each ad.

    Records are not validated or merged at this stage: those missing a location or price, and those sharing a
    fingerprint, are all retained.
    """
    cleaned_ads = cleaning.clean_ads(
        repartition_if_small(_read_ads(spark, data_dir)), photo_filters
    )
    store = TableStore(spark, output_dir)
    with store.transaction():
        ads = store.stage(_deduplicate_ads(cleaned_ads, *LANDING_COLUMNS, "reason"))
        records, rejects = run_concurrently(
            spark,
            lambda: store.replace(
                "ad_records", ads.filter(F.col("reason").isNull()).drop("reason")
            ),
            lambda: store.replace(REJECTED_ADS, _select_rejected_ads(ads)),
        )
        store.report("assemble", records=records.count, rejected_ads=rejects.count)
    return records.rows


def reject_ads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ads rejected for an unknown feed, a missing location or a malformed attribute."""
    rejected = _select_rejected_ads(
        cleaning.with_reject_reason(_read_ads(spark, data_dir))
    )
    return TableStore(spark, output_dir).publish(REJECTED_ADS, rejected.distinct())


def clean_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's city and county, with the capital's sector names standardised."""
    return _deduplicate_ads(
        cleaning.with_location(_read_ads(spark, data_dir)), "city", "county"
    )


def classify_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each ad's deal type and property type from its breadcrumbs or its feed."""
    return _deduplicate_ads(
        cleaning.with_deal_and_property_types(_read_ads(spark, data_dir)),
        "deal_type",
        "property_type",
    )


def parse_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ad's displayed price as an integer, without currency conversion."""
    return _deduplicate_ads(
        read_table(spark, data_dir, "ad_texts"),
        parse_price(F.col("price_text")).alias("price"),
    )


def parse_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ad's area in whole square metres."""
    return _deduplicate_ads(cleaning.with_area(_read_ads(spark, data_dir)), "area_m2")


def parse_floors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ad's floor as a number or a name."""
    return _deduplicate_ads(cleaning.with_floor(_read_ads(spark, data_dir)), "floor")


def resolve_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each ad's room count from the most reliable source on its page."""
    return _deduplicate_ads(cleaning.with_rooms(_read_ads(spark, data_dir)), "rooms")


def parse_build_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ad's construction year and building period."""
    return _deduplicate_ads(
        cleaning.with_build_year(_read_ads(spark, data_dir)),
        "build_year",
        "build_period",
    )


def detect_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each ad's room layout from its attributes, amenities or full description."""
    return _deduplicate_ads(cleaning.with_layout(_read_ads(spark, data_dir)), "layout")


def gallery_images(
    spark: SparkSession, data_dir: str, photo_filters: PhotoFilters = PHOTO_FILTERS
) -> DataFrame:
    """Return the URLs of each ad's own photos, deduplicated and in page order, and their count."""
    ads = cleaning.with_photos(_read_ads(spark, data_dir), photo_filters)
    return _deduplicate_ads(ads, "image_urls", F.size("photos").alias("images"))
