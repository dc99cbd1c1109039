"""Report on the hosts that serve each portal's gallery images, used to tune the photo filters for a crawl."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.operators.cleaning import PHOTO_FILTERS, PhotoFilters, is_listing_photo
from homeledger.operators.pages import extract_detail_texts
from homeledger.operators.portals import PORTAL_A, PORTAL_B, PORTAL_C, PORTALS
from homeledger.plans.scraping import read_crawl

# Candidate filters to evaluate when the caller provides none.
TRIAL_PHOTO_FILTERS: PhotoFilters = {
    PORTAL_A: [["img.adcdn.example/f/"]],
    PORTAL_B: [["homecdn.example", "gallery-main"], ["alt.example"]],
    PORTAL_C: [["img.adcdn.example"], ["pix.homecdn.example"]],
}


def photo_hosts(
    spark: SparkSession, data_dir: str, photo_tests: PhotoFilters = TRIAL_PHOTO_FILTERS
) -> DataFrame:
    """Count ads and images per portal and host, and how many images pass ``photo_tests`` versus the default filters.

    Images without an ``http://`` or ``https://`` URL are grouped under an empty host.
    """

    def count_matching_images(filters: PhotoFilters) -> Column:
        return F.count_distinct(
            F.when(is_listing_photo(F.col("src"), filters), F.col("src"))
        )

    ads = extract_detail_texts(*read_crawl(spark, data_dir), *PORTALS)
    images = ads.select(
        "platform", "url", F.explode(F.array_remove("image_srcs", "")).alias("src")
    )
    host = F.lower(F.regexp_extract("src", r"\Ahttps?://([^/?#]*)", 1)).alias("host")
    return images.groupBy("platform", host).agg(
        F.count_distinct("url").alias("ads"),
        F.count_distinct("src").alias("images"),
        count_matching_images(photo_tests).alias("kept"),
        count_matching_images(PHOTO_FILTERS).alias("kept_by_default"),
    )
