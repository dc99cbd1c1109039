"""Reports that use shared photos to detect placeholder images, reposts and listings of the same home."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger.functions.lists import ordered_pairs
from homeledger.operators.components import connected_components
from homeledger.operators.skew import join_summary
from homeledger.sources.scratch import materialize
from homeledger.sources.tables import read_table, read_tables

# Images used by more listings than this are treated as logos or placeholders rather than photos of a home.
MAX_LISTINGS_PER_PHOTO = 10

# A frequent image makes up at least 1 / FREQUENCY_DENOMINATOR of all image rows and has at least MIN_FREQUENT_USES.
FREQUENCY_DENOMINATOR = 1_000
MIN_FREQUENT_USES = 5


def _filter_nonempty_urls(images: DataFrame) -> DataFrame:
    return images.filter(F.col("image_url") != "")


def count_frequent_images(images: DataFrame) -> DataFrame:
    """Find candidate frequent images with a heavy-hitter sketch, then count them exactly in a second scan.

    The sketch holds at most ``2 * FREQUENCY_DENOMINATOR`` URLs, which bounds the broadcast size, and has
    no false negatives. The long tail of rare URLs is never shuffled.
    """
    urls = _filter_nonempty_urls(images).select("image_url")
    sketch = urls.freqItems(["image_url"], support=1 / (2 * FREQUENCY_DENOMINATOR))
    candidate_urls = sketch.select(F.explode("image_url_freqItems").alias("image_url"))
    candidate_rows = urls.join(F.broadcast(candidate_urls), "image_url", "left_semi")
    counts = candidate_rows.groupBy("image_url").agg(F.count("*").alias("uses"))
    uses = F.col("uses")
    total = urls.select(F.count("*")).scalar()
    return counts.filter(
        (uses >= MIN_FREQUENT_USES) & (uses * FREQUENCY_DENOMINATOR >= total)
    )


def collect_listings_per_photo(images: DataFrame) -> DataFrame:
    """Return one row per photo with the sorted ``listing_ids`` that use it.

    One listing over the limit is enough to exclude an image, so rows are capped before aggregation to avoid
    collecting all of a placeholder's listings in one task.
    """
    image_window = Window.partitionBy("image_url").orderBy("listing_id")
    return (
        _filter_nonempty_urls(images)
        .select("image_url", "listing_id")
        .distinct()
        .withColumn("user", F.row_number().over(image_window))
        .filter(F.col("user") <= MAX_LISTINGS_PER_PHOTO + 1)
        .groupBy("image_url")
        .agg(F.sort_array(F.collect_list("listing_id")).alias("listing_ids"))
        .filter(F.size("listing_ids") <= MAX_LISTINGS_PER_PHOTO)
    )


def find_shared_photo_pairs(images: DataFrame) -> DataFrame:
    """Return listing pairs with their shared photo count and the Jaccard similarity of their photo sets."""
    groups = materialize(
        collect_listings_per_photo(images)
        .groupBy("listing_ids")
        .agg(F.count("*").alias("photos"))
    )
    pairs = (
        groups.select(
            "photos",
            F.inline(ordered_pairs(F.col("listing_ids"))).alias(
                "listing_1", "listing_2"
            ),
        )
        .groupBy("listing_1", "listing_2")
        .agg(F.sum("photos").alias("shared"))
    )
    photo_counts = (
        groups.select(F.explode("listing_ids").alias("listing_id"), "photos")
        .groupBy("listing_id")
        .sum("photos")
    )
    union_size = F.col("photos_1") + F.col("photos_2") - F.col("shared")
    # Hint a sort-merge join: both sides are exploded and far exceed the file sizes Spark uses to choose a broadcast.
    pair_stats = join_summary(
        pairs, photo_counts.toDF("listing_1", "photos_1").hint("merge"), ["listing_1"]
    )
    pair_stats = join_summary(
        pair_stats,
        photo_counts.toDF("listing_2", "photos_2").hint("merge"),
        ["listing_2"],
    )
    return pair_stats.select(
        *pairs.columns, (F.col("shared") / union_size).alias("jaccard")
    )


def cluster_listings(
    listings: DataFrame, landed: DataFrame, images: DataFrame
) -> DataFrame:
    """Label each listing with the minimum listing ID and the size of its connected component.

    Listings with the same match key (URL, fingerprint or photo) are linked to the group's lowest ID rather
    than pairwise, so there is at most one edge per match key row.
    """
    listing_sources = listings.filter(F.col("fingerprint").isNotNull()).join(
        landed, "fingerprint", "left"
    )
    # Listings with the same fingerprint share a URL, so the fingerprint is only needed when the URL is null.
    ad_key = F.coalesce(
        F.concat(F.lit("url "), "url"), F.concat(F.lit("fingerprint "), "fingerprint")
    )
    shared_photos = (
        collect_listings_per_photo(images)
        .filter(F.size("listing_ids") > 1)
        .select(
            F.concat(F.lit("photo "), "image_url").alias("trait"),
            F.explode("listing_ids").alias("listing_id"),
        )
        .join(listings, "listing_id", "left_semi")
    )
    match_keys = materialize(
        listing_sources.select(ad_key.alias("trait"), "listing_id").unionByName(
            shared_photos
        )
    )
    key_stats = match_keys.groupBy("trait").agg(
        F.min("listing_id").alias("source"), F.count("*").alias("sharers")
    )
    edges = join_summary(match_keys, key_stats.filter(F.col("sharers") > 1), ["trait"])
    members = materialize(
        connected_components(
            edges.select("source", F.col("listing_id").alias("target"))
        )
    )

    clusters = members.groupBy("component").agg(
        F.min("vertex").alias("lowest"), F.count("*").alias("size")
    )
    assignments = join_summary(members, clusters, ["component"]).withColumnRenamed(
        "vertex", "listing_id"
    )
    return listings.join(assignments, "listing_id", "left").select(
        "listing_id",
        F.coalesce("lowest", "listing_id").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def frequent_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report image URLs that are frequent enough to be considered placeholders or logos.

    A URL is included if it makes up at least 0.1% of all image rows and appears at least five times. ``uses``
    is an exact count.
    """
    return count_frequent_images(read_table(spark, data_dir, "listing_images"))


def shared_photo_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listing pairs that share photos, which suggests a repost missed by fingerprint deduplication.

    Images used by more than ten listings are excluded. ``jaccard`` is 1 when both listings have identical
    photo sets.
    """
    return find_shared_photo_pairs(read_table(spark, data_dir, "listing_images"))


def same_home_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings that are transitively linked by fingerprint, URL or photo.

    Returns one row per listing, including singleton clusters. ``cluster_id`` is the lowest listing ID in the
    cluster.
    """
    return cluster_listings(
        *read_tables(spark, data_dir, "listings", "raw_listings", "listing_images")
    )
