"""Find each listing's exact nearest neighbours by floor area, without a pairwise self-join within each peer group.

Peers are ranked by absolute area difference, then by id. Only the lowest few ids of each area can
therefore qualify, and only from the nearest few areas on either side. The ranking is computed once
per distinct area in a peer group and then joined back to the listings.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger.sources.tables import read_table

PEER_GROUP_KEYS = ["locality_id", "property_type_id", "deal_type_id"]


def find_closest_peers(listings: DataFrame, max_peers: int = 5) -> DataFrame:
    """Return up to ``max_peers`` ranked peers per listing, each with the price it implies for the listing."""
    area = F.col("area_m2")
    valid_listings = listings.filter((F.col("price") > 0) & (area > 0)).dropna(
        subset=PEER_GROUP_KEYS
    )
    area_keys = [*PEER_GROUP_KEYS, "area_m2"]

    # Keep one extra candidate, because a listing may appear in its own area's shortlist.
    shortlist_size = max_peers + 1
    candidates_by_area = (
        valid_listings.withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*area_keys).orderBy("listing_id")),
        )
        .filter(F.col("place") <= shortlist_size)
        .groupBy(*area_keys)
        .agg(
            F.collect_list(F.struct("listing_id", "area_m2", "price")).alias("leaders")
        )
    )

    def with_area_gap(peer: Column) -> Column:
        return F.struct(
            F.abs(peer["area_m2"] - area).alias("gap"), peer.alias("listing")
        )

    area_window = (
        Window.partitionBy(*PEER_GROUP_KEYS)
        .orderBy("area_m2")
        .rowsBetween(-max_peers, max_peers)
    )
    nearby_candidates = candidates_by_area.withColumn(
        "nearby", F.flatten(F.collect_list("leaders").over(area_window))
    )
    shortlist = F.slice(
        F.sort_array(F.transform("nearby", with_area_gap)), 1, shortlist_size
    )
    shortlists = nearby_candidates.select(*area_keys, shortlist.alias("shortlist"))

    other_listings = F.filter(
        "shortlist", lambda peer: peer["listing"]["listing_id"] != F.col("listing_id")
    )
    peers = valid_listings.join(shortlists, area_keys).select(
        "listing_id",
        area,
        F.posexplode(F.slice(other_listings, 1, max_peers)).alias("index", "peer"),
    )
    return peers.select(
        "listing_id",
        (F.col("index") + 1).alias("rank"),
        F.col("peer.listing.listing_id").alias("peer_id"),
        F.col("peer.gap").alias("area_gap"),
        F.col("peer.listing.price").alias("peer_price"),
        (F.col("peer.listing.price") / F.col("peer.listing.area_m2") * area).alias(
            "implied_price"
        ),
    )


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's five closest comparables in its locality, for benchmarking its price.

    Peers have the same property and deal type and are ranked by absolute area difference. ``implied_price`` is
    the listing's area multiplied by the peer's price per square metre.
    """
    return find_closest_peers(read_table(spark, data_dir, "listings"))
