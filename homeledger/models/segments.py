"""Cluster localities into market segments with k-means."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.functions.homes import FLAT
from homeledger.operators.quantiles import aggregate_with_quantiles, median
from homeledger.reports.markets import read_listings_with_dimensions, with_unit_price
from homeledger.sources.schemas import SALE
from homeledger.sources.scratch import materialize

_MEASURES = ("median_unit_price", "median_area", "listings")


def segment_localities(priced_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster localities on the standardised logarithms of price, size and supply. Segment 0 is the cheapest."""
    medians = {
        "median_unit_price": median("unit_price"),
        "median_area": median("area_m2"),
    }
    localities = materialize(
        aggregate_with_quantiles(
            priced_df, ["locality_id"], medians, F.count("*").alias("listings")
        )
    )
    if localities.isEmpty():
        return localities.withColumn("segment", F.lit(0))
    features_df = localities.withColumn(
        "logarithms", array_to_vector(F.array(*map(F.ln, _MEASURES)))
    )
    scaler = StandardScaler(withMean=True, inputCol="logarithms", outputCol="features")
    model = Pipeline(stages=[scaler, KMeans(k=num_segments, maxIter=100, seed=1)]).fit(
        features_df
    )
    centroid_prices = [centroid[0] for centroid in model.stages[-1].clusterCenters()]
    clusters_by_price = sorted(
        range(len(centroid_prices)), key=centroid_prices.__getitem__
    )
    segment = F.array_position(F.lit(clusters_by_price), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *localities.columns, segment.cast("int").alias("segment")
    )


def locality_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group localities into five segments by the price, size and supply of their flats for sale."""
    listings = read_listings_with_dimensions(
        spark, data_dir, "property_type", "deal_type"
    )
    flats_for_sale = listings.filter(
        (F.col("property_type") == FLAT) & (F.col("deal_type") == SALE)
    )
    return segment_localities(with_unit_price(flats_for_sale))
