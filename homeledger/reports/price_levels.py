"""Price reports by market: price ranges, unit prices, trends, rental yields and outliers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger.operators.history import summarize_history
from homeledger.operators.quantiles import Quantile, aggregate_with_quantiles, median
from homeledger.operators.skew import broadcast_if_small, join_summary
from homeledger.reports.markets import (
    MARKET_KEYS,
    read_listings_with_dimensions,
    with_unit_price,
)
from homeledger.sources.schemas import ACTIVE, RENT, SALE
from homeledger.sources.scratch import materialize
from homeledger.sources.tables import read_table

# Aggregation levels of the market summary, mapped to their grouping columns within each deal type.
SUMMARY_LEVELS = {
    "county_type": ("county", "property_type"),
    "county": ("county",),
    "type": ("property_type",),
    "total": (),
}

PERCENTILES = (5, 25, 50, 75, 95)

# A KLL sketch of this size has a normalized rank error of at most about 0.15%.
SKETCH_SIZE = 2_048

OUTLIER_FACTOR = 3
MIN_OUTLIER_MARKET_SIZE = 5


def summarize_markets(listings: DataFrame, history: DataFrame) -> DataFrame:
    """Compute listing counts and exact price statistics at each summary level, separately for each deal type."""
    active_flags = (
        history.filter(F.col("status") == ACTIVE)
        .select("listing_id", F.lit(True).alias("active"))
        .distinct()
    )
    grouping_sets = [
        F.struct(
            F.lit(level).alias("level"),
            *[
                (F.col(name) if name in group_cols else F.lit("all")).alias(name)
                for name in ("county", "property_type")
            ],
        )
        for level, group_cols in SUMMARY_LEVELS.items()
    ]
    # Materialize the counts per market and price so the joins run once, then roll up all levels from them.
    by_price = listings.join(active_flags, "listing_id", "left").groupBy(
        *MARKET_KEYS, "price"
    )
    counts = materialize(
        by_price.agg(F.count("*").alias("listings"), F.count("active").alias("active"))
    )
    level_counts = counts.select(
        "deal_type", "price", "listings", "active", F.inline(F.array(*grouping_sets))
    )
    keys = ["level", "deal_type", "county", "property_type"]
    return aggregate_with_quantiles(
        level_counts,
        keys,
        {"median_price": median("price")},
        F.sum("listings").alias("listings"),
        F.sum("active").alias("active_listings"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        copies=F.col("listings"),
    ).select(
        *keys, "listings", "active_listings", "min_price", "median_price", "max_price"
    )


def compute_median_unit_prices(
    priced_listings: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Return each group's listing count as ``listings`` and its exact median unit price as ``output_col``."""
    return aggregate_with_quantiles(
        priced_listings,
        keys,
        {output_col: median("unit_price")},
        F.count("*").alias("listings"),
    )


def compute_locality_quartiles(priced_listings: DataFrame) -> DataFrame:
    """Compute unit price quartiles per locality, property type and deal type, with no minimum group size."""
    keys = ["locality_id", "property_type", "deal_type", "county", "city"]
    quartiles = {
        f"p{percentile}": Quantile("unit_price", percentile / 100)
        for percentile in (25, 50, 75)
    }
    locality_stats = aggregate_with_quantiles(
        priced_listings, keys, quartiles, F.count("*").alias("listings")
    )
    county_medians = compute_median_unit_prices(
        priced_listings, MARKET_KEYS, "county_median"
    ).drop("listings")
    county_ratio = (F.col("p50") / F.col("county_median")).alias("county_ratio")
    return join_summary(locality_stats, county_medians, MARKET_KEYS).select(
        *locality_stats.columns, county_ratio
    )


def compute_monthly_medians(listings: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the median unit price per market and publication month, with its month-over-month ratio.

    Uses each listing's initial price so that later price cuts don't lower the publication month's median.
    """
    first_prices = summarize_history(history).select("listing_id", "first_price")
    published_listings = (
        listings.filter(F.col("published_on").isNotNull())
        .join(first_prices, "listing_id", "left")
        .withColumns(
            {
                "price": F.coalesce("first_price", "price"),
                "month": F.trunc("published_on", "month"),
            }
        )
    )
    monthly_medians = compute_median_unit_prices(
        with_unit_price(published_listings),
        [*MARKET_KEYS, "month"],
        "median_unit_price",
    )
    window = Window.partitionBy(*MARKET_KEYS).orderBy("month")
    median_price = F.col("median_unit_price")
    is_consecutive = F.lag("month").over(window) == F.add_months("month", -1)
    return monthly_medians.withColumn(
        "month_ratio",
        F.when(is_consecutive, median_price / F.lag(median_price).over(window)),
    )


def compute_gross_yields(priced_listings: DataFrame) -> DataFrame:
    """Compute gross annual yield per locality and property type from median sale and monthly rent unit prices."""
    keys = ["locality_id", "property_type"]
    deal_type_col = F.col("deal_type")
    medians = compute_median_unit_prices(
        priced_listings.filter(deal_type_col.isin(SALE, RENT)),
        [*keys, "deal_type"],
        "unit_price",
    )
    pivoted = medians.groupBy(*keys).agg(
        *[
            F.max(F.when(deal_type_col == deal_type, F.col(measure))).alias(
                f"{prefix}_{measure}"
            )
            for measure in ("listings", "unit_price")
            for prefix, deal_type in (("sale", SALE), ("rent", RENT))
        ]
    )
    return pivoted.dropna().withColumn(
        "gross_yield", 12 * F.col("rent_unit_price") / F.col("sale_unit_price")
    )


def find_unit_price_outliers(priced_listings: DataFrame) -> DataFrame:
    """Return listings whose unit price differs from the market median by more than a factor of ``OUTLIER_FACTOR``.

    The medians are materialized first so their size is known and they can be broadcast to avoid shuffling listings.
    """
    market_medians = compute_median_unit_prices(
        priced_listings, MARKET_KEYS, "market_median"
    ).filter(F.col("listings") >= MIN_OUTLIER_MARKET_SIZE)
    unit_price = F.col("unit_price")
    median_price = F.col("market_median")
    side = F.when(unit_price > median_price * OUTLIER_FACTOR, "high").when(
        unit_price < median_price / OUTLIER_FACTOR, "low"
    )
    with_medians = priced_listings.join(
        broadcast_if_small(materialize(market_medians)), MARKET_KEYS
    )
    return with_medians.select(
        "listing_id", *MARKET_KEYS, unit_price, median_price, side.alias("side")
    ).dropna(subset="side")


def estimate_price_quantiles(listings: DataFrame) -> DataFrame:
    """Estimate price quantiles using one mergeable KLL sketch per market.

    Unlike ``percentile_approx``, the sketch stores 64-bit prices without losing precision.
    """
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = F.kll_sketch_get_quantile_bigint(
        F.kll_sketch_agg_bigint("price", SKETCH_SIZE), F.lit(probabilities)
    )
    priced_listings = listings.filter(F.col("price") > 0)
    markets = priced_listings.groupBy(*MARKET_KEYS).agg(
        F.count("*").alias("listings"), quantiles.alias("prices")
    )
    by_percentile = F.explode(
        F.map_from_arrays(F.lit(list(PERCENTILES)), "prices")
    ).alias("percentile", "price")
    return markets.select(*MARKET_KEYS, "listings", by_percentile).select(
        *MARKET_KEYS, "percentile", "listings", "price"
    )


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listing counts and price ranges per deal type, county and property type, with subtotals.

    ``level`` indicates whether a row is grouped by county, property type, both or neither; rolled-up columns
    contain 'all'. Medians are exact, and ``active_listings`` counts listings with an active history row.
    """
    return summarize_markets(
        read_listings_with_dimensions(spark, data_dir, *MARKET_KEYS),
        read_table(spark, data_dir, "listing_history"),
    )


def locality_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each locality's exact quartiles of price per square metre and the ratio of its median to the county's.

    Returns one row per locality, property type and deal type. A ``county_ratio`` above 1 means the locality is
    more expensive than its county.
    """
    return compute_locality_quartiles(
        with_unit_price(
            read_listings_with_dimensions(spark, data_dir, *MARKET_KEYS, "city")
        )
    )


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each market's monthly median initial asking price per square metre and its month-over-month ratio.

    A market is a county, property type and deal type. ``month_ratio`` is null after a month without listings.
    """
    return compute_monthly_medians(
        read_listings_with_dimensions(spark, data_dir, *MARKET_KEYS),
        read_table(spark, data_dir, "listing_history"),
    )


def rental_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report annual median rent divided by median sale price, per square metre, for localities that have both."""
    return compute_gross_yields(
        with_unit_price(
            read_listings_with_dimensions(spark, data_dir, "property_type", "deal_type")
        )
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unit price outliers, which may indicate a wrong currency, a placeholder price or a misparsed area.

    An outlier is above three times or below a third of the median in a market with at least five listings.
    """
    return find_unit_price_outliers(
        with_unit_price(read_listings_with_dimensions(spark, data_dir, *MARKET_KEYS))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each market's price quantiles in a single pass with bounded memory.

    Returns one row per market and percentile. Every estimate is an actual listing price, and ``listings`` is exact.
    """
    return estimate_price_quantiles(
        read_listings_with_dimensions(spark, data_dir, *MARKET_KEYS)
    )
