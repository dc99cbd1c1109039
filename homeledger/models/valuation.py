"""Predict the typical asking price of a home with a model trained on listings."""

from datetime import date
from math import log
from typing import NamedTuple, Self

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.models.learning import (
    categorical_feature,
    clamp,
    fit_regression,
    load_model,
    save_model,
    with_estimate,
)
from homeledger.operators.quantiles import aggregate_with_quantiles, median
from homeledger.operators.skew import broadcast_if_small
from homeledger.reports.markets import with_unit_price
from homeledger.sources.scratch import materialize
from homeledger.sources.store import TableStore
from homeledger.sources.tables import read_tables

CATEGORY_KEYS = ["deal_type_id", "property_type_id"]

# Unit prices more than this factor from their category's median are treated as errors and excluded from training.
PLAUSIBLE_FACTOR = 3.5

_MODEL = "asking_price_model"
_BASELINE = "asking_price_baseline"
_ANY_CATEGORY = "any"
_FEATURES = (
    "kind",
    "county",
    "county_deal",
    "place",
    "storey",
    "period",
    "plan",
    "size",
    "years",
)


class Valuation(NamedTuple):
    """A baseline median unit price per deal type and property type, plus a regression for the premium over it.

    The log premium is a sum of county, locality, floor, age, layout, size and date effects.
    Ridge shrinkage lets a locality with few listings fall back on its county.
    """

    baseline: DataFrame
    premium: PipelineModel

    @classmethod
    def fit(cls, listings: DataFrame) -> Self:
        """Fit the baseline and the premium model. ``listings`` must include ``county_id``."""
        priced_df = with_unit_price(listings).withColumn(
            "day", F.unix_date("published_on")
        )
        category_df = priced_df.withColumn(
            "kind",
            F.explode(
                F.array(categorical_feature(*CATEGORY_KEYS), F.lit(_ANY_CATEGORY))
            ),
        )
        means = [
            F.avg(F.ln("area_m2")).alias("usual_size"),
            F.avg("day").alias("usual_day"),
        ]
        category_stats = aggregate_with_quantiles(
            category_df, ["kind"], {"usual_price": median("unit_price")}, *means
        )
        baseline = materialize(category_stats)
        train_df = _with_features(listings, baseline).withColumn(
            "premium", F.ln(F.try_divide("price", "baseline_price"))
        )
        inliers = train_df.filter(F.abs("premium") <= log(PLAUSIBLE_FACTOR)).select(
            *_FEATURES, "premium"
        )
        return cls(baseline, fit_regression(materialize(inliers), _FEATURES, "premium"))

    @classmethod
    def load(cls, store: TableStore) -> Self:
        return cls(store.read(_BASELINE), load_model(store, _MODEL))

    def save(self, store: TableStore) -> None:
        store.replace(_BASELINE, self.baseline)
        save_model(store, _MODEL, self.premium)

    def value(self, listings: DataFrame) -> DataFrame:
        """Add ``baseline_price`` and ``predicted_price`` without using the listings' own prices."""
        scored_df = with_estimate(_with_features(listings, self.baseline), self.premium)
        predicted_price = F.col("baseline_price") * F.exp(
            clamp(F.col("estimate"), log(PLAUSIBLE_FACTOR))
        )
        return scored_df.select(
            *listings.columns,
            "baseline_price",
            predicted_price.alias("predicted_price")
        )


def _with_features(listings: DataFrame, baseline: DataFrame) -> DataFrame:
    global_median = (
        baseline.filter(F.col("kind") == _ANY_CATEGORY)
        .select(F.max("usual_price"))
        .scalar()
    )
    return (
        listings.withColumn("kind", categorical_feature(*CATEGORY_KEYS))
        .join(broadcast_if_small(baseline), "kind", "left")
        .withColumns(
            {
                "baseline_price": F.coalesce("usual_price", global_median, F.lit(1.0))
                * F.col("area_m2"),
                "county": categorical_feature("county_id"),
                "county_deal": categorical_feature("county_id", "deal_type_id"),
                "place": categorical_feature("locality_id"),
                "storey": categorical_feature("floor"),
                "period": categorical_feature("build_period_id"),
                "plan": categorical_feature("layout_id"),
                "size": clamp(F.ln("area_m2") - F.col("usual_size"), 2.0),
                "years": clamp(
                    (F.unix_date("published_on") - F.col("usual_day")) / 365, 5.0
                ),
            }
        )
    )


def read_listings_with_location(spark: SparkSession, data_dir: str) -> DataFrame:
    listings, localities = read_tables(spark, data_dir, "listings", "localities")
    return listings.join(
        broadcast_if_small(localities.drop("city")), "locality_id", "left"
    )


def _median_error(estimate: str) -> Column:
    return F.percentile_approx(
        F.abs(F.col(estimate) - F.col("price")) / F.col("price"), 0.5
    )


def asking_price_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    value_from: date = date(2025, 5, 1),
) -> DataFrame:
    """Train on listings published before ``value_from`` and predict prices for those published on or after it.

    Save the model and report the median relative holdout error of both the model and the baseline.
    """
    listings = with_unit_price(read_listings_with_location(spark, data_dir)).dropna(
        subset=CATEGORY_KEYS
    )
    is_holdout = F.col("published_on") >= value_from
    valuation = Valuation.fit(listings.filter(~is_holdout))
    predictions = valuation.value(listings.filter(is_holdout))
    store = TableStore(spark, output_dir)
    with store.transaction():
        valuation.save(store)
        published_df = store.publish(
            "valuations",
            predictions.select(
                "listing_id", "price", "predicted_price", "baseline_price"
            ),
        )
        model_error, baseline_error = published_df.agg(
            *map(_median_error, ("predicted_price", "baseline_price"))
        ).first()
        store.report(_MODEL, held_out_error=model_error, baseline_error=baseline_error)
    return published_df.drop("baseline_price")
