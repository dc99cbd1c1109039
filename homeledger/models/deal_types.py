"""Classify listings as sale or rent when the scraped page has no deal type."""

from datetime import date
from math import log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.functions.homes import classify_property_type
from homeledger.models.learning import (
    categorical_feature,
    clamp,
    fit_classifier,
    load_model,
    save_model,
    with_estimate,
)
from homeledger.sources.schemas import RENT, SALE
from homeledger.sources.store import TableStore
from homeledger.sources.tables import read_table

# Prices up to this value are placeholders for "price on request" and say nothing about the deal type.
PLACEHOLDER_PRICE = 10

# Roughly between rents and sale prices. Features are centred on these values only to help convergence.
_MIDDLE_PRICE, _MIDDLE_AREA = 5_000, 100

_MODEL = "deal_type_model"
_FEATURES = ("class", "level", "size", "is_token")


def _with_features(landed: DataFrame) -> DataFrame:
    deal_type = F.lower("deal_type")
    price = F.col("price")
    has_real_price = price > PLACEHOLDER_PRICE
    return landed.select(
        "fingerprint",
        "scraped_on",
        F.when(deal_type.isin(SALE, RENT), deal_type).alias("label"),
        classify_property_type(F.col("property_type")).alias("class"),
        clamp(F.when(has_real_price, F.ln(price) - log(_MIDDLE_PRICE)), 3.0).alias(
            "level"
        ),
        clamp(F.when(has_real_price, F.ln("area_m2") - log(_MIDDLE_AREA)), 1.5).alias(
            "size"
        ),
        categorical_feature(~has_real_price).alias("is_token"),
    )


def infer_deal_types(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: date = date(2025, 6, 1),
) -> DataFrame:
    """Predict the deal type of unlabelled raw listings from their price, area and property class.

    Labelled rows scraped on or after ``train_before`` are also scored, as the holdout set for the reported accuracy.
    """
    features_df = _with_features(read_table(spark, data_dir, "raw_listings"))
    label = F.col("label")
    sale_probability = F.col("estimate")
    is_training = label.isNotNull() & (F.col("scraped_on") < train_before)
    store = TableStore(spark, output_dir)
    with store.transaction():
        save_model(
            store,
            _MODEL,
            fit_classifier(features_df.filter(is_training), _FEATURES, label == SALE),
        )
        predictions = with_estimate(
            features_df.filter(~is_training), load_model(store, _MODEL)
        ).select(
            "fingerprint",
            label,
            F.when(sale_probability >= 0.5, SALE).otherwise(RENT).alias("predicted"),
            F.greatest(sale_probability, 1 - sale_probability).alias("confidence"),
        )
        published_df = store.publish("inferred_deal_types", predictions)
        store.report(
            _MODEL,
            held_out_accuracy=published_df.agg(
                F.avg((label == F.col("predicted")).cast("int"))
            ).first()[0],
        )
    return published_df
