"""Predict the probability that a new listing is delisted early, using only data known at publication."""

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.models.learning import (
    categorical_feature,
    clamp,
    fit_classifier,
    load_model,
    save_model,
    with_estimate,
)
from homeledger.models.valuation import Valuation, read_listings_with_location
from homeledger.operators.history import summarize_history
from homeledger.sources.scratch import materialize
from homeledger.sources.store import TableStore
from homeledger.sources.tables import read_table

EARLY_EXIT_DAYS = 30

_MODEL = "early_exit_model"
_FEATURES = ("deal", "type", "markup")


def get_listings_at_publication(listings: DataFrame, history: DataFrame) -> DataFrame:
    """Return listings that have history, with their initial price and an ``exited`` label for early delisting."""
    exited = F.coalesce(
        F.datediff("first_gone_on", "published_on") <= EARLY_EXIT_DAYS, F.lit(False)
    )
    joined_df = listings.join(summarize_history(history), "listing_id").withColumn(
        "price", F.col("first_price")
    )
    return joined_df.select(*listings.columns, exited.alias("exited"))


def _with_features(listings: DataFrame, valuation: Valuation) -> DataFrame:
    """Build the deal type, property type and price markup features.

    Rentals are delisted sooner than sales, and underpriced homes sooner than those priced above their valuation.
    """
    markup = F.ln(F.try_divide("price", "predicted_price"))
    return valuation.value(listings).select(
        "listing_id",
        "exited",
        categorical_feature("deal_type_id").alias("deal"),
        categorical_feature("property_type_id").alias("type"),
        # A price more than a factor of e from the valuation indicates a parsing error rather than a real markup.
        clamp(F.when(F.abs(markup) <= 1, 4 * markup), 2.0).alias("markup"),
    )


def compute_holdout_metrics(scored_df: DataFrame) -> dict[str, float | None]:
    """Return the ROC AUC (None unless both classes occur), mean predicted probability and observed exit rate."""
    outcomes = scored_df.select(
        F.col("exited").cast("double").alias("label"), "probability"
    )
    exit_rate, mean_probability = outcomes.agg(
        F.avg("label"), F.avg("probability")
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = None if exit_rate in (None, 0, 1) else evaluator.evaluate(outcomes)
    return {
        "area_under_roc": auc,
        "mean_probability": mean_probability,
        "exit_share": exit_rate,
    }


def early_exit_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: date = date(2025, 3, 1),
    score_between: tuple[date, date] = (date(2025, 4, 1), date(2025, 5, 31)),
) -> DataFrame:
    """Train a classifier for delisting within 30 days on earlier listings, then score and evaluate later ones.

    The one-month gap between the two periods ensures that every training label is known before scoring starts.
    """
    history = read_table(spark, data_dir, "listing_history")
    listings = materialize(
        get_listings_at_publication(
            read_listings_with_location(spark, data_dir), history
        )
    )
    published_on = F.col("published_on")
    train_df = listings.filter(published_on < train_before)
    holdout_df = listings.filter(published_on.between(*score_between))
    valuation = Valuation.fit(train_df)
    model = fit_classifier(
        materialize(_with_features(train_df, valuation)), _FEATURES, F.col("exited")
    )
    store = TableStore(spark, output_dir)
    with store.transaction():
        valuation.save(store)
        save_model(store, _MODEL, model)
        scored_df = with_estimate(
            _with_features(holdout_df, valuation), load_model(store, _MODEL)
        )
        predictions = scored_df.select(
            "listing_id", "exited", F.col("estimate").alias("probability")
        )
        published_df = store.publish("exit_chances", predictions)
        store.report(_MODEL, **compute_holdout_metrics(published_df))
    return published_df
