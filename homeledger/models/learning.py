"""Shared helpers to train, apply and persist regularised linear models over hashed features."""

import uuid
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.sources.store import TableStore

# Feature hashing keeps the model size fixed regardless of cardinality, and handles unseen categories.
NUM_HASH_FEATURES = 2**15

# Regularisation strength: each weight shrinks towards zero about as much as it would with this many neutral rows.
PRIOR_ROWS = 1.0

_SOLVER_PARAMS = {"standardization": False, "maxIter": 20, "tol": 1e-5}


def clamp(value: Column, limit: float) -> Column:
    """Clamp a feature to ``[-limit, limit]`` so that a single outlier can't distort the fit. Nulls become 0."""
    return F.greatest(
        F.least(F.coalesce(value, F.lit(0.0)), F.lit(limit)), F.lit(-limit)
    )


def categorical_feature(*columns: str | Column) -> Column:
    """Combine columns into one categorical feature, treating null as a distinct value."""
    return F.struct(*columns).cast("string")


def fit_regression(
    train_df: DataFrame, feature_cols: Sequence[str], target: str
) -> PipelineModel:
    """Fit a ridge regression. String features are categorical; with no training rows the model always predicts 0."""
    estimator = LinearRegression(
        labelCol=target, predictionCol="estimate", solver="l-bfgs", **_SOLVER_PARAMS
    )
    return _fit_pipeline(estimator, train_df, feature_cols, 0.0)


def fit_classifier(
    train_df: DataFrame, feature_cols: Sequence[str], target: Column
) -> PipelineModel:
    """Fit a logistic regression for ``target``. With no training rows the predicted probability is always 0.5."""
    estimator = LogisticRegression(
        labelCol="target", family="binomial", probabilityCol="chances", **_SOLVER_PARAMS
    )
    return _fit_pipeline(
        estimator,
        train_df.withColumn("target", target.cast("double")),
        feature_cols,
        0.5,
    )


def _fit_pipeline(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    feature_cols: Sequence[str],
    default: float,
) -> PipelineModel:
    row_count = train_df.count()
    if row_count == 0:
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, {default}D AS estimate FROM __THIS__"
                )
            ]
        )
    hasher = FeatureHasher(
        numFeatures=NUM_HASH_FEATURES,
        inputCols=list(feature_cols),
        outputCol="features",
    )
    return Pipeline(stages=[hasher, estimator.setRegParam(PRIOR_ROWS / row_count)]).fit(
        train_df
    )


def with_estimate(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add an ``estimate`` column: a regression's prediction or a classifier's positive-class probability."""
    scored_df = model.transform(df)
    estimate = (
        vector_to_array(F.col("chances"))[1]
        if "chances" in scored_df.columns
        else F.col("estimate")
    )
    return scored_df.select(*df.columns, estimate.alias("estimate"))


def save_model(store: TableStore, name: str, model: PipelineModel) -> None:
    """Save a model in the open transaction. On commit, it replaces any previous model with the same name."""
    model_dir = f"{name}/{uuid.uuid4().hex}"
    model.save(f"{store.root}/{model_dir}")
    store.marks[name] = model_dir


def load_model(store: TableStore, name: str) -> PipelineModel:
    """Load a saved model. Use it for scoring: a freshly fitted classifier serialises its session into every task."""
    return PipelineModel.load(f"{store.root}/{store.marks[name]}")
