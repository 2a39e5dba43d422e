"""Deterministic logistic regression, with prior examples so it fits even without training data."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.workspace import materialize

# A synthetic training example that encodes a prior: (feature values, label).
PriorExample = tuple[Sequence[float], bool]


def fit_logistic(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    prior: Sequence[PriorExample],
) -> LogisticRegressionModel:
    """Fit a logistic regression for a boolean label on non-null features.

    Identical examples are aggregated into one row weighted by their count. The ``prior`` examples
    must include both labels; they determine the fit without data and are outweighed as data grows.
    """
    feature_array = F.array(*(feature.cast("double") for feature in features))
    weighted = examples.groupBy(
        feature_array.alias("point"), label.alias("label")
    ).count()
    prior_rows = [
        {"point": [*map(float, point)], "label": y, "count": 1} for point, y in prior
    ]
    prior_examples = examples.sparkSession.createDataFrame(
        pa.Table.from_pylist(prior_rows)
    )
    # A fixed row order makes the floating-point sums, and therefore the model, deterministic.
    ordered = (
        weighted.unionByName(prior_examples)
        .repartition("point")
        .sortWithinPartitions(weighted.columns)
    )
    training = materialize(ordered, "examples").select(
        array_to_vector("point").alias("features"),
        F.col("label").cast("double"),
        "count",
    )
    return LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(training)


def predict_probability(
    model: LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    """Return the positive-class probability as a native expression that supports Spark codegen."""
    terms = zip(model.coefficients, features, strict=True)
    margin = sum(
        (float(w) * x.cast("double") for w, x in terms), F.lit(model.intercept)
    )
    return 1 / (1 + F.exp(-margin))
