"""MLlib logistic regression and clustering on named numeric columns."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    struct,
)

from signalwatch.functions.totals import stddev_or_null
from signalwatch.tuning import cached

# Keep labels and probabilities this far from 0 and 1 so single-class data still has a finite fit.
_PROBABILITY_EPSILON = 1e-5
_RIDGE_PENALTY = 1e-4
_CLUSTERING_SEED = 7


def fit_logistic(
    df: DataFrame, features: Sequence[str], label_col: str
) -> GeneralizedLinearRegressionModel | None:
    """Fit a logistic regression of a 0/1 label on non-null features; return None for empty input.

    Rows with identical features are first aggregated into one weighted row, so with discrete
    features the solver iterates over a small table regardless of input size.
    """
    smoothed_label = (
        avg(col(label_col).cast("double")) * (1 - 2 * _PROBABILITY_EPSILON)
        + _PROBABILITY_EPSILON
    )
    weighted_df = df.groupBy(*features).agg(
        smoothed_label.alias("label"), count("*").alias("weight")
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=_RIDGE_PENALTY, tol=1e-3
    )
    with cached(
        weighted_df.withColumn(
            "features", _to_feature_vector([col(name) for name in features])
        )
    ) as training_df:
        return None if training_df.isEmpty() else estimator.fit(training_df)


def logistic_probability(
    model: GeneralizedLinearRegressionModel | None, features: Sequence[str]
) -> Column:
    """Return the predicted probability, strictly between 0 and 1, or null if there is no model."""
    if model is None:
        return lit(None).cast("double")
    terms = (
        col(name) * float(weight)
        for name, weight in zip(features, model.coefficients, strict=True)
    )
    probability = 1 / (1 + exp(-reduce(operator.add, terms, lit(model.intercept))))
    return least(
        greatest(probability, lit(_PROBABILITY_EPSILON)), lit(1 - _PROBABILITY_EPSILON)
    )


def with_clusters(
    df: DataFrame, features: Sequence[str], num_clusters: int, output_col: str
) -> DataFrame:
    """Add a k-means cluster id computed from the standardised features.

    Clusters are numbered by ascending mean of the first feature. The input is scanned several
    times, so pass a materialised or checkpointed DataFrame.
    """
    feature_stats = df.agg(
        *(struct(avg(name), stddev_or_null(name)) for name in features)
    ).first()
    if not any(std for _, std in feature_stats):
        return df.withColumn(output_col, lit(0).cast("long"))

    standardised_cols = [
        (col(feature) - mean) / std if std else lit(0.0)
        for feature, (mean, std) in zip(features, feature_stats, strict=True)
    ]
    features_df = df.withColumn("features", _to_feature_vector(standardised_cols))
    # MLlib fails if initialisation yields fewer than k centres.
    num_clusters = df.select(*features).distinct().limit(num_clusters).count()
    estimator = KMeans(
        k=num_clusters,
        initSteps=num_clusters,
        seed=_CLUSTERING_SEED,
        maxIter=100,
        tol=0.01,
    )
    predictions_df = estimator.fit(features_df).transform(features_df)
    cluster_means = predictions_df.groupBy("prediction").agg(avg(features[0])).collect()
    sorted_clusters = [
        cluster for cluster, _ in sorted(cluster_means, key=operator.itemgetter(1))
    ]
    rank = array_position(lit(sorted_clusters), col("prediction")) - 1
    return predictions_df.select(*df.columns, rank.alias(output_col))


def _to_feature_vector(cols: list[Column]) -> Column:
    return array_to_vector(array(*cols).cast("array<double>"))
