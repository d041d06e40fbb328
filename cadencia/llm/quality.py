"""A quality classifier: regularised quadratic discriminant analysis of text statistics.

The features of high- and low-quality documents are each modelled as a Gaussian. As in Friedman,
"Regularized Discriminant Analysis" (1989), each class covariance is shrunk towards the pooled
covariance and a scaled identity matrix, which keeps it invertible even with very few examples.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, lit

from cadencia.functions.columns import unique_column_name
from cadencia.llm.gaussians import Gaussian, moment_sums, squared_mahalanobis
from cadencia.llm.text_statistics import FEATURES

CLASS_FEATURES = {**FEATURES, "length": "ln(n_words + 1) / 0.25"}
NUM_FEATURES = len(CLASS_FEATURES)
VECTOR = f"array({', '.join(CLASS_FEATURES.values())})"


@dataclass(frozen=True)
class QualityModel:
    """The fitted Gaussian for each label (0 or 1) present in the training data."""

    classes: dict[int, Gaussian]

    def log_odds(self, features_col: str) -> Column:
        """Return the log-odds of label 1 for a feature array, or the prior if a class is missing."""
        neg, pos = (self.classes.get(label) for label in (0, 1))
        prior = math.log(
            ((pos.rows if pos else 0) + 1) / ((neg.rows if neg else 0) + 1)
        )
        if not (neg and pos):
            return lit(prior)
        return prior + _log_density(pos, features_col) - _log_density(neg, features_col)


def fit_quality_model(
    examples: DataFrame,
    label: str = "quality",
    pooling: float = 0.02,
    sphering: float = 0.02,
) -> QualityModel:
    """Fit both classes in a single aggregation over `examples`, which must have text statistics.

    `pooling` and `sphering` are the shrinkage weights towards the pooled covariance and towards a
    scaled identity matrix with the same trace. Rows whose label is not 0 or 1 are ignored, and
    rows are not deduplicated.
    """
    class_moments = (
        examples.filter(col(label).isin(0, 1))
        .select(col(label).cast("int").alias("label"), expr(VECTOR).alias("vector"))
        .groupBy("label")
        .agg(moment_sums("vector", NUM_FEATURES))
    )
    classes = {
        value: Gaussian.from_moments(moments)
        for value, moments in class_moments.collect()
    }
    n_rows = sum(gaussian.rows for gaussian in classes.values())
    pooled_cov = sum(
        gaussian.rows / n_rows * gaussian.covariance for gaussian in classes.values()
    )

    def shrink_covariance(gaussian: Gaussian) -> Gaussian:
        blended_cov = (1 - pooling) * gaussian.covariance + pooling * pooled_cov
        # Adding 1 sets a variance floor for a class whose examples are all identical.
        spherical_cov = (sphering * np.trace(blended_cov) / NUM_FEATURES + 1) * np.eye(
            NUM_FEATURES
        )
        return replace(
            gaussian, covariance=(1 - sphering) * blended_cov + spherical_cov
        )

    return QualityModel(
        {value: shrink_covariance(gaussian) for value, gaussian in classes.items()}
    )


def score_quality(
    statistics: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `score`, the probability of label 1, and `predicted`, 1 if `score` >= `threshold`.

    `statistics` comes from `with_text_statistics`. Rows are scored independently, with all counts
    0 for a null or empty text. A model fitted on no examples scores 0.5. Identical rows get the
    same score, existing output columns are overwritten, and empty input returns no rows.
    """
    features_col = unique_column_name(statistics, "_vector")
    return (
        statistics.withColumn(features_col, expr(VECTOR))
        .withColumn("score", 1 / (1 + exp(-model.log_odds(features_col))))
        .withColumn("predicted", (col("score") >= threshold).cast("int"))
        .drop(features_col)
    )


def _log_density(gaussian: Gaussian, features_col: str) -> Column:
    """Return the Gaussian log density, up to an additive constant.

    The Cholesky factor is inverted once and embedded in the query plan as literals.
    """
    distance = squared_mahalanobis(
        features_col, NUM_FEATURES, (f"{factor!r}D" for factor in gaussian.whitening)
    )
    return -(distance + gaussian.log_determinant) / 2
