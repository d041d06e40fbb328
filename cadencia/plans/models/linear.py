"""Linear models fitted with MLlib, stored as tables and scored with native column expressions."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exp, lit

from cadencia.operators.reshape import explode_rows
from cadencia.session import persisted

INTERCEPT = "(intercept)"

# A small L2 penalty keeps weights finite when features are constant or collinear.
RIDGE_PENALTY = 1e-4

Features = Mapping[str, Column]
Family = Literal["binomial", "gaussian"]


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per named feature, plus an intercept."""

    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Features, label: Column, family: Family
    ) -> "LinearModel":
        """Fit a logistic ('binomial') or least-squares ('gaussian') model in a few passes.

        Returns an intercept-only model if the input is empty or all labels are identical.
        """
        vector = array_to_vector(
            array(*[value.cast("double") for value in features.values()])
        )
        train_df = df.select(
            vector.alias("features"), label.cast("double").alias("label")
        )
        with persisted(train_df):
            min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
            if min_label == max_label:
                return cls(
                    {
                        INTERCEPT: _baseline_intercept(min_label, family),
                        **dict.fromkeys(features, 0.0),
                    }
                )
            model = GeneralizedLinearRegression(
                family=family, regParam=RIDGE_PENALTY
            ).fit(train_df)
        weights = [model.intercept, *model.coefficients.toArray().tolist()]
        return cls(dict(zip([INTERCEPT, *features], weights)))

    @classmethod
    def from_table(cls, table: DataFrame) -> "LinearModel":
        return cls({row.feature: row.weight for row in table.collect()})

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = (
            {"feature": name, "weight": weight} for name, weight in self.weights.items()
        )
        return spark.range(1, numPartitions=1).select(explode_rows(rows))

    def value(self, features: Features) -> Column:
        terms = (
            value.cast("double") * self.weights[name]
            for name, value in features.items()
        )
        return sum(terms, lit(self.weights[INTERCEPT]))

    def probability(self, features: Features) -> Column:
        return 1 / (1 + exp(-self.value(features)))


def _baseline_intercept(label: float | None, family: Family) -> float:
    """Return the intercept of a constant model that always predicts `label`."""
    if label is None:
        return 0.0
    if family == "binomial":
        return math.inf if label else -math.inf
    return label
