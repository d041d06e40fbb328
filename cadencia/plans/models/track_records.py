"""Target encoding: the mean residual of each viewer, title or version.

Encodes a high-cardinality ID as one numeric feature for a linear model. Encodings are smoothed
with `prior` pseudo-observations at the global mean, so an unseen ID is encoded as zero.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, zeroifnull

from cadencia.operators.joins import lookup_join, scalar_aggregate
from cadencia.sources.output import Draft, Snapshot


def with_residual(examples: DataFrame, target: Column) -> DataFrame:
    """Add the residual column `surplus`: the target minus its global mean."""
    return examples.withColumn(
        "surplus", target - scalar_aggregate(examples, avg(target))
    )


def save_target_encodings(
    examples: DataFrame, priors: Mapping[str, float], draft: Draft
) -> None:
    """Write a `<key>_record` table for each key. `examples` must have a `surplus` column."""

    def aggregate_residuals(key: str) -> DataFrame:
        agg_exprs = [
            count("*").alias(f"{key}_examples"),
            F.sum("surplus").alias(f"{key}_surplus"),
        ]
        return examples.filter(col(key).isNotNull()).groupBy(key).agg(*agg_exprs)

    draft.write_all(
        {f"{key}_record": partial(aggregate_residuals, key) for key in priors}
    )


def with_target_encodings(
    df: DataFrame,
    priors: Mapping[str, float],
    model: Snapshot,
    leave_out_own: bool = False,
) -> DataFrame:
    """Add the saved target encoding of each key as `<key>_record`.

    Set `leave_out_own` on training data for leave-one-out encoding, which avoids target leakage.
    """
    excluded_count, excluded_residual = (1, col("surplus")) if leave_out_own else (0, 0)
    for key, prior in priors.items():
        residual_sum = col(f"{key}_surplus") - excluded_residual
        example_count = col(f"{key}_examples") - excluded_count
        df = (
            lookup_join(df, model.read(f"{key}_record"), [key], "left")
            .withColumn(
                f"{key}_record", zeroifnull(residual_sum / (example_count + prior))
            )
            .drop(f"{key}_surplus", f"{key}_examples")
        )
    return df
