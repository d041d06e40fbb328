"""Multivariate drift detection using a random forest classifier two-sample test.

The dependence between columns can change while their marginal distributions stay the same, e.g.
when long classes become the ones that people finish. A classifier trained to distinguish the two
periods detects this, and does no better than chance on held-out rows if there is no drift
(Lopez-Paz and Oquab, "Revisiting Classifier Two-Sample Tests", 2017).

Plays are first aggregated into cells, one per fold and combination of bins. The cell counts are
used as sample weights, so training covers every row while its cost depends only on the bins.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import combinations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from cadencia.functions.buckets import bin_index
from cadencia.operators.joins import broadcast_if_small, lookup_join, scalar_aggregate
from cadencia.operators.reshape import explode_rows
from cadencia.periods import LAUNCH_COMPARISON, Comparison
from cadencia.plans.monitoring.drift import DRIFT_BIN_EDGES, count_per_period
from cadencia.session import truncate_lineage, run_concurrently
from cadencia.sources.output import OutputFolder

RANDOM_FOREST_PARAMS = {
    "numTrees": 40,
    "maxDepth": 4,
    "featureSubsetStrategy": "onethird",
    "minWeightFractionPerNode": 0.002,
    # Each row represents all plays in a cell, so bootstrap sampling would drop entire cells.
    "bootstrap": False,
    "seed": 0,
}


def auc_alert_level(auc: Column) -> Column:
    """Map AUC to no, moderate or high drift. An AUC of 0.5 is chance; 1 is perfect separation."""
    return (
        when(auc < 0.55, "Ninguna")
        .when(auc < 0.65, "Moderada")
        .when(auc >= 0.65, "Alta")
    )


def joint_drift(
    plays: DataFrame,
    output_path: str,
    periods: Comparison = LAUNCH_COMPARISON,
    bin_edges: Mapping[str, Sequence[float]] = DRIFT_BIN_EDGES,
    folds: int = 5,
) -> DataFrame:
    """Return both periods' plays with their `current_probability` and overall `auc` and `alert`.

    Probabilities weight both periods equally and are predicted out of fold, by a model trained on
    no rows with the play's `event_id`. Missing values get their own bin. Writes three tables to
    `output_path`: the single-row `verdict`, the scored `cells`, and `relations`, which breaks the
    drift down by column pair.
    """
    if len(bin_edges) < 2:
        raise ValueError("Joint drift needs at least two columns.")
    fold = pmod(xxhash64("event_id"), folds).alias("fold")
    bin_cols = [
        zeroifnull(bin_index(name, bin_edges[name]) + 1).alias(name)
        for name in bin_edges
    ]
    binned = plays.filter(periods.covers()).select(
        "event_id", "event_date", fold, *bin_cols
    )
    cell_keys = ["fold", *bin_edges]
    cells = (
        count_per_period(binned, periods, *cell_keys)
        .repartition(1)
        .sortWithinPartitions(*cell_keys)
    )
    sizes = {name: len(bin_edges[name]) + 2 for name in bin_edges}
    score_fold = partial(_score_fold, truncate_lineage(cells), sizes)
    scored_folds = run_concurrently(
        plays.sparkSession, [partial(score_fold, n) for n in range(folds)]
    )
    with OutputFolder(plays.sparkSession, output_path).replace() as staging:
        cells = staging.write("cells", reduce(DataFrame.unionByName, scored_folds))
        auc_summary = staging.write("verdict", _compute_auc(cells))
        staging.write("relations", _compute_pairwise_drift(cells, list(bin_edges)))
    return lookup_join(binned, broadcast_if_small(cells), cell_keys).select(
        "event_id",
        periods.current.covers().alias("is_current"),
        "current_probability",
        *[
            scalar_aggregate(auc_summary, F.max(name)).alias(name)
            for name in auc_summary.columns
        ],
    )


def _score_fold(cells: DataFrame, sizes: Mapping[str, int], fold: int) -> DataFrame:
    """Score one fold's cells with a random forest trained on the other folds.

    Falls back to a probability of 0.5 if either period is missing from the training folds.
    """
    test_cells = cells.filter(col("fold") == fold)
    train_cells = cells.filter(col("fold") != fold)
    totals = train_cells.agg(
        *[F.sum(period).alias(period) for period in ("baseline", "current")]
    ).first()
    if not all(totals):
        return test_cells.withColumn("current_probability", lit(0.5))
    weighted_labels = explode_rows(
        {"label": float(label), "weight": col(period) * (sum(totals) / 2 / play_count)}
        for label, (period, play_count) in enumerate(totals.asDict().items())
    )
    train_df = (
        _with_features(train_cells, sizes)
        .select("features", weighted_labels)
        .filter("weight > 0")
    )
    classifier = RandomForestClassifier(weightCol="weight", **RANDOM_FOREST_PARAMS)
    probabilities = vector_to_array("probability")
    predictions = _fit_forest(classifier, train_df, max(sizes.values()) ** 2).transform(
        _with_features(test_cells, sizes)
    )
    return predictions.select(
        *cells.columns, probabilities[1].alias("current_probability")
    )


def _fit_forest(
    classifier: RandomForestClassifier, train_df: DataFrame, max_categories: int
):
    """Fit the random forest, replicating the training rows if there are too few.

    MLlib requires at least as many rows as a feature has categories. Replicating all rows equally
    does not affect the splits.
    """
    replica_index = explode(
        sequence(lit(1), lit(math.ceil(max_categories / train_df.count())))
    )
    return classifier.setMaxBins(max_categories).fit(
        train_df.select("*", replica_index)
    )


def _with_features(cells: DataFrame, sizes: Mapping[str, int]) -> DataFrame:
    """Add a `features` vector with one categorical feature per column and per column pair.

    A tree splits on one feature at a time. Without the feature crosses, drift that preserves both
    columns' marginal distributions would yield no information gain at the first split.
    """
    features = {(name,): col(name) for name in sizes}
    features |= {(a, b): col(a) * sizes[b] + col(b) for a, b in combinations(sizes, 2)}
    feature_names = [f"_feature_{i}" for i in range(len(features))]
    feature_cols = []
    for name, (source_cols, expr) in zip(feature_names, features.items()):
        nominal_attr = {
            "type": "nominal",
            "num_vals": math.prod(sizes[col_name] for col_name in source_cols),
        }
        feature_cols.append(
            expr.cast("double").alias(name, metadata={"ml_attr": nominal_attr})
        )
    assembler = VectorAssembler(inputCols=feature_names, outputCol="features")
    return assembler.transform(cells.select("*", *feature_cols))


def _compute_pairwise_drift(cells: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Compute the total variation distance between the periods for each column pair.

    `joint_change` compares the joint distributions. `relation_change` excludes the effect of
    marginal drift by comparing each period's residuals from independence.
    """
    pair_keys = ["column_name", "other_name"]
    proportions = []
    residuals = []
    for period in ("baseline", "current"):
        grand_total, row_total, column_total = (
            F.sum(period).over(Window.partitionBy(*pair_keys, *extra_keys))
            for extra_keys in ([], ["a"], ["b"])
        )
        proportions.append(try_divide(period, grand_total))
        residuals.append(
            proportions[-1]
            - try_divide(row_total, grand_total) * try_divide(column_total, grand_total)
        )
    metric_inputs = {"joint_change": proportions, "relation_change": residuals}
    column_pairs = explode_rows(
        {"column_name": a, "other_name": b, "a": col(a), "b": col(b)}
        for a, b in combinations(column_names, 2)
    )
    return (
        cells.select(column_pairs, "baseline", "current")
        .groupBy(*pair_keys, "a", "b")
        .agg(*[F.sum(period).alias(period) for period in ("baseline", "current")])
        .withColumns(
            {
                name: F.abs(current - baseline) / 2
                for name, (baseline, current) in metric_inputs.items()
            }
        )
        .groupBy(*pair_keys)
        .agg(*[F.sum(name).alias(name) for name in metric_inputs])
    )


def _compute_auc(cells: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC and alert level. There are no more distinct scores than cells."""
    baseline = col("baseline")
    current = col("current")
    baseline_ranked_below = (
        F.sum(baseline).over(Window.orderBy("current_probability")) - baseline / 2
    )
    return (
        cells.groupBy("current_probability")
        .agg(
            F.sum(baseline).cast("double").alias("baseline"),
            F.sum(current).alias("current"),
        )
        .withColumn("wins", current * baseline_ranked_below)
        .agg(try_divide(F.sum("wins"), F.sum(baseline) * F.sum(current)).alias("auc"))
        .withColumn("alert", auc_alert_level(col("auc")))
    )
