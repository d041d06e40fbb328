"""Quality rules that flag documents whose statistics are outliers for their language and source.

Each group is modelled by its minimum covariance determinant (MCD) estimate: the mean and
covariance of its most concentrated half, which is robust to outliers. That half is found with the
concentration steps of Rousseeuw and Van Driessen (1999), initialized at the median.

Each step is a single aggregation over the feature vectors of all groups. Moments are summed in
narrow distance bands, so the nearest half is selected without sorting or collecting any group.
Models are stored in a DataFrame because there can be as many sources as there are websites.

Estimates from few documents are unreliable, so each source estimate is shrunk towards its language
estimate, and that towards the global one. Smaller groups are shrunk more.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    lit,
    log2,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    xxhash64,
)

from cadencia.functions.columns import unique_column_name
from cadencia.llm.batches import BatchIterator, map_batches
from cadencia.llm.gaussians import (
    Gaussian,
    chi_square_quantile,
    moment_sums,
    squared_mahalanobis,
)
from cadencia.llm.text_statistics import FEATURES
from cadencia.operators.joins import broadcast_if_small, lookup_join, scalar_aggregate
from cadencia.session import truncate_lineage

GROUP_COLUMNS = ("lang", "source")
GLOBAL_GROUP = "{}"
NUM_FEATURES = len(FEATURES)
FEATURE_VECTOR_SQL = f"array({', '.join(FEATURES.values())})"

# Number of bands per doubling of the squared distance.
DISTANCE_BANDS = 4

ESTIMATE_SCHEMA = (
    "group string, whitening array<double>, log_determinant double, gain double, "
    "moments array<double>"
)

# Maps per-band vector counts and distances to the fraction of each band to keep.
SelectionFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


def fails_base_rules() -> Column:
    """Flag documents with fewer than 20 words or over 30% of their words in repeated passages."""
    return expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")


def fit_robust_models(
    statistics: DataFrame,
    by: Sequence[str] = GROUP_COLUMNS,
    shrinkage_rows: int = 20,
    max_steps: int = 30,
    tolerance: float = 0.05,
) -> DataFrame:
    """Fit a reweighted MCD estimate for each `group` from all its rows that pass the base rules.

    `statistics` is the output of `with_text_statistics`. Groups are fitted for every prefix of
    `by`, including the global group. A group's estimate from n vectors has weight n^2, against
    `shrinkage_rows`^2 for its parent's. Vectors are deduplicated so that a heavily duplicated text
    cannot become the most concentrated half. Null is a valid group value. Iteration stops when no
    log-determinant decreases by more than `tolerance`; `converged` is false for groups that still
    exceed it after `max_steps`.
    """
    distinct_vectors = truncate_lineage(
        statistics.filter(~fails_base_rules())
        .select(
            array(*_group_keys(by)).alias("groups"),
            expr(FEATURE_VECTOR_SQL).alias("vector"),
        )
        .distinct()
    )
    vectors = distinct_vectors.select(explode("groups").alias("group"), "vector")
    # Range partitioning puts few groups in each task, which keeps each step's shuffle small.
    # Large groups still span many tasks.
    vectors = truncate_lineage(vectors.repartitionByRange("group", xxhash64("vector")))
    models = _refit(vectors, _init_median_models(vectors), _select_nearest_half)
    for _ in range(max_steps - 1):
        if models.filter(col("gain") > tolerance).isEmpty():
            break
        models = _refit(vectors, models, _select_nearest_half)
    convergence_flags = models.select(
        "group", (col("gain") <= tolerance).alias("converged")
    )
    shrunk_models = _shrink_estimates(
        _refit(vectors, models, _select_inliers), distinct_vectors, shrinkage_rows
    )
    return broadcast_if_small(shrunk_models.join(convergence_flags, "group"))


def apply_quality_rules(
    statistics: DataFrame,
    models: DataFrame,
    by: Sequence[str] = GROUP_COLUMNS,
    max_distance: float = 8.0,
) -> DataFrame:
    """Add `base_failed`, the Mahalanobis `distance` from the row's group, and a `kept` flag.

    Rows from an unseen source fall back to the language model, then to the global model. If there
    is no model, the distance is null and only the base rules apply. Null and empty texts fail the
    base rules. Identical rows get identical results, existing columns with the output names are
    overwritten, and empty input gives empty output.

    Text statistics have heavier tails than a normal distribution, under which one row in ten
    billion would exceed the default `max_distance`.
    """
    prefix = unique_column_name(statistics, "_model")
    temp_cols = [
        unique_column_name(statistics, f"{prefix}_{index}")
        for index in range(len(by) + 2)
    ]
    vector_col, whitening_col, *model_cols = temp_cols
    joined = statistics
    for model_col, group_key in zip(model_cols, _group_keys(by)):
        model_lookup = models.select(struct("group", "whitening").alias(model_col))
        joined = joined.join(model_lookup, group_key == col(model_col)["group"], "left")
    global_whitening = scalar_aggregate(
        models.filter(col("group") == GLOBAL_GROUP), F.max("whitening")
    )
    whitening = coalesce(
        *[col(model_col)["whitening"] for model_col in model_cols], global_whitening
    )
    is_outlier = coalesce(col("distance") > max_distance, lit(False))
    return (
        joined.withColumns(
            {vector_col: expr(FEATURE_VECTOR_SQL), whitening_col: whitening}
        )
        .withColumn("base_failed", fails_base_rules())
        .withColumn("distance", sqrt(_squared_distance(vector_col, whitening_col)))
        .withColumn("kept", ~col("base_failed") & ~is_outlier)
        .drop(*temp_cols)
    )


def _group_keys(by: Sequence[str]) -> list[Column]:
    """Return a row's JSON group keys, ordered from most specific to global."""
    options = {"ignoreNullFields": "false"}
    prefix_keys = [
        to_json(struct(*by[:depth]), options) for depth in range(len(by), 0, -1)
    ]
    return [*prefix_keys, lit(GLOBAL_GROUP)]


def _squared_distance(vector_col: str, whitening_col: str) -> Column:
    return squared_mahalanobis(
        vector_col, NUM_FEATURES, (f"{whitening_col}[{index}]" for index in count())
    )


def _init_median_models(vectors: DataFrame) -> DataFrame:
    """Initialize each group's model at its median, with identity covariance.

    Rounding limits the number of distinct values the median aggregate must buffer.
    """
    coefficients = []
    for axis in range(NUM_FEATURES):
        coefficients += [
            f"-median(rint(vector[{axis}] * 10)) / 10",
            *["0D"] * axis,
            "1D",
        ]
    return broadcast_if_small(
        vectors.groupBy("group")
        .agg(expr(f"array({', '.join(coefficients)})").alias("whitening"))
        .select("group", "whitening", lit(float("inf")).alias("log_determinant"))
    )


def _refit(
    vectors: DataFrame, models: DataFrame, selection_fn: SelectionFn
) -> DataFrame:
    """Compute each vector's distance from its group's model and refit on the selected vectors."""
    band = floor(DISTANCE_BANDS * log2(_squared_distance("vector", "whitening") + 0.01))
    band_moments = (
        lookup_join(vectors, models, ["group"])
        .groupBy("group", "log_determinant", band.alias("band"))
        .agg(moment_sums("vector", NUM_FEATURES).alias("moments"))
        .groupBy("group", "log_determinant")
        .agg(sort_array(collect_list(struct("band", "moments"))).alias("bands"))
    )
    estimates = _map_rows(
        band_moments, lambda group: _fit_group(group, selection_fn), ESTIMATE_SCHEMA
    )
    return broadcast_if_small(estimates)


def _shrink_estimates(
    estimates: DataFrame, memberships: DataFrame, shrinkage_rows: int
) -> DataFrame:
    """Shrink each group's estimate towards its ancestors and return the resulting `whitening`."""
    ancestor_paths = transform(
        "groups", lambda _, i: F.slice("groups", i + 1, size("groups"))
    )
    hierarchy = (
        memberships.select("groups")
        .distinct()
        .select(explode(ancestor_paths).alias("line"))
        .distinct()
        .select(
            col("line")[0].alias("heir"), posexplode("line").alias("level", "group")
        )
    )
    top_down_moments = sort_array(collect_list(struct("level", "moments")), asc=False)[
        "moments"
    ]
    hierarchy = (
        lookup_join(hierarchy, estimates, ["group"])
        .groupBy("heir")
        .agg(top_down_moments.alias("line"))
    )

    def apply_shrinkage(row: dict) -> dict:
        shrunk, *descendants = map(_fit_with_variance_floor, row["line"])
        for child in descendants:
            weight = child.rows**2 / (child.rows**2 + shrinkage_rows**2)
            mean = weight * child.mean + (1 - weight) * shrunk.mean
            covariance = weight * child.covariance + (1 - weight) * shrunk.covariance
            shrunk = Gaussian(child.rows, mean, covariance)
        return {"group": row["heir"], "whitening": shrunk.whitening}

    return _map_rows(
        hierarchy, apply_shrinkage, "group string, whitening array<double>"
    )


def _map_rows(df: DataFrame, row_fn: Callable[[dict], dict], schema: str) -> DataFrame:
    def process_batches(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            rows = (batch.slice(index, 1).to_pylist()[0] for index in range(len(batch)))
            yield pa.RecordBatch.from_pylist(list(map(row_fn, rows)))

    return map_batches(df, process_batches, schema)


def _fit_with_variance_floor(moments: Sequence[float]) -> Gaussian:
    """Fit a Gaussian and add the identity matrix to its covariance as a variance floor.

    Most clean texts have no symbols, so without a floor a single symbol would give an infinite
    distance.
    """
    fitted = Gaussian.from_moments(moments)
    return replace(fitted, covariance=fitted.covariance + np.eye(NUM_FEATURES))


def _fit_group(group: dict, selection_fn: SelectionFn) -> dict:
    moments = np.array([band["moments"] for band in group["bands"]])
    distances = 2 ** (
        np.array([band["band"] for band in group["bands"]]) / DISTANCE_BANDS
    )
    selected_moments = selection_fn(moments[:, 0], distances) @ moments
    fitted = _fit_with_variance_floor(selected_moments)
    return {
        "group": group["group"],
        "whitening": fitted.whitening,
        "log_determinant": fitted.log_determinant,
        "gain": group["log_determinant"] - fitted.log_determinant,
        "moments": selected_moments.tolist(),
    }


def _select_nearest_half(counts: np.ndarray, _distances: np.ndarray) -> np.ndarray:
    """Return band weights that select the nearest half of the vectors.

    The boundary band gets a fractional weight. The 75% cap makes small groups exclude some too.
    """
    preceding_counts = np.cumsum(counts) - counts
    support_size = (counts.sum() + NUM_FEATURES + 1) / 2
    return np.clip(
        (min(support_size, 0.75 * counts.sum()) - preceding_counts) / counts, 0, 1
    )


def _select_inliers(counts: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """Reweight by selecting bands within the 97.5% ellipsoid, scaled up to the median distance."""
    median = distances[np.searchsorted(np.cumsum(counts), counts.sum() / 2)]
    scale = max(median / chi_square_quantile(0.5, NUM_FEATURES), 1)
    return (distances <= scale * chi_square_quantile(0.975, NUM_FEATURES)).astype(float)
