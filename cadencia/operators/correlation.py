"""Pearson and Spearman correlation per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, try_divide, when

from cadencia.operators.joins import lookup_join
from cadencia.operators.quantiles import compute_cumulative_counts
from cadencia.operators.reshape import unpivot_numeric
from cadencia.session import truncate_lineage


def correlate(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Compute `rows`, `pearson`, `spearman`, and the `slope` and `intercept` of `y` on `x`.

    Both columns must be finite. Ties get their average rank, and the statistics are null if
    either column is constant. Values and ranks are centred before multiplying, which keeps
    the sums numerically stable for very large groups.
    """
    points = truncate_lineage(df.groupBy(*keys, x, y).agg(count("*").alias("weight")))
    values = unpivot_numeric(points, [x, y], keep=[*keys, "weight"])
    ranked = compute_cumulative_counts(values, [*keys, "column_name"], weight="weight")
    centred_rank = col("running_rows") - (col("rows") + col("total_rows")) / 2
    for axis, column in (("x", x), ("y", y)):
        rank_lookup = ranked.filter(col("column_name") == column).select(
            *keys,
            col("value").alias(column),
            col("group_mean").alias(f"{axis}_mean"),
            (col("value") - col("group_mean")).alias(f"{axis}_value"),
            centred_rank.alias(f"{axis}_rank"),
        )
        points = lookup_join(points, rank_lookup, [*keys, column])

    def sum_products(left: str, right: str) -> Column:
        return F.sum(col("weight") * col(left) * col(right))

    def compute_correlation(left: str, right: str) -> Column:
        denominator = sqrt(sum_products(left, left)) * sqrt(sum_products(right, right))
        return try_divide(sum_products(left, right), denominator)

    slope = try_divide(
        sum_products("x_value", "y_value"), sum_products("x_value", "x_value")
    )
    statistics = {
        "pearson": compute_correlation("x_value", "y_value"),
        "spearman": compute_correlation("x_rank", "y_rank"),
        "slope": slope,
        "intercept": F.max("y_mean") - slope * F.max("x_mean"),
    }
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return points.groupBy(*keys).agg(
        F.sum("weight").alias("rows"),
        *[
            when(both_vary, statistic).alias(name)
            for name, statistic in statistics.items()
        ],
    )
