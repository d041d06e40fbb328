"""Global and per-group top-k. End each sort order with a tie-breaker for deterministic results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from cadencia.functions.columns import ColumnOrName


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top `k` rows, ranked from 1 in `place`.

    Each task keeps only its local top `k`, so there is no full sort and the ranking
    window processes only `k` rows.
    """
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.withColumn("place", row_number().over(Window.orderBy(*order_by)))


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    place: str = "place",
) -> DataFrame:
    """Return the top `k` rows of each group, ranked from 1.

    Spark applies the limit in each task before the shuffle, so even a large group shuffles only
    `k` rows per task. That holds up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000).
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(place, row_number().over(window)).filter(col(place) <= k)


def most_frequent(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's most frequent non-null value, breaking ties by the lowest value."""
    counts = df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    return top_k_per_group(counts, keys, [desc("count"), value_col], 1).select(
        *keys, value_col
    )


def first_available_ranks(
    used_ranks: DataFrame, keys: Sequence[str], rank_col: str, k: int
) -> DataFrame:
    """Return the `k` lowest unused ranks of each group, counting from 1, with their `place`.

    `used_ranks` must be unique by keys and rank; a null rank only marks that the group exists.
    Unused ranks are derived from the gaps between used ones, avoiding a cross join with all ranks.
    """
    window = Window.partitionBy(*keys).orderBy(asc_nulls_last(rank_col))
    # Each row emits the positions in the gap just below its rank; the last row also emits the rest.
    # `least` ignores nulls, so a null rank has all k positions below it.
    gaps = (
        used_ranks.withColumn("_taken_before", row_number().over(window) - 1)
        .withColumn(
            "_free_before", least(col(rank_col) - 1 - col("_taken_before"), lit(k))
        )
        .withColumn("_from", lag("_free_before", default=0).over(window) + 1)
        .withColumn("_is_last", lead("_taken_before").over(window).isNull())
        .withColumn("_to", when(col("_is_last"), k).otherwise(col("_free_before")))
        .filter(col("_from") <= col("_to"))
        .withColumn("place", explode(sequence("_from", "_to")))
    )
    rank_offset = col("_taken_before") + (col("place") > col("_free_before")).cast(
        "int"
    )
    return gaps.select(
        *keys, col("place").cast("int"), (col("place") + rank_offset).alias(rank_col)
    )
