"""Play and distinct viewer counts for a small, fixed list of categories."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if

from cadencia.functions.numbers import sum_or_zero
from cadencia.operators.reshape import explode_rows


class Category(NamedTuple):
    """The literal columns that label a category, and the predicate that selects its rows."""

    names: Mapping[str, object]
    holds: Column


def bucket_categories(
    name: str, bucket: Column, labels: Sequence[str]
) -> list[Category]:
    """Build a category for each possible `bucket` label, numbered from 1 in `bucket_no`."""
    return [
        Category({name: label, "bucket_no": bucket_no}, bucket == label)
        for bucket_no, label in enumerate(labels, start=1)
    ]


def aggregate_by_category(
    plays: DataFrame,
    categories: Sequence[Category],
    viewer: Column,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and category, including empty categories.

    Each row has the category's labels, its `plays`, its distinct non-null `viewers`, and the
    group's total `audience`, which includes viewers in no category. Plays are pre-aggregated to
    one row per viewer with a count per category, so they are scanned and shuffled only once.
    """
    count_cols = [f"plays_{index}" for index in range(len(categories))]
    per_viewer = plays.groupBy(*keys, viewer.alias("viewer")).agg(
        *[
            count_if(category.holds).alias(name)
            for category, name in zip(categories, count_cols)
        ]
    )
    has_viewer = col("viewer").isNotNull()
    totals = per_viewer.groupBy(*keys).agg(
        count("viewer").alias("audience"),
        array(*map(sum_or_zero, count_cols)).alias("play_counts"),
        array(*[count_if(has_viewer & (col(name) > 0)) for name in count_cols]).alias(
            "viewer_counts"
        ),
    )
    category_rows = explode_rows(
        {
            **category.names,
            "plays": col("play_counts")[index],
            "viewers": col("viewer_counts")[index],
        }
        for index, category in enumerate(categories)
    )
    return totals.select(*keys, category_rows, "audience")
