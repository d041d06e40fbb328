"""Level-wise frequent itemset mining using joins and aggregations.

MLlib's FP-growth builds a tree of all baskets containing an item in a single task's memory.
Here baskets remain DataFrame rows, which are distributed across the cluster and can spill to disk.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    explode,
    lit,
    sort_array,
)

from cadencia.operators.cooccurrence import count_cooccurrences
from cadencia.operators.joins import lookup_join
from cadencia.session import materialize_as_parquet, new_scratch_path


def frequent_itemsets(
    memberships: DataFrame, group_col: str, item_col: str, min_support: int
) -> DataFrame:
    """Find all sorted sets of two or more `items` that occur in at least `min_support` `groups`.

    See `count_cooccurrences` for the format of `memberships`. A candidate is an itemset plus its
    possible extensions in a basket (`rest`): later items forming a frequent pair with each member.
    Only frequent itemsets are extended, and identical candidates from different groups are merged.
    """
    scratch_path = new_scratch_path(memberships.sparkSession, "itemsets")
    pairs = count_cooccurrences(memberships, group_col, item_col, min_support)
    pairs = materialize_as_parquet(pairs, f"{scratch_path}/pairs")
    extensions = pairs.groupBy(col("left").alias(item_col)).agg(
        collect_list("right").alias("later")
    )

    def extend_candidates(candidates: DataFrame) -> DataFrame:
        exploded = candidates.withColumn(item_col, explode("rest"))
        return lookup_join(exploded, extensions, [item_col], "left").select(
            array_append("items", col(item_col)).alias("items"),
            array_intersect("rest", "later").alias("rest"),
            "groups",
        )

    def sum_support(candidates: DataFrame, *keys: str) -> DataFrame:
        return candidates.groupBy(*keys).agg(F.sum("groups").alias("groups"))

    paired_items = pairs.select(
        explode(array("left", "right")).alias(item_col)
    ).distinct()
    baskets = (
        lookup_join(memberships, paired_items, [item_col], "left_semi")
        .groupBy(group_col)
        .agg(sort_array(collect_list(item_col)).alias("rest"))
        .select(
            array().cast("array<bigint>").alias("items"), "rest", lit(1).alias("groups")
        )
    )
    candidates = extend_candidates(baskets)
    results = []
    for size in count(2):
        extended = materialize_as_parquet(
            sum_support(extend_candidates(candidates), "items", "rest"),
            f"{scratch_path}/size-{size}",
        )
        frequent = sum_support(extended, "items").filter(col("groups") >= min_support)
        results.append(frequent)
        extendable = extended.filter(F.size("rest") > 0)
        if extendable.isEmpty():
            return reduce(DataFrame.union, results)
        candidates = lookup_join(
            extendable, frequent.select("items"), ["items"], "left_semi"
        )
