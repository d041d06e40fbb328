"""Recommendations from binary viewer-title interactions, ignoring play counts and watch time.

Interactions are deduplicated and titles indexed before grouping by viewer, so the data per viewer
in a task is bounded by the number of titles, not the number of plays.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    desc,
    explode,
    size,
    sort_array,
    sqrt,
)

from cadencia.functions.plays import is_known_viewer
from cadencia.operators.cooccurrence import count_cooccurrences
from cadencia.operators.cumulative import add_row_numbers
from cadencia.operators.itemsets import frequent_itemsets
from cadencia.operators.joins import broadcast_if_small, lookup_join
from cadencia.operators.ranking import first_available_ranks, top_k_per_group
from cadencia.operators.reshape import explode_rows
from cadencia.operators.set_similarity import similar_sets
from cadencia.session import truncate_lineage

# Similarities are rounded before ranking, so that equal ones tie despite floating-point error.
SIMILARITY_DECIMALS = 9


def _index_interactions(
    plays: DataFrame, title_order: Column
) -> tuple[DataFrame, DataFrame]:
    """Return distinct `(user_id, title_no)` pairs and a title lookup with `video_name` and `audience`.

    Titles are indexed from 1 in the given order. Plays without a title get a null index.
    """
    interactions = truncate_lineage(
        plays.filter(is_known_viewer()).select("user_id", "video_name").distinct()
    )
    audiences = (
        interactions.dropna().groupBy("video_name").agg(count("*").alias("audience"))
    )
    titles = broadcast_if_small(
        add_row_numbers(audiences, [title_order, "video_name"], "title_no")
    )
    return (
        lookup_join(interactions, titles, ["video_name"], "left").select(
            "user_id", "title_no"
        ),
        titles,
    )


def _filter_titled_plays(plays: DataFrame) -> DataFrame:
    return plays.filter(col("video_name").isNotNull())


def popular_unseen_videos(plays: DataFrame, k: int = 5) -> DataFrame:
    """Return each viewer's top `k` unplayed titles by audience size, as a popularity baseline."""
    interactions, titles = _index_interactions(plays, desc("audience"))
    top_unseen = first_available_ranks(interactions, ["user_id"], "title_no", k)
    return lookup_join(top_unseen, titles, ["title_no"]).drop("title_no")


def similar_videos(plays: DataFrame, k: int = 10, min_shared: int = 2) -> DataFrame:
    """Return each title's `k` nearest neighbors by cosine similarity of their audiences."""
    interactions, titles = _index_interactions(
        _filter_titled_plays(plays), desc("audience")
    )
    # Titles are indexed by descending audience, so an index cutoff prunes those below `min_shared`.
    interactions = interactions.filter(
        col("title_no") <= titles.filter(col("audience") >= min_shared).count()
    )
    symmetric_pairs = explode_rows(
        {"title_no": col(title_col), "other_no": col(other_col)}
        for title_col, other_col in (("left", "right"), ("right", "left"))
    )
    pairs = count_cooccurrences(interactions, "user_id", "title_no", min_shared).select(
        symmetric_pairs, col("together").alias("shared_viewers")
    )
    other_titles = titles.toDF("similar_video", "other_audience", "other_no")
    pairs = lookup_join(
        lookup_join(pairs, titles, ["title_no"]), other_titles, ["other_no"]
    )
    norm_product = sqrt(col("audience").cast("double") * col("other_audience"))
    scored = pairs.withColumn("similarity", col("shared_viewers") / norm_product)
    order_by = [F.round("similarity", SIMILARITY_DECIMALS).desc(), "similar_video"]
    return top_k_per_group(scored, ["video_name"], order_by, k).select(
        "video_name", "place", "similar_video", "shared_viewers", "similarity"
    )


def similar_viewers(
    plays: DataFrame,
    threshold: float = 0.4,
    num_neighbors: int = 3,
    min_titles: int = 5,
) -> DataFrame:
    """Find a few neighbors for each viewer by Jaccard similarity of their played titles.

    Viewers with fewer than `min_titles` are excluded, as their history is too sparse to compare.
    """
    interactions, _ = _index_interactions(_filter_titled_plays(plays), asc("audience"))
    histories = (
        interactions.groupBy(col("user_id").alias("id"))
        .agg(collect_list("title_no").alias("items"))
        .filter(size("items") >= min_titles)
    )
    return similar_sets(histories, threshold, num_neighbors).withColumnsRenamed(
        {"id": "user_id", "other_id": "similar_user_id"}
    )


def co_watched_video_sets(
    plays: DataFrame, min_support: float = 0.01, min_viewers: int = 5
) -> DataFrame:
    """Find frequent itemsets of two or more co-watched titles, as playlist candidates."""
    interactions, titles = _index_interactions(
        _filter_titled_plays(plays), asc("audience")
    )
    total_viewers = interactions.select("user_id").distinct().count()
    min_count = max(min_viewers, math.ceil(Fraction(str(min_support)) * total_viewers))
    frequent_titles = titles.filter(col("audience") >= min_count)
    interactions = lookup_join(
        interactions, frequent_titles.select("title_no"), ["title_no"], "left_semi"
    )
    exploded_itemsets = frequent_itemsets(
        interactions, "user_id", "title_no", min_count
    ).withColumn("title_no", explode("items"))
    return (
        lookup_join(exploded_itemsets, frequent_titles, ["title_no"])
        .groupBy("items", "groups")
        .agg(sort_array(collect_list("video_name")).alias("titles"))
        .select(
            "titles",
            size("titles").alias("set_size"),
            col("groups").alias("viewers"),
            (col("groups") / total_viewers).alias("support"),
        )
    )
