"""A recommender based on each viewer's rhythm preferences.

The model assumes a viewer picks a rhythm by preference, then a title within that rhythm by
popularity. For viewers with little history, a global popularity prior dominates:

    score = rhythm preference * title's share of the rhythm + PRIOR_WEIGHT * title's overall share

Within a rhythm the ranking is the same for all viewers. A viewer's top k titles are therefore
among the k most popular unseen titles of each rhythm they have played and the k most popular unseen
titles overall. Scoring only these candidates gives the same result as scoring the full cross join.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    get,
    lit,
    lower,
    map_from_entries,
    struct,
    try_element_at,
    zeroifnull,
)

from cadencia.functions.missing import or_unknown
from cadencia.functions.plays import is_known_viewer
from cadencia.functions.text import split_distinct
from cadencia.operators.cumulative import running_totals
from cadencia.operators.joins import broadcast_if_small, lookup_join, scalar_aggregate
from cadencia.operators.partitioning import repartition_for_workload
from cadencia.operators.ranking import (
    first_available_ranks,
    most_frequent,
    top_k_per_group,
)
from cadencia.periods import HOLDOUT_START
from cadencia.sources.output import OutputFolder, publish_table

# Number of titles at which a viewer's history has the same weight as the popularity prior.
PRIOR_WEIGHT = 3.0


def train_preference_model(plays: DataFrame, model_dir: str) -> None:
    """Write the `history` (interactions), `charts` (popularity) and `tastes` (preferences) tables.

    Each title is ranked twice: within its primary rhythm, and globally, where `chart` is null.
    """
    valid_plays = plays.filter(is_known_viewer() & col("video_name").isNotNull())
    with OutputFolder(plays.sparkSession, model_dir).replace() as draft:
        history = draft.write(
            "history", valid_plays.select("user_id", "video_name").distinct()
        )
        rankings = draft.write(
            "charts", _build_popularity_rankings(history, valid_plays)
        )
        # Down-weight titles nearly everyone plays, such as warm-ups: they say little about preference.
        title_weight = 1 - col("audience") / scalar_aggregate(
            history, count_distinct("user_id")
        )
        titles = rankings.filter(col("chart").isNull()).withColumn(
            "telling", title_weight
        )
        weighted_history = lookup_join(history, titles, ["video_name"])
        preferences = weighted_history.groupBy("user_id", "rhythm").agg(
            F.sum("telling").alias("taste")
        )
        draft.write("tastes", preferences)


def _build_popularity_rankings(history: DataFrame, plays: DataFrame) -> DataFrame:
    entries = (
        history.groupBy("video_name")
        .agg(count("*").alias("audience"), lit(1).alias("titles"))
        .join(
            most_frequent(plays, ["video_name"], "class_rhythms"), "video_name", "left"
        )
        .withColumn(
            "rhythm", or_unknown(lower(get(split_distinct("class_rhythms"), 0)))
        )
        .withColumn("chart", explode(array("rhythm", lit(None))))
    )
    order_by = [desc("audience"), "video_name"]
    share = col("audience") / col("total_audience")
    # A title's share within its rhythm is always at least its global share.
    title_window = Window.partitionBy("video_name")
    return running_totals(
        entries, order_by, ["titles", "audience"], keys=["chart"]
    ).select(
        "chart",
        col("running_titles").alias("rank"),
        "video_name",
        "rhythm",
        "audience",
        F.max(share).over(title_window).alias("rhythm_share"),
        F.min(share).over(title_window).alias("overall_share"),
    )


def recommend(spark: SparkSession, model_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` unplayed titles for each viewer in a saved model.

    Data is repartitioned by viewer, with the partition count sized to the candidate volume. If the
    rankings can be broadcast, candidates are generated, scored and ranked without another shuffle.
    """
    model = OutputFolder(spark, model_dir).snapshot()
    history = model.read("history")
    preferences = model.read("tastes")
    rankings = broadcast_if_small(model.read("charts"))
    estimated_rows = 2 * history.count() + k * preferences.count()
    seen_ranks = repartition_for_workload(
        lookup_join(history, rankings, ["video_name"]), ["user_id"], estimated_rows
    )
    unseen_ranks = first_available_ranks(
        seen_ranks, ["user_id", "chart"], "rank", k
    ).drop("place")
    candidates = lookup_join(unseen_ranks, rankings, ["chart", "rank"])
    profiles = (
        repartition_for_workload(preferences, ["user_id"], estimated_rows)
        .groupBy("user_id")
        .agg(map_from_entries(collect_list(struct("rhythm", "taste"))).alias("tastes"))
    )
    preference = try_element_at("tastes", col("rhythm"))
    score = zeroifnull(preference) * col("rhythm_share") + PRIOR_WEIGHT * col(
        "overall_share"
    )
    scored = (
        candidates.join(profiles.hint("shuffle_hash"), "user_id", "left")
        .groupBy("user_id", "rhythm", "video_name")
        .agg(F.max(score).alias("score"))
    )
    top_k = top_k_per_group(scored, ["user_id"], [desc("score"), "video_name"], k)
    return top_k.select("user_id", "place", "video_name", "score")


def recommend_videos(
    plays: DataFrame, output: str, until: date = HOLDOUT_START, k: int = 10
) -> DataFrame:
    """Train on plays before `until`, save to `<output>/model`, and publish `<output>/lists`."""
    train_preference_model(plays.filter(col("event_date") < until), f"{output}/model")
    recommendations = recommend(plays.sparkSession, f"{output}/model", k)
    return publish_table(recommendations, f"{output}/lists", "recommendations")
