"""Video-to-video transitions in viewers' play sequences."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from cadencia.functions.plays import is_known_viewer
from cadencia.operators.graphs import page_rank
from cadencia.operators.ranking import top_k_per_group
from cadencia.operators.sequences import with_previous_event
from cadencia.plans.audience.journeys import SESSION_GAP


def count_video_transitions(
    plays: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count direct `transitions` from `video_name` to a different `next_video`."""
    play_events = (
        plays.filter(is_known_viewer())
        .select("user_id", "event_ts", "event_id", "video_name")
        .dropna()
        .distinct()
    )
    return (
        with_previous_event(
            play_events, "user_id", "event_ts", ["event_id", "video_name"], gap
        )
        .select(col("previous.video_name"), col("video_name").alias("next_video"))
        .filter(col("video_name") != col("next_video"))
        .groupBy("video_name", "next_video")
        .agg(count("*").alias("transitions"))
    )


def next_video_transitions(plays: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` videos most often played right after each video, as up-next suggestions."""
    transitions = count_video_transitions(plays)
    outgoing_totals = transitions.groupBy("video_name").agg(
        F.sum("transitions").alias("departures")
    )
    probability = (col("transitions") / col("departures")).alias("probability")
    return (
        top_k_per_group(
            transitions, ["video_name"], [desc("transitions"), "next_video"], k
        )
        .join(outgoing_totals, "video_name")
        .select("video_name", "place", "next_video", "transitions", probability)
    )


def video_rank(plays: DataFrame) -> DataFrame:
    """Score videos by PageRank over the transition graph, weighted by transition count."""
    edges = count_video_transitions(plays).toDF("source", "target", "weight")
    return page_rank(edges).withColumnsRenamed(
        {"node": "video_name", "weight_in": "steps_in"}
    )
