"""Device-based identity resolution for anonymous plays.

The tracker records a play's device even when the export is missing its `user_id`. If the same viewer
is seen on that device immediately before and after the play, the play is attributed to that viewer.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
)

from cadencia.functions.missing import UNKNOWN
from cadencia.operators.joins import broadcast_if_small, lookup_join
from cadencia.operators.sequences import with_nearest_values
from cadencia.plans.exploration.kpis import kpi_summary
from cadencia.session import truncate_lineage
from cadencia.sources.output import OutputFolder


def recover_viewers(plays: DataFrame, app_events: DataFrame) -> DataFrame:
    """Return all plays with `user_id` backfilled where possible, plus a resolution `status`.

    The status is 'logged' if the play already had an ID, or 'recovered' if it was inferred from the
    device. Otherwise the ID is null and the status is 'ambiguous' (multiple candidates) or 'unknown'.
    """
    anonymous = plays.filter(~_is_identified())
    adjacent_viewers = _find_adjacent_viewers(
        anonymous.select("event_id").distinct(), app_events
    )
    is_unique_match = col("_viewers.first") == col("_viewers.last")
    status = (
        when(is_unique_match, "recovered")
        .when(~is_unique_match, "ambiguous")
        .otherwise("unknown")
    )
    backfilled = (
        lookup_join(anonymous, adjacent_viewers, ["event_id"], "left")
        .withColumns(
            {"user_id": when(is_unique_match, col("_viewers.first")), "status": status}
        )
        .drop("_viewers")
    )
    return (
        plays.filter(_is_identified())
        .withColumn("status", lit("logged"))
        .unionByName(backfilled)
    )


def publish_recovered_plays(
    plays: DataFrame, app_events: DataFrame, output: str
) -> DataFrame:
    """Overwrite `plays` and `kpi_summary` (KPIs before and after recovery), and return `plays`.

    Use `Source(output)` to run any play analysis on the backfilled data.
    """
    with OutputFolder(plays.sparkSession, output).replace() as draft:
        backfilled = draft.write("plays", recover_viewers(plays, app_events))
        kpi_summaries = [
            kpi_summary(df).select(lit(stage).alias("stage"), "*")
            for stage, df in {"before": plays, "after": backfilled}.items()
        ]
        draft.write("kpi_summary", reduce(DataFrame.union, kpi_summaries))
    return backfilled


def _is_identified() -> Column:
    return ~coalesce("user_id", lit("")).isin("", UNKNOWN)


def _find_adjacent_viewers(event_ids: DataFrame, app_events: DataFrame) -> DataFrame:
    """For each event, return the min and max `user_id` of the adjacent identified events on its device."""
    timeline_keys = ["device_id", "event_ts"]
    device_events = app_events.dropna(subset=timeline_keys)
    plays = truncate_lineage(
        lookup_join(
            device_events, broadcast_if_small(event_ids), ["event_id"], "left_semi"
        )
        .groupBy("event_id")
        .agg(F.min(struct("event_ts", "device_id")).alias("earliest"))
        .select("event_id", "earliest.*")
    )
    devices = broadcast_if_small(plays.select("device_id").distinct())
    identified_events = lookup_join(
        device_events.filter(_is_identified()), devices, ["device_id"], "left_semi"
    )
    user_id_bounds = struct(
        F.min("user_id").alias("first"), F.max("user_id").alias("last")
    )
    timeline = (
        identified_events.select(*timeline_keys, "user_id")
        .unionByName(plays.select(*timeline_keys), allowMissingColumns=True)
        .groupBy(*timeline_keys)
        .agg(when(count("user_id") > 0, user_id_bounds).alias("names"))
    )
    adjacent_viewers = struct(
        least("before.first", "after.first").alias("first"),
        greatest("before.last", "after.last").alias("last"),
    )
    filled_timeline = with_nearest_values(timeline, *timeline_keys, "names")
    return lookup_join(plays, filled_timeline, timeline_keys).select(
        "event_id", adjacent_viewers.alias("_viewers")
    )
