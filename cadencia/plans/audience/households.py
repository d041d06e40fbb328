"""Group accounts into households based on shared devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from cadencia.functions.plays import is_known_viewer
from cadencia.operators.graphs import connected_components
from cadencia.operators.joins import with_group_totals
from cadencia.session import truncate_lineage


def linked_accounts(app_events: DataFrame) -> DataFrame:
    """Return each account with its household's ID (the minimum user ID) and size.

    Each account gets an edge only to the minimum user ID on each of its devices. This yields the
    same connected components as linking all pairs, with just one edge per account and device.
    """
    user_devices = truncate_lineage(
        app_events.filter(is_known_viewer() & (col("user_id") != ""))
        .select("user_id", "device_id")
        .distinct()
    )
    known_devices = user_devices.filter(col("device_id").isNotNull())
    edges = with_group_totals(known_devices, ["device_id"], first_user=F.min("user_id"))
    components = connected_components(edges, "user_id", "first_user").toDF(
        "user_id", "group_id"
    )
    households = with_group_totals(components, ["group_id"], group_size=count("*"))
    return (
        user_devices.select("user_id")
        .distinct()
        .join(households, "user_id", "left")
        .select(
            "user_id",
            coalesce("group_id", "user_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
