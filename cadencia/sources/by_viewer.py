"""Plays bucketed by viewer, so that per-viewer aggregations avoid a shuffle.

Writing the buckets shuffles once, and later queries reuse that partitioning. Anonymous plays and
accounts too large for a bucket would skew the buckets and cause straggler tasks. They are stored
in a separate unbucketed table, where partial aggregation reduces them before the shuffle.
"""

import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from cadencia.functions.plays import is_known_viewer
from cadencia.operators.joins import broadcast_if_small, lookup_join
from cadencia.sources.files import qualify_path
from cadencia.sources.output import OutputFolder

# About 100 MB of Parquet.
ROWS_PER_BUCKET = 5_000_000


@dataclass(frozen=True)
class PlaysByViewer:
    """All plays, split into bucketed and unbucketed (`apart`) tables with disjoint viewers."""

    bucketed: DataFrame
    apart: DataFrame

    def of_viewer(self, user_id: str) -> DataFrame:
        """Return one viewer's plays. Bucket pruning limits the bucketed scan to one bucket."""
        return self.bucketed.unionByName(self.apart).filter(col("user_id") == user_id)


Plays = DataFrame | PlaysByViewer


def apply_per_viewer(
    plays: Plays,
    transform: Callable[[DataFrame], DataFrame],
    user_id_expr: Column | None = None,
) -> DataFrame:
    """Apply a transform that handles each `user_id` independently to bucketed or unbucketed plays.

    If given, `user_id_expr` replaces `user_id` first. It must only change anonymous IDs.
    """
    if isinstance(plays, PlaysByViewer):
        return transform(plays.bucketed).unionByName(
            apply_per_viewer(plays.apart, transform, user_id_expr)
        )
    return transform(
        plays if user_id_expr is None else plays.withColumn("user_id", user_id_expr)
    )


def write_bucketed_plays(
    plays: DataFrame, output: str, buckets: int | None = None
) -> PlaysByViewer:
    """Overwrite the bucketed plays in `output`, by default with at least one bucket per core."""
    spark = plays.sparkSession
    row_count = plays.count()
    buckets = buckets or max(
        math.ceil(row_count / ROWS_PER_BUCKET), spark.sparkContext.defaultParallelism
    )
    # There are always fewer than 2 * buckets hot keys.
    hot_keys = (
        plays.groupBy("user_id").count().filter(2 * buckets * col("count") > row_count)
    )
    hot_keys = broadcast_if_small(
        hot_keys.select("user_id", lit(True).alias("_oversized"))
    )
    flagged_plays = lookup_join(plays, hot_keys, ["user_id"], "left")
    is_unbucketed = coalesce("_oversized", ~is_known_viewer(), lit(True))
    folder = OutputFolder(spark, output)
    table_name = f"plays_by_viewer_{uuid.uuid4().hex}"
    with folder.replace() as staging:
        # Repartition to match the buckets, so each task writes one file instead of one per bucket.
        regular_plays = (
            flagged_plays.filter(~is_unbucketed)
            .drop("_oversized")
            .repartition(buckets, "user_id")
        )
        writer = regular_plays.write.bucketBy(buckets, "user_id").sortBy("user_id")
        writer.saveAsTable(
            table_name,
            "parquet",
            path=qualify_path(spark, f"{folder.root}/{table_name}"),
        )
        staging.write(
            "plays_apart", flagged_plays.filter(is_unbucketed).drop("_oversized")
        )
        bucket_metadata = spark.range(1, numPartitions=1).select(
            lit(table_name), lit(buckets)
        )
        staging.write("bucketing", bucket_metadata.toDF("table", "buckets"))
    return read_bucketed_plays(spark, output)


def read_bucketed_plays(spark: SparkSession, output: str) -> PlaysByViewer:
    """Read the stored plays, registering the table because Spark gets bucketing from the catalog."""
    snapshot = OutputFolder(spark, output).snapshot()
    (table_name, buckets), unbucketed = snapshot.read(
        "bucketing"
    ).first(), snapshot.read("plays_apart")
    location = (
        qualify_path(spark, f"{snapshot.root}/{table_name}")
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{table_name}` ({unbucketed.schema.toDDL()}) USING parquet "
        f"CLUSTERED BY (user_id) SORTED BY (user_id) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    return PlaysByViewer(spark.table(table_name), unbucketed)
