"""Deterministic fixed-size sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    log,
    pmod,
    sequence,
    sort_array,
    try_element_at,
    xxhash64,
)

from cadencia.operators.joins import broadcast_if_small, lookup_join
from cadencia.operators.ranking import top_k_per_group
from cadencia.session import truncate_lineage

MANTISSA_STEPS = 2**52


def hashed_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number strictly between 0 and 1."""
    return (pmod(xxhash64(*columns), lit(MANTISSA_STEPS)) + 0.5) / MANTISSA_STEPS


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    size: int,
    seed: int = 0,
    cells_per_draw: int = 32,
) -> DataFrame:
    """Sample `size` rows per stratum without replacement, adding `draw_no` (from 1) and `stratum_rows`.

    Every row is equally likely, and duplicates count as separate candidates. The sample depends
    only on the rows and the seed, not on row order, partitioning or task retries.

    Rows are hashed into buckets, and draws are first allocated to buckets using only their counts.
    Only rows in the selected buckets are shuffled, about one in `cells_per_draw`.
    """
    bucket_keys = [*strata, "_cell"]
    bucketed = df.withColumn(
        "_cell", pmod(F.hash(lit(seed), *df.columns), size * cells_per_draw)
    )
    bucket_counts = truncate_lineage(
        bucketed.groupBy(*bucket_keys).agg(count("*").alias("_copies"))
    )
    stratum_sizes = bucket_counts.groupBy(*strata).agg(
        F.sum("_copies").alias("stratum_rows")
    )
    allocations = broadcast_if_small(
        lookup_join(
            _sample_without_replacement(bucket_counts, strata, size, seed),
            stratum_sizes,
            strata,
        )
        .groupBy(*bucket_keys, "stratum_rows")
        .agg(sort_array(collect_list("draw_no")).alias("_draw_nos"))
    )
    candidates = lookup_join(bucketed, allocations, bucket_keys)
    candidates = candidates.groupBy(*candidates.columns).agg(
        count("*").alias("_copies")
    )
    return (
        _sample_without_replacement(candidates, bucket_keys, size, seed)
        .withColumn("draw_no", try_element_at("_draw_nos", col("draw_no")))
        .filter(col("draw_no").isNotNull())
        .select(*df.columns, "draw_no", "stratum_rows")
    )


def _sample_without_replacement(
    row_counts: DataFrame, keys: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Draw `size` samples per group from distinct rows, each with a multiplicity of `_copies`.

    Each copy gets a hash-derived exponential arrival time, and the earliest are selected. Only the
    first `size` arrivals of a row can matter, and each interarrival time is an exponential variate
    divided by the number of remaining copies.
    """
    columns = row_counts.drop("_copies").columns
    copy_index = explode(sequence(lit(1), least("_copies", lit(size))))
    remaining_copies = col("_copies") - col("_copy") + 1
    interarrival_time = (
        -log(hashed_uniform(lit(seed), *columns, "_copy")) / remaining_copies
    )
    arrivals = row_counts.withColumn("_copy", copy_index).withColumn(
        "_wait",
        F.sum(interarrival_time).over(Window.partitionBy(*columns).orderBy("_copy")),
    )
    sampled = top_k_per_group(
        arrivals, keys, ["_wait", *columns], size, place="draw_no"
    )
    return sampled.select(*columns, "draw_no")
