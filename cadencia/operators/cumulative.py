"""Running totals for groups too large for a single task.

An ordered window shuffles an entire group to one task. Instead, rows are range-partitioned into
similar sizes, each partition is summed independently, and only the subtotals are combined.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, lit, spark_partition_id

from cadencia.functions.columns import ColumnOrName
from cadencia.session import truncate_lineage


def running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    amounts: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum `running_<amount>` and the group total `total_<amount>`.

    Rows must be unique by `keys` and `order_by`; aggregate ties first.
    """
    # Range boundaries are sampled, so materialize the rows to give both uses below the same ones.
    partitioned = truncate_lineage(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(desc("_opens_range"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {
        **{f"running_{name}": F.sum(name).over(running_window) for name in amounts},
        **{
            f"total_{name}": first(f"total_{name}").over(running_window)
            for name in amounts
        },
    }
    return (
        partitioned.withColumn("_opens_range", lit(False))
        .unionByName(
            _compute_partition_offsets(partitioned, amounts, keys),
            allowMissingColumns=True,
        )
        # Assign one range per task. Hash partitioning would put several ranges on some tasks.
        .repartitionById(max(partitioned.rdd.getNumPartitions(), 1), "_range")
        .withColumns(sums)
        .filter(~col("_opens_range"))
        .select(*df.columns, *sums)
    )


def _compute_partition_offsets(
    partitioned: DataFrame, amounts: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Build an offset row per group and range with the sums of preceding ranges and group totals."""
    group_window = Window.partitionBy(*keys).orderBy("_range")
    preceding_ranges = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        partitioned.groupBy(*keys, "_range")
        .agg(*[F.sum(name).alias(name) for name in amounts])
        .select(
            *keys,
            "_range",
            lit(True).alias("_opens_range"),
            *[F.sum(name).over(preceding_ranges).alias(name) for name in amounts],
            *[F.sum(name).over(all_ranges).alias(f"total_{name}") for name in amounts],
        )
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. `order_by` must not have ties."""
    numbered = running_totals(df.withColumn("row", lit(1)), order_by, ["row"])
    return numbered.select(*df.columns, col("running_row").alias(output_col))
