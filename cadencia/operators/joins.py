"""Many-to-one joins that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, to_json

from cadencia.functions.columns import alias_columns
from cadencia.session import truncate_lineage

BROADCAST_LIMIT_BYTES = 32 * 2**20


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join `df` to a lookup table with one row, or a small fixed number, per key.

    No broadcast is forced: Spark broadcasts the lookup only if its size is under the session's
    threshold. Above it, adaptive query execution (AQE) splits skewed partitions across tasks.

    Spark can split a partition only when both sides come directly from a shuffle. A lookup
    is usually an aggregate on the join keys, whose partitioning a plain equality would reuse,
    silently disabling skew handling. The null-safe comparison forces a new shuffle on both sides.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(
    lookup: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it fits within `limit_bytes`.

    Spark estimates anything derived from a large table to be large. By the time AQE has runtime
    statistics, the other side of the join has already been shuffled. If the lookup exceeds the
    limit or the session has broadcasts disabled, it falls back to a shuffle join.
    """
    materialized = truncate_lineage(lookup)
    return (
        broadcast(materialized)
        if may_broadcast(materialized, limit_bytes)
        else materialized
    )


def may_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether broadcasts are enabled and `df`, measured eagerly, fits within the limit."""
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= limit_bytes


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row without moving a whole group into one task.

    Equivalent to an unordered window, but suitable for groups that may be too large for one.
    """
    return lookup_join(df, df.groupBy(*keys).agg(*alias_columns(aggregates)), keys)


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate of `df` as a scalar subquery that any DataFrame can use."""
    return df.agg(aggregate).scalar()
