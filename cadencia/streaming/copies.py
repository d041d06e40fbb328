"""Streaming deduplication: count each row once, however often or late it is re-sent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadencia.session import persisted
from cadencia.sources.output import Draft, partitions_of


def append_deduplicated(
    draft: Draft, table: str, batch: DataFrame, day: str, apart: Sequence[str] = ()
) -> DataFrame:
    """Append the batch's distinct rows that are not already in the table, and return them.

    The table is partitioned by `day`, and only partitions present in the batch are read.
    Deduplicating the stream itself would keep a state row for every event ever seen. `apart` lists
    the clustering columns passed to `Draft.append`.
    """
    if table not in draft.tables():
        # With no existing table to compare against, the rows are used once and need no caching.
        return draft.append(table, batch.distinct(), day, apart)
    with persisted(batch.distinct()) as incoming:
        stored = draft.read_or_empty(table, incoming, partitions_of(incoming, day))
        # Intersecting first lets Spark broadcast a small batch instead of shuffling whole partitions.
        return draft.append(
            table, incoming.subtract(stored.intersect(incoming)), day, apart
        )


def add_stored_counts(
    draft: Draft, table: str, counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the per-key sum of a batch's counts and those already stored in the table."""
    combined = draft.read_or_empty(table, counts).select(*counts.columns).union(counts)
    return combined.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in counts.drop(*keys).columns]
    )
