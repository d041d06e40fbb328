"""Checksum-based detection of source partitions that have changed since the last load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64

from cadencia.session import truncate_lineage
from cadencia.sources.output import Draft, Snapshot


def detect_changed_partitions(
    df: DataFrame, partition_key: str, snapshot: Snapshot, checksum_table: str
) -> DataFrame:
    """Return the row count and checksum of each partition that is new or differs from `checksum_table`.

    The checksum is independent of row order but sensitive to duplicates. Pass the result to
    `upsert_checksums` in the same run that loads these partitions.
    """
    # xxhash64 skips nulls, so include null flags to detect a value moving to an adjacent column.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    checksums = df.groupBy(partition_key).agg(
        count("*").alias("rows"), F.sum(row_hash.cast("decimal(28)")).alias("checksum")
    )
    if checksum_table in snapshot.tables():
        checksums = checksums.join(
            snapshot.read(checksum_table), checksums.columns, "left_anti"
        )
    return truncate_lineage(checksums)


def upsert_checksums(
    changed: DataFrame, partition_key: str, draft: Draft, checksum_table: str
) -> None:
    unchanged = draft.read_or_empty(checksum_table, changed).join(
        changed, partition_key, "left_anti"
    )
    draft.write(checksum_table, unchanged.unionByName(changed))
