"""Partition documents into size-balanced shards using a fixed set of virtual slots.

Each document hashes to one of thousands of slots, and a small versioned map assigns each slot to a
shard. Rebalancing updates that map, so only documents in reassigned slots change shard.

The hash key is the text, which co-locates duplicates in one shard. The exception is a text whose
copies exceed the target shard size: the map marks it as oversized, and its rows are salted across
all slots.
"""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from cadencia.functions.columns import unique_column_name
from cadencia.llm.frames import with_duplicate_index
from cadencia.sources.output import OutputFolder

UNASSIGNED = -1

# Using many small splits per task reduces skew from hash partitioning.
SPLITS_PER_TASK = 8


@dataclass(frozen=True)
class SlotMap:
    """Slot-to-shard assignments, plus the hashes of texts whose copies do not fit in one shard.

    `sizes` and `rows` are the most recently measured byte and document counts for each slot.
    """

    version: int
    owners: tuple[int, ...]
    oversized: frozenset[int] = frozenset()
    sizes: tuple[int, ...] = field(default=(), compare=False)
    rows: tuple[int, ...] = field(default=(), compare=False)

    def with_slots(self, docs: DataFrame) -> DataFrame:
        n_slots = len(self.owners)
        is_oversized = xxhash64("text").isin(*self.oversized)
        unsalted = docs.withColumn(
            "virtual_slot", pmod(xxhash64("text"), n_slots).cast("int")
        )
        if not self.oversized:
            return unsalted
        salt_col = unique_column_name(unsalted, "_copy")
        salted = with_duplicate_index(
            docs.filter(is_oversized), salt_col, flood_rows=1
        ).withColumn(
            "virtual_slot",
            pmod(xxhash64("doc_id", "text", salt_col), n_slots).cast("int"),
        )
        return unsalted.filter(~is_oversized).union(salted.drop(salt_col))

    def as_table(self, spark: SparkSession) -> DataFrame:
        slots = range(len(self.owners))
        oversized = [[] for _ in slots]
        for text_hash in sorted(self.oversized):
            oversized[text_hash % len(slots)].append(text_hash)
        columns = {
            "virtual_slot": pa.array(slots, pa.int32()),
            "shard": pa.array(self.owners, pa.int32()),
            "oversized": pa.array(oversized, pa.list_(pa.int64())),
            "size": self.sizes,
            "rows": self.rows,
        }
        return spark.createDataFrame(pa.table(columns))

    def moved_since(self, previous: "SlotMap") -> list[int]:
        """Return the slots that were assigned to a different shard in `previous`."""
        return [
            slot
            for slot, owner in enumerate(previous.owners)
            if owner != self.owners[slot]
        ]


def record_size_bytes() -> Column:
    """Return the text's size in UTF-8 bytes (0 if null), plus one for the record terminator."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def update_slot_map(
    docs: DataFrame,
    map_dir: str,
    shards: int,
    slots: int = 4096,
    tolerance: float = 0.01,
) -> SlotMap:
    """Rebalance the slot map in `map_dir` for `docs`, writing a new version if it changes.

    The first call fixes the number of `slots`; allow a few hundred per expected shard. Later calls
    reassign slots only if the shard count has changed or a shard deviates from the target size by
    more than `tolerance`. Empty input distributes the slots evenly. Duplicate texts stay co-located
    whenever they fit within the target size, even if a few such groups leave the shards skewed.
    """
    spark = docs.sparkSession
    current = read_slot_map(spark, map_dir) or SlotMap(0, (UNASSIGNED,) * slots)
    if not 0 < shards <= len(current.owners):
        raise ValueError(f"There must be between 1 and {len(current.owners)} shards.")
    updated = _measure_slots(replace(current, oversized=frozenset()), docs)
    if oversized := _find_oversized_texts(sum(updated.sizes) / shards, updated, docs):
        updated = _measure_slots(replace(updated, oversized=oversized), docs)
    updated = replace(
        updated, owners=rebalance(updated.owners, updated.sizes, shards, tolerance)
    )
    if updated == current:
        return updated
    version = current.version + 1
    with OutputFolder(spark, map_dir).update(f"map {version}") as transaction:
        map_df = updated.as_table(spark).withColumn("map_version", lit(version))
        transaction.append("slot_map", map_df.coalesce(1))
    return replace(updated, version=version)


def read_slot_map(
    spark: SparkSession, map_dir: str, version: int | None = None
) -> SlotMap | None:
    """Read a slot map version (default: latest) from `map_dir`, or return None if not found."""
    store = OutputFolder(spark, map_dir)
    if not store.tables():
        return None
    history = store.read("slot_map")
    version = version or history.agg(F.max("map_version")).first()[0]
    slots = sorted(
        history.filter(col("map_version") == version).drop("map_version").collect()
    )
    if not slots:
        return None
    _, owners, oversized, sizes, rows = zip(*slots)
    return SlotMap(version, owners, frozenset(chain(*oversized)), sizes, rows)


def rebalance(
    owners: Sequence[int], sizes: Sequence[int], shards: int, tolerance: float
) -> tuple[int, ...]:
    """Return new slot assignments, moving slots from overloaded shards to the least loaded."""
    # Give empty slots a nonzero weight so that they, and future documents, are distributed too.
    weights = [size + 1 for size in sizes]
    target_load = sum(weights) / shards
    owners = [owner if owner < shards else UNASSIGNED for owner in owners]
    loads = [0] * shards
    for owner, weight in zip(owners, weights):
        if owner != UNASSIGNED:
            loads[owner] += weight

    slots_by_weight = sorted(range(len(owners)), key=lambda slot: -weights[slot])
    if any(abs(load - target_load) > tolerance * target_load for load in loads):
        for slot in slots_by_weight:
            if (
                owners[slot] != UNASSIGNED
                and loads[owners[slot]] - weights[slot] >= target_load
            ):
                loads[owners[slot]] -= weights[slot]
                owners[slot] = UNASSIGNED

    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in slots_by_weight:
        if owners[slot] == UNASSIGNED:
            load, owners[slot] = load_heap[0]
            heapq.heapreplace(load_heap, (load + weights[slot], owners[slot]))
    return tuple(owners)


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add each document's `virtual_slot` and `shard`.

    Null texts are treated as equal, and texts are hashed without truncation. Duplicate rows share
    a slot unless their text is oversized. Only rows with oversized texts are shuffled.
    """
    owners = slot_map.as_table(docs.sparkSession).select("virtual_slot", "shard")
    return slot_map.with_slots(docs.drop("shard")).join(
        broadcast(owners), "virtual_slot"
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> DataFrame:
    """Write all rows to a new directory, partitioned by `shard`, and return the written data.

    `position` is a contiguous, zero-based row index within each shard, ordered by slot. Slots too
    large for one task are split by id. Each split is numbered independently, offset by the row
    count of the preceding splits, and ordered by `doc_id` (nulls first) and then text. Empty input
    writes no rows.
    """
    spark, assigned = docs.sparkSession, assign_shards(docs, slot_map)
    split_col, offset_col, salt_col = (
        unique_column_name(assigned, name)
        for name in ("_strip", "_rows_before", "_copy")
    )
    split_counts = slot_map.as_table(spark).select(
        "virtual_slot", _slot_splits(slot_map, spark).alias(split_col)
    )
    assigned = (
        with_duplicate_index(assigned, salt_col)
        .join(broadcast(split_counts), "virtual_slot")
        .withColumn(split_col, pmod(xxhash64("doc_id", salt_col), col(split_col)))
        .drop(salt_col)
    )
    keys = ["shard", "virtual_slot", split_col]
    rows_before = F.sum("count").over(Window.partitionBy("shard").orderBy(*keys)) - col(
        "count"
    )
    offsets = (
        assigned.groupBy(*keys).count().select(*keys, rows_before.alias(offset_col))
    )
    split_window = Window.partitionBy(*keys).orderBy("doc_id", "text")
    numbered = (
        assigned.join(broadcast(offsets), keys)
        .withColumn("position", col(offset_col) + row_number().over(split_window) - 1)
        .drop(offset_col, split_col)
    )
    numbered.write.partitionBy("shard").parquet(path)
    return spark.read.schema(numbered.schema).parquet(path)


def _slot_splits(slot_map: SlotMap, spark: SparkSession) -> Column:
    """Return each slot's split count, based on its share of bytes or rows, whichever is larger.

    The total is at most the slot count plus 2 * `SPLITS_PER_TASK` per shuffle partition.
    """
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    totals = {"size": sum(slot_map.sizes), "rows": sum(slot_map.rows)}
    share = greatest(*[col(name) / max(total, 1) for name, total in totals.items()])
    return floor(share * n_partitions * SPLITS_PER_TASK) + 1


def _find_oversized_texts(
    limit: float, slot_map: SlotMap, docs: DataFrame
) -> frozenset[int]:
    """Return the hashes of texts whose copies total more than `limit` bytes.

    Only slots over the limit are searched. The collected result is small: the number of texts
    that exceed the target shard size is always less than the shard count.
    """
    if not (
        hot_slots := [slot for slot, size in enumerate(slot_map.sizes) if size > limit]
    ):
        return frozenset()
    candidates = slot_map.with_slots(docs).filter(col("virtual_slot").isin(hot_slots))
    sizes = candidates.groupBy(xxhash64("text")).agg(
        F.sum(record_size_bytes()).alias("size")
    )
    return frozenset(
        text_hash for text_hash, _ in sizes.filter(col("size") > limit).collect()
    )


def _measure_slots(slot_map: SlotMap, docs: DataFrame) -> SlotMap:
    by_slot = slot_map.with_slots(docs).groupBy("virtual_slot")
    slot_stats = dict(
        by_slot.agg(struct(F.sum(record_size_bytes()), count("*"))).collect()
    )
    sizes, rows = zip(
        *(slot_stats.get(slot, (0, 0)) for slot in range(len(slot_map.owners)))
    )
    return replace(slot_map, sizes=sizes, rows=rows)
