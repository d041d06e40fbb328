"""Item co-occurrence counts across groups, computed with a tiled matrix.

Enumerating each group's pairs would produce a row count quadratic in the group size. Instead,
the item-by-item matrix is split into tiles, each task accumulates its groups into one tile at
a time, and only the non-zero counts are shuffled. A task holds one tile in memory, and its
output does not grow with the number of groups it reads.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list

PAIRS_PER_BATCH = 2**21


def count_cooccurrences(
    memberships: DataFrame,
    group_col: str,
    item_col: str,
    minimum: int = 1,
    tile_size: int = 2048,
) -> DataFrame:
    """Return item pairs `left` < `right` sharing at least `minimum` groups, counted in `together`.

    `memberships` must be unique by group and item. Items must be non-negative integers; denser
    ids need fewer tiles.
    """

    # Nested so that Spark pickles them by value and executors do not need this package installed.
    def split_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        """Split a batch into chunks that each belong to one tile and have a bounded pair count."""
        left_sizes, right_sizes = (
            items.value_lengths().to_numpy() for items in batch.columns[2:]
        )
        chunk_ids = (
            np.cumsum(left_sizes.astype(np.int64) * right_sizes) // PAIRS_PER_BATCH
        )
        chunk_keys = np.stack([chunk_ids, batch["left_start"], batch["right_start"]])
        starts = np.flatnonzero(np.diff(chunk_keys, prepend=-1).any(axis=0)).tolist()
        return [batch[start:end] for start, end in pairwise([*starts, len(batch)])]

    def compute_cell_indices(chunk: pa.RecordBatch) -> np.ndarray:
        """Return the flat index within the tile of every (left, right) item pair in each row."""
        left_items, right_items = chunk.columns[2:]
        row_ids = np.repeat(np.arange(len(chunk)), left_items.value_lengths())
        right_sizes = right_items.value_lengths().to_numpy()[row_ids]
        right_offsets = right_items.offsets.to_numpy()[row_ids]
        shift = right_offsets - (right_sizes.cumsum() - right_sizes)
        right_indices = np.arange(right_sizes.sum()) + np.repeat(shift, right_sizes)
        tile_row_offsets = left_items.flatten().to_numpy().astype(np.int64) * tile_size
        return (
            np.repeat(tile_row_offsets, right_sizes)
            + right_items.values.to_numpy()[right_indices]
        )

    def count_pairs_by_tile(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in split_batch(batch))
        for tile_origin, tile_chunks in groupby(
            chunks, key=lambda chunk: [chunk[side][0] for side in (0, 1)]
        ):
            left_start, right_start = (start.as_py() for start in tile_origin)
            counts = np.zeros((tile_size, tile_size), dtype=np.int64)
            for chunk in tile_chunks:
                np.add.at(counts.reshape(-1), compute_cell_indices(chunk), 1)
            left, right = counts.nonzero()
            in_upper_triangle = left + left_start < right + right_start
            left = left[in_upper_triangle]
            right = right[in_upper_triangle]
            yield pa.record_batch(
                [left + left_start, right + right_start, counts[left, right]],
                names=["left", "right", "together"],
            )

    offset = col(item_col) % tile_size
    item_blocks = (
        memberships.repartition(group_col)
        .groupBy(group_col, (col(item_col) - offset).alias("start"))
        .agg(collect_list(offset.cast("int")))
    )
    return (
        item_blocks.toDF(group_col, "left_start", "left_items")
        .join(item_blocks.toDF(group_col, "right_start", "right_items"), group_col)
        .filter(col("left_start") <= col("right_start"))
        .select("left_start", "right_start", "left_items", "right_items")
        .sortWithinPartitions("left_start", "right_start")
        .mapInArrow(count_pairs_by_tile, "left bigint, right bigint, together bigint")
        .groupBy("left", "right")
        .agg(F.sum("together").alias("together"))
        .filter(col("together") >= minimum)
    )
