"""Pack documents into training sequences with best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of its
squared chunk lengths when documents do not attend to each other. Chunks are placed longest first,
each into the sequence that fits it in all three dimensions and leaves the smallest weighted norm
of remaining capacity (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).

Documents are hash-partitioned into pools of a few thousand, each packed by one task. A pool of that
size packs almost as efficiently as the full corpus would, and mixes sources as training requires.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from cadencia.llm.batches import BatchIterator, map_blocks, sanitize_text
from cadencia.llm.frames import (
    SKEW_THRESHOLD_ROWS,
    count_rows_and_bytes,
    with_duplicate_index,
)
from cadencia.llm.texts import as_binaries, lengths_to_offsets
from cadencia.llm.tokenizer import Encoding

CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"

CHUNKS_PER_BATCH = 1024

# Target bytes of text per pool. Pools hold fewer documents when the documents are long.
POOL_BYTES = 32 * 2**20
POOLS_PER_TASK = 4


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits, and the weights used to score the unused fraction of each.

    `attention` defaults to the cost of a single chunk that fills the sequence. A lower limit
    also reduces the maximum chunk length. `weights` apply to tokens, documents and attention.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    def __post_init__(self) -> None:
        if min(self.limits) < 1:
            raise ValueError("Every capacity must be at least 1.")

    @property
    def limits(self) -> tuple[int, int, int]:
        attention = self.tokens**2 if self.attention is None else self.attention
        return self.tokens, self.documents, attention

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.limits[2]))


def pack_documents(
    docs: DataFrame,
    encoding: Encoding,
    capacity: SequenceCapacity = SequenceCapacity(),
    pool_size: int = 8192,
) -> DataFrame:
    """Tokenize full texts and pack them into sequences, returning one row per chunk.

    A document is split only if it cannot fit in a sequence, into maximum-length chunks plus a
    remainder. Each row has the `doc_id`, the zero-based chunk index `piece`, its `start` in the
    document, its `length`, its token `ids` as little-endian unsigned 32-bit integers, and its
    `sequence_id` and `offset` in that sequence. Packing is independent of row order and
    partitioning, so task retries produce the same result.

    A null or empty text is encoded as just the end token. Null ids and duplicate rows are packed
    normally, and ties are broken by `doc_id` and text. Empty input gives empty output. Other
    columns are ignored.
    """
    sanitized_docs = docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text()
    )
    row_count, total_bytes = count_rows_and_bytes(docs)
    num_pools = math.ceil(max(row_count / pool_size, total_bytes / POOL_BYTES, 1))
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(max(num_partitions, num_pools // POOLS_PER_TASK), num_pools)
    pooled = with_duplicate_index(
        sanitized_docs, "copy", min(pool_size, SKEW_THRESHOLD_ROWS)
    ).withColumn(
        "pool", pmod(xxhash64("doc_id", "text", "copy"), num_pools).cast("int")
    )
    return map_blocks(
        pooled.repartitionById(num_partitions, "pool").sortWithinPartitions(
            "pool", "doc_id", "text"
        ),
        lambda blocks: _pack_pools(blocks, encoding, capacity),
        CHUNK_SCHEMA,
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Concatenate each sequence's `ids`, with the `doc_ids` and `lengths` for an attention mask."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's zero-based sequence id and offset, using best-fit decreasing."""
    limits = np.array(capacity.limits)
    scale = np.array(capacity.weights) / limits.astype(float) ** 2
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    num_sequences = 0
    for chunk_index in np.argsort(-lengths, kind="stable"):
        demand = np.array([[lengths[chunk_index]], [1], [lengths[chunk_index] ** 2]])
        candidates = np.flatnonzero(
            (remaining[:, :num_sequences] >= demand).all(axis=0)
        )
        if len(candidates):
            target = candidates[
                np.argmin(
                    scale @ np.square(remaining[:, candidates] - demand, dtype=float)
                )
            ]
        else:
            target = num_sequences
            num_sequences = num_sequences + 1
        sequence_ids[chunk_index], offsets[chunk_index] = (
            target,
            capacity.tokens - remaining[0, target],
        )
        remaining[:, target] -= demand[:, 0]
    return sequence_ids, offsets


def _pack_pools(
    blocks: BatchIterator, encoding: Encoding, capacity: SequenceCapacity
) -> BatchIterator:
    for pool_id, pool_blocks in groupby(
        _split_by_pool(blocks), lambda block: block["pool"][0].as_py()
    ):
        next_id = pool_id << 32
        chunk_tables = (
            _chunk_documents(block, encoding, capacity.longest_piece)
            for block in pool_blocks
        )
        for chunks in _group_chunks(chunk_tables, capacity.tokens):
            sequence_ids, offsets = pack_best_fit(chunks["length"].to_numpy(), capacity)
            packed = chunks.append_column(
                "sequence_id", pa.array(next_id + sequence_ids)
            )
            packed = packed.append_column("offset", pa.array(offsets))
            yield from packed.to_batches(CHUNKS_PER_BATCH)
            next_id += int(sequence_ids.max(initial=-1)) + 1


def _split_by_pool(blocks: BatchIterator) -> BatchIterator:
    for block in blocks:
        starts = np.flatnonzero(np.diff(block["pool"], prepend=-1)).tolist()
        yield from (block[start:end] for start, end in pairwise([*starts, len(block)]))


def _group_chunks(
    chunk_tables: Iterable[pa.Table], sequence_length: int
) -> Iterator[pa.Table]:
    """Yield tables of chunks to pack together. Chunks that fill a sequence are not buffered."""
    buffered = []
    for chunks in chunk_tables:
        is_full = chunks["length"].to_numpy() == sequence_length
        yield chunks.filter(is_full)
        buffered.append(chunks.filter(~is_full))
    yield pa.concat_tables(buffered)


def _chunk_documents(
    block: pa.RecordBatch, encoding: Encoding, max_length: int
) -> pa.Table:
    token_ids, offsets = encoding.encode(block["text"])
    chunk_counts = -(-np.diff(offsets) // max_length)
    doc_indices = np.repeat(np.arange(len(block)), chunk_counts)
    chunk_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(chunk_counts)[doc_indices]
    )
    chunk_offsets = np.append(
        offsets[doc_indices] + chunk_indices * max_length, len(token_ids)
    )
    return pa.table(
        {
            "doc_id": block["doc_id"].take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * max_length,
            "length": np.diff(chunk_offsets),
            "ids": as_binaries(token_ids.astype("<u4"), chunk_offsets),
        }
    )
