"""Read and write a corpus as flat binary files of token ids that a trainer can memory-map.

A folder contains a Parquet `manifest` and, under `parts`, three little-endian files for each range
of document ids:

    <name>.tokens   concatenated token ids of its documents, unsigned integers of `id_bytes` bytes
    <name>.offsets  each document's start offset plus the final end offset, unsigned 64-bit
    <name>.ids      each document's `doc_id`, signed 64-bit

The manifest records each part's global offsets, `first_token` and `first_document`, as prefix
sums of the preceding parts' sizes. Each task attempt writes under a unique name and the manifest
is written last, so files left by failed or duplicate attempts are never read.
"""

import re
import uuid
from contextlib import ExitStack
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from cadencia.llm.batches import BatchIterator, map_batches, map_blocks, sanitize_text
from cadencia.llm.frames import count_rows_and_bytes, with_duplicate_index
from cadencia.llm.texts import as_binaries
from cadencia.llm.tokenizer import Encoding
from cadencia.sources.files import qualify_uri

MANIFEST_SCHEMA = (
    "part int, name string, id_bytes int, documents long, null_ids long, tokens long"
)

PART_BYTES = 128 * 2**20
TOKENS_PER_READ = 2**20


def write_token_files(docs: DataFrame, folder: str, encoding: Encoding) -> DataFrame:
    """Write tokenized texts to a new folder in ascending `doc_id` order and return the manifest.

    Writes up to one part per shuffle partition or per `PART_BYTES` of text, whichever gives more.
    A null or empty text is encoded as just the end token, and texts are never truncated.
    Null ids sort first, ties are broken by a hash of the text, and duplicate rows are preserved.
    Empty input produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    parts_uri = qualify_uri(spark, f"{folder}/parts")
    sanitized_docs = docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text()
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        num_partitions, count_rows_and_bytes(docs)[1] // PART_BYTES + 1
    )
    sorted_docs = (
        with_duplicate_index(sanitized_docs, "copy")
        .repartitionByRange(num_partitions, "doc_id", xxhash64("text"), "copy")
        .sortWithinPartitions("doc_id", xxhash64("text"))
    )
    parts = map_blocks(
        sorted_docs,
        lambda blocks: _write_part(blocks, parts_uri, encoding),
        MANIFEST_SCHEMA,
    )
    preceding_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offset_columns = {
        offset_col: coalesce(F.sum(count_col).over(preceding_parts), lit(0))
        for offset_col, count_col in {
            "first_document": "documents",
            "first_token": "tokens",
        }.items()
    }
    parts.withColumns(offset_columns).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, global token offset (`start`), `n_tokens` and `ids`.

    `ids` contains little-endian unsigned 32-bit integers, regardless of the stored width.
    """
    parts_uri = qualify_uri(spark, f"{folder}/parts")
    manifest = read_manifest(spark, folder)

    def read_parts(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            for part in batch.to_pylist():
                yield from _read_part(part, parts_uri)

    partitioned_manifest = manifest.repartition(max(manifest.count(), 1))
    return map_batches(
        partitioned_manifest,
        read_parts,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    # Hadoop uses the s3a and s3n URI schemes, while Arrow expects s3.
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_part(
    blocks: BatchIterator, parts_uri: str, encoding: Encoding
) -> BatchIterator:
    first_block = next(blocks, None)
    if first_block is None:
        return
    partition_id = TaskContext.get().partitionId()
    part_name = f"{partition_id:06d}-{uuid.uuid4().hex}"
    file_system, folder = _resolve_file_system(parts_uri)
    file_system.create_dir(folder)
    num_documents = num_null_ids = num_tokens = 0
    with ExitStack() as stack:
        token_file, offset_file, id_file = (
            stack.enter_context(
                file_system.open_output_stream(f"{folder}/{part_name}.{extension}")
            )
            for extension in ("tokens", "offsets", "ids")
        )
        offset_file.write(np.zeros(1, "<u8"))
        for block in chain([first_block], blocks):
            token_ids, offsets = encoding.encode(block["text"])
            token_file.write(token_ids)
            offset_file.write((num_tokens + offsets[1:]).astype("<u8"))
            id_file.write(block["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            num_documents += len(block)
            num_null_ids += block["doc_id"].null_count
            num_tokens += len(token_ids)
    yield pa.record_batch(
        {
            "part": pa.array([partition_id], pa.int32()),
            "name": [part_name],
            "id_bytes": pa.array([token_ids.itemsize], pa.int32()),
            "documents": [num_documents],
            "null_ids": [num_null_ids],
            "tokens": [num_tokens],
        }
    )


def _read_part(part: dict, parts_uri: str) -> BatchIterator:
    file_system, folder = _resolve_file_system(parts_uri)
    # Memory-map locally mounted files. Use byte-range reads for object stores.
    is_local = isinstance(file_system, LocalFileSystem)
    open_file = pa.memory_map if is_local else file_system.open_input_file
    with ExitStack() as stack:
        token_file, offset_file, id_file = (
            stack.enter_context(open_file(f"{folder}/{part['name']}.{extension}"))
            for extension in ("tokens", "offsets", "ids")
        )
        all_offsets = _read_array(offset_file, "<i8", 0, part["documents"] + 1)
        start_doc = 0
        while start_doc < part["documents"]:
            end_doc = np.searchsorted(
                all_offsets[:-1], all_offsets[start_doc] + TOKENS_PER_READ
            )
            offsets = all_offsets[start_doc : end_doc + 1]
            token_ids = _read_array(
                token_file, f"<u{part['id_bytes']}", offsets[0], offsets[-1]
            )
            is_null = np.arange(start_doc, end_doc) < part["null_ids"]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        _read_array(id_file, "<i8", start_doc, end_doc), mask=is_null
                    ),
                    "start": part["first_token"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": as_binaries(token_ids.astype("<u4"), offsets - offsets[0]),
                }
            )
            start_doc = end_doc


def _read_array(file: pa.NativeFile, dtype: str, start: int, stop: int) -> np.ndarray:
    """Read elements `start:stop`, zero-copy if memory-mapped. Raises if the file is too short."""
    itemsize = np.dtype(dtype).itemsize
    file.seek(start * itemsize)
    return np.frombuffer(
        file.read_buffer((stop - start) * itemsize), dtype, stop - start
    )
