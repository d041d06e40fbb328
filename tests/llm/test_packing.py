import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from cadencia.llm import queries
from cadencia.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from cadencia.llm.queries import WORD_VOCABULARY
from cadencia.llm.tables import DOCUMENTS
from cadencia.llm.tokenizer import Encoding, resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    doc,
    documents,
    create_numbered_docs,
    reference_token_ids,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_rows, settings


@pytest.fixture
def encoding():
    return Encoding(resolve_vocabulary_path(WORD_VOCABULARY))


def reference_chunks(rows, max_length):
    for row in rows:
        token_ids = np.array(reference_token_ids(row["text"], WORD_VOCABULARY), "<u4")
        for chunk_index, start in enumerate(range(0, len(token_ids), max_length)):
            chunk = token_ids[start : start + max_length]
            yield row["doc_id"], chunk_index, start, len(chunk), chunk.tobytes()


def validate_packed_sequences(chunks, capacity):
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for sequence in sequences.values():
        lengths = [chunk.length for chunk in sequence]
        assert [chunk.offset for chunk in sequence] == [0, *accumulate(lengths[:-1])]
        usage = sum(lengths), len(lengths), sum(length**2 for length in lengths)
        assert all(amount <= limit for amount, limit in zip(usage, capacity.limits))
    return sequences


@pytest.mark.parametrize("weights", [(1, 0.001, 0.001), (1, 1, 1), (0, 0, 1)])
def test_best_fit_minimizes_residual_norm_for_each_chunk(weights):
    capacity = SequenceCapacity(
        tokens=128, documents=4, attention=8192, weights=weights
    )
    lengths = random.Random(3).choices(range(1, 80), k=300)

    def compute_residual(chunk_lengths):
        usage = (
            sum(chunk_lengths),
            len(chunk_lengths),
            sum(length**2 for length in chunk_lengths),
        )
        return [1 - amount / limit for amount, limit in zip(usage, capacity.limits)]

    sequences, expected = [], {}
    for chunk_index in sorted(
        range(len(lengths)), key=lambda chunk_index: -lengths[chunk_index]
    ):
        candidates = [
            (np.dot(weights, np.square(residual)), sequence_id)
            for sequence_id, sequence in enumerate(sequences)
            if min(residual := compute_residual([*sequence, lengths[chunk_index]])) >= 0
        ]
        _, best_sequence_id = min(candidates, default=(0, len(sequences)))
        sequences += [[]] * (not candidates)
        expected[chunk_index] = best_sequence_id, sum(sequences[best_sequence_id])
        sequences[best_sequence_id].append(lengths[chunk_index])
    assert dict(enumerate(zip(*pack_best_fit(np.array(lengths), capacity)))) == expected


@pytest.mark.parametrize(
    "capacity",
    [SequenceCapacity(), SequenceCapacity(500, documents=3, attention=300**2)],
)
def test_preserves_all_tokens_of_edge_case_rows(spark, encoding, capacity):
    chunks = pack_documents(
        with_colliding_columns(documents(spark, EDGE_CASE_ROWS)), encoding, capacity
    ).collect()
    assert_same_rows(
        [row[:5] for row in chunks],
        reference_chunks(EDGE_CASE_ROWS, capacity.longest_piece),
    )
    validate_packed_sequences(chunks, capacity)


def test_packing_is_independent_of_row_order_and_partitioning(spark, encoding):
    docs = create_numbered_docs(
        spark, [generate_text(seed, 5 + seed % 7) for seed in range(400)]
    )
    expected = collect_rows(
        pack_documents(docs, encoding, SequenceCapacity(100), pool_size=50)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repacked = pack_documents(
            docs.orderBy("text"), encoding, SequenceCapacity(100), pool_size=50
        )
        assert_same_rows(collect_rows(repacked), expected)


def test_duplicate_rows_are_balanced_across_pools_and_assembled_into_sequences(
    spark, encoding
):
    docs = documents(spark, [doc(1, "a b c")] * 200)
    sequences = assemble_sequences(
        pack_documents(docs, encoding, SequenceCapacity(8), pool_size=40)
    )
    token_bytes = np.array(
        reference_token_ids("a b c", WORD_VOCABULARY), "<u4"
    ).tobytes()
    counts_by_pool = defaultdict(list)
    for sequence_id, *contents in collect_rows(sequences):
        counts_by_pool[sequence_id >> 32].append(doc_count := len(contents[0]))
        assert contents == [[1] * doc_count, [4] * doc_count, token_bytes * doc_count]
    assert sum(map(sum, counts_by_pool.values())) == 200
    assert all(
        20 < sum(doc_counts) < 60 and doc_counts.count(1) <= 1
        for doc_counts in counts_by_pool.values()
    )


def test_rejects_zero_capacity():
    with pytest.raises(ValueError, match="at least 1"):
        SequenceCapacity(documents=0)


def test_query_sequence_count_is_within_one_percent_of_lower_bound(spark, sample_dir):
    chunks = queries.packed_sequences(spark, sample_dir).collect()
    expected = reference_chunks(DOCUMENTS.read(spark, sample_dir).collect(), 2048)
    assert_same_rows(
        [row[:5] for row in chunks], [(*x[:4], zlib.crc32(x[4])) for x in expected]
    )
    lower_bound = math.ceil(sum(chunk.length for chunk in chunks) / 2048)
    assert (
        len(validate_packed_sequences(chunks, SequenceCapacity())) <= 1.01 * lower_bound
    )
