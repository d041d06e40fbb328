import zlib
from itertools import accumulate
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.errors import PythonException
from tokenizers import Tokenizer, models, pre_tokenizers

from cadencia.llm import queries
from cadencia.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from cadencia.llm.tables import DOCUMENTS
from cadencia.llm.token_files import read_token_files, write_token_files
from cadencia.llm.tokenizer import Encoding, resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_numbered_docs,
    reference_token_ids,
    generate_text,
    with_colliding_columns,
)
from tests.support import collect_rows

# Text fragments that a tokenizer may treat specially at word boundaries.
FRAGMENTS = [
    *" \n\t\r\v\x1c\x1f\x85    　​﻿́",
    *"aZé7.,'!<Σİ漢💃\x00",
    *("  ", "'s", "'ll", "word", " the", "...", "<|endoftext|>", "<|startoftext|>"),
]
edge_case_texts = strategies.lists(strategies.sampled_from(FRAGMENTS), max_size=12).map(
    "".join
)


def encode_texts(encoding, texts):
    ids, offsets = encoding.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("vocabulary", [BYTE_VOCABULARY, WORD_VOCABULARY])
@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(strategies.lists(edge_case_texts | strategies.text(), min_size=1, max_size=20))
def test_cached_word_encoding_matches_full_text_tokenization(vocabulary, texts):
    expected = [reference_token_ids(text, vocabulary) for text in texts]
    assert (
        encode_texts(Encoding(resolve_vocabulary_path(vocabulary)), texts) == expected
    )


@patch("cadencia.llm.tokenizer.SLOT_BITS", 3)
def test_word_cache_handles_hash_collisions():
    encoding = Encoding(resolve_vocabulary_path(BYTE_VOCABULARY), end_id=1)
    similar_words = ["a" * 23, "a" * 24, "a" * 25, "a\0", "a"]
    for text in similar_words * 2 + [generate_text(seed, 9) for seed in range(200)]:
        assert (
            encode_texts(encoding, [text])[0][:-1]
            == reference_token_ids(text, BYTE_VOCABULARY)[:-1]
        )


def test_literal_special_token_can_be_escaped():
    path = resolve_vocabulary_path(BYTE_VOCABULARY)
    assert encode_texts(Encoding(path), ["<|endoftext|>"]) == [[50256, 0]]
    assert (
        50256
        not in encode_texts(Encoding(path, escape_special=True), ["<|endoftext|>"])[0]
    )


@pytest.mark.usefixtures("cluster_like")
def test_edge_case_rows_round_trip_and_files_can_be_memory_mapped(spark, output):
    docs = with_colliding_columns(documents(spark, EDGE_CASE_ROWS))
    parts = write_token_files(
        docs, output, Encoding(resolve_vocabulary_path(BYTE_VOCABULARY))
    ).collect()
    # Simulate an orphaned file left by a failed task attempt.
    Path(output, "parts", "000000-lost.tokens").write_bytes(b"half")
    stored = sorted(
        read_token_files(spark, output).collect(), key=lambda row: row.start
    )
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored]
    expected = [
        (row["doc_id"], reference_token_ids(row["text"], BYTE_VOCABULARY))
        for row in EDGE_CASE_ROWS
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    doc_ids = [row.doc_id for row in stored]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]

    tokens, starts = [], []
    assert len(parts) > 1
    for part in sorted(parts):
        assert (part.first_token, part.first_document) == (len(tokens), len(starts))
        offsets = np.memmap(f"{output}/parts/{part.name}.offsets", "<u8", "r")
        starts += (part.first_token + offsets[:-1]).tolist()
        tokens += np.memmap(f"{output}/parts/{part.name}.tokens", "<u2", "r").tolist()
    assert tokens == [token for _, doc_tokens in actual for token in doc_tokens]
    assert starts == [row.start for row in stored]


def test_large_token_ids_use_32_bits_and_truncated_file_raises(spark, tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"?": 1, "far": 70_000}, "?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(path := str(tmp_path / "words.json"))
    folder = str(tmp_path / "año 1")
    (part,) = write_token_files(
        create_numbered_docs(spark, ["far off"]), folder, Encoding(path)
    ).collect()
    file = Path(folder, "parts", f"{part.name}.tokens")
    assert np.fromfile(file, "<u4").tolist() == [70_000, 1, 0]
    assert read_token_files(spark, folder).first().ids == file.read_bytes()
    file.write_bytes(file.read_bytes()[:8])
    with pytest.raises(PythonException, match="smaller"):
        read_token_files(spark, folder).collect()


def test_query_returns_offset_token_count_and_checksum_per_document(spark, sample_dir):
    expected, start = [], 0
    for doc_id, text in sorted(
        collect_rows(DOCUMENTS.read(spark, sample_dir).select("doc_id", "text"))
    ):
        ids = np.array(reference_token_ids(text, BYTE_VOCABULARY), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(collect_rows(queries.token_files(spark, sample_dir))) == expected
