"""Utilities for processing batches of texts as flat arrays of bytes, code points or words."""

import sys
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

SPACE = ord(" ")

# Matches the seed of Spark's xxhash64, so that shingle hashes can be reproduced in SQL.
SHINGLE_SEED = 42


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def as_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and the value offsets."""
    large_binary = values.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Slice `values` at `offsets` and return the bytes of each slice as one binary value."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def as_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Prefix each text with a newline and return the concatenated code points and text offsets."""
    joined = "\n".join(["", *texts.to_pylist()])
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), offsets


def all_characters() -> np.ndarray:
    """Return all Unicode characters indexed by code point, for building lookup tables."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


@cache
def lower_letters() -> np.ndarray:
    """Return a code point lookup table that lowercases letters and maps non-letters to a space."""
    characters = all_characters()
    is_letter = np.strings.isalpha(characters)
    table = np.full(len(characters), SPACE, "<u4")
    table[is_letter] = [
        ord(letter.lower()[0]) for letter in characters[is_letter].tolist()
    ]
    return table


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, returning null for texts with no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def extract_alpha_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercase words, treating non-letters as separators."""
    code_points, offsets = as_code_points(texts)
    joined = lower_letters().take(code_points).tobytes().decode("utf-32-le")
    text_slices = map(slice, offsets[:-1].tolist(), offsets[1:].tolist())
    return split_words(
        pa.array([joined[text_slice] for text_slice in text_slices], pa.string())
    )


def flatten(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and the index of each element's parent list."""
    return lists.flatten(), lists.value_parent_indices().to_numpy()


def factorize(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode `values` and return the integer codes and the distinct values."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs from two arrays of non-negative 32-bit integers, ascending."""
    pairs = np.sort(left.astype(np.int64) << 32 | right)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash and source text index of every shingle of `size` words.

    Words are joined by spaces, with A to Z lowercased. A shorter text is a single shingle.
    """
    shingles, text_indices = _build_shingles(texts, size)
    encoded = shingles.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = map(xxh64_intdigest, encoded, repeat(SHINGLE_SEED))
    return np.fromiter(hashes, "<u8", len(encoded)), text_indices


def _build_shingles(texts: pa.Array, size: int) -> tuple[pa.Array, np.ndarray]:
    word_lists = split_words(pc.ascii_lower(texts))
    words, text_indices = flatten(word_lists)
    space = pa.scalar(" ", words.type)
    num_windows = max(len(words) - size + 1, 0)
    joined = pc.binary_join_element_wise(
        *(words[i : i + num_windows] for i in range(size)), space
    )
    within_text = text_indices[:num_windows] == text_indices[size - 1 :]
    word_counts = np.bincount(text_indices, minlength=len(texts))
    short_text_indices = np.flatnonzero((word_counts > 0) & (word_counts < size))
    return (
        pa.concat_arrays(
            [
                joined.filter(within_text),
                pc.binary_join(word_lists.take(short_text_indices), space),
            ]
        ),
        np.concatenate([text_indices[:num_windows][within_text], short_text_indices]),
    )
