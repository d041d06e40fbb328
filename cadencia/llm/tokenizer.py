"""Encode texts as token ids using a vocabulary file from the `tokenizers` library.

Most words in a corpus recur, so each worker tokenizes a word once and caches its token ids.
This produces the same ids as encoding whole texts and is several times faster.
"""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer

from cadencia.llm.texts import (
    SPACE,
    as_binaries,
    as_bytes,
    factorize,
    lengths_to_offsets,
)

# Word cache size: 2**SLOT_BITS slots, each holding a key and its token ids. About 50 MB in total.
SLOT_BITS = 20
KEY_BYTES = 24
IDS_PER_SLOT = 12

WORDS_PER_CALL = 500

# The pre-tokenizer pattern used by lowercasing vocabularies with end-of-word markers.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Possible lead bytes of a whitespace character in UTF-8.
SPACE_LEAD_BYTES = [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Encoding:
    """Tokenization settings. The vocabulary at `path` must be readable on every executor.

    `end_id` is appended to every document, and no other special tokens are added. With
    `escape_special`, special tokens that appear literally in a text are encoded as ordinary text.
    """

    path: str
    end_id: int = 0
    escape_special: bool = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated 16- or 32-bit token ids of all texts, and the text offsets."""
        return _get_encoder(self).encode(texts)


class _Encoder:
    def __init__(self, encoding: Encoding) -> None:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(encoding.path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = encoding.escape_special
        self.end_id = encoding.end_id
        max_token_id = max(encoding.end_id, *self.tokenizer.get_vocab().values())
        self.dtype = np.dtype("<u2" if max_token_id < 2**16 else "<u4")
        self.by_word = _supports_wordwise_encoding(json.loads(self.tokenizer.to_str()))
        self.memory = _WordCache(self.dtype)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = as_bytes(texts)
        is_boundary = (
            _mark_word_starts(data) if self.by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_codes, distinct_words = factorize(as_binaries(data, boundaries))
        token_bytes, word_offsets = as_bytes(
            self.memory.recall(distinct_words, self._look_up).take(word_codes)
        )
        offsets = (
            word_offsets[np.searchsorted(boundaries, text_offsets)]
            // self.dtype.itemsize
        )
        terminated_ids = np.insert(
            token_bytes.view(self.dtype), offsets[1:], self.end_id
        )
        return terminated_ids, offsets + np.arange(len(offsets))

    def _look_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize `words` and return the concatenated token ids and the token count per word."""
        token_ids = [np.empty(0, self.dtype)]
        token_counts = [np.empty(0, np.int64)]
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL]
            result = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            token_ids.append(np.array(result.ids, self.dtype))
            token_counts.append(
                np.bincount(np.array(result.word_ids, np.int64), minlength=len(batch))
            )
        return np.concatenate(token_ids), np.concatenate(token_counts)


class _WordCache:
    """A fixed-size, direct-mapped cache of token ids by word, with second-chance eviction.

    An entry survives a collision if it has had a hit since the last miss on its slot. A key is a
    word's bytes, with its length in the last byte. Words or ids that do not fit are not cached.
    """

    def __init__(self, dtype: np.dtype) -> None:
        self.keys = np.zeros((2**SLOT_BITS, KEY_BYTES // 8), np.uint64)
        self.ids = np.zeros((2**SLOT_BITS, IDS_PER_SLOT), dtype)
        self.counts = np.zeros(2**SLOT_BITS, np.uint8)
        self.used = np.zeros(2**SLOT_BITS, bool)
        self.factors = (
            np.random.default_rng(0).integers(2**64, size=KEY_BYTES // 8, dtype="u8")
            | 1
        )

    def recall(
        self, words: pa.Array, encode_words: Callable[[list[str]], tuple]
    ) -> pa.Array:
        """Return each non-empty word's token ids as bytes, using `encode_words` on cache misses."""
        data, offsets = as_bytes(words)
        lengths = np.minimum(np.diff(offsets), KEY_BYTES)
        keys = _gather_windows(data, offsets[:-1], KEY_BYTES) * (
            np.arange(KEY_BYTES) < lengths[:, None]
        )
        keys[:, -1] = lengths
        keys = keys.view(np.uint64)
        slots = (keys @ self.factors) >> (64 - SLOT_BITS)
        is_hit = (self.keys[slots] == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        hit_counts = self.counts[slots[hits]]
        hit_ids = self.ids[slots[hits]][np.arange(IDS_PER_SLOT) < hit_counts[:, None]]
        miss_ids, miss_counts = encode_words(
            words.take(misses).cast(pa.string()).to_pylist()
        )

        self.used[slots[hits]] = True
        is_cacheable = (lengths[misses] < KEY_BYTES) & (miss_counts <= IDS_PER_SLOT)
        candidates = np.flatnonzero(is_cacheable & ~self.used[slots[misses]])
        self.used[slots[misses]] = False
        target_slots, first_indices = np.unique(
            slots[misses[candidates]], return_index=True
        )
        to_insert = candidates[first_indices]
        self.keys[target_slots], self.counts[target_slots] = (
            keys[misses[to_insert]],
            miss_counts[to_insert],
        )
        self.ids[target_slots] = _gather_windows(
            miss_ids, lengths_to_offsets(miss_counts)[to_insert], IDS_PER_SLOT
        )

        encoded = as_binaries(
            np.append(hit_ids, miss_ids),
            lengths_to_offsets(np.append(hit_counts, miss_counts)),
        )
        return encoded.take(np.argsort(np.append(hits, misses), kind="stable"))


def _gather_windows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a window of `width` values at each start index, zero-padded past the array's end."""
    return sliding_window_view(np.pad(values, (0, width)), width)[starts]


@lru_cache(maxsize=1)
def _get_encoder(encoding: Encoding) -> _Encoder:
    return _Encoder(encoding)


def _mark_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of boundaries that no token spans, for tokenizers that split on words."""
    previous, current = data[:-1], data[1:]
    is_space_lead_byte = np.isin(np.arange(256), SPACE_LEAD_BYTES)
    after_letter = ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (previous == SPACE) & ~is_space_lead_byte[current]
    is_boundary[1:-1] |= (previous > SPACE) & (previous < 0x7F) & (current == ord("\n"))
    is_boundary[1:-1] |= after_letter & ((current == ord(".")) | (current == ord(",")))
    return is_boundary


def _supports_wordwise_encoding(config: dict) -> bool:
    """Return whether the tokenizer can encode word by word. If not, texts are encoded whole."""

    def get_steps(component: dict | None, steps_key: str) -> list[dict]:
        return component.get(steps_key, [component]) if component else []

    def is_word_splitter(step: dict) -> bool:
        if step["type"] == "ByteLevel":
            return step["use_regex"]
        uses_word_pattern = step.get("pattern") == {"Regex": WORD_PATTERN}
        return uses_word_pattern and step["behavior"] == "Removed" and step["invert"]

    supported_normalizers = (
        {"type": "NFC"},
        {"type": "Lowercase"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    )
    pre_tokenizers = get_steps(config["pre_tokenizer"], "pretokenizers")
    drops_spaces = any(step["type"] == "Split" for step in pre_tokenizers)
    return (
        bool(pre_tokenizers)
        and is_word_splitter(pre_tokenizers[0])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and not any(step.get("add_prefix_space") for step in pre_tokenizers)
        and all(
            drops_spaces and step in supported_normalizers
            for step in get_steps(config["normalizer"], "normalizers")
        )
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" \n.,")
            for token in config["added_tokens"]
        )
    )
