"""A fixed-size, character-level language model of the words in a corpus.

Every n-gram of up to four letters is counted in a count-min sketch, and every word in another.
Letters are encoded as 16-bit symbols, so an n-gram fits in one integer and scoring is vectorised.
Costs are negative log probabilities, in nats.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadencia.llm.batches import BatchIterator, map_partial_counts, sanitize_text
from cadencia.llm.texts import SPACE, as_code_points, lower_letters

# Number of preceding letters that the model conditions on.
CONTEXT_LENGTH = 3
SYMBOL_BITS = 16
CONTEXT_MASK = (1 << SYMBOL_BITS * CONTEXT_LENGTH) - 1
WORD_BOUNDARY_CONTEXT = sum(
    SPACE << SYMBOL_BITS * position for position in range(CONTEXT_LENGTH)
)
# The n-gram for consecutive non-letters, which the model ignores.
BLANK_NGRAM = WORD_BOUNDARY_CONTEXT << SYMBOL_BITS | SPACE

TABLE_BITS = 22
WORD_BITS = 21
CACHE_BITS = 19
HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

# Each estimate is smoothed towards the lower-order estimate, weighted by this pseudocount.
SMOOTHING = 10
UNSEEN_PROBABILITY = 0.01


@dataclass(frozen=True, eq=False)
class CharacterModel:
    """Count-min sketches of n-grams and their contexts (`table`) and of words (`words`)."""

    table: np.ndarray
    words: np.ndarray

    def counts(self, ngrams: np.ndarray) -> np.ndarray:
        return (
            self.table.take(_sketch_slots(ngrams, TABLE_BITS)).min(axis=0).astype(float)
        )

    def rarest_word_counts(self, texts: pa.Array) -> np.ndarray:
        """Estimate the corpus count of each text's rarest word; 0 for a text without letters."""
        code_points, offsets = as_code_points(texts)
        slots, word_ends = _word_slots(_terminated_ngrams(code_points))
        min_counts = np.full(len(texts), np.inf)
        counts = self.words.take(slots).min(axis=0)
        np.minimum.at(min_counts, np.searchsorted(offsets, word_ends) - 1, counts)
        return np.nan_to_num(min_counts, posinf=0)

    def costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the cost of each n-gram's last symbol given its context, caching recent costs."""
        (cached_ngrams, cached_costs), slots = self._memo, _hash_to_slots(
            ngrams, CACHE_BITS
        )
        costs = cached_costs.take(slots)
        misses = np.flatnonzero(cached_ngrams.take(slots) != ngrams)
        if len(misses):
            costs[misses] = cached_costs[slots[misses]] = self._smoothed_costs(
                ngrams[misses]
            )
            cached_ngrams[slots[misses]] = ngrams[misses]
        return costs

    def _smoothed_costs(self, ngrams: np.ndarray) -> np.ndarray:
        probs = UNSEEN_PROBABILITY
        for keys in _suffixes_and_contexts(ngrams):
            ngram_counts, context_counts = map(self.counts, keys)
            probs = (ngram_counts + SMOOTHING * probs) / (context_counts + SMOOTHING)
        return np.where(ngrams == BLANK_NGRAM, 0, -np.log(np.minimum(probs, 1)))

    @cached_property
    def _memo(self) -> tuple[np.ndarray, np.ndarray]:
        return np.zeros(2**CACHE_BITS, np.uint64), np.zeros(2**CACHE_BITS)

    def __getstate__(self) -> dict:
        return {"table": self.table, "words": self.words}


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit the model by counting all words in the corpus and their n-grams. No labels are needed."""
    counts = map_partial_counts(
        docs.select(sanitize_text()), _count_ngrams, "slot long, count double"
    )
    slots, totals = counts.groupBy("slot").agg(F.sum("count")).toArrow().columns
    table = np.zeros(2**TABLE_BITS + 2**WORD_BITS, np.float32)
    table[slots.to_numpy()] = totals.to_numpy()
    return CharacterModel(*np.split(table, [2**TABLE_BITS]))


def encode_symbols(code_points: np.ndarray) -> np.ndarray:
    """Encode code points as 16-bit symbols, lowercasing letters and mapping non-letters to a space.

    Letters above U+FFFF are mapped into the surrogate range, where they may collide.
    """
    letters = lower_letters().take(code_points)
    non_bmp_indices = np.flatnonzero(letters > 0xFFFF)
    letters[non_bmp_indices] = 0xD800 + letters[non_bmp_indices] % 0x800
    return letters.astype(np.uint16)


def encode_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Encode the longest n-gram ending at each symbol, space-padded before the word's start."""
    padded = np.concatenate([np.full(CONTEXT_LENGTH, SPACE, np.uint16), symbols])
    columns = [symbols, padded[CONTEXT_LENGTH - 1 : -1]]
    for lag in range(2, CONTEXT_LENGTH + 1):
        columns.append(
            np.where(columns[-1] == SPACE, SPACE, padded[CONTEXT_LENGTH - lag : -lag])
        )
    return np.column_stack(columns).astype("<u2", copy=False).view("<u8").ravel()


def next_context(ngrams: np.ndarray) -> np.ndarray:
    """Return the context after each n-gram. A space resets it to the word boundary context."""
    return np.where(
        ngrams.astype(np.uint16) == SPACE, WORD_BOUNDARY_CONTEXT, ngrams & CONTEXT_MASK
    )


def _hash_to_slots(
    keys: np.ndarray, bits: int, multiplier: int = HASH_MULTIPLIERS[0]
) -> np.ndarray:
    hashes = (keys ^ keys >> 29) * np.uint64(multiplier)
    return (hashes >> 64 - bits).view(np.int64)


def _sketch_slots(keys: np.ndarray, bits: int) -> np.ndarray:
    """Hash each key to an even and an odd slot. The lower count is less inflated by collisions."""
    return np.stack(
        [
            2 * _hash_to_slots(keys, bits - 1, HASH_MULTIPLIERS[parity]) + parity
            for parity in (0, 1)
        ]
    )


def _suffixes_and_contexts(ngrams: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return n-gram suffixes, shortest first, paired with their contexts (last symbol zeroed)."""
    suffixes = [
        ngrams & (1 << SYMBOL_BITS * length) - 1
        for length in range(1, CONTEXT_LENGTH + 2)
    ]
    return [(suffix, suffix >> SYMBOL_BITS << SYMBOL_BITS) for suffix in suffixes]


def _terminated_ngrams(code_points: np.ndarray) -> np.ndarray:
    return encode_ngrams(encode_symbols(np.append(code_points, np.uint32(SPACE))))


def _word_slots(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's sketch slots, hashed from a sum over its n-grams, and its end offset."""
    word_ends = np.flatnonzero(
        (ngrams.astype(np.uint16) == SPACE) & (ngrams != BLANK_NGRAM)
    )
    # The XOR zeroes blank n-grams, so those preceding a word do not affect its hash.
    terms = ngrams ^ BLANK_NGRAM
    prefix_sums = np.cumsum(terms * (terms >> 23 | 1)).take(word_ends)
    return (
        _sketch_slots(np.diff(prefix_sums, prepend=np.uint64(0)), WORD_BITS),
        word_ends,
    )


def _count_ngrams(blocks: BatchIterator) -> BatchIterator:
    table = np.zeros(2**TABLE_BITS + 2**WORD_BITS)
    for block in blocks:
        ngrams = _terminated_ngrams(as_code_points(block["text"])[0])
        np.add.at(table, 2**TABLE_BITS + _word_slots(ngrams)[0].ravel(), 1.0)
        ngrams, counts = (
            field.to_numpy() for field in pa.array(ngrams).value_counts().flatten()
        )
        counts = np.where(ngrams == BLANK_NGRAM, 0.0, counts)
        for keys in np.concatenate(_suffixes_and_contexts(ngrams)):
            for slots in _sketch_slots(keys, TABLE_BITS):
                np.add.at(table, slots, counts)
    slots = np.flatnonzero(table)
    yield pa.record_batch({"slot": slots, "count": table[slots]})
