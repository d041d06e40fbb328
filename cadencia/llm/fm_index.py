"""A bidirectional FM-index for enumerating the n-grams in one shard of word ids.

The index stores the Burrows-Wheeler transform (BWT) of the id sequence and of its reverse. An
n-gram is a pair of equal-length intervals, one in each BWT, and can be extended by a word on either
side without rescanning the text (Lam et al., "High Throughput Short Read Alignment via
Bi-directional BWT", 2009). All n-grams of the same length are extended in one vectorized step.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cadencia.llm.texts import concat_ranges

# Terminates a segment of words. Never appears in an n-gram.
SEPARATOR_ID = 0


class Grams(NamedTuple):
    """Distinct n-grams as rows of `ids`, with `counts` and forward and reverse interval starts."""

    ids: np.ndarray
    counts: np.ndarray
    forward: np.ndarray
    mirrored: np.ndarray

    def mirror(self) -> "Grams":
        return Grams(self.ids[:, ::-1], self.counts, self.mirrored, self.forward)


class BidirectionalIndex:
    """Enumerates n-grams of up to `depth` words.

    `ids` must have fewer than 2^31 elements and end with `SEPARATOR_ID`.
    """

    def __init__(self, ids: np.ndarray, depth: int) -> None:
        self.size, self.depth = len(ids), depth
        self._forward = _BurrowsWheelerTransform(ids, depth)
        self._mirrored = _BurrowsWheelerTransform(ids[::-1], depth)

    def empty_gram(self) -> Grams:
        start = np.zeros(1, np.int32)
        return Grams(np.empty((1, 0), np.int32), start + self.size, start, start)

    def extend_left(self, ngrams: Grams) -> Grams:
        """Return all one-word left extensions of `ngrams`."""
        return self._forward.prepend(ngrams)

    def extend_right(self, ngrams: Grams) -> Grams:
        """Return all one-word right extensions of `ngrams`."""
        return self._mirrored.prepend(ngrams.mirror()).mirror()

    def grams(self) -> Iterator[Grams]:
        """Yield n-grams of each length from 1 to `depth`, extending left and right alternately."""
        ngrams = self.empty_gram()
        for length in range(self.depth):
            ngrams = (
                self.extend_right(ngrams) if length % 2 else self.extend_left(ngrams)
            )
            yield ngrams


class _BurrowsWheelerTransform:
    """The BWT of a circular text, with the sorted positions of each id for rank queries."""

    def __init__(self, ids: np.ndarray, depth: int) -> None:
        self.preceding = ids.take(_sort_rotations(ids, depth) - 1).astype(np.int32)
        self.places = np.sort(_pack_int64(self.preceding, np.arange(len(ids))))

    def prepend(self, ngrams: Grams) -> Grams:
        """Run one backward search step for every id that occurs in each forward interval."""
        ngram_idx = np.repeat(
            np.arange(len(ngrams.counts), dtype=np.int32), ngrams.counts
        )
        keys = np.sort(
            _pack_int64(
                ngram_idx, self.preceding[concat_ranges(ngrams.forward, ngrams.counts)]
            )
        )
        starts = np.flatnonzero(np.diff(keys, prepend=-1)).astype(np.int32)
        counts = np.diff(starts, append=np.int32(len(keys)))
        word_ids = keys[starts].astype(np.int32)
        starts, counts, word_ids = (
            values[word_ids != SEPARATOR_ID] for values in (starts, counts, word_ids)
        )
        parents = ngram_idx[starts]
        # LF mapping: the number of smaller ids plus the word's rank at the start of the interval.
        forward = np.searchsorted(
            self.places, _pack_int64(word_ids, ngrams.forward[parents])
        )
        # In the reverse BWT, the parent's interval is subdivided in word id order.
        offsets = (
            starts - (np.cumsum(ngrams.counts, dtype=np.int32) - ngrams.counts)[parents]
        )
        ids = np.column_stack([word_ids, ngrams.ids[parents]])
        return Grams(
            ids, counts, forward.astype(np.int32), ngrams.mirrored[parents] + offsets
        )


def _pack_int64(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << 32 | low


def _sort_rotations(ids: np.ndarray, depth: int) -> np.ndarray:
    """Sort rotations by prefix doubling, stopping at `depth` ids since no search compares more."""
    ranks, prefix_length = ids, 1
    while True:
        keys = _pack_int64(ranks, np.roll(ranks, -prefix_length))
        order = np.argsort(keys)
        prefix_length = 2 * prefix_length
        if prefix_length >= depth:
            return order
        ranks = np.empty(len(ids), np.int32)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=0) != 0, dtype=np.int32)
