"""A ternary search tree over one shard of sorted id sequences.

Each node represents a distinct prefix. Its `equal` link points to the prefixes that are one id
longer, which form a binary search tree through their `lower` and `higher` links (Bentley and
Sedgewick, "Fast Algorithms for Sorting and Searching Strings", 1997). All operations are iterative,
so sequence length is not bounded by the recursion limit.
"""

from collections.abc import Iterator, Sequence

# The node for the empty prefix. No link points to it, so it also serves as the null link.
ROOT = 0


class TernaryTree:
    """A prefix tree of `sequences`, which must be sorted. `ends` holds their terminal nodes."""

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self.ids = [-1]
        self.lower = [ROOT]
        self.equal = [ROOT]
        self.higher = [ROOT]
        self.ends = [ROOT] * len(sequences)
        # Insert each distinct sequence once, so that duplicates do not skew the medians.
        run_starts = [
            i
            for i, sequence in enumerate(sequences)
            if not i or sequence != sequences[i - 1]
        ]
        bounds = [*run_starts, len(sequences)]
        for run_index in _balanced_insertion_order(len(run_starts)):
            start, end = bounds[run_index : run_index + 2]
            self.ends[start:end] = [self._insert(sequences[start])] * (end - start)

    def __len__(self) -> int:
        return len(self.ids)

    def walk(self) -> Iterator[tuple[int, int]]:
        """Yield each non-root node and its parent (the prefix one id shorter), parents first."""
        stack = [(self.equal[ROOT], ROOT)]
        while stack:
            node, parent = stack.pop()
            if node != ROOT:
                yield node, parent
                stack += (self.higher[node], parent), (self.equal[node], node)
                stack.append((self.lower[node], parent))

    def _insert(self, sequence: Sequence[int]) -> int:
        node = ROOT
        for target_id in sequence:
            links = self.equal
            while links[node] != ROOT and self.ids[links[node]] != target_id:
                node = links[node]
                links = self.lower if target_id < self.ids[node] else self.higher
            if links[node] == ROOT:
                links[node] = len(self.ids)
                self.ids.append(target_id)
                for child_links in (self.lower, self.equal, self.higher):
                    child_links.append(ROOT)
            node = links[node]
        return node


def _balanced_insertion_order(count: int) -> Iterator[int]:
    """Yield the indices in `range(count)` median first, to keep a search tree balanced."""
    spans = [(0, count)]
    while spans:
        start, end = spans.pop()
        if start < end:
            yield (middle := (start + end) // 2)
            spans += (start, middle), (middle + 1, end)
