"""Vectorized Viterbi decoding of a character lattice for all texts in a block.

After three unambiguous letters, or one unambiguous non-letter, the language model context no longer
depends on earlier candidates, so all paths converge to one state. The lattice is split at these
points into short spans, which are decoded in parallel: each array operation advances every span by
one step. A path is pruned only when a bound proves that it cannot beat the original text, so the
result is identical to running the Viterbi algorithm on each full text.
"""

from typing import NamedTuple

import numpy as np

from cadencia.llm.character_model import (
    CONTEXT_LENGTH,
    SYMBOL_BITS,
    CharacterModel,
    next_context,
    encode_ngrams,
)
from cadencia.llm.texts import SPACE, concat_ranges

# Number of spans decoded per batch, sized so that their paths fit in the CPU cache.
LANES = 2**14

# Once a span has more paths than this, only the best path into each state is kept.
PRUNING_THRESHOLD = 8

NO_EDIT = -1


class Lattice(NamedTuple):
    """Candidates per step, delimited by `offsets`. Each has a symbol, repeat count and channel cost.

    A step's first candidate is the original text. The first and last steps must be unambiguous
    non-letters.
    """

    offsets: np.ndarray
    symbols: np.ndarray
    times: np.ndarray
    costs: np.ndarray


class _Spans(NamedTuple):
    """Per-span start, last step where an edit may lower the cost, end, initial context and best cost."""

    firsts: np.ndarray
    last_chances: np.ndarray
    ends: np.ndarray
    contexts: np.ndarray
    costs: np.ndarray


def find_best_path(
    lattice: Lattice, model: CharacterModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate chosen at each step and the cost of each ambiguous span, in order."""
    (spans, cost_bounds), best_path = (
        _find_ambiguous_spans(lattice, model),
        lattice.offsets[:-1].copy(),
    )
    improvable_ids = np.flatnonzero(spans.last_chances)
    # Batch spans by length, since a batch runs for as many steps as its longest span.
    lengths = np.minimum((spans.ends - spans.firsts).take(improvable_ids), 255).astype(
        np.uint8
    )
    sorted_ids = improvable_ids.take(np.argsort(lengths, kind="stable"))
    for start in range(0, len(sorted_ids), LANES):
        batch_ids = sorted_ids[start : start + LANES]
        batch = _Spans(*(values.take(batch_ids) for values in spans))
        candidates = _search_spans(lattice, model, batch, cost_bounds)
        best_path[np.searchsorted(lattice.offsets, candidates) - 1] = candidates
        spans.costs[batch_ids] = batch.costs
    return best_path, spans.costs


def _find_ambiguous_spans(
    lattice: Lattice, model: CharacterModel
) -> tuple[_Spans, np.ndarray]:
    """Find the spans from an ambiguous step to where all paths converge, with their unedited costs.

    Also return a pruning bound per step: a path at or above it cannot improve on its span's cost.
    """
    originals = lattice.offsets[:-1]
    symbols = lattice.symbols.take(originals)
    repeats = lattice.times.take(originals)
    in_span = is_ambiguous = np.diff(lattice.offsets) > 1
    for _ in range(CONTEXT_LENGTH - 1):
        in_span = is_ambiguous | ((symbols != SPACE) & np.roll(in_span, 1))
    boundaries = np.flatnonzero(np.diff(in_span, prepend=False))
    first_steps = boundaries[0::2]
    last_steps = boundaries[1::2]
    ambiguous_steps = np.flatnonzero(is_ambiguous)
    span_offsets = np.flatnonzero(~in_span.take(ambiguous_steps - 1))

    ngrams = encode_ngrams(symbols.repeat(repeats))
    char_positions = np.cumsum(repeats, dtype=np.int32) - 1
    cum_model_costs = np.cumsum(model.costs(ngrams)).take(char_positions)
    cum_costs = cum_model_costs + np.cumsum(lattice.costs.take(originals))

    # At best, an edit saves the model cost of its own step and of each step until it leaves the context.
    context_ends = ambiguous_steps + 1
    for _ in range(CONTEXT_LENGTH - 1):
        context_ends += symbols.take(context_ends) != SPACE
    max_gains = (
        cum_model_costs.take(context_ends)
        - cum_model_costs.take(ambiguous_steps - 1)
        - _min_edit_penalty(lattice, ambiguous_steps)
    )
    last_edit_steps = np.maximum.reduceat(
        ambiguous_steps * (max_gains > 0), span_offsets
    )
    cum_gains = np.cumsum(np.maximum(max_gains, 0))
    start_costs = cum_costs.take(first_steps - 1)
    sizes = np.diff(span_offsets, append=len(ambiguous_steps))
    cost_bounds = (cum_gains.take(span_offsets + sizes - 1) - start_costs).repeat(sizes)
    cost_bounds += cum_costs.take(context_ends) - cum_gains
    cost_bounds = np.append(0, cost_bounds).repeat(
        np.diff(ambiguous_steps, prepend=0, append=len(originals))
    )

    contexts = next_context(ngrams.take(char_positions.take(first_steps - 1)))
    return (
        _Spans(
            first_steps,
            last_edit_steps,
            last_steps + 1,
            contexts,
            cum_costs[last_steps] - start_costs,
        ),
        cost_bounds,
    )


def _min_edit_penalty(lattice: Lattice, ambiguous_steps: np.ndarray) -> np.ndarray:
    """Return the extra channel cost of each step's cheapest edit over the original text."""
    originals = lattice.offsets.take(ambiguous_steps)
    bounds = np.column_stack(
        [originals + 1, lattice.offsets.take(ambiguous_steps + 1)]
    ).ravel()
    return np.minimum.reduceat(lattice.costs, bounds)[::2] - lattice.costs.take(
        originals
    )


def _search_spans(
    lattice: Lattice, model: CharacterModel, spans: _Spans, cost_bounds: np.ndarray
) -> np.ndarray:
    """Return the edits on each span's best path, updating the span costs in place.

    Each path points to its latest edit: a non-original candidate and a backpointer to the prior edit.
    """
    first_steps, last_edit_steps, ends, contexts, best_costs = spans
    span_ids, costs = np.arange(len(first_steps)), np.zeros(len(first_steps))
    positions, latest_edits, best_edits = first_steps, *np.full(
        (2, len(first_steps)), NO_EDIT
    )
    edits, num_edits = [], 0
    while len(span_ids):
        candidates = lattice.offsets.take(positions)
        positions = positions + 1
        num_alternatives = lattice.offsets.take(positions) - candidates - 1
        if len(parents := num_alternatives.nonzero()[0]):
            alternatives = concat_ranges(
                candidates.take(parents) + 1, num_alternatives.take(parents)
            )
            parents = parents.repeat(num_alternatives.take(parents))
            edits.append((alternatives, latest_edits.take(parents)))
            candidates = np.concatenate([candidates, alternatives])
            latest_edits = np.concatenate(
                [latest_edits, np.arange(num_edits, num_edits + len(parents))]
            )
            num_edits += len(parents)
            span_ids, positions, contexts, costs = (
                np.concatenate([values, values.take(parents)])
                for values in (span_ids, positions, contexts, costs)
            )
        contexts, costs = _extend_paths(lattice, model, contexts, candidates, costs)

        # Past the last step where an edit may help, the unedited path cannot beat the original cost.
        can_improve = (latest_edits != NO_EDIT) | (
            positions <= last_edit_steps.take(span_ids)
        )
        bound = np.minimum(cost_bounds.take(positions - 1), best_costs.take(span_ids))
        survivors = ((costs < bound) & can_improve).nonzero()[0]
        is_complete = positions.take(survivors) == ends.take(span_ids.take(survivors))
        if is_complete.any():
            best_paths, survivors = (
                _select_best_path_per_key(survivors[is_complete], span_ids, costs),
                survivors[~is_complete],
            )
            best_costs[span_ids[best_paths]], best_edits[span_ids[best_paths]] = (
                costs[best_paths],
                latest_edits[best_paths],
            )
        if (
            len(parents)
            and len(survivors) > PRUNING_THRESHOLD
            and np.bincount(span_ids.take(survivors)).max() > PRUNING_THRESHOLD
        ):
            states = span_ids.view(np.uint64) << CONTEXT_LENGTH * SYMBOL_BITS | contexts
            survivors = _select_best_path_per_key(survivors, states, costs)
        span_ids, positions, contexts, costs, latest_edits = (
            values.take(survivors)
            for values in (span_ids, positions, contexts, costs, latest_edits)
        )
    return _backtrack(best_edits, *map(np.concatenate, zip(*edits)))


def _extend_paths(
    lattice: Lattice,
    model: CharacterModel,
    contexts: np.ndarray,
    candidates: np.ndarray,
    costs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each path by one candidate and return the updated contexts and costs."""
    symbols = lattice.symbols.take(candidates)
    repeats = lattice.times.take(candidates)
    ngrams = contexts << SYMBOL_BITS | symbols
    emits_symbol = repeats > 0
    costs = costs + lattice.costs.take(candidates) + model.costs(ngrams) * emits_symbol
    pending = (repeats > 1).nonzero()[0]
    num_emitted = 1
    while len(pending) and num_emitted <= CONTEXT_LENGTH:
        ngrams[pending] = ngrams[pending] << SYMBOL_BITS | symbols[pending]
        # Once a repeated letter fills the context, every further repeat has the same cost.
        costs[pending] += model.costs(ngrams[pending]) * (
            repeats[pending] - num_emitted if num_emitted == CONTEXT_LENGTH else 1
        )
        num_emitted += 1
        pending = pending[repeats[pending] > num_emitted]
    return np.where(emits_symbol, next_context(ngrams), contexts), costs


def _select_best_path_per_key(
    paths: np.ndarray, keys: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the lowest-cost path for each key among `paths`."""
    paths = paths.take(np.argsort(keys.take(paths)))
    keys, costs = keys.take(paths), costs.take(paths)
    starts = np.append(True, keys[1:] != keys[:-1]).nonzero()[0]
    min_costs = np.minimum.reduceat(costs, starts).repeat(
        np.diff(starts, append=len(paths))
    )
    return np.maximum.reduceat(np.where(costs == min_costs, paths, 0), starts)


def _backtrack(
    edit_ids: np.ndarray, candidates: np.ndarray, backpointers: np.ndarray
) -> np.ndarray:
    selected = [candidates[:0]]
    while len(edit_ids := edit_ids[edit_ids != NO_EDIT]):
        selected.append(candidates[edit_ids])
        edit_ids = backpointers[edit_ids]
    return np.concatenate(selected)
