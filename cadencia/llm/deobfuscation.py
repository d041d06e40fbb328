"""Restore words that were obfuscated to evade filters: "1d10t", "i d i o t", "idiooot".

Obfuscation is modelled as a noisy channel. Each run of one character has a few candidate decodings,
each with a cost, which together form a lattice. The Viterbi algorithm finds the lowest-cost path
under the channel and a character language model of the corpus. The original run is always a
candidate, so text that the model finds likely is left unchanged.

The lattice covers the whole text, including every space and doubled letter. Costs are negative
natural log probabilities.
"""

import math
import re
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cadencia.llm.batches import with_text_columns
from cadencia.llm.character_model import CharacterModel, encode_symbols
from cadencia.llm.texts import SPACE, lower_letters, lengths_to_offsets, concat_ranges
from cadencia.llm.viterbi import Lattice, find_best_path

# Leetspeak: the letters that each digit or symbol can represent.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "€": "e",
}
# Punctuation that can split a word, and the letters that it can represent.
PUNCTUATION_SUBSTITUTIONS = {
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
    ".": "",
    "-": "",
    "_": "",
    "~": "",
}

SUBSTITUTION_COST = 1.5
SPLITTING_COST = 1.0
REPETITION_COST = 3.0
# Fixed cost for a run of a non-letter, since the language model only covers letters.
NON_LETTER_COST = 2.5
# Spaces, doubled letters and punctuation around words are common in ordinary text. This is the
# cost of reinterpreting one when there is no other evidence of obfuscation.
REINTERPRETATION_COST = 6.0
# Cost per additional character of a letterless word, for numbers and non-numbers respectively.
DIGIT_COST = 4.0
SYMBOL_COST = 6.0
# Exceeds the cost of any candidate for a character.
PROHIBITIVE_COST = 1000.0

# A reinterpretation must yield a corpus word whose frequency, relative to the rarest word it
# replaces, exceeds this ratio. Otherwise rare and foreign words would be merged to save letters.
MIN_FAMILIARITY = 0.1

# Array operations per block scale with its longest segment, so larger blocks amortize the cost.
DECODING_BLOCK_BYTES = 2**20

# One character per class. The first represents all unlisted non-letters, the third all letters.
CHAR_CLASSES = "\n a" + "".join(LEET_SUBSTITUTIONS) + "".join(PUNCTUATION_SUBSTITUTIONS)
OTHER, BLANK, LETTER = range(3)
FIRST_PUNCTUATION_CLASS = len(CHAR_CLASSES) - len(PUNCTUATION_SUBSTITUTIONS)

# Runs of at least this length all share the same candidates.
LONG_RUN_LENGTH = 3

NUMBER = re.compile("[$€]?[0-9]+[$€]?")
STAND_IN, MARK = (
    f"[{re.escape(''.join(chars))}]"
    for chars in (LEET_SUBSTITUTIONS, PUNCTUATION_SUBSTITUTIONS)
)
WORD_CHAR_PATTERN = r"(?:[^\W_]|[@$€])"
LETTERLESS_WORD_PATTERN = re.compile(
    f"{STAND_IN}(?<!{WORD_CHAR_PATTERN}.)(?<!{WORD_CHAR_PATTERN}{MARK}.){STAND_IN}+(?!{MARK}*{WORD_CHAR_PATTERN})"
)


def deobfuscate(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Add `restored_text`: the full text with obfuscated words decoded to lowercase.

    All other text is unchanged. A null text becomes empty. Rows are decoded independently.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def restore_batch(texts: pa.Array) -> dict:
        return {"restored_text": restore_texts(texts, broadcast_model.value)}

    return with_text_columns(
        docs, restore_batch, "restored_text string", DECODING_BLOCK_BYTES
    )


def restore_texts(texts: pa.Array, model: CharacterModel) -> pa.Array:
    """Return the most likely decoding of each text. Unchanged words keep their case."""
    preprocessed = _decode_letterless_words(texts, model)
    return pa.array(_decode(preprocessed, model, REINTERPRETATION_COST), pa.string())


def get_run_candidates(character: str, length: int) -> list[tuple[str, float]]:
    """Return (candidate, cost) pairs for a run in an obfuscated word, with the original first."""
    is_symbol = not character.isalpha() and character != " "
    candidates = [(character * length, NON_LETTER_COST * is_symbol)]
    if character in PUNCTUATION_SUBSTITUTIONS or character == " ":
        candidates.append(("", SPLITTING_COST + NON_LETTER_COST * is_symbol))
    letters = (
        character
        if character.isalpha()
        else (LEET_SUBSTITUTIONS | PUNCTUATION_SUBSTITUTIONS).get(character, "")
    )
    for letter, decoded_length in product(letters, range(1, min(length, 2) + 1)):
        if cost := SUBSTITUTION_COST * is_symbol + REPETITION_COST * (
            decoded_length < length
        ):
            candidates.append((letter * decoded_length, cost))
    return candidates


class _CharacterRuns:
    """Run-length encoding of newline-delimited texts: `starts`, `lengths`, `codes` and `kinds`."""

    def __init__(self, texts: list[str]) -> None:
        self.text = "\n".join(["", *texts, ""])
        codes = _build_lowercase_table().take(
            np.frombuffer(self.text.encode("utf-32-le"), "<u4")
        )
        self.starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
        self.lengths = np.diff(self.starts, append=len(codes)).astype(np.int32)
        self.codes = codes.take(self.starts)
        self.kinds = _build_char_class_table().take(self.codes)

    def lattice(self, reinterpretation_cost: float) -> Lattice:
        """Build the candidate lattice. Changing an ordinary run costs `reinterpretation_cost`."""
        table = _build_candidate_table()
        ambiguous = np.flatnonzero((self.kinds != LETTER) | (self.lengths > 1))
        table_keys = (
            self.kinds[ambiguous] * LONG_RUN_LENGTH
            + np.minimum(self.lengths[ambiguous], LONG_RUN_LENGTH)
            - 1
        )
        alt_counts = np.diff(table.offsets)[table_keys] - 1
        widths = np.ones(len(self.kinds), np.int64)
        widths[ambiguous] += alt_counts
        offsets = lengths_to_offsets(widths)
        symbols = encode_symbols(self.codes).repeat(widths)
        repeats = self.lengths.repeat(widths)
        costs = np.zeros(offsets[-1])

        original_idx = offsets[ambiguous]
        table_idx = table.offsets[table_keys]
        costs[original_idx] = table.costs[table_idx]
        repeats[original_idx[self.kinds[ambiguous] != LETTER]] = 1
        alt_idx = concat_ranges(original_idx + 1, alt_counts)
        table_idx = concat_ranges(table_idx + 1, alt_counts)
        symbols[alt_idx] = np.where(
            table.symbols[table_idx], table.symbols[table_idx], symbols[alt_idx]
        )
        repeats[alt_idx] = table.times[table_idx]
        is_ordinary = self._is_ordinary()[ambiguous].repeat(alt_counts)
        costs[alt_idx] = np.where(
            is_ordinary, reinterpretation_cost, table.costs[table_idx]
        )
        return Lattice(offsets, symbols, repeats, costs)

    def spell(
        self, lattice: Lattice, path: np.ndarray, run_idx: np.ndarray
    ) -> np.ndarray:
        """Return the decoded code points of the given runs, with a newline per word separator."""
        candidate_idx = path[run_idx]
        kinds = self.kinds[run_idx]
        is_original = candidate_idx == lattice.offsets[run_idx]
        symbols = lattice.symbols[candidate_idx]
        codes = np.where(is_original | (kinds == LETTER), self.codes[run_idx], symbols)
        repeats = np.where(
            is_original, self.lengths[run_idx], lattice.times[candidate_idx]
        )
        is_separator = is_original & (kinds < LETTER)
        return (
            np.where(is_separator, ord("\n"), codes)
            .astype("<u4")
            .repeat(np.where(is_separator, 1, repeats))
        )

    def _is_ordinary(self) -> np.ndarray:
        """Return a mask of runs in plain words (with surrounding punctuation) or between words."""
        in_word = self.kinds >= LETTER
        is_letter = self.kinds == LETTER
        is_repeated = is_letter & (self.lengths > 1)
        is_elongated = is_repeated & ((self.lengths > 2) | np.roll(is_repeated, 1))
        is_leet = (self.kinds > LETTER) & (self.kinds < FIRST_PUNCTUATION_CLASS)
        # Wraparound in np.roll is harmless because the first and last runs are newlines.
        word_ids = np.cumsum(in_word & ~np.roll(in_word, 1), dtype=np.int32)
        is_plain = (
            np.bincount(
                word_ids[is_letter & ~np.roll(is_letter, 1)], minlength=word_ids[-1] + 1
            )
            == 1
        )
        is_plain[word_ids[is_leet | is_elongated]] = False
        is_ordinary = is_plain.take(word_ids) | ~in_word
        is_ordinary[self._spacing(is_letter | is_leet)] = False
        return is_ordinary

    def _spacing(self, is_word_char: np.ndarray) -> np.ndarray:
        """Return the narrowest gaps in each sequence of three or more isolated characters.

        Wider gaps are treated as word boundaries.
        """
        is_isolated = (
            is_word_char
            & (self.lengths == 1)
            & ~np.roll(is_word_char, 1)
            & ~np.roll(is_word_char, -1)
        )
        gaps = np.flatnonzero(
            (self.kinds == BLANK) & np.roll(is_isolated, 1) & np.roll(is_isolated, -1)
        )
        sequence_starts = np.flatnonzero(np.diff(gaps, prepend=-1) != 2)
        gap_counts = np.diff(sequence_starts, append=len(gaps))
        widths = self.lengths[gaps]
        min_widths = np.where(
            gap_counts > 1, np.minimum.reduceat(widths, sequence_starts), 0
        )
        return gaps[widths == min_widths.repeat(gap_counts)]


def _decode(
    texts: list[str], model: CharacterModel, reinterpretation_cost: float
) -> list[str]:
    runs = _CharacterRuns(texts)
    lattice = runs.lattice(reinterpretation_cost)
    path, _ = find_best_path(lattice, model)
    is_changed = path != lattice.offsets[:-1]
    separators = np.flatnonzero((runs.kinds < LETTER) & ~is_changed)
    next_separator_idx = np.unique(
        np.searchsorted(separators, np.flatnonzero(is_changed))
    )
    starts = separators[next_separator_idx - 1] + 1
    ends = separators[next_separator_idx]
    words = _decode_lines(
        runs.spell(lattice, path, concat_ranges(starts, ends - starts + 1))
    )
    spans = list(map(slice, runs.starts[starts].tolist(), runs.starts[ends].tolist()))
    originals = [runs.text[span] for span in spans]
    if reinterpretation_cost < math.inf and (
        rare_idx := _unfamiliar(words, originals, model)
    ):
        fallbacks = _decode([originals[i] for i in rare_idx], model, math.inf)
        for i, fallback in zip(rare_idx, fallbacks):
            words[i] = fallback
    return _replace_spans(texts, runs.text, spans, words)


def _decode_letterless_words(block: pa.Array, model: CharacterModel) -> list[str]:
    """Decode words made only of leetspeak characters, either fully to letters or not at all."""
    texts = block.to_pylist()
    has_leet = pc.match_substring_regex(block, STAND_IN * 2).to_pylist()
    matches_by_text = [
        set(LETTERLESS_WORD_PATTERN.findall(x) if flag else ())
        for x, flag in zip(texts, has_leet)
    ]
    if not (words := list(set().union(*matches_by_text))):
        return texts
    runs = _CharacterRuns(words)
    lattice = runs.lattice(math.inf)
    char_costs = np.array(
        [DIGIT_COST if NUMBER.fullmatch(word) else SYMBOL_COST for word in words]
    )
    widths = np.diff(lattice.offsets)
    word_idx = np.cumsum(runs.kinds == OTHER) - 1
    # Dropping a repeated character costs as much as keeping it; otherwise 7000 would become "to".
    dropped_counts = runs.lengths.repeat(widths) - lattice.times
    lattice.costs[:] += dropped_counts * char_costs.take(word_idx, mode="clip").repeat(
        widths
    )
    lattice.costs[lattice.offsets[:-1]] = (
        (runs.kinds != OTHER) * runs.lengths * PROHIBITIVE_COST
    )
    path, costs = find_best_path(lattice, model)
    should_replace = costs < NON_LETTER_COST + char_costs * [
        len(word) - 1 for word in words
    ]
    decoded = _decode_lines(runs.spell(lattice, path, np.arange(1, len(path))))
    replacements = {words[i]: decoded[i] for i in np.flatnonzero(should_replace)}

    def replace_words(text: str) -> str:
        return LETTERLESS_WORD_PATTERN.sub(
            lambda match: replacements.get(match[0], match[0]), text
        )

    return [
        text if matches.isdisjoint(replacements) else replace_words(text)
        for text, matches in zip(texts, matches_by_text)
    ]


def _decode_lines(codes: np.ndarray) -> list[str]:
    return codes.tobytes().decode("utf-32-le").split("\n")[:-1]


def _unfamiliar(
    decoded: list[str], originals: list[str], model: CharacterModel
) -> list[int]:
    decoded_counts, original_counts = (
        model.rarest_word_counts(pa.array(x, pa.string())) for x in (decoded, originals)
    )
    return np.flatnonzero(decoded_counts <= MIN_FAMILIARITY * original_counts).tolist()


def _replace_spans(
    texts: list[str], joined: str, spans: list[slice], words: list[str]
) -> list[str]:
    """Return `texts` with `spans` replaced by `words`. Spans index `joined`, in ascending order."""
    edits = list(zip(spans, words))[::-1]
    restored = []
    cursor = 1
    for text in texts:
        parts, end = [], cursor + len(text)
        while edits and edits[-1][0].start < end:
            span, word = edits.pop()
            parts += joined[cursor : span.start], word
            cursor = span.stop
        restored.append("".join([*parts, joined[cursor:end]]))
        cursor = end + 1
    return restored


@cache
def _build_candidate_table() -> Lattice:
    """Precompute candidates per character class and run length. Symbol 0 means the run's letter."""
    run_types = product(CHAR_CLASSES, range(1, LONG_RUN_LENGTH + 1))
    candidates_by_type = [
        [(char, *candidate) for candidate in get_run_candidates(char, length)]
        for char, length in run_types
    ]
    rows = [
        (ord(decoded[0]) if decoded and decoded[0] != char else 0, len(decoded), cost)
        for candidates in candidates_by_type
        for char, decoded, cost in candidates
    ]
    return Lattice(
        lengths_to_offsets(list(map(len, candidates_by_type))),
        *map(np.array, zip(*rows)),
    )


@cache
def _build_lowercase_table() -> np.ndarray:
    letters = lower_letters()
    return np.where(
        letters == SPACE, np.arange(len(letters), dtype=letters.dtype), letters
    )


@cache
def _build_char_class_table() -> np.ndarray:
    char_classes = (lower_letters() != SPACE) * np.uint8(LETTER)
    char_classes[list(map(ord, CHAR_CLASSES))] = range(len(CHAR_CLASSES))
    return char_classes
