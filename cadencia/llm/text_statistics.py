"""Text statistics and the features that the quality operators derive from them."""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cadencia.llm.batches import with_text_columns
from cadencia.llm.texts import (
    all_characters,
    as_binaries,
    as_code_points,
    distinct_pairs,
    flatten,
    factorize,
    split_words,
)

SYMBOLS = "#*$%&|<>"
WHITESPACE = " \t\n\v\f\r"
REPEAT_WINDOW = 8

# Every character belongs to exactly one of these classes.
CHAR_CLASSES = OTHER, BLANK, LETTER, CAPITAL, DIGIT, SYMBOL = range(6)

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_capitals",
    "n_digits",
    "n_punctuation",
)

# Log and square root transforms make the counts approximately normal. Smoothing constants in the
# denominators prevent extreme ratios for short texts. Each feature is divided by its smallest
# meaningful difference, so that all features can share a variance floor of 1.
FEATURES = {
    "word_length": "ln((word_chars + 50) / (n_words + 10)) / 0.05",
    "variety": "ln(n_distinct_words + 10) / ln(n_words + 10) / 0.02",
    "symbols": "sqrt(n_symbols / (word_chars + 100)) / 0.02",
    "capitals": "sqrt(n_capitals / (word_chars + 100)) / 0.04",
    "punctuation": "sqrt(n_punctuation / (word_chars + 100)) / 0.03",
    "digits": "sqrt(n_digits / (word_chars + 100)) / 0.08",
    "repeats": "sqrt(n_repeat_words / (n_words + 10)) / 0.1",
    "repeated_lines": "sqrt(n_dup_lines / (n_lines + 2)) / 0.15",
}


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add count columns computed over the full text, with words split on ASCII whitespace.

    - `n_words`, `n_distinct_words`, and `word_chars` (the number of code points in words).
    - Among those code points: `n_symbols` (any of `#*$%&|<>`), `n_capitals`, `n_digits`, and
      `n_punctuation` (all remaining non-letters).
    - `n_lines` (non-blank lines) and `n_dup_lines` (those that duplicate an earlier line).
    - `n_repeat_words` (words in any eight-word window that occurs more than once).

    All counts are 0 for a null or empty text. Rows are processed independently, without a shuffle.
    """
    return with_text_columns(
        docs, _count, ", ".join(f"{name} long" for name in STATISTIC_COLUMNS)
    )


def _count(texts: pa.Array) -> dict[str, np.ndarray]:
    def count_per_text(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(texts))

    words, word_text_indices = flatten(split_words(texts))
    word_codes, _ = factorize(words)

    lines, line_text_indices = flatten(pc.split_pattern(texts, "\n"))
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    line_text_indices = line_text_indices[has_word]
    line_codes = factorize(lines)[0][has_word]
    distinct_line_counts = count_per_text(
        distinct_pairs(line_text_indices, line_codes)[0]
    )

    code_points, offsets = as_code_points(texts)
    bin_indices = np.repeat(
        np.arange(len(texts)) * len(CHAR_CLASSES), np.diff(offsets)
    ) + _build_char_class_table().take(code_points)
    class_counts = (
        np.bincount(bin_indices, minlength=len(texts) * len(CHAR_CLASSES))
        .reshape(-1, len(CHAR_CLASSES))
        .T
    )
    return {
        "n_words": count_per_text(word_text_indices),
        "word_chars": class_counts.sum(axis=0) - class_counts[BLANK],
        "n_symbols": class_counts[SYMBOL],
        "n_dup_lines": count_per_text(line_text_indices) - distinct_line_counts,
        "n_repeat_words": count_per_text(
            word_text_indices[_in_repeated_window(word_text_indices, word_codes)]
        ),
        "n_lines": count_per_text(line_text_indices),
        "n_distinct_words": count_per_text(
            distinct_pairs(word_text_indices, word_codes)[0]
        ),
        "n_capitals": class_counts[CAPITAL],
        "n_digits": class_counts[DIGIT],
        "n_punctuation": class_counts[OTHER],
    }


def _in_repeated_window(text_indices: np.ndarray, word_codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words in any window that occurs more than once in the same text."""
    starts = np.flatnonzero(
        text_indices[: 1 - REPEAT_WINDOW] == text_indices[REPEAT_WINDOW - 1 :]
    )
    hashes = text_indices[starts]
    for offset in range(REPEAT_WINDOW):
        hashes = hashes * 0x5851F42D4C957F2D + word_codes[starts + offset]
    # The hash is only a prefilter. The remaining candidates are compared word for word.
    starts = starts[_is_repeated(pa.array(hashes))]
    columns = [
        text_indices[starts],
        *(word_codes[starts + offset] for offset in range(REPEAT_WINDOW)),
    ]
    windows = np.stack(columns, axis=1, dtype=np.int32).ravel()
    starts = starts[
        _is_repeated(as_binaries(windows, np.arange(len(starts) + 1) * len(columns)))
    ]
    is_covered = np.zeros(len(word_codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return is_covered


def _is_repeated(values: pa.Array) -> np.ndarray:
    codes, _ = factorize(values)
    return np.bincount(codes)[codes] > 1


@cache
def _build_char_class_table() -> np.ndarray:
    characters = all_characters()
    table = np.full(len(characters), OTHER, np.uint8)
    table[np.strings.isalpha(characters)] = LETTER
    table[np.strings.isupper(characters)] = CAPITAL
    table[np.strings.isdecimal(characters)] = DIGIT
    table[list(map(ord, SYMBOLS))] = SYMBOL
    table[list(map(ord, WHITESPACE))] = BLANK
    return table
