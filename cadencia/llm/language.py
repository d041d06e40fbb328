"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of one to three characters, extracted from lowercased,
space-padded words. Each text is assigned the language whose profile has the smallest out-of-place
distance to the text's own profile.

Each n-gram is packed into one integer at 21 bits per character, so counts are exact for all of
Unicode.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)

from cadencia.functions.columns import unique_column_name
from cadencia.llm.batches import (
    BatchIterator,
    map_partial_counts,
    sanitize_text,
    with_text_columns,
)
from cadencia.llm.texts import SPACE, as_code_points, lower_letters, lengths_to_offsets

UNDETERMINED = "und"
CHARACTER_BITS = 21

# Profiles are broadcast to every executor. More labels than this suggests the wrong label column.
MAX_LANGUAGES = 2000


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to `size` n-grams per language, in descending order of frequency."""

    size: int
    grams: dict[str, np.ndarray]


def fit_language_profiles(
    examples: DataFrame, label: str = "lang", size: int = 1000
) -> LanguageProfiles:
    """Build a ranked n-gram profile for each language from the full text of all its examples.

    Rows with a null label or no letters are ignored, and duplicate rows are counted each time.
    Frequency ties are broken by length (shortest first), then by code point.
    """
    labelled = examples.select(
        col(label).cast("string").alias("lang"), sanitize_text()
    ).dropna()
    rank_window = Window.partitionBy("lang").orderBy(desc("count"), "gram")
    profiles = (
        map_partial_counts(
            labelled, _count_ngrams_by_language, "lang string, gram long, count long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= size)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "gram")))["gram"])
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} values.")
    return LanguageProfiles(
        size, {lang: np.array(ngrams, np.int64) for lang, ngrams in profiles}
    )


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, text_profile_size: int = 300
) -> DataFrame:
    """Add `lang_pred`, the language predicted from the full text, and its `score`.

    The score is 1 if every n-gram in the text profile has the same rank in the language profile,
    and 0 if none appears in it. Ties are broken by language name. Null texts and texts without
    letters get 'und' and 0, as do all texts if there are no profiles. Rows are scored
    independently.
    """
    return _with_nearest_language(
        docs, profiles, text_profile_size, "lang_pred", "score"
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: list[str] | None = None,
    min_score: float = 0.5,
    text_profile_size: int = 300,
) -> DataFrame:
    """Keep rows whose predicted language is in `languages` with a score of at least `min_score`.

    `languages` defaults to all languages with a profile. Matching rows are returned unchanged.
    """
    lang_col = unique_column_name(docs, "_lang")
    score_col = unique_column_name(docs, "_score")
    allowed_languages = list(profiles.grams) if languages is None else languages
    return (
        _with_nearest_language(docs, profiles, text_profile_size, lang_col, score_col)
        .filter(col(lang_col).isin(allowed_languages) & (col(score_col) >= min_score))
        .drop(lang_col, score_col)
    )


def _with_nearest_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    top_k: int,
    lang_col: str,
    score_col: str,
) -> DataFrame:
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)
    return with_text_columns(
        docs,
        lambda texts: dict(
            zip(
                (lang_col, score_col),
                _find_nearest_language(texts, profiles_bc.value, top_k),
            )
        ),
        f"{lang_col} string, {score_col} double",
    )


def _find_nearest_language(
    texts: pa.Array, profiles: LanguageProfiles, top_k: int
) -> tuple[pa.Array, np.ndarray]:
    text_indices, ngrams, counts = _count_ngrams(texts)
    order = np.argsort((text_indices << 32) - counts, kind="stable")
    text_indices, ngrams = text_indices[order], ngrams[order]
    ranks = (
        np.arange(len(text_indices))
        - lengths_to_offsets(np.bincount(text_indices))[text_indices]
    )
    text_indices, ngrams, ranks = (
        column[ranks < top_k] for column in (text_indices, ngrams, ranks)
    )
    encoded = pa.array(ngrams).dictionary_encode()

    max_distance = np.bincount(text_indices, minlength=len(texts)) * profiles.size
    best_lang = np.zeros(len(texts), int)
    best_distance = np.full(len(texts), np.inf)
    for lang_index, profile in enumerate(profiles.grams.values(), start=1):
        profile_ranks = pc.index_in(encoded.dictionary, pa.array(profile))
        profile_ranks = (
            profile_ranks.fill_null(-profiles.size).take(encoded.indices).to_numpy()
        )
        rank_diffs = np.minimum(np.abs(profile_ranks - ranks), profiles.size)
        distance = np.bincount(text_indices, rank_diffs, minlength=len(texts))
        is_closer = (distance < best_distance) & (max_distance > 0)
        best_lang[is_closer], best_distance[is_closer] = lang_index, distance[is_closer]
    scores = np.maximum(1 - best_distance / np.maximum(max_distance, 1), 0)
    return pa.array([UNDETERMINED, *profiles.grams]).take(best_lang), scores


def _count_ngrams_by_language(blocks: BatchIterator) -> BatchIterator:
    for block in blocks:
        text_indices, ngrams, counts = _count_ngrams(block["text"])
        table = pa.table(
            {"lang": block["lang"].take(text_indices), "gram": ngrams, "count": counts}
        )
        totals = table.group_by(["lang", "gram"], use_threads=False).aggregate(
            [("count", "sum")]
        )
        yield from totals.rename_columns(table.column_names).to_batches()


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of text index, n-gram and count, with n-grams ascending per text."""
    code_points, offsets = as_code_points(texts)
    letters = np.append(lower_letters().take(code_points), [SPACE, SPACE]).astype(
        np.int64
    )
    ngrams = (
        letters[:-2] << 2 * CHARACTER_BITS
        | letters[1:-1] << CHARACTER_BITS
        | letters[2:]
    )
    for start, end in pairwise(offsets.tolist()):
        ngrams[start:end].sort()

    # After sorting, trigrams with the same prefix are adjacent, so bigrams and unigrams can be
    # counted by merging runs.
    results = []
    run_starts = np.flatnonzero(_is_run_start(ngrams, offsets[:-1]))
    ngrams = ngrams[run_starts]
    for length in (3, 2, 1):
        counts = np.diff(run_starts, append=len(code_points))
        text_indices = np.searchsorted(offsets, run_starts, side="right") - 1
        within_word = _is_within_word(ngrams, length)
        results.append(
            (text_indices[within_word], ngrams[within_word], counts[within_word])
        )
        ngrams >>= CHARACTER_BITS
        is_start = _is_run_start(ngrams, np.searchsorted(run_starts, offsets[:-1]))
        run_starts = run_starts[is_start]
        ngrams = ngrams[is_start]
    return tuple(np.concatenate(column) for column in zip(*reversed(results)))


def _is_run_start(ngrams: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    is_start = np.append(True, ngrams[1:] != ngrams[:-1])
    is_start[text_starts] = True
    return is_start


def _is_within_word(ngrams: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the n-grams that contain a letter and have no interior space."""
    if length == 3:
        return (ngrams >> CHARACTER_BITS) % 2**CHARACTER_BITS != SPACE
    return ngrams != (SPACE << CHARACTER_BITS | SPACE if length == 2 else SPACE)
