from collections import Counter

import pytest

from cadencia.llm import queries
from cadencia.llm.language import (
    fit_language_profiles,
    identify_language,
    filter_by_language,
)
from cadencia.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_extra_columns_preserved,
    column,
    doc,
    documents,
    create_numbered_docs,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_rows

EXAMPLES = [
    doc(seed, generate_text(seed, 200, lang), lang)
    for lang in SYLLABLES
    for seed in range(5)
]


def rank_ngrams(text, size):
    letters = "".join(c.lower()[0] if c.isalpha() else " " for c in text or "")
    ngram_counts = Counter()
    for word, count in Counter(letters.split()).items():
        for length in (1, 2, 3):
            for start in range(len(word) + 3 - length):
                ngram_counts[f" {word} "[start : start + length]] += count
    del ngram_counts[" "]
    ordered = sorted(
        ngram_counts, key=lambda ngram: (-ngram_counts[ngram], len(ngram), ngram)
    )
    return {ngram: rank for rank, ngram in enumerate(ordered[:size])}


def find_nearest_language(text, profiles, size, text_profile_size):
    if not (text_profile := rank_ngrams(text, text_profile_size)):
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                abs(profile[ngram] - rank) if ngram in profile else size
                for ngram, rank in text_profile.items()
            ),
            lang,
        )
        for lang, profile in profiles.items()
    )
    return lang, 1 - distance / (len(text_profile) * size)


@pytest.fixture(scope="module")
def profiles(spark):
    return fit_language_profiles(documents(spark, EXAMPLES))


def test_edge_case_rows_get_language_with_minimum_out_of_place_distance(spark):
    rows = EXAMPLES + EDGE_CASE_ROWS
    reference_profiles = {
        lang: rank_ngrams(
            " ".join(row["text"] or "" for row in rows if row["lang"] == lang), 90
        )
        for lang in SYLLABLES
    }
    docs = with_colliding_columns(documents(spark, rows))
    predictions = identify_language(
        docs, fit_language_profiles(docs, size=90), text_profile_size=40
    )
    expected = [
        (row["doc_id"], *find_nearest_language(row["text"], reference_profiles, 90, 40))
        for row in rows
    ]
    assert_same_rows(
        collect_rows(predictions.select("doc_id", "lang_pred", "score")), expected
    )
    assert_extra_columns_preserved(predictions, ["lang_pred", "score"])


def test_prediction_uses_full_text(spark, profiles):
    docs = create_numbered_docs(
        spark, [generate_text(7, 3000, "ka") + generate_text(8, 30_000, "ру")]
    )
    assert column(identify_language(docs, profiles), "lang_pred") == ["ру"]


def test_ties_break_alphabetically_and_null_labels_yield_undetermined(spark):
    duplicate_docs = documents(
        spark, [doc(1, "same words", "b"), doc(2, "same words", "a")]
    )
    for label_expr, expected in (("lang", "a"), ("NULL", "und")):
        profiles = fit_language_profiles(
            duplicate_docs.selectExpr("text", f"{label_expr} AS lang")
        )
        assert (
            column(identify_language(duplicate_docs, profiles), "lang_pred")
            == [expected] * 2
        )


def test_unknown_and_unwanted_languages_are_dropped(spark, profiles):
    texts = [
        generate_text(20),
        generate_text(21, lang="sch"),
        "ελληνικό κείμενο",
        "qqq wxyz jjj",
        "42",
        None,
    ]
    docs = create_numbered_docs(spark, texts)
    assert column(filter_by_language(docs, profiles), "text") == texts[:2]
    assert column(filter_by_language(docs, profiles, ["sch"]), "text") == texts[1:2]


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions = queries.language_id(spark, sample_dir).filter("held_out")
    rows = predictions.join(DOCUMENTS.read(spark, sample_dir), "doc_id").collect()
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.99 * len(rows) > 100
