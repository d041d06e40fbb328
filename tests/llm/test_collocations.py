import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cadencia.llm import queries
from cadencia.llm.collocations import count_phrases, mine_collocations, score_phrases
from cadencia.llm.fm_index import SEPARATOR_ID, BidirectionalIndex
from cadencia.registry import get_reference_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    doc,
    documents,
    create_numbered_docs,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_rows

COLLOCATION_COLUMNS = [
    "lang",
    "rank",
    "phrase",
    "count",
    "left_count",
    "right_count",
    "total_words",
    "score",
]


def reference_ngram_counts(rows, max_words):
    counts = defaultdict(Counter)
    for row in rows:
        lang_counts = counts["und" if row["lang"] is None else row["lang"]]
        for segment in re.split(
            rb"[.,;:!?\x0A-\x0D]", (row["text"] or "").encode().lower()
        ):
            words = tuple(re.findall(rb"[^ \t]+", segment))
            lang_counts[()] += len(words)
            for size in range(1, max_words + 1):
                lang_counts.update(
                    words[i : i + size] for i in range(len(words) - size + 1)
                )
    return counts


def reference_collocations(rows, top_k, max_words, min_count):
    for lang, freq in reference_ngram_counts(rows, max_words).items():
        candidates = {
            words for words in freq if len(words) > 1 and freq[words] >= min_count
        }
        subsumed = {
            ngram[start:end]
            for ngram in candidates
            for start in range(len(ngram))
            for end in range(start + 2, len(ngram) + (start > 0))
            if 2 * freq[ngram] >= freq[ngram[start:end]]
        }
        scored = []
        for words in candidates - subsumed:
            splits = [(freq[words[:k]], freq[words[k:]]) for k in range(1, len(words))]
            scores = [
                10**6 * freq[words] ** 2 // (left * right) for left, right in splits
            ]
            split_counts = splits[scores.index(min(scores))]
            scored.append((-min(scores), -freq[words], b" ".join(words), split_counts))
        for rank, (score, count, phrase, split_counts) in enumerate(
            sorted(scored)[:top_k], 1
        ):
            yield lang, rank, phrase.decode(), -count, *split_counts, freq[()], -score


@given(
    st.lists(st.integers(0, 3), max_size=40),
    st.lists(st.booleans(), min_size=1, max_size=6),
)
def test_index_counts_all_ngrams_for_any_extension_order(ids, directions):
    index = BidirectionalIndex(
        np.array([*ids, SEPARATOR_ID], np.int32), len(directions)
    )
    ngrams = index.empty_gram()
    for size, is_left in enumerate(directions, 1):
        ngrams = index.extend_left(ngrams) if is_left else index.extend_right(ngrams)
        windows = (tuple(ids[i : i + size]) for i in range(len(ids) - size + 1))
        expected = Counter(window for window in windows if SEPARATOR_ID not in window)
        actual = zip(map(tuple, ngrams.ids.tolist()), ngrams.counts.tolist())
        assert sorted(actual) == sorted(expected.items())


@pytest.mark.parametrize("max_words", [3, 5])
@pytest.mark.usefixtures("cluster_like")
def test_ranking_matches_reference_with_many_shards_and_edge_cases(spark, max_words):
    rng = random.Random(3)
    words = [
        "a",
        "B",
        "b",
        "É",
        "é",
        "💃",
        "￮",
        "x y",
        "New York Times",
        "c.",
        "d,e",
        "\t",
    ]
    texts = [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(200)]
    rows = EDGE_CASE_ROWS + [
        doc(1, text, rng.choice(["en", "", "und", None])) for text in texts
    ]
    docs = with_colliding_columns(documents(spark, rows)).repartition(7)
    actual = mine_collocations(
        docs, top=90, max_words=max_words, min_count=3, shard_bytes=50_000
    )
    assert_same_rows(
        collect_rows(actual.select(*COLLOCATION_COLUMNS)),
        reference_collocations(rows, 90, max_words, 3),
    )


def test_counts_phrase_that_is_rare_in_every_shard(spark):
    docs = create_numbered_docs(
        spark, [f"w{n} fold over" for n in range(10)]
    ).repartition(10)
    counts = dict(collect_rows(count_phrases(docs).select("phrase", "count")))
    assert counts == {"": 30, "fold": 10, "over": 10, "fold over": 10}


def test_aggregation_parallelism_scales_with_shard_count(spark):
    docs = create_numbered_docs(spark, [f"w{n} fold over" for n in range(500)])
    few_shards, many_shards = (
        count_phrases(docs, min_count=1, shard_bytes=size) for size in (10_000, 20)
    )
    assert len(many_shards.inputFiles()) > 20 > len(few_shards.inputFiles())
    assert_same_rows(collect_rows(many_shards), collect_rows(few_shards))


def test_scoring_is_exact_beyond_64_bits_and_reports_extension_counts(spark):
    large_count = 10**15
    counts = {
        "a": large_count + 1,
        "b": large_count,
        "c": large_count,
        "a b": large_count,
        "b c": 70,
        "a b c": 60,
    }
    rows = [("en", *entry) for entry in counts.items()]
    scored = score_phrases(
        spark.createDataFrame(rows, "lang string, phrase string, count long")
    )
    assert_same_rows(
        collect_rows(
            scored.select("phrase", "score", "cut", "left_extension", "right_extension")
        ),
        [("a b", 999_999, 1, 0, 60), ("b c", 0, 1, 60, 0), ("a b c", 0, 1, 0, 0)],
    )


@pytest.mark.parametrize("texts", [[], [None, "", " .. "]])
def test_returns_no_phrases_for_input_without_words(spark, texts):
    assert mine_collocations(create_numbered_docs(spark, texts), min_count=1).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.execute(
            get_reference_sql(queries.phrase_collocations)
        ).fetchall()
    assert expected
    assert_same_rows(
        collect_rows(queries.phrase_collocations(spark, sample_dir)), expected
    )
