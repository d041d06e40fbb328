"""Tests for pipeline stages and invariants of all corpus queries. The benchmark item is synthetic."""

import inspect
import re
import zlib
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from cadencia.llm import queries
from cadencia.llm.frames import materialize
from cadencia.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from cadencia.sources.output import OutputFolder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    column,
    doc,
    documents,
    reference_token_ids,
    generate_text,
    with_colliding_columns,
)
from tests.support import (
    Stopped,
    append_parquet_file,
    assert_same_rows,
    collect_rows,
    stopping_after,
)

BENCHMARK_ITEM_TEMPLATE = "If {} buys {} apples and gives half of them away, how many apples are left in the bag?"
FOOTER_TEMPLATE = "Kami tora {} nina moru kate"

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


def create_data_dir(path, docs, labels=()):
    append_parquet_file(path, DOCUMENTS, docs)
    append_parquet_file(path, LABELS, labels)
    append_parquet_file(path, PAGES, [])
    append_parquet_file(
        path,
        BENCHMARK,
        (
            [{"item_id": 1, "text": BENCHMARK_ITEM_TEMPLATE.format("Ana", 8)}]
            if docs
            else []
        ),
    )
    return str(path)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, output):
    clean_texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(20)}
    rows = [
        *(
            doc(doc_id, f"{text}\n{FOOTER_TEMPLATE.format(doc_id)}")
            for doc_id, text in clean_texts.items()
        ),
        doc(20, "ελληνικό κείμενο χωρίς ετικέτα", lang=None),
        doc(21, FOOTER_TEMPLATE.format(21)),
        doc(22, clean_texts[3].upper()),
        doc(
            23,
            f"{generate_text(23, 150)} {BENCHMARK_ITEM_TEMPLATE.format('Bo', 'twelve')}",
        ),
    ]
    chunks = corpus_pipeline.run(
        spark, create_data_dir(tmp_path, rows), output
    ).collect()
    for stages_done, (name, _) in enumerate(corpus_pipeline.STAGES[:-1], start=1):
        stage_output = OutputFolder(spark, f"{output}/{name}").read("rows")
        assert stage_output.dtypes == list(DOCUMENTS.columns.items())
        assert column(stage_output, "doc_id") == [
            *clean_texts,
            *range(20 + stages_done, 24),
        ]
        assert stage_output.where("n_chars != length(text)").isEmpty()
    clean_texts[0] += f"\n{FOOTER_TEMPLATE.format(0)}"
    expected_lengths = {
        n: len(reference_token_ids(text, queries.WORD_VOCABULARY))
        for n, text in clean_texts.items()
    }
    assert {chunk.doc_id: chunk.length for chunk in chunks} == expected_lengths


def test_rerun_recomputes_only_incomplete_or_stale_stages(spark, tmp_path, output):
    def run_pipeline(*shifts):
        applied_shifts = []

        def shift_ids(_spark, docs, _data_dir, by):
            applied_shifts.append(by)
            return materialize(docs.withColumn("doc_id", docs.doc_id + by), "shifted")

        stages = [
            (f"stage_{n}", partial(shift_ids, by=by)) for n, by in enumerate(shifts)
        ]
        with patch.object(corpus_pipeline, "STAGES", stages):
            return applied_shifts, column(
                corpus_pipeline.run(spark, str(tmp_path), output), "doc_id"
            )

    create_data_dir(tmp_path, [doc(0, "a")])
    assert run_pipeline(10) == ([10], [10])
    with stopping_after("rows"), pytest.raises(Stopped):
        run_pipeline(10, 100)
    assert run_pipeline(10, 100) == ([100], [110])
    assert run_pipeline(10, 100) == ([], [110])
    assert run_pipeline(20, 100) == ([20, 100], [120])
    append_parquet_file(tmp_path, DOCUMENTS, [doc(1, "b")])
    assert run_pipeline(20, 100) == ([20, 100], [120, 121])
    assert len(list(Path(output, "scratch").iterdir())) == 7


# Rows that each stage drops, as indices into EDGE_CASE_ROWS.
EXPECTED_DROPPED_IDS = {
    "language_id": {0, 1, 2, 3, 15},
    "line_dedup": set(),
    "simhash_near_dedup": {1, 2, 9, 11, 15},
    "benchmark_decontamination": set(),
}


@pytest.mark.parametrize("name", EXPECTED_DROPPED_IDS)
def test_filter_stage_drops_expected_edge_case_rows(spark, tmp_path, name):
    docs = with_colliding_columns(documents(spark, EDGE_CASE_ROWS))
    filtered = dict(corpus_pipeline.STAGES)[name](
        spark, docs, create_data_dir(tmp_path, EDGE_CASE_ROWS[:1])
    )
    expected = [
        tuple(row.values())
        for n, row in enumerate(EDGE_CASE_ROWS)
        if n not in EXPECTED_DROPPED_IDS[name]
    ]
    assert_same_rows(collect_rows(filtered), expected)


def test_packing_stage_preserves_edge_case_rows(spark, tmp_path):
    chunks = corpus_pipeline.pack(
        spark, with_colliding_columns(documents(spark, EDGE_CASE_ROWS)), str(tmp_path)
    )
    first_chunks = collect_rows(chunks.where("piece = 0").select("doc_id"))
    assert_same_rows(first_chunks, [(row["doc_id"],) for row in EDGE_CASE_ROWS])


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(
    spark, tmp_path
):
    docs = documents(
        spark, [doc(1, generate_text(1), None), doc(2, "42", None), doc(3, None, None)]
    )
    filtered = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert collect_rows(filtered.select("doc_id")) == [(1,)]


def test_language_filter_can_keep_unlabelled_languages(spark, tmp_path):
    docs = documents(
        spark,
        [
            doc(1, generate_text(1)),
            doc(2, generate_text(2, lang="ру"), None),
            doc(3, "", None),
        ],
    )
    stage = partial(corpus_pipeline.keep_known_languages, spark, docs, str(tmp_path))
    options = [{}, {"keep_unlabelled": True}, {"min_score": 0}]
    assert [column(stage(**kwargs), "doc_id") for kwargs in options] == [
        [1],
        [1, 2],
        [1, 2],
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, create_data_dir(tmp_path, [])).isEmpty()


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables_and_avoids_expensive_operators(
    spark, tmp_path, name
):
    plans = []

    def with_plan_capture(action):
        def wrapper(df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df)

        return wrapper

    with (
        patch.object(DataFrame, "checkpoint", with_plan_capture(DataFrame.checkpoint)),
        patch.object(DataFrame, "collect", with_plan_capture(DataFrame.collect)),
        patch.object(
            DataFrame, "write", property(with_plan_capture(DataFrame.write.fget))
        ),
    ):
        assert QUERIES[name](spark, create_data_dir(tmp_path, [])).collect() == []
    assert not re.search("CartesianProduct|NestedLoop|BatchEvalPython", "".join(plans))
    if name in ("benchmark_contamination", "line_dedup"):
        assert not re.search("Python|Pandas|Arrow", "".join(plans))


@pytest.mark.parametrize(
    ("name", "folds", "held_out"),
    [("language_id", 5, 0), ("toxicity_scores", 3, 1), ("quality_scores", 3, 1)],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, tmp_path, name, folds, held_out
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % folds == held_out

    def predict(corrupt_labels):
        docs, labels = [], []
        for n in range(90):
            lang = list(SYLLABLES)[n % 3]
            is_corrupted = corrupt_labels and is_held_out(n)
            docs.append(
                doc(
                    n,
                    generate_text(n, 40, lang) + " #rude" * (n % 2),
                    "xx" if is_corrupted else lang,
                )
            )
            labels.append(
                {
                    "doc_id": n,
                    **dict.fromkeys(("toxic", "quality"), (n + is_corrupted) % 2),
                }
            )
        return collect_rows(
            QUERIES[name](
                spark, create_data_dir(tmp_path / str(corrupt_labels), docs, labels)
            )
        )

    baseline = predict(corrupt_labels=False)
    assert sorted(row[:2] for row in baseline) == [
        (n, is_held_out(n)) for n in range(90)
    ]
    assert_same_rows(predict(corrupt_labels=True), baseline)
