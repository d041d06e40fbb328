"""Tests for text statistics, robust outlier rules and the discriminant analysis classifier."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from cadencia.llm import outliers, quality, queries
from cadencia.llm.gaussians import chi_square_quantile
from cadencia.llm.outliers import apply_quality_rules, fit_robust_models
from cadencia.llm.quality import fit_quality_model, score_quality
from cadencia.llm.tables import DOCUMENTS, LABELS
from cadencia.llm.text_statistics import STATISTIC_COLUMNS, with_text_statistics
from cadencia.session import truncate_lineage
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    column,
    doc,
    documents,
    create_numbered_docs,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_rows


def reference_text_counts(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    duplicates = len(lines) - len(set(lines))
    return len(words), sum(map(len, words)), symbols, duplicates, len(repeated), failed


def table_like(seed):
    return generate_text(seed, 80).replace(" ", " | ")


def shouting(seed):
    return generate_text(seed, 80).upper().replace(" ", "!! ")


def compute_text_statistics(spark, rows):
    return truncate_lineage(
        with_text_statistics(with_colliding_columns(documents(spark, rows)))
    )


def collect_vectors(statistics, expression):
    return np.array(
        column(statistics.select("doc_id", expr(expression).alias("v")), "v")
    )


def squared_mahalanobis_distances(points, mean, covariance):
    return np.einsum(
        "ij,jk,ik->i", points - mean, np.linalg.inv(covariance), points - mean
    )


def test_edge_case_counts_match_reference_and_only_base_rules_apply_without_model(
    spark,
):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a\n", "b ", "#\r\n", "\n", "é ", "\v", "a b " * 5]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(45)]
    rows = EDGE_CASE_ROWS + [
        doc(20, text) for text in (*texts, LONG_TEXT + " " + LONG_TEXT[:90])
    ]
    statistics = compute_text_statistics(spark, rows)
    result = apply_quality_rules(statistics, fit_robust_models(statistics.limit(0)))
    expected_counts = [
        (row["doc_id"], *reference_text_counts(row["text"])) for row in rows
    ]
    assert_same_rows(
        collect_rows(
            result.select(
                "doc_id", *STATISTIC_COLUMNS[:5], "base_failed", "kept", "distance"
            )
        ),
        [(*counts, not counts[-1], None) for counts in expected_counts],
    )
    assert_extra_columns_preserved(result, ["n_words", "distance", "kept"])


@pytest.mark.usefixtures("cluster_like")
def test_detects_outliers_per_source_even_when_frequent_or_duplicated(spark):
    text_groups = {
        ("web", True): [generate_text(seed, 40 + seed) for seed in range(140)],
        ("web", False): [table_like(seed) for seed in range(60)] + [shouting(0)] * 400,
        ("tables", True): [table_like(seed) for seed in range(100, 190)],
        ("tables", False): [generate_text(0)],
        (None, True): [
            generate_text(seed, 40 + seed % 100) for seed in range(200, 290)
        ],
        ("tiny", True): [generate_text(1)],
        ("tiny", False): [shouting(1)],
    }
    cases = [(text, *key) for key, texts in text_groups.items() for text in texts]
    statistics = compute_text_statistics(
        spark, [doc(n, case[0], source=case[1]) for n, case in enumerate(cases)]
    )
    result = apply_quality_rules(statistics, fit_robust_models(statistics))
    assert column(result, "kept") == [should_keep for *_, should_keep in cases]


@pytest.mark.parametrize("rows", [6, 49])
def test_rejects_outliers_in_small_tables(spark, rows):
    texts = [shouting(0), *(generate_text(seed, 40 + seed) for seed in range(1, rows))]
    statistics = truncate_lineage(
        with_text_statistics(create_numbered_docs(spark, texts))
    )
    models = fit_robust_models(statistics)
    assert column(apply_quality_rules(statistics, models), "kept") == [False] + [
        True
    ] * (rows - 1)
    assert [row.converged for row in models.collect()] == [True] * 3


def test_distances_match_reference_concentration_steps_per_group(spark):
    rng = random.Random(2)

    def generate_noisy_text(seed):
        text = generate_text(seed, 150).replace("a", "A", rng.randrange(120))
        return text.replace(" ", "# ", rng.randrange(40))

    texts = [
        *map(generate_noisy_text, range(400)),
        *map(shouting, range(100)),
        *map(table_like, range(35)),
    ]
    sources = np.array(["even", "odd"] * 250 + ["tables"] * 30 + ["few"] * 5)
    rows = [doc(n, text, source=str(sources[n])) for n, text in enumerate(texts)]
    statistics = truncate_lineage(with_text_statistics(documents(spark, rows)))
    points = collect_vectors(statistics, outliers.FEATURE_VECTOR_SQL)
    num_features = outliers.NUM_FEATURES

    def fit_gaussian(sample):
        return sample.mean(axis=0), np.cov(sample.T, bias=True) + np.eye(num_features)

    def select_inliers(sample):
        sample = np.unique(sample, axis=0)
        distances = np.square(sample - np.median(sample, axis=0).round(1)).sum(axis=1)
        for _ in range(30):
            closest_half = sample[
                np.argsort(distances)[: (len(sample) + num_features + 1) // 2]
            ]
            distances = squared_mahalanobis_distances(
                sample, *fit_gaussian(closest_half)
            )
        return sample[distances <= 17.535 * max(np.median(distances) / 7.344, 1)]

    expected = np.zeros(len(points))
    global_params = fit_gaussian(select_inliers(points))
    for source in set(sources):
        inliers = select_inliers(source_points := points[sources == source])
        weight = len(inliers) ** 2 / (len(inliers) ** 2 + 400)
        shrunk_params = [
            weight * x + (1 - weight) * prior
            for x, prior in zip(fit_gaussian(inliers), global_params)
        ]
        expected[sources == source] = np.sqrt(
            squared_mahalanobis_distances(source_points, *shrunk_params)
        )
    assert chi_square_quantile(0.975, num_features) == pytest.approx(17.535, rel=0.001)
    models = fit_robust_models(statistics, by=["source"], tolerance=0.001)
    actual = column(apply_quality_rules(statistics, models, by=["source"]), "distance")
    assert actual == pytest.approx(expected.tolist(), rel=0.1, abs=0.1)


def test_quality_rules_keep_good_documents_and_reject_bad_ones(spark, sample_dir):
    result = queries.quality_rules(spark, sample_dir).collect()
    texts = dict(
        collect_rows(DOCUMENTS.read(spark, sample_dir).select("doc_id", "text"))
    )
    assert_same_rows(
        [row[:7] for row in result],
        [(i, *reference_text_counts(t)) for i, t in texts.items()],
    )
    labels = dict(
        collect_rows(LABELS.read(spark, sample_dir).select("doc_id", "quality"))
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in result if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]


def test_scores_match_posterior_of_two_regularized_gaussians(spark):
    texts = [
        *(generate_text(n, 20 + n) for n in range(60)),
        *(row["text"] for row in EDGE_CASE_ROWS),
    ]
    statistics = compute_text_statistics(
        spark, [doc(n, text) for n, text in enumerate(texts)]
    )
    labels = np.array([[1, 1, 0, 7][n % 4] for n in range(len(texts))])
    examples = statistics.withColumn(
        "quality", expr("array(1, 1, 0, 7)[int(doc_id % 4)]")
    )
    scored = score_quality(
        statistics, fit_quality_model(examples, pooling=0.3, sphering=0.1)
    )

    points = collect_vectors(statistics, quality.VECTOR)
    class_samples = [points[labels == label] for label in (0, 1)]
    pooled = (
        sum(len(sample) * np.cov(sample.T, bias=True) for sample in class_samples)
        / (labels < 2).sum()
    )

    def compute_log_joint(sample):
        shrunk = 0.7 * np.cov(sample.T, bias=True) + 0.3 * pooled
        covariance = 0.9 * shrunk + (0.1 * np.trace(shrunk) / len(shrunk) + 1) * np.eye(
            len(shrunk)
        )
        distances = squared_mahalanobis_distances(
            points, sample.mean(axis=0), covariance
        )
        return (
            np.log(len(sample) + 1) - (distances + np.linalg.slogdet(covariance)[1]) / 2
        )

    log_joint_bad, log_joint_good = map(compute_log_joint, class_samples)
    expected = np.exp(log_joint_good - np.logaddexp(log_joint_bad, log_joint_good))
    assert column(scored, "score") == pytest.approx(expected, abs=1e-6)
    assert column(scored, "predicted") == (expected >= 0.5).astype(int).tolist()
    assert_extra_columns_preserved(scored, ["n_words", "score", "predicted"])


@pytest.mark.parametrize(
    ("label", "score"),
    [("int(NULL)", 0.5), ("if(doc_id = 9, 1, NULL)", 0.8), ("doc_id - 1", 0.5)],
)
def test_scores_fall_back_to_class_priors_without_two_distinct_classes(
    spark, label, score
):
    statistics = compute_text_statistics(spark, EDGE_CASE_ROWS)
    model = fit_quality_model(
        statistics.filter("doc_id > 0").withColumn("quality", expr(label))
    )
    scores = [
        row.score for row in score_quality(statistics, model).select("score").collect()
    ]
    assert scores == pytest.approx([score] * len(EDGE_CASE_ROWS))


def test_classifier_is_accurate_on_held_out_documents(spark, sample_dir):
    scored = queries.quality_scores(spark, sample_dir).filter("held_out")
    rows = scored.join(LABELS.read(spark, sample_dir), "doc_id").collect()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= 0.9
        )
