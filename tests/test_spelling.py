"""Test the edit-distance join and spelling correction. All misspellings are synthetic."""

import random

import pytest

from cadencia.operators.edit_distance import edit_distance_join
from cadencia.plans.content.spelling import apply_spelling_corrections, spelling_matches
from cadencia.session import truncate_lineage
from cadencia.sources.tables import PLAYS, VIDEO_CATALOG
from tests.support import assert_same_rows, create_df, collect_rows


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def texts(spark, values):
    return spark.createDataFrame([(value,) for value in values], "name string")


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
@pytest.mark.usefixtures("cluster_like")
def test_edit_distance_join_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *"ab é💃"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    originals = [
        "".join(rng.choices("abc é💃\n", k=length % 14)) for length in range(40)
    ]
    probes, targets = ([add_typos(text) for text in originals * 4] for _ in range(2))
    expected = {
        (probe, target, distance)
        for probe in probes
        for target in targets
        if (distance := levenshtein(probe, target)) <= max_edits
        and 2 * distance < max(len(probe), len(target))
    }
    actual = edit_distance_join(
        texts(spark, [*probes, None]), texts(spark, [*targets, None]), max_edits
    )
    assert_same_rows(collect_rows(actual), expected)


def test_common_prefix_does_not_cause_all_pairs_comparison(spark):
    # An all-pairs comparison would require 400 million distance computations.
    title_expr = "concat('Cardio dance class ', left(md5(string(id)), 12), '{}')"
    probes, targets = (
        spark.range(20_000).selectExpr(title_expr.format(suffix))
        for suffix in ("!", "")
    )
    assert edit_distance_join(probes, targets).count() == 20_000


def test_matches_and_corrects_misspellings(spark):
    titles = [" SALSA", " SALSA", "Salsa 2", "Salsa 2", "Salsa 1", "Tango", None]
    countries = ["Peru", "Peru", "Perú", "PERU", "İran", "iran", "iran"]
    plays = [
        {"video_name": title, "user_country": country}
        for title, country in zip(titles, countries)
    ]
    catalog_titles = [
        "Salsa",
        "Salsa",
        "Salsa 0",
        "Salsa 1",
        "Salsa 2",
        "Salsa 10",
        None,
    ]
    catalog = create_df(
        spark, VIDEO_CATALOG, [{"video_name": title} for title in catalog_titles]
    )
    plays = create_df(spark, PLAYS, plays)
    matches = truncate_lineage(spelling_matches(plays, catalog))
    assert_same_rows(
        collect_rows(matches),
        [
            ("video_name", " SALSA", "Salsa", 0, 1, 2),
            ("video_name", " SALSA", "Salsa 2", 2, 2, 2),
            ("video_name", " SALSA", "Salsa 1", 2, 3, 2),
            ("video_name", " SALSA", "Salsa 0", 2, 4, 2),
            ("user_country", "Perú", "Peru", 1, 1, 1),
            ("user_country", "PERU", "Peru", 0, 1, 1),
            ("user_country", "İran", "iran", 1, 1, 1),
        ],
    )
    corrected = apply_spelling_corrections(
        plays, matches.filter("spelling != 'İran'")
    ).orderBy("event_id")
    assert corrected.columns == plays.columns
    assert collect_rows(corrected.select("video_name", "user_country")) == list(
        zip(["Salsa", "Salsa", *titles[2:]], ["Peru"] * 4 + countries[4:])
    )
