import pytest
from pyspark.sql import functions as F

from cadencia.plans.content.catalog import title_variants
from cadencia.plans.dashboard.business import (
    watch_rate_contributions,
    watch_rate_vs_baseline,
)
from cadencia.sources.tables import PLAYS, VIDEO_CATALOG
from tests.support import assert_same_rows, create_df, collect_rows


@pytest.mark.parametrize("layout", ["spark", "cluster_like"])
def test_title_variants_differ_only_in_case_accents_unicode_form_or_whitespace(
    spark, request, layout
):
    request.getfixturevalue(layout)
    catalog = ["Dúo Salsa", "Dúo Salsa", "dúo salsa", "Pop 🎵", None]
    expected_matches = {
        "DÚO SALSA": "Dúo Salsa",
        "Dúo Salsa": "Dúo Salsa",
        " Duo  Salsa\t": "Dúo Salsa",
        "pop 🎵": "Pop 🎵",
        "Pop 💃": None,
        "Dúo Salsa 2": None,
        "": None,
    }
    played_titles = [*expected_matches, *expected_matches, *catalog]
    variants = title_variants(
        create_df(spark, VIDEO_CATALOG, [{"video_name": title} for title in catalog]),
        create_df(spark, PLAYS, [{"video_name": title} for title in played_titles]),
    )
    assert_same_rows(
        collect_rows(variants),
        [(title, canonical, 2) for title, canonical in expected_matches.items()],
    )


@pytest.mark.parametrize("by", ["video_name", "user_country"])
def test_contributions_sum_to_watch_rate_delta(spark, sample_dir, by):
    plays = PLAYS.read(spark, sample_dir)
    totals = watch_rate_contributions(plays, by=by).agg(
        F.sum("mix_points"), F.sum("rate_points")
    )
    assert sum(totals.first()) == pytest.approx(
        watch_rate_vs_baseline(plays).first().delta_points
    )
