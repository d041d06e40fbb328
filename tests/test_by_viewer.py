"""Tests that plays bucketed by viewer produce the same metrics without shuffling bucketed data."""

import re
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from cadencia.plans.audience.activity import activity_level_kpis, weekly_activity_level
from cadencia.plans.exploration.kpis import kpi_summary, plays_per_user_stats
from cadencia.sources.by_viewer import read_bucketed_plays, write_bucketed_plays
from cadencia.sources.output import OutputFolder
from cadencia.sources.tables import PLAYS
from tests.support import assert_same_rows, get_final_plan, collect_rows

parametrize_analyses = pytest.mark.parametrize(
    "analysis",
    [
        kpi_summary,
        partial(kpi_summary, fill_user_id=False),
        plays_per_user_stats,
        weekly_activity_level,
        activity_level_kpis,
    ],
)


@pytest.fixture(scope="module")
def folder(spark, awkward_dir, tmp_path_factory):
    """Write bucketed plays and drop the catalog entry to simulate output from another session."""
    path = str(tmp_path_factory.mktemp("viewers") / "Ana's año")
    write_bucketed_plays(PLAYS.read(spark, awkward_dir), path, buckets=4)
    spark.sql(f"DROP TABLE {OutputFolder(spark, path).read('bucketing').first().table}")
    return path


@parametrize_analyses
def test_bucketed_and_unbucketed_results_match(spark, awkward_dir, folder, analysis):
    expected = analysis(PLAYS.read(spark, awkward_dir))
    assert_same_rows(
        collect_rows(analysis(read_bucketed_plays(spark, folder))),
        collect_rows(expected),
    )


@parametrize_analyses
@pytest.mark.usefixtures("cluster_like")
def test_bucketed_plays_are_never_shuffled_by_viewer(spark, folder, analysis):
    stored = read_bucketed_plays(spark, folder)
    plan = get_final_plan(analysis(replace(stored, apart=stored.apart.limit(0))))
    assert "Bucketed: true" in plan
    assert not re.search(r"Exchange hashpartitioning\([^)]*user_id", plan)


def test_anonymous_and_skewed_viewers_are_excluded_from_buckets(spark, folder):
    unbucketed = read_bucketed_plays(spark, folder).apart
    assert {row.user_id for row in unbucketed.collect()} == {None, "Desconocido", "hot"}
    assert len(list(Path(folder).glob("plays_by_viewer_*/*.parquet"))) == 4


@pytest.mark.parametrize("viewer", ["ana", "hot"])
def test_viewer_lookup_returns_matching_plays(spark, awkward_rows, folder, viewer):
    expected = [
        (play["event_id"],)
        for play in awkward_rows["plays"]
        if play["user_id"] == viewer
    ]
    actual = read_bucketed_plays(spark, folder).of_viewer(viewer)
    assert_same_rows(collect_rows(actual.select("event_id")), expected)
