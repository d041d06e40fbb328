"""Test every query on empty tables and check query plan properties that affect scalability."""

import re
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from cadencia.plans.recommender.paths import count_video_transitions
from cadencia.registry import discover_queries, get_reference_sql
from cadencia.sources.tables import PLAYS
from tests.support import assert_matches_sql, settings

QUERIES = discover_queries()

EXPECTED_PYTHON_OPERATORS = {
    "similar_videos": {"MapInArrow"},
    "co_watched_video_sets": {"MapInArrow"},
    "similar_viewers": {"MapInArrow"},
    "score_calibration": {"MapInArrow"},
    "event_level_shifts": {"FlatMapGroupsInArrow"},
    "level_shift_sources": {"FlatMapGroupsInArrow"},
}

FIXED_ROW_COUNTS = {
    "approx_describe": 25,
    "recommender_backtest": 2,
    "dashboard_card_intervals": 9,
    "date_range_percentiles": 20_475,
}


def get_plan(df: DataFrame) -> str:
    execution = df._jdf.queryExecution()
    return (
        execution.analyzed() if df.isStreaming else execution.executedPlan()
    ).toString()


@pytest.fixture(scope="module", params=QUERIES)
def empty_run(request, spark, empty_dir):
    """Run a query on empty tables, capturing its result and final, checkpoint and write plans."""
    plans = []

    def capture_plan(action):
        def wrapper(df):
            plans.append(get_plan(df))
            return action(df)

        return wrapper

    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        patch.object(DataFrame, "checkpoint", capture_plan(DataFrame.checkpoint)),
        patch.object(DataFrame, "write", property(capture_plan(DataFrame.write.fget))),
        patch.object(
            DataFrame, "writeStream", property(capture_plan(DataFrame.writeStream.fget))
        ),
    ):
        result = QUERIES[request.param](spark, empty_dir)
        plans.append(get_plan(result))
    return SimpleNamespace(name=request.param, result=result, plans="\n".join(plans))


def test_query_handles_empty_tables(empty_run, empty_dir):
    if sql := get_reference_sql(QUERIES[empty_run.name]):
        assert_matches_sql(empty_run.result, sql, empty_dir)
    else:
        assert len(empty_run.result.collect()) == FIXED_ROW_COUNTS.get(
            empty_run.name, 0
        )


def test_query_requires_no_cross_join_or_broadcast(empty_run):
    assert not re.search("CartesianProduct|Broadcast", empty_run.plans)


def test_query_uses_only_expected_python_operators(empty_run):
    python_operators = set(
        re.findall(r"\w*(?:EvalPython|InPandas|InArrow)", empty_run.plans)
    )
    assert python_operators == EXPECTED_PYTHON_OPERATORS.get(empty_run.name, set())


@pytest.fixture
def plan(spark, sample_dir):
    def explain_query(name):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            return get_plan(QUERIES[name](spark, sample_dir))

    return explain_query


@pytest.mark.parametrize(
    "name",
    ["kpi_summary", "reach_curve", "completion_summary", "engagement_distribution"],
)
def test_multiple_viewer_counts_use_one_scan_and_one_hash_shuffle(plan, name):
    operators = re.findall("FileScan|Expand|Exchange hashpartitioning", plan(name))
    assert operators == ["Exchange hashpartitioning", "FileScan"]


@pytest.mark.parametrize(
    "name", ["preview_rows", "top_videos_by_plays", "top_videos_by_minutes"]
)
def test_top_n_avoids_global_sort(plan, name):
    assert "TakeOrderedAndProject" in plan(name)


@pytest.mark.parametrize("name", ["scatter_sample", "weekly_top_videos_by_country"])
def test_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan(name))


@pytest.mark.parametrize(
    "name", ["watch_rate_vs_baseline", "churn_vs_baseline", "drift_alert"]
)
def test_period_filters_are_pushed_down(plan, name):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_date,2025-01-01\)", plan(name)
    )


def test_unused_columns_are_pruned(plan):
    columns = re.search(r"ReadSchema: struct<(.*)>", plan("daily_stats"))[1]
    assert columns == "event_date:date,user_id:string,video_watched_percentage:double"


def test_video_transitions_use_one_window_and_shuffle_plays_twice(spark, sample_dir):
    operators = re.findall(
        r"Exchange|Window\b",
        get_plan(count_video_transitions(PLAYS.read(spark, sample_dir))),
    )
    assert operators == ["Exchange", "Window", "Exchange", "Exchange"]


@pytest.mark.parametrize("name", ["scatter_sample", "recommendation_attribution"])
def test_join_filters_plays_before_any_shuffle(plan, name):
    plan_above_scan = plan(name).partition("plays.parquet")[0]
    assert re.findall(r"Exchange|Join", plan_above_scan)[-1] == "Join"


def test_platform_and_version_share_one_json_parse_with_error_fallback(plan):
    plan_lines = plan("platform_event_health").splitlines()
    fallback_parse, shared_parse = [line for line in plan_lines if "from_json" in line]
    assert shared_parse.count("from_json") == 1
    assert (
        len(re.findall(r"CASE WHEN isnull\(parsed#\d+\.fault\)", fallback_parse)) == 2
    )
