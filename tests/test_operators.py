"""Test distributed operators against brute-force references on multi-partition data."""

import random
import re
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate, combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, greatest, lit, when
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cadencia.functions.dates import epoch
from cadencia.operators.cooccurrence import count_cooccurrences
from cadencia.operators.cumulative import add_row_numbers, running_totals
from cadencia.operators.graphs import connected_components, page_rank
from cadencia.operators.itemsets import frequent_itemsets
from cadencia.operators.joins import broadcast_if_small, lookup_join, with_group_totals
from cadencia.operators.quantiles import describe_values
from cadencia.operators.ranking import first_available_ranks, most_frequent
from cadencia.operators.sampling import stratified_sample
from cadencia.operators.sequences import (
    forward_asof_join,
    sessionize,
    with_previous_event,
)
from cadencia.operators.set_similarity import similar_sets
from tests.support import assert_same_rows, get_final_plan, collect_rows, settings

pytestmark = pytest.mark.usefixtures("cluster_like")

# Chosen so that generated timestamps fall both before and after the Unix epoch.
START = datetime(1969, 12, 31, 20)


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.fixture
def table(spark):
    def build_df(rows, ddl):
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row)) for row in rows]
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        return spark.createDataFrame(arrow_table, schema).repartition(5)

    return build_df


def test_lookup_join_splits_skewed_key_across_tasks(spark):
    key = when(col("id") % 3 == 0, None).otherwise(col("id"))
    df = spark.range(60_000, numPartitions=8).withColumn("key", key)
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_conf):
        sizes = with_group_totals(df, ["key"], size=F.count("*")).agg(
            F.sum("size"), F.max("id")
        )
        assert "skew=true" in get_final_plan(sizes)
    assert sizes.first()[0] == 20_000**2 + 40_000


@pytest.mark.parametrize(("limit_bytes", "broadcast"), [(10_000, True), (100, False)])
def test_broadcasts_lookup_only_within_size_limit(spark, limit_bytes, broadcast):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        lookup = broadcast_if_small(spark.range(100), limit_bytes)
        joined = lookup_join(spark.range(50, 1000), lookup, ["id"])
        assert ("BroadcastHashJoin" in get_final_plan(joined)) == broadcast
    assert joined.count() == 50


def test_running_totals_accumulate_across_range_partitions(table, draw):
    rows = [
        (draw.choice(["hot"] * 8 + [None, "rare"]), n, draw.randrange(9))
        for n in range(600)
    ]
    expected = []
    for group in ("hot", None, "rare"):
        group_rows = [row for row in reversed(rows) if row[0] == group]
        sums = list(accumulate(amount for *_, amount in group_rows))
        expected += [
            (*row, running_total, sums[-1])
            for row, running_total in zip(group_rows, sums)
        ]
    totals = running_totals(
        table(rows, "g string, n int, x int"), [desc("n")], ["x"], ["g"]
    )
    assert_same_rows(collect_rows(totals), expected)


def test_row_numbers_are_consecutive(table, draw):
    words = [(f"w{n}",) for n in draw.sample(range(10_000), 300)]
    numbered = add_row_numbers(table(words, "word string"), ["word"], "n")
    assert_same_rows(
        collect_rows(numbered),
        [(w, n) for n, (w,) in enumerate(sorted(words), start=1)],
    )


def test_percentiles_match_numpy(table, draw):
    groups = {
        "spread": [draw.gauss(1e6, 1) for _ in range(500)],
        "tied": [draw.choice([0.0, -0.0, 1.0, 1.0, 2.5]) for _ in range(300)],
        "pair": [1.0, 2.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    quantiles = {"p0": 0, "p33": 0.33, "p90": 0.9, "p100": 1}
    expected = [
        (name, len(x), float(np.mean(x)), float(np.std(x, ddof=1)), min(x))
        + (*np.quantile(x, list(quantiles.values())).tolist(), max(x))
        for name, x in groups.items()
    ]
    stats = describe_values(table(rows, "g string, value double"), ["g"], quantiles)
    assert_same_rows(collect_rows(stats), expected)


def test_most_frequent_ignores_nulls_and_breaks_ties_by_lowest_value(table):
    rows = [
        ("a", 2),
        ("a", 1),
        ("a", None),
        ("a", None),
        ("b", 3),
        ("b", 3),
        ("b", 0),
        ("c", None),
    ]
    modes = most_frequent(table(rows, "g string, x int"), ["g"], "x")
    assert_same_rows(collect_rows(modes), [("a", 1), ("b", 3)])


def test_first_available_ranks_skips_used_ranks(table, draw):
    used_ranks = {
        g: draw.sample([None, *range(1, 13)], draw.randint(1, 13)) for g in range(80)
    }
    used_ranks[80] = [None]
    rows = [(group, rank) for group, ranks in used_ranks.items() for rank in ranks]
    expected = [
        (group, position, rank)
        for group, ranks in used_ranks.items()
        for position, rank in enumerate(
            [r for r in range(1, 30) if r not in ranks][:4], start=1
        )
    ]
    available_ranks = first_available_ranks(
        table(rows, "g int, rank bigint"), ["g"], "rank", 4
    )
    assert_same_rows(collect_rows(available_ranks), expected)


def generate_timed_events(rng, count):
    return [
        (rng.choice("aaaabc"), START + timedelta(minutes=rng.randrange(500)), event_id)
        for event_id in range(count)
    ]


def test_sessionize_splits_only_when_gap_is_exceeded(table, draw):
    events = generate_timed_events(draw, 250)
    gap = timedelta(minutes=7)
    sessions = []
    for key, ts, _ in sorted(events):
        same_key = bool(sessions) and sessions[-1][0] == key
        if same_key and ts - sessions[-1][3] <= gap:
            sessions[-1][3:] = [ts, sessions[-1][4] + 1]
        else:
            sessions.append([key, sessions[-1][1] + 1 if same_key else 1, ts, ts, 1])
    df = table(events, "k string, t timestamp_ntz, n int")
    actual = sessionize(df, "k", "t", gap, {"events": lit(1)})
    assert_same_rows(collect_rows(actual), map(tuple, sessions))


def test_finds_previous_event_within_and_across_time_buckets(table, draw):
    events = sorted(generate_timed_events(draw, 900))
    tolerance = timedelta(minutes=3)
    expected = [
        (
            event_id,
            prev[2] if prev and prev[0] == key and prev[1] + tolerance >= ts else None,
        )
        for prev, (key, ts, event_id) in zip([None, *events], events)
    ]
    df = table(events, "k string, t timestamp_ntz, n int")
    actual = with_previous_event(df, "k", "t", ["n"], tolerance, reaches_per_slot=2)
    assert_same_rows(
        collect_rows(actual.select("n", col("previous.n").alias("before"))), expected
    )


@pytest.mark.parametrize("tick_seconds", [1, 150, 1000])
def test_asof_join_matches_earliest_event_within_tolerance(table, draw, tick_seconds):
    probes = generate_timed_events(draw, 300)
    events = generate_timed_events(draw, 300)
    tolerance = timedelta(minutes=6)
    expected = []
    for key, ts, probe_id in probes:
        candidates = [
            (t, n) for k, t, n in events if k == key and ts <= t <= ts + tolerance
        ]
        expected.append((probe_id, min(candidates)[1] if candidates else None))
    matched = forward_asof_join(
        table(probes + probes[:20], "k string, asked timestamp_ntz, probe int"),
        table(events + events[:20], "k string, t timestamp_ntz, n int"),
        ["k"],
        "asked",
        "t",
        tolerance,
        timedelta(seconds=tick_seconds),
    )
    assert_same_rows(collect_rows(matched.select("probe", "match.n")), expected)


def test_asof_join_keeps_window_partitions_small_for_hot_key(spark):
    def generate_burst(interval_ms, time_col, id_col):
        ts = epoch() + col("id") * lit(timedelta(milliseconds=interval_ms))
        return (
            spark.range(20_000).select(lit("hot"), ts, "id").toDF("k", time_col, id_col)
        )

    partition_sizes = []

    def spy_with_column(df, name, column, with_column=DataFrame.withColumn):
        if partition_match := re.search(
            r"OVER \(PARTITION BY (.*) ORDER BY", str(column)
        ):
            partition_sizes.append(df.groupBy(*partition_match[1].split(", ")).count())
        return with_column(df, name, column)

    probes = generate_burst(7, "asked", "probe")
    events = generate_burst(10, "t", "n")
    with patch.object(DataFrame, "withColumn", spy_with_column):
        matched = forward_asof_join(
            probes, events, ["k"], "asked", "t", timedelta(minutes=30)
        )
    expected = [(probe, -(-7 * probe // 10)) for probe in range(20_000)]
    assert sorted(collect_rows(matched.select("probe", "match.n"))) == expected
    assert max(sizes.agg(F.max("count")).first()[0] for sizes in partition_sizes) < 250


def test_asof_join_scales_partitions_with_probe_count(spark, monkeypatch):
    monkeypatch.setattr("cadencia.operators.partitioning.ROWS_PER_TASK", 40)
    num_tasks = spark.sparkContext.defaultParallelism + 9
    ts = epoch() + col("id") * lit(timedelta(minutes=1))
    probes = (
        spark.range(10 * num_tasks)
        .select(lit("k"), ts, "id")
        .toDF("k", "asked", "probe")
    )
    events = probes.toDF("k", "t", "n")
    matched = forward_asof_join(
        probes, events, ["k"], "asked", "t", timedelta(minutes=5)
    )
    assert f", {num_tasks}), REPARTITION_BY_NUM" in get_final_plan(matched)
    expected = [(probe_id, probe_id) for probe_id in range(10 * num_tasks)]
    assert sorted(collect_rows(matched.select("probe", "match.n"))) == expected


@pytest.mark.parametrize("cells_per_draw", [1, 32])
def test_stratified_sample_treats_duplicates_as_separate_candidates(
    spark, cells_per_draw
):
    # Each of the 300 strata has 40 rows, 30 of which are identical.
    value = greatest(col("id") % 40, lit(29)).alias("value")
    df = spark.range(12_000).select(floor(col("id") / 40).alias("stratum"), value)
    sample = stratified_sample(df, ["stratum"], 8, cells_per_draw=cells_per_draw)
    sampled_rows = collect_rows(sample.where("stratum_rows = 40").drop("stratum_rows"))
    assert Counter(draw_no for *_, draw_no in sampled_rows) == dict.fromkeys(
        range(1, 9), 300
    )
    assert np.mean([value == 29 for _, value, _ in sampled_rows]) == pytest.approx(
        0.75, abs=0.03
    )
    assert max(Counter(row[:2] for row in sampled_rows if row[1] != 29).values()) == 1


def test_connected_components_handles_long_chains_and_hubs(table, draw):
    chain = draw.sample(range(300), 300)
    hub_edges = [(1999, leaf) for leaf in range(1000, 1200)]
    edges = [
        *zip(chain, chain[1:]),
        *hub_edges,
        *hub_edges[:5],
        (5000, 5000),
        (None, 6000),
    ]
    expected = [(node, 0) for node in chain] + [
        (node, 1000) for node in (1999, *range(1000, 1200))
    ]
    components = connected_components(table(edges, "a int, b int"), "a", "b")
    assert_same_rows(collect_rows(components), expected)


@pytest.mark.parametrize("shape", ["random", "traps"])
def test_page_rank_matches_exact_solution_within_tolerance(table, draw, shape):
    if shape == "random":
        weights = {
            (draw.randrange(25), draw.randrange(30)): draw.randint(1, 9)
            for _ in range(120)
        }
    else:
        weights = {(0, 1): 1, (1, 0): 1, (2, 0): 1, (2, 3): 50, (3, 4): 1, (5, 4): 2}
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.array([[weights.get((a, b), 0) for b in nodes] for a in nodes])
    transitions = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
    raw_scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T, np.ones(len(nodes))
    )
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges = table(rows, "source int, target int, weight long")
    actual_nodes, incoming_weights, scores = zip(
        *sorted(collect_rows(page_rank(edges)))
    )
    assert list(actual_nodes) == nodes
    assert list(incoming_weights) == adjacency.sum(axis=0).tolist()
    assert scores == pytest.approx(raw_scores / raw_scores.sum(), rel=0.001)


def generate_baskets(rng, count, num_items, max_size):
    return [
        set(rng.sample(range(num_items), rng.randint(1, max_size)))
        for _ in range(count)
    ]


def create_memberships(table, baskets):
    return table(
        [(g, item) for g, items in enumerate(baskets) for item in items],
        "g int, item long",
    )


def test_counts_cooccurrences_across_tiles(table, draw):
    baskets = [*generate_baskets(draw, 150, 30, 8), set(range(30))]
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    actual = count_cooccurrences(
        create_memberships(table, baskets), "g", "item", minimum=4, tile_size=8
    )
    assert_same_rows(
        collect_rows(actual), [(*pair, n) for pair, n in pair_counts.items() if n >= 4]
    )


def test_finds_frequent_itemsets_of_all_sizes(table, draw):
    baskets = generate_baskets(draw, 120, 10, 8)
    support_counts = Counter(
        subset
        for items in baskets
        for size in range(2, 9)
        for subset in combinations(sorted(items), size)
    )
    expected = [(list(subset), n) for subset, n in support_counts.items() if n >= 6]
    assert max(len(subset) for subset, _ in expected) >= 5
    assert_same_rows(
        collect_rows(
            frequent_itemsets(create_memberships(table, baskets), "g", "item", 6)
        ),
        expected,
    )


@pytest.mark.parametrize("threshold", [0.4, 0.6])
def test_similar_sets_finds_neighbor_for_nearly_all_eligible_sets(
    table, draw, threshold
):
    sparse_sets = [
        {item * 67 for item in items} for items in generate_baskets(draw, 250, 24, 12)
    ]
    sets = sparse_sets + [{1, 2, 3, 4, 5}] * 120
    jaccard_by_pair = {
        (a, b): len(left & right) / len(left | right)
        for a, left in enumerate(sets)
        for b, right in enumerate(sets)
        if a != b and len(left & right) / len(left | right) >= threshold
    }
    df = table(enumerate(map(sorted, sets)), "id int, items array<long>")
    actual = collect_rows(similar_sets(df, threshold, partners=3))
    assert all(jaccard_by_pair[a, b] == similarity for a, b, similarity in actual)
    assert len(set(actual)) == len(actual)
    neighbor_counts = Counter(a for a, *_ in actual)
    assert (
        len(neighbor_counts) >= 0.98 * len({a for a, _ in jaccard_by_pair})
        and max(neighbor_counts.values()) == 3
    )
