"""Connected components and PageRank, implemented as iterative joins and aggregations.

Both algorithms checkpoint to shared storage, so losing an executor costs at most one step.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    greatest,
    least,
    lit,
    when,
)

from cadencia.operators.joins import lookup_join, may_broadcast, with_group_totals
from cadencia.operators.reshape import explode_rows
from cadencia.session import truncate_lineage, materialize_as_parquet, new_scratch_path


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return every `node` linked to another, with the minimum node ID of its `component`.

    Uses the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). They never increase the edge count, and collapse a path in a
    number of iterations that is logarithmic in its length.
    """
    scratch_path = new_scratch_path(links.sparkSession, "components")
    edges = links.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    for step in count():
        edges = materialize_as_parquet(edges.distinct(), f"{scratch_path}/step-{step}")
        if _is_star_forest(edges):
            roots = edges.select("low", "low").distinct()
            return edges.union(roots).toDF("node", "component")
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum lower neighbour, if it has one."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined = lookup_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum node among them."""
    leaf = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return with_group_totals(edges, ["high"], lowest=F.min("low")).select(
        leaf.alias("high"), col("lowest").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether the high endpoint of every edge has degree 1."""
    endpoints = edges.select(
        explode_rows({"node": col(c), "is_high": c == "high"} for c in edges.columns)
    )
    is_violation = bool_or("is_high") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_violation.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.001,
    check_interval: int = 6,
) -> DataFrame:
    """Compute the weighted PageRank `score` and the `weight_in` of every `node`.

    `edges` must be unique by `source` and `target` and have a positive `weight`. Dangling nodes
    teleport uniformly to all nodes. `tolerance` bounds the relative error of every score: if an
    iteration changes no score by more than a fraction e of its teleport contribution, then all
    further iterations combined change no score by more than a fraction e of its value.
    """
    edges = truncate_lineage(
        edges.selectExpr("source AS node", "target AS next", "weight")
    )
    endpoints = explode_rows(
        [
            {"node": col("node"), "out": col("weight"), "in": 0},
            {"node": col("next"), "out": 0, "in": col("weight")},
        ]
    )
    nodes = (
        edges.select(endpoints)
        .groupBy("node")
        .agg(F.sum("out").alias("weight_out"), F.sum("in").alias("weight_in"))
    )
    transition_prob = (damping * col("weight") / col("weight_out")).alias("chance")
    # Zero-probability self-loops keep nodes with no incoming edges in the result.
    self_loops = nodes.select("node", "node", lit(0.0))
    transitions = (
        edges.join(nodes, "node")
        .select("node", "next", transition_prob)
        .union(self_loops)
    )
    transitions = truncate_lineage(transitions.hint("rebalance"))
    # Both strategies avoid sorting the edges; broadcasting the scores also avoids shuffling them.
    join_strategy = "broadcast" if may_broadcast(nodes) else "shuffle_hash"

    def update_scores(scores: DataFrame) -> DataFrame:
        is_self_loop = col("node") == col("next")
        return (
            transitions.join(scores.hint(join_strategy), "node")
            .groupBy("next")
            .agg(
                (1 + F.sum(col("score") * col("chance"))).alias("score"),
                F.max(when(is_self_loop, col("score"))).alias("before"),
            )
            .withColumnRenamed("next", "node")
        )

    # Scores are scaled so that the teleport contribution to each node is 1.
    scores = nodes.select("node", lit(1 / (1 - damping)).alias("score"))
    while True:
        for _ in range(check_interval):
            scores = update_scores(scores)
        scores = truncate_lineage(scores)
        delta = col("score") - col("before")
        total, mean_delta, max_delta = scores.agg(
            F.sum("score"), avg(delta), F.max(F.abs(delta))
        ).first()
        if total is None or max_delta <= tolerance / 2:
            normalized = scores.select("node", (col("score") / total).alias("score"))
            return nodes.join(normalized, "node").drop("weight_out")
        # Rescale the scores so that outgoing and incoming teleport mass are equal. With power
        # iteration alone, that balance would be the slowest part to converge.
        scores = scores.withColumn("score", 1 + (col("score") - 1) / (1 - mean_delta))
