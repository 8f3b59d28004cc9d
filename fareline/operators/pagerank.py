"""Weighted PageRank with a guaranteed error bound.

A random walk starts at every node and continues with probability `damping`, stopping at dangling nodes. A node's
expected visit count is proportional to its PageRank with uniform teleportation. In this formulation components are
independent and no iteration needs a global sum. Once the residual mass at every node is at most `tolerance`, each
visit count has a relative error of at most `tolerance`.

Convergence is checked every few iterations. A component stops once none of its counts has grown by more than
`tolerance` since the previous check. The single-task and join-based implementations use the same rule, so the results
do not depend on which one runs.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.operators import kernels
from fareline.operators.components import split_by_component_size
from fareline.operators.joins import Lookup, join_key_aggregates, look_up
from fareline.sources.scratch import Materialized

_ITERATIONS_PER_CHECK = 6


def pagerank(
    edges: Materialized, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Return `node` and `rank` (scaled to mean 1) for distinct directed edges (`src`, `dst`) with positive `weight`."""
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must be from 0 to below 1, and tolerance positive")
    networks = split_by_component_size(edges)
    kernel = kernels.expected_visits
    steps_per_check = _ITERATIONS_PER_CHECK
    visits = networks.small.groupBy("component").applyInArrow(
        lambda network: kernel(network, damping, tolerance, steps_per_check),
        "node bigint, visits double",
    )
    if networks.large is not None:
        visits = visits.unionByName(
            _pagerank_with_joins(networks.large, damping, tolerance)
        )
    visit_counts = Materialized(visits, mean=F.avg("visits"))
    return visit_counts.rows.select(
        "node", (F.col("visits") / F.lit(visit_counts.measures["mean"])).alias("rank")
    )


def _pagerank_with_joins(
    edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("leaving"))
    transition_prob = damping * F.col("weight") / F.col("leaving")
    transitions = join_key_aggregates(edges, out_weights, ["src"]).select(
        "src", "dst", transition_prob.alias("onward")
    )
    # Self-loops with a null `onward` keep every node in each iteration's output and carry its `earlier` count forward.
    nodes = edges.select(
        F.explode(F.array("src", "dst")).alias("src"), "component"
    ).distinct()
    self_loops = nodes.withColumn("dst", F.col("src"))
    is_self_loop = F.col("onward").isNull()

    converged_dfs = []
    with Materialized(
        transitions.unionByName(self_loops, allowMissingColumns=True)
    ) as graph:
        state, checkpoint = (
            graph.rows.filter(is_self_loop).select("src", F.lit(1.0).alias("visits")),
            None,
        )
        while True:
            state = state.select("src", "visits", F.col("visits").alias("earlier"))
            for _ in range(_ITERATIONS_PER_CHECK):
                state = (
                    join_key_aggregates(graph.rows, state.drop("component"), ["src"])
                    .groupBy(F.col("dst").alias("src"))
                    .agg(
                        F.sum(
                            F.coalesce(F.col("visits") * F.col("onward"), F.lit(1.0))
                        ).alias("visits"),
                        F.max(F.when(is_self_loop, F.col("earlier"))).alias("earlier"),
                        F.max("component").alias("component"),
                    )
                )
            previous_checkpoint, checkpoint = checkpoint, Materialized(state)
            if previous_checkpoint:
                previous_checkpoint.discard()

            has_converged = (
                F.max(F.col("visits") - F.col("earlier")) <= tolerance
            ).alias("settled")
            convergence = Materialized(
                checkpoint.rows.groupBy("component").agg(has_converged),
                settled=F.count_if("settled"),
            )
            if convergence.measures["settled"] == convergence.count:
                return reduce(
                    DataFrame.union,
                    converged_dfs,
                    checkpoint.rows.select("src", "visits"),
                ).toDF("node", "visits")
            state = checkpoint.rows
            if convergence.measures["settled"]:
                with_status = look_up(
                    state, Lookup(convergence.rows, "component"), spread_by=["src"]
                )
                converged_dfs.append(
                    Materialized(
                        with_status.filter("settled").select("src", "visits")
                    ).rows
                )
                state = with_status.filter(~F.col("settled"))
