"""Connected components of an edge list with bigint `src` and `dst` columns."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.operators import kernels
from fareline.operators.joins import Lookup, look_up
from fareline.settings import NETWORK_LINKS, TASK_LINKS, shuffle_partitions
from fareline.sources.scratch import Materialized


def connected_components(edges: Materialized) -> DataFrame:
    """Return `node` and `component` for every endpoint, ignoring direction. A component's id is one of its node ids.

    The graph is contracted iteratively: each task merges connected nodes within a bounded chunk of edges, and the
    merged nodes form the next, smaller graph. Randomized leader selection takes O(log n) passes regardless of graph
    diameter or node numbering (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    chunk_rows = TASK_LINKS.of(edges.rows.sparkSession)
    graph, leaders_by_pass = edges, []
    while True:
        leaders = Materialized(
            _find_representatives(graph, chunk_rows, seed=len(leaders_by_pass))
        ).rows
        leaders_by_pass.append(leaders)
        contracted = (
            Materialized(_contract(graph.rows, leaders))
            if graph.count > chunk_rows
            else None
        )
        if graph is not edges:
            graph.discard()
        if contracted is None or contracted.count == 0:
            break
        graph = contracted

    labels = leaders_by_pass.pop().toDF("node", "component")
    for leaders in reversed(leaders_by_pass):
        joined = look_up(
            leaders,
            Lookup(labels.toDF("leader", "component"), "leader", "left"),
            spread_by=["node"],
        )
        labels = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def _find_representatives(graph: Materialized, chunk_rows: int, seed: int) -> DataFrame:
    # Range partitioning on (src, dst) colocates a town's edges when ids follow geography, and still splits large hubs.
    num_partitions = min(
        1 + max(graph.count - 1, 0) // chunk_rows,
        shuffle_partitions(graph.rows.sparkSession),
    )
    priorities = {
        f"{endpoint}_lot": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("src", "dst")
    }
    kernel = kernels.elect_leaders
    return (
        graph.rows.select("src", "dst")
        .repartitionByRange(num_partitions, "src", "dst")
        .sortWithinPartitions("src", "dst")
        .withColumns(priorities)
        .mapInArrow(
            lambda batches: kernel(batches, chunk_rows),
            "node bigint, leader bigint, lot bigint",
        )
        .groupBy("node")
        .agg(F.min_by("leader", "lot").alias("leader"))
    )


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    leader_lookups = (
        Lookup(leaders.toDF("src", "one"), "src"),
        Lookup(leaders.toDF("dst", "other"), "dst"),
    )
    return (
        look_up(edges.select("src", "dst"), *leader_lookups, spread_by=["src", "dst"])
        .filter(F.col("one") != F.col("other"))
        .select(
            F.least("one", "other").alias("src"),
            F.greatest("one", "other").alias("dst"),
        )
        .distinct()
    )


@dataclass(frozen=True)
class Networks:
    """A graph's edges, split by component size.

    Both DataFrames have a `component` column. Components in `small` have at most `NETWORK_LINKS` edges each, and
    `senders` counts their nodes with outgoing edges. `large` holds the remaining edges, or is None if there are none.
    """

    small: DataFrame
    large: DataFrame | None


def split_by_component_size(edges: Materialized) -> Networks:
    """Separate components that fit in a single task from those that need a distributed algorithm.

    Transit data mostly consists of many regional networks. Processing each within a task takes one shuffle, whereas
    iterating with joins takes one per iteration.
    """
    labels = connected_components(edges).toDF("src", "component")
    out_degrees = edges.rows.groupBy("src").count().join(labels, "src")
    is_large = F.sum("count") > NETWORK_LINKS.of(edges.rows.sparkSession)
    component_stats = out_degrees.groupBy("component").agg(
        F.count("*").alias("senders"), is_large.alias("is_large")
    )
    sizes = Materialized(component_stats, any_large=F.bool_or("is_large"))

    labelled = look_up(edges.rows, Lookup(labels, "src"), spread_by=["dst"])
    with_sizes = look_up(
        labelled, Lookup(sizes.rows, "component"), spread_by=["src", "dst"]
    )
    small, large = (
        with_sizes.filter(F.col("is_large") == flag).drop("is_large")
        for flag in (False, True)
    )
    return Networks(small, large if sizes.measures["any_large"] else None)
