"""Multi-source shortest paths with no limit on the number of hops."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.operators import kernels
from fareline.operators.components import split_by_component_size
from fareline.operators.joins import Lookup, join_key_aggregates, look_up, tiled_join
from fareline.settings import HUB_LINKS, TASK_ORIGINS, TILE_ROWS, shuffle_partitions
from fareline.sources.scratch import Materialized

_PATH_SCHEMA = "origin bigint, node bigint, cost bigint, hops int, previous bigint"
_NO_LIMIT = 2**61
# Compact the per-iteration path tables after this many iterations to keep the query plan small.
_PASSES_PER_MERGE = 16


def shortest_paths(edges: Materialized, origins: DataFrame) -> DataFrame:
    """Return the shortest path from each origin to every other reachable node.

    `edges` holds distinct, directed (`src`, `dst`) pairs with a positive bigint `cost`. `origins` holds distinct
    `origin` nodes, optionally with a `radius`, the maximum path cost to search.

    The output columns are `origin`, `node`, `cost`, `hops` and `previous` (the predecessor of `node`). Ties on cost
    are broken by fewest hops, then by lowest predecessor id.

    A connected component whose edges fit in a task is replicated to one task per block of origins, so it needs a
    single shuffle regardless of path length. Only larger components take one Spark iteration per hop.
    """
    spark = edges.rows.sparkSession
    radius = F.col("radius") if "radius" in origins.columns else F.lit(_NO_LIMIT)
    sources = origins.select(
        F.col("origin").alias("src"), radius.cast("bigint").alias("radius")
    )
    components = split_by_component_size(edges)

    num_blocks = F.ceil(F.col("senders") / TASK_ORIGINS.of(spark))
    paths = (
        join_key_aggregates(components.small, sources, ["src"], "left")
        .withColumn("block", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumn(
            "radius",
            F.when(
                F.pmod(F.xxhash64("src"), num_blocks) == F.col("block"), F.col("radius")
            ),
        )
        .repartition(shuffle_partitions(spark), "component", "block")
        .groupBy("component", "block")
        .applyInArrow(kernels.shortest_paths, _PATH_SCHEMA)
    )
    return (
        paths
        if components.large is None
        else paths.unionByName(_bellman_ford_with_joins(components.large, sources))
    )


def shortest_detours(edges: Materialized) -> DataFrame:
    """Return the `cost` and `hops` of the shortest path between each edge's endpoints, which may be the edge itself.

    The search from each `src` is bounded by its highest outgoing edge cost, but a hub would still put most of the
    graph within that radius of most nodes. Paths through hubs are therefore computed by forward and backward searches
    from the hubs, and all other searches run on the graph with the hubs removed.
    """
    edges_df = edges.rows
    degrees = (
        edges_df.select(F.explode(F.array("src", "dst")).alias("origin"))
        .groupBy("origin")
        .count()
    )
    hubs = Materialized(
        degrees.filter(F.col("count") > HUB_LINKS.of(edges_df.sparkSession)).select(
            "origin"
        )
    )

    def find_bounded_paths(graph: Materialized) -> DataFrame:
        origins = graph.rows.groupBy(F.col("src").alias("origin")).agg(
            F.max("cost").alias("radius")
        )
        paths = (
            shortest_paths(graph, origins)
            .drop("previous")
            .toDF("src", "dst", "cost", "hops")
        )
        return paths.join(graph.rows, ["src", "dst"], "left_semi")

    if hubs.count == 0:
        return find_bounded_paths(edges)

    hub_anti_joins = (
        Lookup(hubs.rows.toDF(endpoint), endpoint, "left_anti")
        for endpoint in ("src", "dst")
    )
    return (
        find_bounded_paths(
            Materialized(look_up(edges_df, *hub_anti_joins, spread_by=["src", "dst"]))
        )
        .unionByName(_paths_via_hubs(edges, hubs.rows))
        .groupBy("src", "dst")
        .agg(F.min(F.struct("cost", "hops")).alias("best"))
        .select("src", "dst", "best.*")
    )


def _paths_via_hubs(edges: Materialized, hubs: DataFrame) -> DataFrame:
    """For each edge and hub, return the shortest path between the edge's endpoints via that hub, if one exists."""

    def find_hub_paths(graph: Materialized, endpoint: str, prefix: str) -> DataFrame:
        paths = (
            shortest_paths(graph, hubs)
            .drop("previous")
            .union(hubs.select("origin", "origin", F.lit(0), F.lit(0)))
        )
        return Materialized(
            paths.toDF("hub", endpoint, f"{prefix}_cost", f"{prefix}_hops")
        ).rows

    reversed_edges = Materialized(
        edges.rows.select("dst", "src", "cost").toDF("src", "dst", "cost")
    )
    to_hubs = tiled_join(
        edges.rows, find_hub_paths(reversed_edges, "src", "inward"), ["src"]
    )
    via_hubs = look_up(
        to_hubs,
        Lookup(find_hub_paths(edges, "dst", "outward"), ["hub", "dst"]),
        spread_by=["src"],
    )
    path_totals = (
        (F.col(f"inward_{name}") + F.col(f"outward_{name}")).alias(name)
        for name in ("cost", "hops")
    )
    return via_hubs.select("src", "dst", *path_totals)


def _bellman_ford_with_joins(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Run Bellman-Ford with joins. Each iteration extends the frontier and materializes only the improved paths.

    With uniform edge costs no path is improved twice, so this reduces to breadth-first search.
    """
    tile_counts = edges.groupBy("src").agg(
        F.ceil(F.count("*") / TILE_ROWS.of(edges.sparkSession)).alias("tiles")
    )
    with Materialized(tile_counts) as fan_outs, Materialized(
        _build_adjacency_tiles(edges, fan_outs.rows)
    ) as tiles:
        initial_paths = sources.join(fan_outs.rows, "src", "left_semi").selectExpr(
            "src AS origin",
            "radius",
            "src AS node",
            "0L AS cost",
            "0 AS hops",
            "src AS previous",
        )
        path_tables = [Materialized(initial_paths)]
        while path_tables[-1].count:
            with Materialized(
                _select_best_paths(
                    _extend_paths(path_tables[-1].rows, fan_outs.rows, tiles.rows)
                )
            ) as candidates:
                path_tables.append(
                    Materialized(
                        _filter_improved_paths(candidates.rows, _union(path_tables))
                    )
                )
            if len(path_tables) > _PASSES_PER_MERGE:
                *older_tables, frontier = path_tables
                path_tables = [
                    Materialized(_select_best_paths(_union(older_tables))),
                    frontier,
                ]
                for table in older_tables:
                    table.discard()
    return (
        _select_best_paths(_union(path_tables)).filter(F.col("hops") > 0).drop("radius")
    )


def _build_adjacency_tiles(edges: DataFrame, fan_outs: DataFrame) -> DataFrame:
    """Group each node's outgoing edges into adjacency lists of bounded size."""
    tiled = look_up(edges, Lookup(fan_outs, "src"), spread_by=["dst"])
    by_tile = tiled.groupBy("src", F.pmod(F.xxhash64("dst"), "tiles").alias("tile"))
    return by_tile.agg(
        F.collect_list(F.struct("dst", F.col("cost").alias("step"))).alias("steps")
    )


def _extend_paths(
    paths: DataFrame, fan_outs: DataFrame, adjacency_tiles: DataFrame
) -> DataFrame:
    frontier = look_up(
        paths.withColumnRenamed("node", "src"),
        Lookup(fan_outs, "src"),
        spread_by=["origin"],
    )
    tiled_frontier = frontier.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    return (
        look_up(
            tiled_frontier,
            Lookup(adjacency_tiles, ["src", "tile"]),
            spread_by=["origin"],
        )
        .select("*", F.inline("steps"))
        .selectExpr(
            "origin",
            "radius",
            "dst AS node",
            "cost + step AS cost",
            "hops + 1 AS hops",
            "src AS previous",
        )
        .filter(F.col("cost") <= F.col("radius"))
    )


def _filter_improved_paths(candidates: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Keep the candidates that cost less than every known path with the same origin and node.

    As long as `candidates` is small, `known_paths` is only scanned, not shuffled.
    """
    keys = ["origin", "node"]
    matched = known_paths.select(*keys, F.col("cost").alias("known_cost")).join(
        candidates, keys
    )
    return candidates.join(
        matched.filter(F.col("known_cost") <= F.col("cost")).select(keys),
        keys,
        "left_anti",
    )


def _select_best_paths(paths: DataFrame) -> DataFrame:
    best = paths.groupBy("origin", "radius", "node").agg(
        F.min(F.struct("cost", "hops", "previous")).alias("path")
    )
    return best.select("origin", "radius", "node", "path.*")


def _union(tables: list[Materialized]) -> DataFrame:
    return reduce(DataFrame.unionByName, (table.rows for table in tables))
