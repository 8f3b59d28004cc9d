"""Test the in-task and join-based graph operators against reference implementations."""

import heapq
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareline.network.connections import count_fewest_transfers
from fareline.network.flows import station_importance
from fareline.operators import kernels
from fareline.operators.components import connected_components
from fareline.operators.cuts import find_separating_groups
from fareline.operators.pagerank import pagerank
from fareline.operators.paths import shortest_detours, shortest_paths
from fareline.plans.building_blocks import STATION_PAIR
from fareline.settings import (
    HUB_LINKS,
    NETWORK_LINKS,
    TASK_LINKS,
    TASK_ORIGINS,
    TILE_ROWS,
)
from fareline.sources.schemas import ROUTE_STATIONS, TRIPS
from fareline.sources.scratch import Materialized
from fareline.sources.tables import read_table
from tests.builders import to_dataframe, sorted_values, values

Graph = dict[tuple[int, int], int]
NODES = st.integers(-4, 6)


def materialize_graph(spark, graph: Graph, value_col: str = "cost") -> Materialized:
    edges = [(*edge, value) for edge, value in graph.items()]
    return Materialized(
        spark.createDataFrame(edges, f"src bigint, dst bigint, {value_col} bigint")
    )


def make_two_component_graph() -> Graph:
    """Build a 16-node component with many equal-cost paths and a 4-node component with a cycle and a sink."""
    rng = random.Random(2)
    graph = {tuple(rng.sample(range(-3, 13), 2)): rng.randint(1, 3) for _ in range(55)}
    return graph | {(100, 101): 1, (101, 102): 5, (102, 100): 1, (102, 103): 2}


def dijkstra(graph: Graph, origin: int, radius: float = float("inf")) -> list[tuple]:
    best_paths = {}
    queue = [(0, 0, origin, origin)]
    adjacency = defaultdict(list)
    for (src, dst), edge_cost in graph.items():
        adjacency[src].append((dst, edge_cost))
    while queue:
        cost, hops, previous, node = heapq.heappop(queue)
        if node not in best_paths and cost <= radius:
            best_paths[node] = (origin, node, cost, hops, previous)
            for dst, edge_cost in adjacency[node]:
                heapq.heappush(queue, (cost + edge_cost, hops + 1, node, dst))
    return sorted(path for node, path in best_paths.items() if node != origin)


def stationary_ranks(graph: Graph) -> dict[int, float]:
    nodes = sorted({node for edge in graph for node in edge})
    weights = np.zeros((len(nodes), len(nodes)))
    for (src, dst), weight in graph.items():
        weights[nodes.index(src), nodes.index(dst)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * weights / weights.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(nodes)
    return dict(
        zip(nodes, np.linalg.matrix_power(transition_matrix, 512)[0] * len(nodes))
    )


@pytest.mark.parametrize("task_links", [20, 10_000])
def test_connected_components_of_long_chains_star_and_self_loop(
    spark, configure, task_links
):
    configure({TASK_LINKS.key: task_links})
    ids = random.Random(1).sample(range(-1000, 1000), 701)
    chains = [ids[:400], ids[400:600]]
    star = ids[600:700]
    isolated_node = ids[700]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    edges += [(leaf, star[0]) for leaf in star[1:]] + [(isolated_node, isolated_node)]
    members = defaultdict(set)
    for node, component in connected_components(
        materialize_graph(spark, dict.fromkeys(edges, 1))
    ).collect():
        members[component].add(node)
    assert sorted(members.values(), key=len) == [
        {isolated_node},
        set(star),
        set(chains[1]),
        set(chains[0]),
    ]
    assert all(component in nodes for component, nodes in members.items())


@pytest.mark.parametrize(
    "limits", [{}, {TASK_ORIGINS.key: 2}, {NETWORK_LINKS.key: 5, TILE_ROWS.key: 2}]
)
def test_shortest_paths_match_dijkstra(spark, configure, monkeypatch, limits):
    configure(limits)
    monkeypatch.setattr("fareline.operators.paths._PASSES_PER_MERGE", 3)
    graph = make_two_component_graph()
    radii = {-3: 1000, 4: 3, 100: 1000, 101: 4, 103: 9, 999: 9}
    origins = spark.createDataFrame(list(radii.items()), "origin bigint, radius bigint")
    expected = [
        path
        for origin, radius in radii.items()
        for path in dijkstra(graph, origin, radius)
    ]
    assert (
        sorted_values(shortest_paths(materialize_graph(spark, graph), origins))
        == expected
    )


@settings(deadline=None, database=None)
@given(
    graph=st.dictionaries(st.tuples(NODES, NODES), st.integers(1, 4), min_size=1),
    radius=st.integers(0, 12),
)
def test_shortest_paths_kernel_matches_dijkstra(graph, radius):
    edges = pa.Table.from_pylist(
        [
            {"src": s, "dst": d, "cost": c, "radius": radius}
            for (s, d), c in graph.items()
        ]
    )
    expected = [
        path
        for origin in sorted({src for src, _ in graph})
        for path in dijkstra(graph, origin, radius)
    ]
    actual = pa.Table.from_batches(kernels.shortest_paths(edges.to_batches()))
    assert sorted(tuple(path.values()) for path in actual.to_pylist()) == expected


def test_fewest_transfers_traverses_long_route_chain(spark):
    stops = [
        {"route_id": r, "station_id": r + end, "stop_order": end}
        for r in range(600)
        for end in (0, 1)
    ]
    transfers = count_fewest_transfers(to_dataframe(spark, ROUTE_STATIONS, stops))
    assert (
        transfers.filter("transfers = abs(from_route_id - to_route_id)").count()
        == transfers.count()
        == 600 * 599
    )


def test_routes_and_stations_can_share_int64_boundary_ids(spark):
    low, high = -(2**63), 2**63 - 1
    stops = [
        {"route_id": r, "station_id": s}
        for r, s in [(low, low), (0, low), (0, high), (high, high)]
    ]
    transfers = count_fewest_transfers(
        to_dataframe(spark, ROUTE_STATIONS, stops)
    ).filter("from_route_id < to_route_id")
    assert sorted_values(transfers) == [(low, 0, 1), (low, high, 2), (0, high, 1)]


def test_shortest_paths_on_large_connected_graph(spark):
    rng = random.Random(7)
    neighbor_pairs = [
        (node, node + step)
        for node in range(5000)
        for step in (1, 50)
        if node + step < 5000
    ]
    graph = {
        edge: rng.randint(1, 9)
        for pair in neighbor_pairs
        for edge in (pair, pair[::-1])
    }
    origins = range(0, 5000, 499)
    paths = shortest_paths(
        materialize_graph(spark, graph), spark.range(0, 5000, 499).toDF("origin")
    )
    assert sorted(paths.collect()) == [
        path for origin in origins for path in dijkstra(graph, origin)
    ]


def test_separating_groups_match_brute_force_removal(spark):
    rng = random.Random(3)
    edges = [
        (group, group + rng.randint(-2, 1), group + rng.randint(0, 3))
        for group in range(30)
        for _ in "ab"
    ]
    pairs = [(src, dst) for src in range(-3, 35, 2) for dst in range(src + 1, src + 9)]

    def find_connected(excluded_group):
        graph = {
            edge: 1
            for group, a, b in edges
            if group != excluded_group
            for edge in ((a, b), (b, a))
        }
        return {
            path[:2]
            for src in {src for src, _ in pairs}
            for path in dijkstra(graph, src)
        } & set(pairs)

    expected = sorted(
        (*pair, group)
        for group in range(30)
        for pair in find_connected(None) - find_connected(group)
    )
    input_dfs = spark.createDataFrame(
        edges, ["group", "src", "dst"]
    ), spark.createDataFrame(pairs, ["src", "dst"])
    assert expected and sorted_values(find_separating_groups(*input_dfs)) == expected


def test_shortest_detours_through_high_degree_hubs(spark, configure):
    configure({HUB_LINKS.key: 12})
    rng = random.Random(5)
    triangle = ((0, 1), (1, 2), (0, 2))
    graph = {
        (offset + a, offset + b): rng.randint(2, 9)
        for offset in range(10, 70, 10)
        for a, b in triangle
    }
    for node in sorted({node for edge in graph for node in edge}):
        graph |= {edge: rng.randint(2, 5) for edge in ((0, node), (node, 0), (1, node))}
    best_paths = {
        path[:2]: path[:4]
        for origin in {src for src, _ in graph}
        for path in dijkstra(graph, origin)
    }
    assert sorted_values(shortest_detours(materialize_graph(spark, graph))) == [
        best_paths[edge] for edge in sorted(graph)
    ]


def test_pagerank_is_within_tolerance_and_in_task_matches_join_based(spark, configure):
    graph = make_two_component_graph() | {(200, 201): 1}
    in_task_ranks = dict(
        pagerank(materialize_graph(spark, graph, "weight"), tolerance=1e-3).collect()
    )
    assert in_task_ranks == pytest.approx(stationary_ranks(graph), rel=1e-3)
    configure({NETWORK_LINKS.key: 0})
    join_based_ranks = dict(
        pagerank(materialize_graph(spark, graph, "weight"), tolerance=1e-3).collect()
    )
    assert join_based_ranks == pytest.approx(in_task_ranks, rel=1e-12)


def test_station_importance_matches_pagerank_of_trip_graph(spark, awkward_dir):
    pairs = values(read_table(spark, awkward_dir, TRIPS), *STATION_PAIR)
    edges = [pair for pair in pairs if None not in pair and pair[0] != pair[1]]
    ranked = station_importance(spark, awkward_dir).collect()
    importance = {row.station_id: row.importance for row in ranked}
    assert importance == pytest.approx(stationary_ranks(Counter(edges)), rel=2e-4)
    assert Counter({row.station_id: row.arrivals for row in ranked}) == Counter(
        dst for _, dst in edges
    )
