"""NumPy kernels for the graph operators. Each runs within a task, on input whose size is bounded upstream in Spark."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CANDIDATES_PER_PASS = 4_000_000


def _index_edges(links: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted node ids, and each edge's `src` and `dst` as indices into them."""
    endpoints = np.concatenate([links["src"].to_numpy(), links["dst"].to_numpy()])
    nodes, indices = np.unique(endpoints, return_inverse=True)
    return nodes, indices[: len(links)], indices[len(links) :]


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the lowest index in its component, using repeated hooking and pointer jumping."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def elect_leaders(
    batches: Iterator[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.RecordBatch]:
    """Within each chunk of edges, map every node to the connected node with the lowest priority hash (`lot`)."""
    for links in _iter_chunks(batches, chunk_rows):
        nodes, src, dst = _index_edges(links)
        priorities = np.empty_like(nodes)
        priorities[src], priorities[dst] = (
            links["src_lot"].to_numpy(),
            links["dst_lot"].to_numpy(),
        )
        priority_order = np.argsort(priorities)
        rank = np.argsort(priority_order)
        leader = priority_order[label_components(len(nodes), rank[src], rank[dst])]
        yield pa.record_batch(
            {
                "node": nodes[priority_order],
                "leader": nodes[leader],
                "lot": priorities[leader],
            }
        )


def _bellman_ford(
    num_nodes: int,
    src: np.ndarray,
    dst: np.ndarray,
    cost: np.ndarray,
    origins: np.ndarray,
    radii: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run Bellman-Ford on edges sorted by `src` and return the costs, hop counts and predecessors.

    The arrays are indexed by `origin * num_nodes + node`. Each iteration extends the paths improved in the previous
    one by a single edge, so a path's iteration number is its hop count.
    """
    edge_offsets = np.searchsorted(src, np.arange(num_nodes + 1))
    best_cost = np.repeat(radii + 1, num_nodes)
    hops = np.zeros(len(best_cost), np.int32)
    predecessors = np.zeros(len(best_cost), np.int64)
    frontier = np.arange(len(origins)) * num_nodes + origins
    hop = 0
    best_cost[frontier] = 0
    while len(frontier):
        frontier_nodes = frontier % num_nodes
        out_degrees = edge_offsets[frontier_nodes + 1] - edge_offsets[frontier_nodes]
        source_idx = np.repeat(frontier, out_degrees)
        edge_idx = np.arange(len(source_idx)) + np.repeat(
            edge_offsets[frontier_nodes + 1] - out_degrees.cumsum(), out_degrees
        )
        target_idx = source_idx - src[edge_idx] + dst[edge_idx]
        new_cost = best_cost[source_idx] + cost[edge_idx]

        is_better = new_cost < best_cost[target_idx]
        target_idx = target_idx[is_better]
        new_cost = new_cost[is_better]
        edge_idx = edge_idx[is_better]
        np.minimum.at(best_cost, target_idx, new_cost)
        frontier, hop = np.unique(target_idx), hop + 1
        hops[frontier], predecessors[frontier] = hop, num_nodes
        is_best = new_cost == best_cost[target_idx]
        np.minimum.at(predecessors, target_idx[is_best], src[edge_idx[is_best]])
    return best_cost, hops, predecessors


def shortest_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute shortest paths within one component from every `src` with a non-null `radius`."""
    links = pa.Table.from_batches(batches).sort_by("src")
    nodes, src, dst = _index_edges(links)
    is_origin = links["radius"].is_valid().to_numpy()
    origins, first_edge_idx = np.unique(src[is_origin], return_index=True)
    radii = links["radius"].drop_null().to_numpy()[first_edge_idx]

    # Process origins in blocks, because a single iteration may relax every edge for every origin.
    num_blocks = 1 + len(origins) * len(links) // _CANDIDATES_PER_PASS
    for block_origins, block_radii in zip(
        np.array_split(origins, num_blocks), np.array_split(radii, num_blocks)
    ):
        best_cost, hops, predecessors = _bellman_ford(
            len(nodes), src, dst, links["cost"].to_numpy(), block_origins, block_radii
        )
        reached = np.flatnonzero(hops)
        origin, node = np.divmod(reached, len(nodes))
        paths = [
            nodes[block_origins[origin]],
            nodes[node],
            best_cost[reached],
            hops[reached],
            nodes[predecessors[reached]],
        ]
        yield pa.record_batch(
            paths, names=["origin", "node", "cost", "hops", "previous"]
        )


def expected_visits(
    links: pa.Table, damping: float, tolerance: float, steps_per_check: int
) -> pa.Table:
    """Compute expected visits within one component by power iteration; see `fareline.operators.pagerank`."""
    nodes, src, dst = _index_edges(links)
    weight = links["weight"].to_numpy()
    transition_prob = damping * weight / np.bincount(src, weight)[src]
    visits = np.ones(len(nodes))
    previous_visits = -np.inf
    while (visits - previous_visits).max() > tolerance:
        previous_visits = visits
        for _ in range(steps_per_check):
            visits = 1 + np.bincount(dst, visits[src] * transition_prob, len(nodes))
    return pa.table({"node": nodes, "visits": visits})


def refused_claimants(claims: pa.Table) -> pa.Table:
    """Allocate items in ascending claimant order and return the claimants rejected because an item was taken."""
    allocated, rejected = set(), []
    requests = (
        claims.group_by("claimant").aggregate([("item", "list")]).sort_by("claimant")
    )
    for claimant, items in zip(
        requests["claimant"].to_pylist(), requests["item_list"].to_pylist()
    ):
        if allocated.isdisjoint(items):
            allocated.update(items)
        else:
            rejected.append(claimant)
    return pa.table({"claimant": pa.array(rejected, claims["claimant"].type)})
