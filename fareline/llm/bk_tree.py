"""A BK-tree over 64-bit fingerprints, stored in two flat arrays (Burkhard and Keller, 1973).

Each edge is labelled with the Hamming distance between parent and child. Nodes are numbered in breadth-first order,
and `edges[node]` is `parent * 65 + distance`. That array is sorted, so a node's children within a given distance
range are contiguous.
"""

import numpy as np

from fareline.llm.arrays import concat_ranges

_NUM_DISTANCES = 65


def _distance(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count((one ^ other).view(np.uint64)).astype(np.int64)


def build_tree(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the node and edge arrays from one or more int64 fingerprints, one tree level per vectorized pass."""
    nodes = fingerprints.copy()
    edges = np.full(len(fingerprints), -1)
    pending = fingerprints[1:]
    parent = np.zeros(len(fingerprints) - 1, np.int64)
    num_nodes = 1
    while len(pending):
        edge_keys = parent * _NUM_DISTANCES + _distance(pending, nodes[parent])
        new_edges, first_idx, child = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        level = slice(num_nodes, num_nodes + len(new_edges))
        nodes[level], edges[level] = pending[first_idx], new_edges
        pending = np.delete(pending, first_idx)
        parent = np.delete(num_nodes + child, first_idx)
        num_nodes = level.stop
    return nodes, edges


def search_tree(
    nodes: np.ndarray, edges: np.ndarray, probes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into `probes` and `nodes` of every pair within Hamming distance `radius`.

    By the triangle inequality, a probe at distance d from a node need only follow the edges d - radius to d + radius.
    """
    child_offsets = np.bincount(
        edges + 1, minlength=len(nodes) * _NUM_DISTANCES + 1
    ).cumsum()
    probe_idx = np.arange(len(probes))
    node_idx = np.zeros(len(probes), np.int64)
    matches = [np.empty((2, 0), np.int64)]
    while len(probe_idx):
        distance = _distance(probes[probe_idx], nodes[node_idx])
        is_match = distance <= radius
        matches.append(np.stack([probe_idx[is_match], node_idx[is_match]]))
        starts = child_offsets[
            node_idx * _NUM_DISTANCES + np.maximum(distance - radius, 0)
        ]
        lengths = (
            child_offsets[
                node_idx * _NUM_DISTANCES
                + np.minimum(distance + radius + 1, _NUM_DISTANCES)
            ]
            - starts
        )
        probe_idx = np.repeat(probe_idx, lengths)
        node_idx = concat_ranges(starts, lengths)
    return tuple(np.concatenate(matches, axis=1))
