"""Burkhard-Keller trees (BK-trees) over 64-bit fingerprints, with build and search vectorised per tree level.

A tree is stored as two arrays so that it fits in a table row: the fingerprints, root first, and each node's incoming
edge, encoded as its parent's index times `_N_DISTANCES` plus its Hamming distance from that parent.
"""

import numpy as np

from fleetlens.llm.simhash import BITS, hamming_distance

_N_DISTANCES = BITS + 1
_NO_NODE = -1


def build(fingerprints: np.ndarray) -> np.ndarray:
    """Return the edges of the tree built by inserting `fingerprints` in order. The fingerprints must be distinct."""
    edges = np.full(len(fingerprints), _NO_NODE)
    pending = np.arange(1, len(fingerprints))
    parents = np.zeros_like(pending)
    while len(pending):
        candidate_edges = parents * _N_DISTANCES + hamming_distance(
            fingerprints[pending], fingerprints[parents]
        )
        unique_edges, first_idx, inverse_idx = np.unique(
            candidate_edges, return_index=True, return_inverse=True
        )
        edges[pending[first_idx]] = unique_edges
        parents = np.delete(pending[first_idx][inverse_idx], first_idx)
        pending = np.delete(pending, first_idx)
    return edges


def search(
    fingerprints: np.ndarray, edges: np.ndarray, queries: np.ndarray, radius: int
) -> np.ndarray:
    """Return a 2 x N array of query and fingerprint indexes for all pairs within Hamming distance `radius`.

    At a node at distance d, the triangle inequality prunes all edges outside d - radius to d + radius.
    """
    children = np.full(len(fingerprints) * _N_DISTANCES, _NO_NODE, np.int32)
    children[edges[1:]] = np.arange(1, len(fingerprints))
    children = np.pad(
        children.reshape(-1, _N_DISTANCES),
        ((0, 0), (radius, radius)),
        constant_values=_NO_NODE,
    )
    child_windows = np.lib.stride_tricks.sliding_window_view(
        children, 2 * radius + 1, axis=1
    )

    matches = []
    query_idx = np.arange(len(queries))
    node_idx = np.zeros(len(queries), np.int32)
    while len(query_idx):
        distance = hamming_distance(queries[query_idx], fingerprints[node_idx])
        is_match = distance <= radius
        matches.append((query_idx[is_match], node_idx[is_match]))
        candidates = child_windows[node_idx, distance]
        row, edge = np.nonzero(candidates != _NO_NODE)
        query_idx = query_idx[row]
        node_idx = candidates[row, edge]
    return np.concatenate(matches, axis=1)
