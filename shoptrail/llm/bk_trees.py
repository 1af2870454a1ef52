"""BK-trees for Hamming distance search over 64-bit values, built and traversed breadth-first."""

from dataclasses import dataclass

import numpy as np

from shoptrail.operators.graphs import union_components

BITS = 64

# Each node has one child slot per distance from 0 to 64.
_NUM_DISTANCES = BITS + 1

# Probes are batched to keep the search frontier within this many nodes.
_MAX_VISITS = 1 << 21

# Keep the first batch small, since subtrees cannot be pruned until some components are known.
_INITIAL_PROBES = 32


@dataclass(frozen=True)
class Forest:
    """One BK-tree per key, stored in three parallel arrays indexed by node.

    Each edge is labelled with the distance from the parent to every value in the child's subtree.
    `edges` holds `parent * 65 + distance`, or -1 for a root. Nodes are numbered in level order, so `edges`
    is sorted and the children within a distance range are contiguous. Roots are sorted by key.
    """

    keys: np.ndarray
    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray) -> "Forest":
        """Build one tree per key from `values`, which must be non-empty. Duplicates within a tree share a node."""
        pending = np.arange(len(values))
        slots = keys
        num_nodes = 0
        levels, edges = [], []
        while len(pending):
            unique_slots, first_idx, node_idx = np.unique(
                slots, return_index=True, return_inverse=True
            )
            levels.append(pending[first_idx])
            edges.append(unique_slots if num_nodes else np.full(len(unique_slots), -1))
            distance = hamming(values[pending], values[levels[-1]][node_idx])
            pending = pending[distance > 0]
            slots = ((num_nodes + node_idx) * _NUM_DISTANCES + distance)[distance > 0]
            num_nodes += len(unique_slots)
        order = np.concatenate(levels)
        return cls(keys[order], values[order], np.concatenate(edges))

    def link(
        self, keys: np.ndarray, values: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search for each value in its key's tree and return edges with the same connected components as the matches.

        Each value is linked at most once, to its component's minimum. Subtrees already contained in a
        probe's component are pruned, which avoids pairwise comparisons in large near-duplicate clusters.
        """
        unique_values, value_ids = np.unique(
            np.concatenate([self.values, values]), return_inverse=True
        )
        node_value_ids, probe_value_ids = np.split(value_ids, [len(self.values)])
        components = np.arange(len(unique_values))
        root_keys = self.keys[self.edges < 0]
        valid_probes = np.flatnonzero(np.isin(keys, root_keys))
        batch_size = max(_MAX_VISITS // len(self.values), 1)
        for probes in np.split(
            valid_probes, range(_INITIAL_PROBES, len(valid_probes), batch_size)
        ):
            nodes = np.searchsorted(root_keys, keys[probes])
            is_mixed = self._mixed(components[node_value_ids])
            while len(probes):
                distance = hamming(values[probes], self.values[nodes])
                union_components(
                    components,
                    probe_value_ids[probes[distance <= radius]],
                    node_value_ids[nodes[distance <= radius]],
                )
                should_descend = is_mixed[nodes] | (
                    components[probe_value_ids[probes]]
                    != components[node_value_ids[nodes]]
                )
                counts, nodes = self._children(
                    nodes[should_descend], distance[should_descend], radius
                )
                probes = np.repeat(probes[should_descend], counts)
        is_linked = components != np.arange(len(unique_values))
        return unique_values[is_linked], unique_values[components[is_linked]]

    def _children(
        self, nodes: np.ndarray, distance: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-node counts and indices of children whose edge label is within `radius` of the probe's `distance`.

        By the triangle inequality, no other child's subtree can contain a match.
        """
        starts = np.searchsorted(
            self.edges, nodes * _NUM_DISTANCES + np.maximum(distance - radius, 0)
        )
        counts = (
            np.searchsorted(
                self.edges,
                nodes * _NUM_DISTANCES + np.minimum(distance + radius, BITS),
                "right",
            )
            - starts
        )
        return counts, np.arange(counts.sum()) + np.repeat(
            starts + counts - counts.cumsum(), counts
        )

    def _mixed(self, components: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes whose subtree spans more than one component."""
        parents = self.edges // _NUM_DISTANCES
        is_mixed = np.zeros(len(components), bool)
        ancestors = parents[components != components[parents]]
        while len(ancestors := ancestors[ancestors >= 0]):
            is_mixed[ancestors] = True
            ancestors = parents[ancestors]
        return is_mixed


def hamming(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between signed 64-bit values."""
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)
