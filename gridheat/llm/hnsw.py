"""A per-shard hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018), stored in flat arrays.

Traversal is vectorised across a batch of queries, so each step is a few array operations rather than a Python loop.
"""

from dataclasses import dataclass

import numpy as np

from gridheat.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_lengths,
    run_starts,
)

EMPTY = -1
SEARCH_BATCH_SIZE = 512

# A beam entry packs a distance, a node id and an "expanded" bit, so that entries sort by distance.
_NO_ENTRY = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class Graph:
    """An HNSW index over unit `vectors`. Nodes are ordered by descending level, so node 0 is the entry point.

    The adjacency list of node i is `neighbours[bounds[i]:bounds[i + 1]]`: `2 * degree` slots for the base layer,
    then `degree` slots for each upper layer.
    """

    vectors: np.ndarray
    neighbours: np.ndarray
    bounds: np.ndarray
    degree: int

    @classmethod
    def build(
        cls, vectors: np.ndarray, levels: np.ndarray, degree: int, beam: int
    ) -> "Graph":
        """Build the graph in batches that are small relative to its current size. `levels` must be descending."""
        offsets = lengths_to_offsets((levels + 2) * degree)
        graph = cls(vectors, np.full(offsets[-1], EMPTY, np.int32), offsets, degree)
        n_inserted = 1
        while n_inserted < len(vectors):
            nodes = np.arange(
                n_inserted,
                min(
                    n_inserted + min(1 + n_inserted // 8, SEARCH_BATCH_SIZE),
                    len(vectors),
                ),
            )
            nodes = nodes[levels[nodes] == levels[n_inserted]]
            for layer, candidates in graph._descend(
                vectors[nodes], levels[n_inserted], beam
            ).items():
                graph._connect(nodes, graph._diverse(nodes, candidates, degree), layer)
            n_inserted += len(nodes)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the `beam` approximate nearest neighbours of each unit query vector, padded with `EMPTY`."""
        return self._descend(queries, 0, beam)[0]

    def _descend(
        self, queries: np.ndarray, level: int, beam: int
    ) -> dict[int, np.ndarray]:
        """Search greedily down to `level`, then return the beam search results for it and each layer below."""
        candidates_by_layer = {}
        entry_points = np.zeros((len(queries), 1), np.int32)
        for layer in range(self.bounds[1] // self.degree - 2, -1, -1):
            entry_points = self._search_layer(
                queries, entry_points, layer, beam if layer <= level else 1
            )
            if layer <= level:
                candidates_by_layer[layer] = entry_points
        return candidates_by_layer

    def _search_layer(
        self, queries: np.ndarray, entry_points: np.ndarray, layer: int, beam_width: int
    ) -> np.ndarray:
        """Run beam search on one layer, expanding each beam's nearest unexpanded node until none remain."""
        beams = np.full((len(queries), beam_width), _NO_ENTRY)
        visited = np.zeros((len(queries), len(self.vectors) + 1), bool)
        visited[:, EMPTY] = True
        active = np.arange(len(queries))
        frontier = entry_points
        while len(active):
            unvisited = ~visited[active[:, None], frontier]
            query_ids = np.repeat(active, unvisited.sum(axis=1))
            node_ids = frontier[unvisited]
            visited[query_ids, node_ids] = True
            diffs = self.vectors.take(node_ids, axis=0) - queries.take(
                query_ids, axis=0
            )
            sq_distances = (
                np.einsum("ij,ij->i", diffs, diffs).view(np.uint32).astype(np.uint64)
            )
            new_entries = np.full(frontier.shape, _NO_ENTRY)
            new_entries[unvisited] = (
                sq_distances << 32 | node_ids.astype(np.uint64) << 1
            )
            merged = np.sort(np.hstack([beams[active], new_entries]), axis=1)[
                :, :beam_width
            ]
            nearest_unexpanded = (np.arange(len(active)), (merged & 1).argmin(axis=1))
            selected = merged[nearest_unexpanded]
            merged[nearest_unexpanded] |= 1
            beams[active] = merged
            can_expand = selected & 1 == 0
            active = active[can_expand]
            frontier = self.neighbours[
                self._slots(_decode_node_ids(selected[can_expand]), layer)
            ]
        return _decode_node_ids(beams)

    def _slots(self, nodes: np.ndarray, layer: int) -> np.ndarray:
        layer_offset = (layer + 1) * self.degree if layer else 0
        return self.bounds[nodes, None] + np.arange(
            layer_offset, (layer + 2) * self.degree
        )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, n_links: int
    ) -> np.ndarray:
        """Select neighbours with the HNSW diversity heuristic.

        Candidates closer to the node than to any selected neighbour come first; pruned ones fill the remaining slots.
        """
        diffs = self.vectors[candidates] - self.vectors[nodes, None]
        sq_distances = np.where(
            candidates == EMPTY, np.inf, np.einsum("ijk,ijk->ij", diffs, diffs)
        )
        by_distance = np.arange(len(nodes))[:, None], sq_distances.argsort(axis=1)
        candidates = candidates[by_distance]
        diffs = diffs[by_distance]
        sq_distances = sq_distances[by_distance]
        occludes = 2 * diffs @ diffs.transpose(0, 2, 1) > sq_distances[:, :, None]
        pruned = candidates == EMPTY
        for i in range(candidates.shape[1] - 1):
            pruned[:, i + 1 :] |= occludes[:, i, i + 1 :] & ~pruned[:, i, None]
        return np.take_along_axis(
            candidates, pruned.argsort(axis=1, kind="stable")[:, :n_links], axis=1
        )

    def _connect(self, nodes: np.ndarray, links: np.ndarray, layer: int) -> None:
        """Add bidirectional links for new nodes, pruning any adjacency list that overflows."""
        self.neighbours[self._slots(nodes, layer)[:, : links.shape[1]]] = links
        row, column = np.nonzero(links != EMPTY)
        order = np.lexsort((column, links[row, column]))
        sources = nodes[row[order]]
        targets = links[row, column][order]
        start_mask = run_starts(targets)
        rank_in_target = concat_ranges(0, run_lengths(start_mask))
        reverse_links = np.full(
            (start_mask.sum(), rank_in_target.max() + 1), EMPTY, np.int32
        )
        reverse_links[np.cumsum(start_mask) - 1, rank_in_target] = sources

        unique_targets = targets[start_mask]
        slots = self._slots(unique_targets, layer)
        n_slots = slots.shape[1]
        candidates = -np.sort(
            -np.hstack([self.neighbours[slots], reverse_links[:, : self.degree]]),
            axis=1,
        )
        overflows = candidates[:, n_slots] != EMPTY
        candidates[overflows, :n_slots] = self._diverse(
            unique_targets[overflows], candidates[overflows], n_slots
        )
        self.neighbours[slots] = candidates[:, :n_slots]


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1
