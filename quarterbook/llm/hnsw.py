"""Hierarchical navigable small-world (HNSW) index over one shard of unit vectors (Malkov and Yashunin, 2018).

Inserts and searches are batched so that they can be vectorised with NumPy. The vectors must be in random order,
since each layer holds the first ``1 / DEGREE`` of the layer below it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from quarterbook.llm.batches import lengths_to_offsets, concat_ranges

DEGREE = 16
FIRST_BEAM, BUILD_BEAM, WIDEST_BEAM = 16, 40, 512
NO_NODE = -1

_LOCKSTEP, _FRONTIER = 512, 2**14


@dataclass
class Graph:
    """HNSW graph. ``layers[0]`` has one ``NO_NODE``-padded adjacency list per vector; higher layers have fewer rows."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Graph":
        """Build the graph from the top layer down, initialising each layer with the links of the one above it."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > DEGREE:
            layer_sizes.append(layer_sizes[-1] // DEGREE)
        graph, n_inserted = cls(vectors, []), 1
        for size in reversed(layer_sizes):
            links = np.full((size, 2 * DEGREE), NO_NODE, np.int32)
            if graph.layers:
                links[:n_inserted] = graph.layers[0]
            graph.layers.insert(0, links)
            while n_inserted < size:
                new_nodes = np.arange(
                    n_inserted, min(size, n_inserted + min(n_inserted, _LOCKSTEP))
                )
                graph._insert(new_nodes)
                n_inserted += len(new_nodes)
        return graph

    def nearest(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam_width`` approximate nearest neighbours of each query, and their similarities."""
        entry_points = np.zeros(len(queries), np.int64)
        for links in reversed(self.layers[1:]):
            entry_points = self._search_layer(links, queries, entry_points, 1)[0][:, 0]
        return self._search_layer(self.layers[0], queries, entry_points, beam_width)

    def within(
        self, queries: np.ndarray, min_similarity: float, beam_width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of the distinct ``(query, node)`` pairs found at or above ``min_similarity``.

        Beam search locates each query's neighbourhood, then a flood fill follows links while they lead to matches,
        so the beam width does not cap the result count. Above ``WIDEST_BEAM``, a brute-force scan is cheaper.
        """
        for start in range(0, len(queries), _LOCKSTEP):
            batch = queries[start : start + _LOCKSTEP]
            matches = (
                self._scan(batch, min_similarity)
                if beam_width > WIDEST_BEAM
                else self._flood(batch, min_similarity, beam_width)
            )
            for query, node in matches:
                yield start + query, node

    def audited_beam(
        self, probes: np.ndarray, min_similarity: float, min_recall: float
    ) -> int:
        """Double the beam width until the probes' mean recall against brute force reaches ``min_recall``."""

        def count_hits(beam_width: int) -> np.ndarray:
            batch_counts = (
                np.bincount(probe, minlength=len(probes))
                for probe, _ in self.within(probes, min_similarity, beam_width)
            )
            return sum(batch_counts, np.zeros(len(probes)))

        beam_width, exact_hits = FIRST_BEAM, count_hits(WIDEST_BEAM + 1)
        while exact_hits.any() and np.mean(
            count_hits(beam_width)[exact_hits > 0] / exact_hits[exact_hits > 0]
        ) < min(min_recall, 1):
            beam_width *= 2
        return beam_width

    def _search_layer(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple:
        """Run a beam search on one layer, expanding each query's best unexpanded node until none remain."""
        active = np.arange(len(queries))
        nodes = np.full((len(active), beam_width), NO_NODE)
        similarity = np.full((len(active), beam_width), -np.inf, np.float32)
        nodes[:, 0], similarity[:, :1] = entry_points, self._similarity(
            queries, entry_points[:, None]
        )
        unexpanded = similarity.copy()
        visited = np.zeros((len(active), len(links) + 1), bool)
        visited[active, entry_points] = True
        while len(active):
            best = unexpanded[active].argmax(axis=1)
            unexpanded[active, best] = -np.inf
            neighbours = links[nodes[active, best]]
            neighbours[visited[active[:, None], neighbours]] = NO_NODE
            visited[active[:, None], neighbours] = True
            new_similarity = self._similarity(queries[active], neighbours)
            top_k = np.argpartition(
                np.hstack([similarity[active], new_similarity]), -beam_width, axis=1
            )[:, -beam_width:]
            for state, new_values in (
                (nodes, neighbours),
                (similarity, new_similarity),
                (unexpanded, new_similarity),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], new_values]), top_k, axis=1
                )
            active = active[unexpanded[active].max(axis=1) > -np.inf]
        return nodes, similarity

    def _flood(
        self, queries: np.ndarray, min_similarity: float, beam_width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        (offsets, neighbours), n_nodes = self._undirected, len(self.vectors)
        nodes, similarity = self.nearest(queries, beam_width)
        # Each pair is encoded as the integer ``query * n_nodes + node``.
        stack = [
            (np.arange(len(queries))[:, None] * n_nodes + nodes)[
                similarity >= min_similarity
            ]
        ]
        visited = np.zeros(len(queries) * n_nodes, bool)
        visited[stack[0]] = True
        while stack:
            query, node = np.divmod(stack.pop(), n_nodes)
            is_hit = (
                np.einsum("ij,ij->i", queries[query], self.vectors[node])
                >= min_similarity
            )
            query, node = query[is_hit], node[is_hit]
            yield query, node
            degree = offsets[node + 1] - offsets[node]
            frontier = (
                np.repeat(query * n_nodes, degree)
                + neighbours[concat_ranges(offsets[node], degree)]
            )
            frontier = np.unique(frontier[~visited[frontier]])
            visited[frontier] = True
            stack += [
                frontier[start : start + _FRONTIER]
                for start in range(0, len(frontier), _FRONTIER)
            ]

    def _scan(
        self, queries: np.ndarray, min_similarity: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        pairs = np.flatnonzero(queries @ self.vectors.T >= min_similarity)
        for start in range(0, len(pairs), _FRONTIER):
            yield np.divmod(pairs[start : start + _FRONTIER], len(self.vectors))

    def _insert(self, new_nodes: np.ndarray) -> None:
        """Link new nodes to the graph and to each other, then add reverse links from their neighbours."""
        links = self.layers[0]
        vectors = self.vectors[new_nodes]
        batch_neighbours = new_nodes[
            np.argsort(-vectors @ vectors.T, axis=1)[:, : DEGREE // 2]
        ]
        selected = self._diverse(
            new_nodes,
            np.hstack([self.nearest(vectors, BUILD_BEAM)[0], batch_neighbours]),
            DEGREE,
        )
        links[new_nodes, :DEGREE] = selected

        order = np.argsort(selected, axis=None, kind="stable")[
            np.count_nonzero(selected == NO_NODE) :
        ]
        targets, target_idx, counts = np.unique(
            selected.ravel()[order], return_inverse=True, return_counts=True
        )
        reverse_links = np.full((len(targets), min(counts.max(), DEGREE)), NO_NODE)
        reverse_links[target_idx, concat_ranges(0, counts) % DEGREE] = new_nodes[
            order // DEGREE
        ]
        merged = _mask_duplicates(np.hstack([links[targets], reverse_links]))
        links[targets] = merged[:, -2 * DEGREE :]
        overflow_rows = np.flatnonzero(merged[:, -2 * DEGREE - 1] != NO_NODE)
        for batch in np.array_split(overflow_rows, len(overflow_rows) // _LOCKSTEP + 1):
            links[targets[batch]] = self._diverse(
                targets[batch], merged[batch], 2 * DEGREE
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, n_neighbours: int
    ) -> np.ndarray:
        """Select ``n_neighbours`` per node using the HNSW diversity heuristic.

        Candidates closer to the node than to any already selected neighbour come first. Pruned ones fill the rest.
        """
        candidates = _mask_duplicates(
            np.where(candidates == nodes[:, None], NO_NODE, candidates)
        )
        similarity = self._similarity(self.vectors[nodes], candidates)
        order = np.argsort(-similarity, axis=1)
        candidates, similarity = (
            np.take_along_axis(values, order, axis=1)
            for values in (candidates, similarity)
        )
        vectors = self.vectors[candidates]
        occludes = vectors @ vectors.transpose(0, 2, 1) > similarity[:, None, :]
        is_pruned = candidates == NO_NODE
        for i in range(candidates.shape[1] - 1):
            is_pruned[:, i + 1 :] |= occludes[:, i, i + 1 :] & ~is_pruned[:, [i]]
        return np.take_along_axis(
            candidates,
            np.argsort(is_pruned, axis=1, kind="stable")[:, :n_neighbours],
            axis=1,
        )

    def _similarity(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.where(
            nodes == NO_NODE,
            -np.inf,
            (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0],
        )

    @cached_property
    def _undirected(self) -> tuple[np.ndarray, np.ndarray]:
        """The bottom layer as an undirected graph in CSR format: ``(offsets, neighbours)``."""
        source, slot = np.nonzero(self.layers[0] != NO_NODE)
        target = self.layers[0][source, slot]
        source, target = np.concatenate([source, target]), np.concatenate(
            [target, source]
        )
        return (
            lengths_to_offsets(np.bincount(source, minlength=len(self.vectors))),
            target[np.argsort(source, kind="stable")],
        )


def _mask_duplicates(nodes: np.ndarray) -> np.ndarray:
    """Sort each row and replace duplicates with ``NO_NODE``, which sorts to the front."""
    nodes = np.sort(nodes, axis=1)
    nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = NO_NODE
    return np.sort(nodes, axis=1)
