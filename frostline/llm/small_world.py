"""A hierarchical navigable small world (HNSW) index (Malkov and Yashunin, 2018) for one shard.

Node ids are assigned from the highest level down, so layer ``l`` holds the first
``layer_sizes[l]`` nodes and node 0 is the entry point. Each layer is a matrix of neighbour ids,
padded with -1. Searches and insertions run in batches so that the work stays vectorized in NumPy.
"""

from dataclasses import dataclass

import numpy as np

from frostline.llm.arrays import sizes_to_offsets, mark_run_starts

_BATCH_SIZE = 256
_EXPANDED_PER_STEP = 4
_FLOATS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class Graph:
    """An HNSW graph: the indexed vectors and each layer's adjacency lists, bottom layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, ef: int) -> "Graph":
        """Build a graph from distinct vectors, which must be in random order. Each node links to
        ``degree`` of its ``ef`` nearest candidates, and may reach twice that degree in layer 0.
        """
        sizes = [len(vectors)]
        while sizes[-1] >= degree:
            sizes.append(sizes[-1] // degree)
        graph = cls.from_flat(vectors, sizes, degree, None)
        start = 1
        while start < len(vectors):
            level = sum(size > start for size in sizes) - 1
            # Nodes in a batch cannot link to each other, so keep it small relative to the graph.
            batch = np.arange(
                start, min(start + 1 + start // 8, start + _BATCH_SIZE, sizes[level])
            )
            graph._insert(batch, level, degree, ef)
            start += len(batch)
        return graph

    @classmethod
    def from_flat(
        cls,
        vectors: np.ndarray,
        layer_sizes: list[int],
        degree: int,
        flat: np.ndarray | None,
    ) -> "Graph":
        """Create a graph from flattened adjacency lists, or with no edges if ``flat`` is None."""
        widths = np.array([2 * degree] + [degree] * (len(layer_sizes) - 1))
        offsets = sizes_to_offsets(widths * layer_sizes)
        flat = np.full(offsets[-1], -1, np.int32) if flat is None else flat
        layers = zip(np.split(flat, offsets[1:-1]), widths)
        return cls(vectors, [layer.reshape(-1, width) for layer, width in layers])

    @property
    def flat(self) -> np.ndarray:
        """The adjacency lists of all layers, flattened into one array."""
        return np.concatenate([layer.reshape(-1) for layer in self.layers])

    def search(self, queries: np.ndarray, ef: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``ef`` approximate nearest neighbours, nearest first and padded with
        -1, and their squared distances."""
        results = []
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE]
            results.append(
                self._search_layer(self.layers[0], batch, self._descend(batch, 0), ef)
            )
        return tuple(np.concatenate(arrays) for arrays in zip(*results))

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        """Find each query's entry point at ``level`` by greedy search of the layers above it."""
        entry_points = np.zeros(len(queries), np.int32)
        for layer in self.layers[:level:-1]:
            entry_points = self._search_layer(layer, queries, entry_points, 1)[0][:, 0]
        return entry_points

    def _search_layer(
        self, layer: np.ndarray, queries: np.ndarray, entry_points: np.ndarray, ef: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search, nearest nodes first, until the best ``ef`` have all been expanded."""
        active = np.arange(len(queries))
        width = layer.shape[1]
        beam = np.full((len(queries), ef), -1, np.int32)
        beam_dists = np.full(beam.shape, np.inf)
        is_open = np.zeros(beam.shape, bool)
        beam[:, 0], is_open[:, 0] = entry_points, True
        beam_dists[:, 0] = _squared_distances(
            self.vectors, entry_points, queries, active
        )
        # The -1 padding indexes the extra last column, so it always counts as visited.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, -1] = visited[active, entry_points] = True
        while len(active):
            steps = min(ef, _EXPANDED_PER_STEP)
            candidates = np.full((len(active), steps, width), -1, np.int32)
            for step in range(steps):
                column = is_open[active].argmax(axis=1)
                rows = np.flatnonzero(is_open[active, column])
                query, column = active[rows], column[rows]
                is_open[query, column] = False
                neighbours = layer[beam[query, column]]
                candidates[rows, step] = np.where(
                    visited[query[:, None], neighbours], -1, neighbours
                )
                visited[query[:, None], neighbours] = True
            candidates = candidates.reshape(len(active), -1)
            is_new = candidates >= 0
            dists = np.full(candidates.shape, np.inf)
            query_ids = active[np.nonzero(is_new)[0]]
            dists[is_new] = _squared_distances(
                self.vectors, candidates[is_new], queries, query_ids
            )
            dists[dists >= beam_dists[active, -1:]] = np.inf
            dists = np.hstack([beam_dists[active], dists])
            best = np.argsort(dists, axis=1, kind="stable")[:, :ef]
            beam_dists[active] = np.take_along_axis(dists, best, 1)
            beam[active] = np.take_along_axis(
                np.hstack([beam[active], candidates]), best, 1
            )
            is_open[active] = np.take_along_axis(
                np.hstack([is_open[active], is_new]), best, 1
            )
            active = active[is_open[active].any(axis=1)]
        return beam, beam_dists

    def _insert(self, nodes: np.ndarray, level: int, degree: int, ef: int) -> None:
        queries = self.vectors[nodes]
        entry_points = self._descend(queries, level)
        for layer in self.layers[level::-1]:
            candidates, _ = self._search_layer(layer, queries, entry_points, ef)
            entry_points = candidates[:, 0]
            layer[nodes, :degree] = neighbours = self._choose(nodes, candidates, degree)
            self._link_back(layer, neighbours.reshape(-1), np.repeat(nodes, degree))

    def _link_back(
        self, layer: np.ndarray, targets: np.ndarray, sources: np.ndarray
    ) -> None:
        """Add reverse edges from targets to sources, and prune adjacency lists that overflow."""
        order = np.flatnonzero(targets >= 0)
        order = order[np.argsort(targets[order], kind="stable")]
        targets = targets[order]
        sources = sources[order]
        width = layer.shape[1]
        is_start = mark_run_starts(targets)
        row = np.cumsum(is_start) - 1
        starts = np.flatnonzero(is_start)
        targets = targets[is_start]
        slot = (
            (layer[targets] >= 0).sum(axis=1)[row] + np.arange(len(row)) - starts[row]
        )
        adjacency = np.full((len(targets), max(width, slot.max() + 1)), -1, np.int32)
        adjacency[:, :width] = layer[targets]
        adjacency[row, slot] = sources
        layer[targets] = adjacency[:, :width]
        degrees = (adjacency >= 0).sum(axis=1)
        # Most overflows are small. Prune those separately to avoid padding to the longest list.
        for low, high in ((width, width + 4), (width + 4, adjacency.shape[1])):
            rows = np.flatnonzero((degrees > low) & (degrees <= high))
            if len(rows):
                layer[targets[rows]] = self._choose(
                    targets[rows], adjacency[rows, :high], width
                )

    def _choose(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int
    ) -> np.ndarray:
        """Select neighbours with the HNSW heuristic: nearest first, take each candidate that is
        closer to the node than to any neighbour already selected. These edges connect dense
        clusters to the rest of the graph. The nearest pruned candidates fill any unused slots.
        """
        neighbours = np.full((len(nodes), degree), -1, np.int32)
        width = candidates.shape[1]
        batch_size = max(
            1, _FLOATS_PER_BATCH // (width * max(width, self.vectors.shape[1]))
        )
        for start in range(0, len(nodes), batch_size):
            rows = slice(start, start + batch_size)
            diffs = self.vectors[candidates[rows]] - self.vectors[nodes[rows], None]
            dot_products = diffs @ diffs.transpose(0, 2, 1)
            dists = np.where(
                candidates[rows] >= 0, np.einsum("nii->ni", dot_products), np.inf
            )
            # By the cosine rule, this is true where candidate j is closer to i than to the node.
            dominates = 2 * dot_products > dists[:, :, None]
            order = np.argsort(dists, axis=1, kind="stable")
            row_idx = np.arange(len(dists))
            is_dominated = candidates[rows] < 0
            pruned = np.zeros(dists.shape, np.int8)
            for rank, candidate in enumerate(order.T):
                pruned[:, rank] = skip = is_dominated[row_idx, candidate]
                is_dominated |= dominates[row_idx, candidate] & ~skip[:, None]
            best = np.argsort(pruned, axis=1, kind="stable")[:, :degree]
            selected = np.take_along_axis(
                candidates[rows], np.take_along_axis(order, best, 1), 1
            )
            neighbours[rows, : selected.shape[1]] = selected
        return neighbours


def _squared_distances(
    vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray, query_ids: np.ndarray
) -> np.ndarray:
    dists = np.empty(len(nodes))
    batch_size = max(1, (1 << 15) // vectors.shape[1])
    for start in range(0, len(nodes), batch_size):
        pairs = slice(start, start + batch_size)
        diffs = vectors.take(nodes[pairs], axis=0)
        diffs -= queries.take(query_ids[pairs], axis=0)
        dists[pairs] = np.einsum("ij,ij->i", diffs, diffs)
    # Clamp to a finite value, because infinity marks an empty beam slot.
    return np.minimum(dists, np.finfo(float).max)
