"""An array-backed hierarchical navigable small world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Nodes are numbered from the top layer down, so each layer holds a prefix of the node ids and stores its adjacency lists
as one matrix padded with ``NO_LINK``. Both insertion and search traverse the graph in vectorised batches.
"""

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import concat_ranges, offsets_to_row_indices, run_offsets

NO_LINK = -1
MAX_NODES = 2**23

# Each beam entry is packed into an integer key that sorts by distance: the high bits of the squared distance, the
# node id, and a flag in the lowest bit that is set once the node has been expanded.
_NODE_MASK = 2 * MAX_NODES - 1
_EMPTY_SLOT = np.iinfo(np.int64).max

_SEARCH_BATCH_SIZE = 512


@dataclass(frozen=True)
class SmallWorld:
    """HNSW index over distinct ``vectors``. ``layers`` holds the adjacency lists, bottom layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "SmallWorld":
        """Build the graph from already shuffled vectors. Each layer has ``1 / degree`` of the nodes below it."""
        layers = [np.full((len(vectors), 2 * degree), NO_LINK, np.int32)]
        size = len(vectors)
        while size := size // degree:
            layers.append(np.full((size, degree), NO_LINK, np.int32))
        graph, num_inserted = cls(vectors, layers), 1
        for level in reversed(range(len(layers))):
            while num_inserted < len(layers[level]):
                # Nodes in the same batch cannot link to each other, so keep batches small relative to the graph.
                end = min(
                    num_inserted + min(num_inserted // 8 + 1, _SEARCH_BATCH_SIZE),
                    len(layers[level]),
                )
                graph._insert(np.arange(num_inserted, end), level, degree, beam)
                num_inserted = end
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return ``beam`` approximate nearest neighbours per query, nearest first and padded with ``NO_LINK``."""
        results = []
        for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
            batch = queries[start : start + _SEARCH_BATCH_SIZE]
            results.append(
                self._search_layer(batch, self._entries(batch, 0), self.layers[0], beam)
            )
        return np.concatenate(results)

    def _entries(self, queries: np.ndarray, level: int) -> np.ndarray:
        """Find each query's entry point by greedy descent through the layers above ``level``."""
        entry_points = np.zeros(len(queries), np.int64)
        for links in self.layers[:level:-1]:
            entry_points = self._search_layer(queries, entry_points, links, 1)[:, 0]
        return entry_points

    def _search_layer(
        self,
        queries: np.ndarray,
        entry_points: np.ndarray,
        links: np.ndarray,
        width: int,
    ) -> np.ndarray:
        """Run beam search, expanding each query's nearest open node until its ``width`` nearest are all expanded."""
        active = np.arange(len(queries))
        # NO_LINK indexes the extra last column, a sentinel that is always marked as visited.
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[:, NO_LINK] = visited[active, entry_points] = True
        results = np.empty((len(queries), width), np.int64)
        beams = np.full((len(queries), width + links.shape[1]), _EMPTY_SLOT)
        beams[:, 0] = self._places(queries, entry_points)
        while len(active):
            rows = np.arange(len(active))
            nearest_open = (beams[:, :width] & 1).argmin(axis=1)
            keys = beams[rows, nearest_open]
            beams[rows, nearest_open] |= 1
            if (is_done := keys & 1 == 1).any():
                results[active[is_done]] = beams[is_done, :width]
                active = active[~is_done]
                beams = beams[~is_done]
                keys = keys[~is_done]

            neighbours = links[(keys & _NODE_MASK) >> 1]
            rows, columns = np.nonzero(~visited[active[:, None], neighbours])
            nodes = neighbours[rows, columns]
            visited[active[rows], nodes] = True
            beams[:, width:] = _EMPTY_SLOT
            beams[rows, width + columns] = self._places(
                queries.take(active[rows], axis=0), nodes
            )
            beams.sort(axis=1)
        return _unpack_node_ids(results)

    def _places(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        differences = self.vectors.take(nodes, axis=0)
        differences -= queries
        return (
            np.einsum("...d,...d->...", differences, differences).view(np.int64)
            & ~_NODE_MASK
            | nodes << 1
        )

    def _insert(self, nodes: np.ndarray, level: int, degree: int, beam: int) -> None:
        queries = self.vectors[nodes]
        entry_points = self._entries(queries, level)
        for links in self.layers[level::-1]:
            candidates = self._search_layer(
                queries, entry_points, links, max(beam, degree)
            )
            entry_points = candidates[:, 0]
            links[nodes, :degree] = self._diverse(nodes, candidates, degree)
            self._link_back(nodes, links)

    def _link_back(self, nodes: np.ndarray, links: np.ndarray) -> None:
        """Add reverse links to the new nodes, pruning any adjacency list that exceeds the maximum degree."""
        rows, columns = np.nonzero(links[nodes] != NO_LINK)
        sources = nodes[rows]
        targets = links[nodes[rows], columns]
        order = np.lexsort((self._places(self.vectors[targets], sources), targets))
        offsets = run_offsets(targets[order])
        max_degree = links.shape[1]
        affected = targets[order[offsets[:-1]]]
        ranks = concat_ranges(0, np.diff(offsets))

        new_links = np.full(
            (len(affected), min(ranks.max() + 1, max_degree)), NO_LINK, np.int32
        )
        new_links[
            offsets_to_row_indices(offsets)[ranks < max_degree],
            ranks[ranks < max_degree],
        ] = sources[order][ranks < max_degree]
        candidates = np.sort(np.hstack([links[affected], new_links]), axis=1)[:, ::-1]
        links[affected] = candidates[:, :max_degree]
        to_prune = np.flatnonzero(candidates[:, max_degree] != NO_LINK)
        for start in range(0, len(to_prune), _SEARCH_BATCH_SIZE):
            batch_idx = to_prune[start : start + _SEARCH_BATCH_SIZE]
            links[affected[batch_idx]] = self._diverse(
                affected[batch_idx], candidates[batch_idx], max_degree
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select ``count`` neighbours per node: those closer to it than to any already selected, then the nearest."""
        node_vectors = self.vectors[nodes, None]
        candidates = _unpack_node_ids(
            np.sort(
                np.where(
                    candidates == NO_LINK,
                    _EMPTY_SLOT,
                    self._places(node_vectors, candidates),
                )
            )
        )
        differences = self.vectors[candidates] - node_vectors
        dot_products = differences @ differences.transpose(0, 2, 1)
        occludes = 2 * dot_products > np.einsum("nii->ni", dot_products)[:, :, None]
        is_selected = candidates != NO_LINK
        for rank in range(candidates.shape[1] - 1):
            is_selected[:, rank + 1 :] &= ~(
                occludes[:, rank, rank + 1 :] & is_selected[:, rank, None]
            )
        return np.take_along_axis(
            candidates,
            np.argsort(~is_selected, axis=1, kind="stable")[:, :count],
            axis=1,
        )


def _unpack_node_ids(keys: np.ndarray) -> np.ndarray:
    return np.where(keys == _EMPTY_SLOT, NO_LINK, (keys & _NODE_MASK) >> 1)
