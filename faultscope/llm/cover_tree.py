"""Cover trees over integer vectors, and dual-tree maximum inner product search.

The trees are the simplified variant of Izbicki and Shelton (2015), with buckets as leaves. The search
follows Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014).
"""

import io
import math
from dataclasses import dataclass

import numpy as np

from faultscope.llm.batches import lengths_to_offsets, concat_ranges

# Covering radii shrink by this factor from parent to child. In high dimensions, the
# textbook factor of 2 would make nearly every point a child of the root.
SCALE_FACTOR = 1.2
LEAF_SIZE = 64

# Sentinel for any score at or below this value.
UNDERFLOW_SCORE = 1 - 2**63
OVERFLOW_MESSAGE = "a score among the best does not fit 64 bits: quantize more coarsely"

_POINT_BATCH_SIZE = 4096
_MAX_EXACT_DOUBLE_INT = 2.0**53
_ROUNDING_TOLERANCE = 1e-6
_NO_SCORE = np.iinfo(np.int64).min


@dataclass(frozen=True, eq=False)
class CoverTree:
    """Array-backed cover tree with nodes in breadth-first order and each node's points contiguous."""

    ids: np.ndarray
    points: np.ndarray
    centres: np.ndarray  # per node: index of its centre point
    radii: np.ndarray  # per node: distance from the centre to its furthest point
    spans: np.ndarray  # per node: [start, stop) range of its points
    first_child: (
        np.ndarray
    )  # n_nodes + 1 offsets: a node's children end where the next node's start

    @classmethod
    def build(
        cls, ids: np.ndarray, points: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> "CoverTree":
        """Build a tree from a non-empty array of points."""
        float_points = points.astype(float)
        order = np.arange(len(points))
        nodes = [(0, 0, len(points))]
        radii = []
        first_child = [1]
        while len(radii) < len(nodes):
            centre, start, stop = nodes[len(radii)]
            members = order[start:stop].copy()
            centred_points = float_points[members] - float_points[centre]
            radii.append(np.linalg.norm(centred_points, axis=1).max())
            if len(members) > leaf_size and radii[-1] > 0:
                new_centres, nearest = _net(centred_points, radii[-1] / SCALE_FACTOR)
                order[start:stop] = members[nearest.argsort(kind="stable")]
                offsets = start + lengths_to_offsets(np.bincount(nearest))
                nodes += zip(
                    [centre, *members[new_centres]],
                    offsets[:-1],
                    offsets[1:],
                    strict=True,
                )
            first_child.append(len(nodes))
        node_table = np.array(nodes)
        min_dtype = np.min_scalar_type(
            ~int(max(points.max(initial=0), ~points.min(initial=0)))
        )
        return cls(
            ids=ids[order],
            points=points[order].astype(min_dtype),
            centres=order.argsort()[node_table[:, 0]],
            radii=np.array(radii),
            spans=node_table[:, 1:],
            first_child=np.array(first_child),
        )

    @classmethod
    def from_bytes(cls, serialized: bytes) -> "CoverTree":
        """Deserialize a tree written by :meth:`to_bytes`."""
        return cls(**np.load(io.BytesIO(serialized)))

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of the children of ``nodes``."""
        return concat_ranges(self.first_child[nodes], self.first_child[nodes + 1])


class DualTreeSearch:
    """Find the top ``k`` points for each query by score, breaking ties by lowest id.

    The centres and covering radii of a query node and a data node give an upper bound on any score
    between their points. The pair is pruned if that bound is below the lowest k-th score in the
    query node. ``scored`` counts the point pairs that were not pruned. ``kth_scores`` holds lower
    bounds already known for each query from other data; scores below them are not reported.
    """

    def __init__(
        self,
        queries: CoverTree,
        data: CoverTree,
        k: int,
        skip_own_id: bool,
        kth_scores: np.ndarray | int = _NO_SCORE,
    ) -> None:
        self.scored = 0
        self.kth_scores = np.full(len(queries.ids), kth_scores)
        self._queries = queries
        self._data = data
        self._k = k
        self._skip_own_id = skip_own_id
        self._width = min(queries.points.shape[1], data.points.shape[1])
        matrices = [
            tree.points[:, : self._width].astype(float) for tree in (queries, data)
        ]
        self._query_points, self._points = matrices
        self._query_norms, self._norms = (
            np.linalg.norm(matrix, axis=1) for matrix in matrices
        )

    def run(self) -> np.ndarray:
        """Run the search and return a 3 x n array of query ids, point ids and scores."""
        self._seed_kth_scores()
        results = [np.zeros((3, 0), np.int64)]
        stack = [(0, np.array([0]))]
        while stack:
            query_node, data_nodes = stack.pop()
            children = self._queries.children(np.array([query_node]))
            data_nodes = self._narrow(
                query_node,
                data_nodes,
                self._queries.radii[query_node] if len(children) else 0,
            )
            stack += [(child, data_nodes) for child in children]
            if not len(children):
                data_nodes = data_nodes[
                    np.argsort(-self._bounds(query_node, data_nodes))
                ]
                results += [
                    self._score_leaves(query_node, batch, data_nodes)
                    for batch in self._members(query_node)
                ]
        query_indices, point_ids, scores = np.concatenate(results, axis=1)
        return np.stack((self._queries.ids[query_indices], point_ids, scores))

    def may_reach(self, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a mask of the given balls that may contain a point reaching any query's k-th score."""
        queries, centres = _pad_to_same_width(self._queries.points, centres)
        is_candidate = np.zeros(len(centres), bool)
        stack = [(0, np.arange(len(centres)))]
        while stack:
            query_node, balls = stack.pop()
            balls, members = balls[~is_candidate[balls]], slice(
                *self._queries.spans[query_node]
            )
            centre = queries[self._queries.centres[query_node]]
            query_radius = self._queries.radii[query_node]
            bounds = _score_upper_bounds(
                centre, query_radius, centres[balls], radii[balls]
            )
            if not len(balls := balls[bounds >= self.kth_scores[members].min()]):
                continue
            children = self._queries.children(np.array([query_node]))
            stack += [(child, balls) for child in children]
            if not len(children):
                bounds = _score_upper_bounds(
                    queries[members], 0, centres[balls], radii[balls]
                )
                is_candidate[balls] = (bounds >= self.kth_scores[members, None]).any(
                    axis=0
                )
        return is_candidate

    def _seed_kth_scores(self) -> None:
        """Score each query leaf against its best candidate points so that pruning starts early."""
        data_leaves = np.flatnonzero(np.diff(self._data.first_child) == 0)
        centres = self._points[self._data.centres[data_leaves]]
        n_candidates = 2 * (self._k + LEAF_SIZE)
        for query_node in np.flatnonzero(np.diff(self._queries.first_child) == 0):
            centre_scores = (
                centres @ self._query_points[self._queries.centres[query_node]]
            )
            points = concat_ranges(
                *self._data.spans[
                    data_leaves[np.argsort(-centre_scores)[:n_candidates]]
                ].T
            )
            for batch in self._members(query_node):
                self._improve(batch, points[:n_candidates], np.zeros((3, 0), np.int64))

    def _members(self, query_node: int) -> list[np.ndarray]:
        """Return a leaf's query indices in batches, since a leaf of duplicate vectors is unbounded."""
        start, stop = self._queries.spans[query_node]
        return [
            np.arange(i, min(i + LEAF_SIZE, stop))
            for i in range(start, stop, LEAF_SIZE)
        ]

    def _bounds(self, query_node: int, data_nodes: np.ndarray) -> np.ndarray:
        query = self._query_points[self._queries.centres[query_node]]
        query_radius = self._queries.radii[query_node]
        centres = self._data.centres[data_nodes]
        radii = self._data.radii[data_nodes]
        return _score_upper_bounds(
            query, query_radius, self._points[centres], radii, self._norms[centres]
        )

    def _narrow(
        self, query_node: int, data_nodes: np.ndarray, max_radius: float
    ) -> np.ndarray:
        """Prune data nodes for a query node, expanding those whose radius exceeds ``max_radius``."""
        min_kth_score = self.kth_scores[slice(*self._queries.spans[query_node])].min()
        candidates = [data_nodes[:0]]
        while len(data_nodes):
            data_nodes = data_nodes[
                self._bounds(query_node, data_nodes) >= min_kth_score
            ]
            has_children = (
                self._data.first_child[data_nodes + 1]
                > self._data.first_child[data_nodes]
            )
            should_expand = has_children & (self._data.radii[data_nodes] > max_radius)
            candidates.append(data_nodes[~should_expand])
            data_nodes = self._data.children(data_nodes[should_expand])
        return np.concatenate(candidates)

    def _score_leaves(
        self, query_node: int, queries: np.ndarray, leaves: np.ndarray
    ) -> np.ndarray:
        """Score ``leaves``, presorted by descending upper bound, until the rest can be pruned."""
        starts, stops = self._data.spans[leaves].T
        points = concat_ranges(starts, stops)
        bounds = self._bounds(query_node, leaves).repeat(stops - starts)
        top_k = np.zeros((3, 0), np.int64)
        for start in range(0, len(points), _POINT_BATCH_SIZE):
            batch = slice(start, start + _POINT_BATCH_SIZE)
            candidates = points[batch][bounds[batch] >= self.kth_scores[queries].min()]
            if not len(candidates):
                break
            top_k = self._improve(queries, candidates, top_k)
        return top_k

    def _improve(
        self, queries: np.ndarray, points: np.ndarray, top_k: np.ndarray
    ) -> np.ndarray:
        """Merge the scores of ``points`` into the queries' ``top_k`` and update their k-th scores."""
        scores = self._scores(queries, points)
        self.scored += scores.size
        rows, columns = np.nonzero(scores >= self.kth_scores[queries, None])
        hits = np.stack(
            (queries[rows], self._data.ids[points[columns]], scores[rows, columns])
        )
        if self._skip_own_id:
            hits = hits[:, self._queries.ids[hits[0]] != hits[1]]
        hits = np.concatenate((top_k, hits), axis=1)
        hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
        ranks = np.arange(hits.shape[1]) - hits[0].searchsorted(hits[0])
        query, _, score = hits[:, ranks == self._k - 1]
        self.kth_scores[query] = np.maximum(self.kth_scores[query], score)
        return hits[:, ranks < self._k]

    def _scores(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Compute exact inner products, using doubles when lossless and wider integers otherwise."""
        query_norms = self._query_norms[queries]
        norms = self._norms[points]
        if query_norms.max() * norms.max() < _MAX_EXACT_DOUBLE_INT:
            return (self._query_points[queries] @ self._points[points].T).astype(
                np.int64
            )
        left = self._queries.points[queries, : self._width].astype(np.int64)
        right = self._data.points[points, : self._width].astype(np.int64)
        scores = left @ right.T
        for row, column in np.argwhere(np.outer(query_norms, norms) >= 2.0**62):
            is_self_match = (
                self._queries.ids[queries[row]] == self._data.ids[points[column]]
            )
            if not (is_self_match and self._skip_own_id):
                score = math.sumprod(left[row].tolist(), right[column].tolist())
                if score >= 2**63:
                    raise OverflowError(OVERFLOW_MESSAGE)
                scores[row, column] = max(score, UNDERFLOW_SCORE)
        return scores


def select_top_centres(points: np.ndarray, max_centres: int) -> np.ndarray:
    """Select up to ``max_centres`` by farthest-first traversal, ordered so nearby ones are adjacent."""
    if not len(points):
        return np.zeros((1, 0), np.int64)
    new_centres, _ = _net(points.astype(float) - points[0], 0.5, max_centres - 1)
    centres = points[[0, *new_centres]]
    return CoverTree.build(np.arange(len(centres)), centres, leaf_size=1).points


def find_nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the distance to it."""
    points, centres = _pad_to_same_width(points, centres)
    sq_norms = np.einsum("ij,ij->i", centres, centres)
    batches = np.array_split(points, len(points) // _POINT_BATCH_SIZE + 1)
    nearest = np.concatenate(
        [(sq_norms - 2 * batch @ centres.T).argmin(axis=1) for batch in batches]
    )
    return nearest, np.linalg.norm(points - centres[nearest], axis=1)


def _pad_to_same_width(*matrices: np.ndarray) -> list[np.ndarray]:
    width = max(matrix.shape[1] for matrix in matrices)
    return [
        np.pad(matrix.astype(float), [(0, 0), (0, width - matrix.shape[1])])
        for matrix in matrices
    ]


def _score_upper_bounds(
    queries: np.ndarray,
    query_radius: float,
    centres: np.ndarray,
    radii: np.ndarray,
    norms: np.ndarray | None = None,
) -> np.ndarray:
    """Upper-bound inner products of vectors within ``query_radius`` of each query with those in each ball."""
    norms = np.linalg.norm(centres, axis=1) if norms is None else norms
    max_query_norms = np.linalg.norm(queries, axis=-1, keepdims=True) + query_radius
    tolerance = _ROUNDING_TOLERANCE * max_query_norms * (norms + radii)
    return (
        queries @ centres.T + query_radius * norms + max_query_norms * radii + tolerance
    )


def _net(
    points: np.ndarray, radius: float, max_centres: float = math.inf
) -> tuple[list[int], np.ndarray]:
    """Add centres farthest-first until every point is within ``radius`` of one; the origin is centre 0.

    Returns the point indices of up to ``max_centres`` added centres, which are more than ``radius``
    apart, and each point's nearest centre.
    """
    sq_norms = np.einsum("ij,ij->i", points, points)
    sq_distances = sq_norms.copy()
    nearest = np.zeros(len(points), int)
    centres = []
    while (
        len(centres) < max_centres
        and sq_distances[furthest := sq_distances.argmax()] > radius**2
    ):
        centres.append(furthest)
        new_sq_distances = (
            sq_norms - 2 * (points @ points[furthest]) + sq_norms[furthest]
        )
        nearest[new_sq_distances < sq_distances] = len(centres)
        sq_distances = np.minimum(sq_distances, new_sq_distances)
    return centres, nearest
