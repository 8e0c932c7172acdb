"""Per-task maximum inner product search by dual-tree traversal of query and data cover trees.

The node-pair bound is from Curtin and Ram, "Dual-Tree Fast Exact Max-Kernel Search" (2014).
"""

from __future__ import annotations

import math

import numpy as np

NO_SCORE = -(2**63) + 1


def euclidean_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    diffs = points - centre
    return np.sqrt(np.einsum("ij,ij->i", diffs, diffs))


def select_farthest_centres(
    points: np.ndarray, start_idx: int, radius: float, max_centres: int
) -> tuple[list[int], np.ndarray]:
    """Select up to ``max_centres`` centres by farthest-first traversal, until all points are within ``radius`` of one.

    Returns the indices of the centres, which are more than ``radius`` apart, and each point's nearest centre.
    """
    # Squared distances need one matrix-vector product per centre. Shifting the origin to the first limits rounding error.
    points = points - points[start_idx]
    sq_norms = np.einsum("ij,ij->i", points, points)
    centres = [start_idx]
    assignments = np.zeros(len(points), int)
    min_sq_dists = sq_norms
    while len(centres) < max_centres and math.sqrt(min_sq_dists.max()) > radius:
        centres.append(int(min_sq_dists.argmax()))
        sq_dists = sq_norms - 2 * (points @ points[centres[-1]]) + sq_norms[centres[-1]]
        assignments[sq_dists < min_sq_dists] = len(centres) - 1
        min_sq_dists = np.minimum(min_sq_dists, sq_dists)
    return centres, assignments


def score_upper_bounds(
    centre: np.ndarray,
    radius: float,
    centres: np.ndarray,
    radii: np.ndarray,
    norms: np.ndarray,
) -> np.ndarray:
    """Return upper bounds on the inner product between points in one ball and points in each of the others.

    ``norms`` are the L2 norms of ``centres``. The bounds include a tolerance for rounding error.
    """
    norm = np.linalg.norm(centre)
    tolerance = 1e-9 * (norm + radius) * (norms + radii)
    return centres @ centre + radius * norms + (norm + radius) * radii + tolerance


class CoverTree:
    """A hierarchy of bounding balls centred on input points. Node 0 is the root.

    A node's children cover its points with balls ``BASE`` times smaller. Their centres include the
    parent's and are separated by that smaller radius. In high dimensions this degenerates to one child
    per point, so fan-out is capped based on ``leaf_size`` and each radius is computed from the node's points.
    """

    BASE = 1.3

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.members = [np.arange(len(points))]
        self.children = []
        centres, radii = [0], []
        # Build breadth-first: child nodes are appended to both lists during iteration.
        for centre, members in zip(centres, self.members):
            node_points = points[members]
            first_child = len(centres)
            radii.append(euclidean_distances(node_points, points[centre]).max())
            if len(members) > leaf_size and radii[-1] > 0:
                max_children = 2 * len(members) // leaf_size
                child_centres, assignments = select_farthest_centres(
                    node_points,
                    int(np.searchsorted(members, centre)),
                    radii[-1] / self.BASE,
                    max_children,
                )
                centres.extend(members[child_centres])
                self.members.extend(
                    members[assignments == child] for child in range(len(child_centres))
                )
            self.children.append(np.arange(first_child, len(centres)))
        self.centres = points[centres]
        self.radii = np.array(radii)
        self.lengths = np.linalg.norm(self.centres, axis=1)
        self.is_leaf = np.array([not len(children) for children in self.children])


class DualTreeSearch:
    """Top-``k`` inner product search for each query, breaking ties by the smaller data id.

    Scores below a query's entry in ``min_scores`` are ignored, and self-matches (same id) are
    excluded. ``scored`` counts the pairs that were not pruned.
    """

    def __init__(
        self,
        query_ids,
        queries,
        min_scores,
        data_ids,
        data,
        k: int,
        leaf_size: int = 128,
    ):
        self.query_ids = query_ids
        self.data_ids = data_ids
        self.k = k
        self.query_tree = CoverTree(queries.astype(float), leaf_size)
        self.data_tree = CoverTree(data.astype(float), leaf_size)
        # Floating-point products are much faster, and exact as long as every sum fits the 24- or 53-bit significand.
        score_bound = (
            np.linalg.norm(queries, axis=1).max() * np.linalg.norm(data, axis=1).max()
        )
        exact_dtype = (
            np.float32
            if score_bound < 2**23
            else np.float64 if score_bound < 2**52 else np.int64
        )
        self.queries = queries.astype(exact_dtype)
        self.data = data.astype(exact_dtype)
        self.kth = np.array(min_scores, np.int64)
        self.best_scores = np.full((len(queries), k), NO_SCORE)
        self.best_ids = np.zeros((len(queries), k), np.int64)
        self.scored = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the query ids, data ids and scores of all matches."""
        stack = [(0, np.array([0]))]
        while stack:
            query_node, data_nodes = stack.pop()
            data_nodes = self._descend(query_node, data_nodes)
            if self.query_tree.is_leaf[query_node]:
                self._score_leaves(query_node, data_nodes)
            elif len(data_nodes):
                stack.extend(
                    (child, data_nodes)
                    for child in self.query_tree.children[query_node]
                )
        query_idx, rank = np.nonzero(
            (self.best_scores > NO_SCORE) & (self.best_scores >= self.kth[:, None])
        )
        return (
            self.query_ids[query_idx],
            self.best_ids[query_idx, rank],
            self.best_scores[query_idx, rank],
        )

    def _prune(self, query_node: int, data_nodes: np.ndarray) -> np.ndarray:
        """Return the data nodes whose upper bound is at least the lowest k-th score in the query node."""
        query_tree = self.query_tree
        data_tree = self.data_tree
        balls = (
            data_tree.centres[data_nodes],
            data_tree.radii[data_nodes],
            data_tree.lengths[data_nodes],
        )
        upper_bounds = score_upper_bounds(
            query_tree.centres[query_node], query_tree.radii[query_node], *balls
        )
        return data_nodes[
            upper_bounds >= self.kth[query_tree.members[query_node]].min()
        ]

    def _descend(self, query_node: int, data_nodes: np.ndarray) -> np.ndarray:
        """Prune and expand data nodes until they are smaller than the query node, or down to leaves for a query leaf."""
        data_tree = self.data_tree
        radius_threshold = (
            0
            if self.query_tree.is_leaf[query_node]
            else self.query_tree.radii[query_node]
        )
        frontier = []
        while True:
            data_nodes = self._prune(query_node, data_nodes)
            should_expand = ~data_tree.is_leaf[data_nodes] & (
                data_tree.radii[data_nodes] >= radius_threshold
            )
            frontier.append(data_nodes[~should_expand])
            if not should_expand.any():
                return np.concatenate(frontier)
            data_nodes = np.concatenate(
                [data_tree.children[node] for node in data_nodes[should_expand]]
            )

    def _score_leaves(self, query_node: int, leaves: np.ndarray) -> None:
        """Score data leaves best-first in growing batches, pruning the remaining leaves after each batch."""
        leaves = leaves[
            np.argsort(
                -(self.data_tree.centres[leaves] @ self.query_tree.centres[query_node])
            )
        ]
        batch_size = 2
        while len(leaves):
            data_idx = np.concatenate(
                [self.data_tree.members[leaf] for leaf in leaves[:batch_size]]
            )
            query_idx = self.query_tree.members[query_node]
            # Leaves of duplicate vectors can be large, so compute the score matrix in chunks.
            for chunk in np.array_split(
                query_idx,
                min(len(query_idx), 1 + len(query_idx) * len(data_idx) // 2**20),
            ):
                self._score(chunk, data_idx)
            leaves, batch_size = (
                self._prune(query_node, leaves[batch_size:]),
                4 * batch_size,
            )

    def _score(self, query_idx: np.ndarray, data_idx: np.ndarray) -> None:
        rows, ids, scores = self._contenders(query_idx, data_idx)
        updated_rows = np.unique(rows)
        query_idx = query_idx[updated_rows]
        rows = np.concatenate([updated_rows.repeat(self.k), rows])
        ids = np.concatenate([self.best_ids[query_idx].ravel(), ids])
        scores = np.concatenate([self.best_scores[query_idx].ravel(), scores])
        order = np.lexsort((ids, -scores, rows))
        top_k = order[
            np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(self.k)
        ]
        self.best_scores[query_idx], self.best_ids[query_idx] = (
            scores[top_k],
            ids[top_k],
        )
        self.kth[query_idx] = np.maximum(self.kth[query_idx], scores[top_k[:, -1]])

    def _contenders(
        self, query_idx: np.ndarray, data_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return candidates scoring at least their query's k-th score, as positions in ``query_idx``, data ids and scores."""
        scores = self.queries[query_idx] @ self.data[data_idx].T
        ids = self.data_ids[data_idx]
        self.scored += scores.size
        # The cast only rounds k-th scores outside the range of these scores, so the comparison is unaffected.
        is_candidate = scores >= self.kth[query_idx, None].astype(scores.dtype)
        is_candidate &= self.query_ids[query_idx, None] != ids
        if np.count_nonzero(is_candidate) > 2 * self.k * len(query_idx):
            # Keep the top k + 1, since one of them may be a self-match.
            is_candidate &= (
                scores
                >= np.partition(scores, -self.k - 1, axis=1)[:, -self.k - 1, None]
            )
        rows, cols = np.divmod(np.flatnonzero(is_candidate), len(data_idx))
        return rows, ids[cols], scores[rows, cols].astype(np.int64)
