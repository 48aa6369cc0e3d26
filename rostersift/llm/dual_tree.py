"""Exact maximum inner product search between two sets of sparse, non-negative vectors.

Both sets are indexed in trees whose nodes store the coordinate-wise maxima of their subtrees. The
product of two nodes' maxima is an upper bound on the product of any pair of their vectors. If it is
below the lowest k-th best product among the query node's vectors, all of those pairs are pruned
(Ram and Gray, 2012; Curtin and Ram, 2014).
"""

import itertools
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from rostersift.llm import arrays

FANOUT = 16
_SIGNATURE_BITS = 52


class SparseRows(NamedTuple):
    """CSR matrix: row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``terms`` and ``values``."""

    terms: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


class Node(NamedTuple):
    """Tree node. ``maxima`` has one row per entry of the sorted ``terms``, one column per branch.

    The branches are the ``children`` or, in a leaf, the vectors themselves, indexed by ``rows``.
    """

    terms: np.ndarray
    maxima: np.ndarray
    rows: np.ndarray
    children: Sequence["Node"] = ()


def build_tree(vectors: SparseRows, fanout: int = FANOUT) -> Node:
    """Build a tree of one or more vectors, grouping those with similar terms for tight bounds."""
    terms, values = (np.split(array, vectors.offsets[1:-1]) for array in vectors[:2])
    nodes = [
        Node(
            *_to_dense_matrix([(terms[row], values[row]) for row in rows]),
            np.array(rows)
        )
        for rows in itertools.batched(
            _order_by_term_signature(vectors).tolist(), fanout
        )
    ]
    while len(nodes) > 1:
        nodes = [
            _build_parent(children) for children in itertools.batched(nodes, fanout)
        ]
    return nodes[0]


class Search:
    """Incremental search for each query's top ``k`` inner products, one candidate tree at a time.

    ``min_scores`` holds the minimum accepted product for each query and must be positive.
    """

    def __init__(self, queries: Node, min_scores: np.ndarray, k: int):
        self.pairs_scored = 0
        self._queries = queries
        # Each query's current top-k products, in ascending order.
        self._best = np.repeat(min_scores.astype(np.int64)[:, None], k, axis=1)
        self._found: list[np.ndarray] = []

    def run(self, candidates: Node) -> np.ndarray:
        """Return this tree's pairs in the current top k as three rows: query, candidate, product.

        All pairs tied with a query's k-th best are returned so that the caller can break the tie.
        """
        self._found = [np.empty((3, 0), np.int64)]
        self._visit(self._queries, candidates)
        matches = np.concatenate(self._found, axis=1)
        return matches[:, matches[2] >= self._best[matches[0], 0]]

    def _visit(self, queries: Node, candidates: Node) -> None:
        bounds = _inner_products(queries, candidates)
        if queries.children:
            self._split_queries(queries, candidates, bounds)
        elif candidates.children:
            self._split_candidates(queries, candidates, bounds)
        else:
            self._offer(queries.rows, candidates.rows, bounds)

    def _split_queries(
        self, queries: Node, candidates: Node, bounds: np.ndarray
    ) -> None:
        branches = candidates.children
        # Descend to the query leaves first so that candidate leaves can be pruned per query.
        if not branches or not branches[0].children:
            branches = [candidates]
            bounds = bounds.max(axis=1, keepdims=True)
        for child, child_bounds in zip(queries.children, bounds):
            for branch in np.argsort(-child_bounds):
                if child_bounds[branch] < self._best[child.rows, 0].min():
                    break
                self._visit(child, branches[branch])

    def _split_candidates(
        self, queries: Node, candidates: Node, bounds: np.ndarray
    ) -> None:
        for branch in np.argsort(-bounds.max(axis=0)):
            active = np.flatnonzero(bounds[:, branch] >= self._best[queries.rows, 0])
            if active.size:
                active_queries = Node(
                    queries.terms, queries.maxima[:, active], queries.rows[active]
                )
                self._visit(active_queries, candidates.children[branch])

    def _offer(
        self, queries: np.ndarray, candidates: np.ndarray, products: np.ndarray
    ) -> None:
        self.pairs_scored += products.size
        rows, columns = np.nonzero(products >= self._best[queries, :1])
        if rows.size:
            matches = queries[rows], candidates[columns], products[rows, columns]
            self._found.append(np.stack(matches))
            merged = np.sort(np.hstack([self._best[queries], products]), axis=1)
            self._best[queries] = merged[:, len(candidates) :]


def _inner_products(left: Node, right: Node) -> np.ndarray:
    """Compute the pairwise inner products between the branches of two nodes."""
    indices = np.minimum(np.searchsorted(right.terms, left.terms), len(right.terms) - 1)
    shared = (
        np.flatnonzero(right.terms[indices] == left.terms)
        if len(right.terms)
        else indices[:0]
    )
    return np.matmul(
        left.maxima[shared].T, right.maxima[indices[shared]], dtype=np.int64
    )


def _build_parent(children: Sequence[Node]) -> Node:
    branches = [(child.terms, child.maxima.max(axis=1)) for child in children]
    rows = np.concatenate([child.rows for child in children])
    return Node(*_to_dense_matrix(branches), rows, children)


def _to_dense_matrix(
    vectors: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    all_terms, values = (np.concatenate(parts) for parts in zip(*vectors))
    terms, rows = np.unique(all_terms, return_inverse=True)
    columns = np.repeat(
        np.arange(len(vectors)), [len(vector_terms) for vector_terms, _ in vectors]
    )
    matrix = np.zeros((len(terms), len(vectors)), values.dtype)
    matrix[rows, columns] = values
    return terms, matrix


def _order_by_term_signature(vectors: SparseRows) -> np.ndarray:
    """Return row indices in trie order: by presence of the most frequent term, then the next."""
    term_counts = np.bincount(vectors.terms)
    top_terms = np.argsort(-term_counts, kind="stable")[:_SIGNATURE_BITS]
    bit_weights = np.zeros(len(term_counts))
    bit_weights[top_terms] = 0.5 ** np.arange(len(top_terms))
    return np.argsort(
        arrays.sum_runs(bit_weights[vectors.terms], vectors.offsets), kind="stable"
    )
