"""Distributed connected components for graphs too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersift.operators.keyed import skew_join
from rostersift.sources.scratch import materialize, scratch_scope


def connected_components(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Label each node in ``edges`` (``keys``, node, neighbour) with its component's smallest node.

    Each value of ``keys`` identifies a separate graph. The graph is contracted iteratively: every
    node links to its smallest neighbour, and the resulting trees become the nodes of the next
    iteration. Every two iterations at least halve the node count, and no step collects all the
    edges of a node or graph in one task.

    Returns ``keys``, node and component. The smallest node of each component is omitted.
    """
    with scratch_scope(edges.sparkSession) as materialize_result:
        edges = materialize(_orient_edges(edges, keys), "edges")
        labels = roots = _find_tree_roots(edges, keys)
        while True:
            contracted = _replace_with_parents(
                _replace_with_parents(edges, "node", roots, keys),
                "neighbour",
                roots,
                keys,
            )
            edges = materialize(_orient_edges(contracted, keys), "edges")
            if edges.isEmpty():
                return materialize_result(
                    labels.select(*keys, "node", "component"), "components"
                )
            roots = _find_tree_roots(edges, keys)
            labels = (
                _replace_with_parents(labels, "component", roots, keys)
                .drop("moved")
                .unionByName(roots)
            )


def _orient_edges(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Direct each edge from its larger to its smaller endpoint and drop self-loops."""
    return edges.filter(F.col("node") != F.col("neighbour")).select(
        *keys,
        F.greatest("node", "neighbour").alias("node"),
        F.least("node", "neighbour").alias("neighbour"),
    )


def _find_tree_roots(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find each node's root by pointer jumping along smallest neighbours.

    Each join doubles the distance covered.
    """
    parents = edges.groupBy(*keys, "node").agg(F.min("neighbour").alias("component"))
    parents = materialize(parents, "parents")
    while True:
        grandparents = materialize(
            _replace_with_parents(parents, "component", parents, keys), "parents"
        )
        parents = grandparents.select(*keys, "node", "component")
        if grandparents.filter("moved").isEmpty():
            return parents


def _replace_with_parents(
    df: DataFrame, column: str, parents: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace each node in ``column`` with its parent, if any. ``moved`` flags replaced nodes."""
    parents = parents.select(
        *keys, F.col("node").alias(column), F.col("component").alias("parent")
    )
    return (
        skew_join(df, parents, [*keys, column], "left")
        .withColumns(
            {column: F.coalesce("parent", column), "moved": F.isnotnull("parent")}
        )
        .drop("parent")
    )
