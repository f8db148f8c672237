"""Connected components of a document graph, each labeled with its minimum id."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.joins import join_materialized
from lotledger.sources.folders import materialize

# Each edge points from an id to a smaller parent id.
EDGE_SCHEMA = "id bigint, parent bigint"

_EDGE_BATCH_SIZE = 2**20


def build_spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find in memory and return an edge from each non-root id to its root (minimum)."""
    ids, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = union_find(len(ids), indices[: len(left)], indices[len(left) :])
    has_parent = roots != np.arange(len(ids))
    return ids[has_parent], ids[roots[has_parent]]


def union_find(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum index in each node's component, given the edges ``(left, right)``."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, parent)`` for each non-root id, where ``parent`` is its component's minimum id.

    Each task first runs union-find on its local edges. Each iteration then points every id at its
    grandparent and links its other parents to the smallest one, halving the tree depth. Every
    iteration is materialized, and none needs to collect a whole component in one task.
    """
    edges = materialize(edges.hint("rebalance").mapInArrow(_union_batches, EDGE_SCHEMA))
    while True:
        endpoints = edges.unionByName(
            edges.selectExpr("parent AS id", "bigint(NULL) AS parent")
        )
        nodes = endpoints.groupBy("id").agg(
            F.min("parent").alias("least"), (F.count("*") > 1).alias("unsettled")
        )
        nodes = materialize(nodes.filter(F.isnotnull("least")))
        if nodes.filter("unsettled").isEmpty():
            return edges
        active_nodes = nodes.filter("unsettled").drop("unsettled")
        other_parents = join_materialized(edges, active_nodes, ["id"]).filter(
            "parent != least"
        )
        grandparents = active_nodes.selectExpr("id AS least", "least AS above")
        shortcuts = join_materialized(nodes, grandparents, ["least"], "left")
        shortcuts = shortcuts.selectExpr("id", "coalesce(above, least) AS parent")
        edges = materialize(
            shortcuts.union(other_parents.select("parent", "least")).distinct()
        )


def _union_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_edges(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (column.to_numpy() for column in pa.concat_batches(buffer).columns)
        return pa.record_batch(list(build_spanning_edges(*endpoints)), ["id", "parent"])

    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch)
        if num_edges >= _EDGE_BATCH_SIZE:
            yield merge_edges(buffer)
            buffer, num_edges = [], 0
    if buffer:
        yield merge_edges(buffer)
