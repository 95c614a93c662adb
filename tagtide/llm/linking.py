"""Connected components of a graph with long integer node ids.

Distributed pointer jumping alternates with a union-find inside each task. Dense components, such
as near-duplicate groups, are contracted locally, so few passes are needed. No pass adds edges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tagtide.llm.tasks import rebatch_by_key
from tagtide.runtime import materialize


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to its root, the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints[: len(left)], endpoints[len(left) :]
    root = np.arange(len(nodes))
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root[root], root):
            root = root[root]
    is_child = root != np.arange(len(nodes))
    return nodes[is_child], nodes[root[is_child]]


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Set the ``parent`` of every ``node`` to the smallest node in its component.

    Each input edge has a ``node`` and a smaller ``parent``. Roots have no output row. Edges are
    grouped only by their larger endpoint, so a large component's root never forms a skewed group.
    It is a key only in the join, which reads two plain tables so that AQE can split the skew.
    """
    while True:
        contracted = (
            edges.select("node", "parent")
            .repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_edges, "node long, parent long, is_home boolean")
        )
        forest = materialize(contracted, "links")
        grandparents = forest.filter("is_home").select(
            col("node").alias("parent"), col("parent").alias("grandparent")
        )
        joined = forest.join(grandparents.hint("merge"), "parent", "left")
        if (
            forest.filter("NOT is_home").isEmpty()
            and joined.dropna(subset="grandparent").isEmpty()
        ):
            return forest.drop("is_home")
        edges = joined.select("node", coalesce("grandparent", "parent").alias("parent"))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch into stars. ``is_home`` marks edges whose node is a key in that batch."""
    for nodes, parents in rebatch_by_key(batches):
        children, roots = to_star_edges(nodes, parents)
        yield pa.record_batch(
            {"node": children, "parent": roots, "is_home": np.isin(children, nodes)}
        )
