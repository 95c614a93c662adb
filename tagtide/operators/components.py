"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows logarithmically with the longest path, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from tagtide.operators.joins import deterministic_salt, salted_join
from tagtide.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Input and output have the columns ``group``, ``node`` and ``parent``, with ``parent < node``.
    Edges never cross groups. The smallest node of each component has no output row of its own.
    """
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "edges")), "edges"
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one parent and no children."""
    endpoints_df = edges.select(
        "group", posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees_df = endpoints_df.groupBy("group", "end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return degrees_df.filter((col("is_child") == 1) & (col("n") > 1)).isEmpty()


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("group", "node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's children to its smallest parent."""
    min_parents_df = _min_parents(edges).withColumnRenamed("node", "parent")
    joined_df = salted_join(
        edges, min_parents_df, ["group", "parent"], deterministic_salt("node"), "left"
    )
    return joined_df.select(
        "group", "node", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its other parents to its smallest parent."""
    joined_df = salted_join(
        edges, _min_parents(edges), ["group", "node"], deterministic_salt("parent")
    )
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return joined_df.select(
        "group", child.alias("node"), col("lowest").alias("parent")
    ).distinct()
