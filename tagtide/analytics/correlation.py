"""Pairwise correlation of hourly curves within a group, such as a host's metrics or a rack's hosts.

Member pairs are never materialized as intermediate rows. Each group is split into *blocks* of
bounded size, and a task compares two blocks with a few matrix products, emitting only qualifying
results. A typical group fits in one block; a large one is distributed across many tasks that
together cover every pair.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    size,
    struct,
)

from tagtide.functions.times import hour_index
from tagtide.operators.components import connected_components
from tagtide.operators.joins import deterministic_salt, salted_join
from tagtide.runtime import materialize

BLOCK_SIZE = 512

# Below this ratio of variance to sum of squares, the one-pass formula loses too much precision.
_CONDITIONING_THRESHOLD = 1e-6


def build_hourly_curves(points: DataFrame, group: Column, member: Column) -> DataFrame:
    """Materialize one row per group and member, with its ``curve`` of maxima per UTC hour."""
    hourly_maxima = (
        points.select(
            group.alias("group"),
            member.alias("member"),
            hour_index().alias("hour"),
            "value",
        )
        .filter(isnotnull("group") & isnotnull("member"))
        .groupBy("group", "member", "hour")
        .agg(F.max("value").alias("value"))
    )
    curves = hourly_maxima.groupBy("group", "member").agg(
        collect_list(struct("hour", "value")).alias("curve")
    )
    return materialize(curves, "curves")


def correlations(
    curves: DataFrame, min_hours: int = 24, hand_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute Pearson's ``r`` over the common hours of each pair sharing at least ``min_hours``.

    ``member_a`` sorts before ``member_b``. ``r`` is null if either is constant over those hours.
    """
    schema = "group string, member_a string, member_b string, n_hours bigint, r double"

    def build_pair_table(group: str, names: np.ndarray, a, b, n_hours, r) -> pa.Table:
        return pa.table(
            {
                "group": pa.repeat(group, len(a)),
                "member_a": pa.array(names[a], pa.string()),
                "member_b": pa.array(names[b], pa.string()),
                "n_hours": n_hours.astype(np.int64),
                "r": pa.array(r, mask=np.isnan(r)),
            }
        )

    return _correlate_block_pairs(
        curves, min_hours, hand_size, build_pair_table, schema
    )


def find_correlated_groups(
    curves: DataFrame, min_r: float, min_hours: int = 24, hand_size: int = BLOCK_SIZE
) -> DataFrame:
    """Cluster members into connected components, linking pairs with ``r >= min_r``.

    Returns one row per member, with its cluster's smallest member (``root``) and ``size``.
    """

    def build_spanning_edges(group: str, names: np.ndarray, a, b, _, r) -> pa.Table:
        roots = _find_component_roots(len(names), a[r >= min_r], b[r >= min_r])
        non_roots = np.flatnonzero(roots != np.arange(len(names)))
        return pa.table(
            {
                "group": pa.repeat(group, len(non_roots)),
                "node": pa.array(names[non_roots], pa.string()),
                "parent": pa.array(names[roots[non_roots]], pa.string()),
            }
        )

    schema = "group string, node string, parent string"
    roots = connected_components(
        _correlate_block_pairs(
            curves, min_hours, hand_size, build_spanning_edges, schema
        )
    )
    members = (
        curves.select("group", "member")
        .join(roots.withColumnRenamed("node", "member"), ["group", "member"], "left")
        .select("group", "member", coalesce("parent", "member").alias("root"))
    )
    cluster_sizes = members.groupBy("group", "root").agg(count("*").alias("size"))
    members_with_size = salted_join(
        members, cluster_sizes, ["group", "root"], deterministic_salt("member")
    )
    return members_with_size.select("group", "member", "root", "size")


def _correlate_block_pairs(
    curves: DataFrame,
    min_hours: int,
    hand_size: int,
    emit: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``emit(group, names, a, b, n_hours, r)`` for each pair of blocks in a group.

    ``names`` is sorted ascending, and ``a < b`` index the member pairs with enough common hours.
    """
    eligible = curves.filter(size("curve") >= min_hours)
    block_counts = eligible.groupBy("group").agg(
        ceil(count("*") / hand_size).alias("n_hands")
    )
    replicated_curves = (
        salted_join(eligible, block_counts, ["group"], deterministic_salt("member"))
        .withColumn("hand", deterministic_salt("member", col("n_hands")))
        .withColumn("other", explode(sequence(lit(0), col("n_hands") - 1)))
        .withColumns({"low": least("hand", "other"), "high": greatest("hand", "other")})
    )

    def correlate_blocks(key: tuple, members: pa.Table) -> pa.Table:
        group, low, high = (part.as_py() for part in key)
        members = members.sort_by("member")
        values = _to_centered_matrix(members["curve"].combine_chunks())
        block_ids = members["hand"].to_numpy()
        left = np.flatnonzero(block_ids == low)
        right = np.flatnonzero(block_ids == high)
        pair_mask = left[:, None] < right if low == high else True
        i, j, n_hours, r = _pearson(values[left], values[right], pair_mask, min_hours)
        a = np.minimum(left[i], right[j])
        b = np.maximum(left[i], right[j])
        return emit(group, members["member"].to_numpy(), a, b, n_hours, r)

    return replicated_curves.groupBy("group", "low", "high").applyInArrow(
        correlate_blocks, schema
    )


def _to_centered_matrix(curves: pa.ListArray) -> np.ndarray:
    """Build a curve-by-hour matrix with median-centered rows and NaN for missing hours."""
    entries = curves.flatten()
    hours, column_indices = np.unique(
        entries.field("hour").to_numpy(), return_inverse=True
    )
    matrix = np.full((len(curves), len(hours)), np.nan)
    matrix[pc.list_parent_indices(curves).to_numpy(), column_indices] = entries.field(
        "value"
    ).to_numpy()
    return matrix - np.nanmedian(matrix, axis=1, keepdims=True)


def _pearson(
    left: np.ndarray, right: np.ndarray, pair_mask, min_hours: int
) -> tuple[np.ndarray, ...]:
    """Return row indices, common hour counts and ``r`` for selected pairs with enough overlap."""
    has_x = 1.0 - np.isnan(left)
    has_y = 1.0 - np.isnan(right)
    x, y = np.nan_to_num(left), np.nan_to_num(right)
    overlap_counts = has_x @ has_y.T
    i, j = np.nonzero(pair_mask & (overlap_counts >= min_hours))
    n = overlap_counts[i, j]
    sum_x = (x @ has_y.T)[i, j]
    sum_y = (has_x @ y.T)[i, j]
    sum_sq_x = (x**2 @ has_y.T)[i, j]
    sum_sq_y = (has_x @ (y**2).T)[i, j]
    var_x = sum_sq_x - sum_x**2 / n
    var_y = sum_sq_y - sum_y**2 / n

    is_stable = (var_x > _CONDITIONING_THRESHOLD * sum_sq_x) & (
        var_y > _CONDITIONING_THRESHOLD * sum_sq_y
    )
    r = np.full(len(n), np.nan)
    covariance = (x @ y.T)[i, j] - sum_x * sum_y / n
    r[is_stable] = covariance[is_stable] / np.sqrt(var_x[is_stable] * var_y[is_stable])
    for pair in np.flatnonzero(~is_stable & (sum_sq_x > 0) & (sum_sq_y > 0)):
        pair_values = np.stack([left[i[pair]], right[j[pair]]])
        pair_values = pair_values[:, ~np.isnan(pair_values).any(axis=0)]
        if np.ptp(pair_values, axis=1).all():
            r[pair] = np.corrcoef(pair_values)[0, 1]
    return i, j, n, np.clip(r, -1, 1)


def _find_component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Map nodes 0 to ``n_nodes - 1`` to the smallest node in their component, given edges a-b."""
    roots = np.arange(n_nodes)
    while (roots[a] != roots[b]).any():
        min_roots = np.minimum(roots[a], roots[b])
        np.minimum.at(roots, a, min_roots)
        np.minimum.at(roots, b, min_roots)
        roots = roots[roots]
    return roots
