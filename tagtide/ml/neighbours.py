"""Approximate nearest neighbour search over host profiles, with measured recall.

Hosts are recursively partitioned into *cells* of bounded size: an oversized cell is split by
sampling members as pivots and assigning each member to its nearest pivots. Search within a cell is
exact. Neighbours separated by one partitioning can be found by another, so partitionings are added
until the target recall is reached on a sample of probe hosts, whose true neighbours are computed
in one linear scan.

Each iteration also searches pairs of hash buckets of hosts, using a different pairing each time.
This eventually compares all pairs of hosts, so the search always terminates and meets the target.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tagtide.ml.features import distance
from tagtide.operators.joins import deterministic_salt, salted_join
from tagtide.runtime import materialize

CELL_SIZE = 1024

_NUM_PIVOTS = 32
_NUM_PROBES = 500
_PROBE_BATCH_SIZE = 50
_MIN_SPLITS = 4
_CELL_SALTS = 1024
# The first levels assign each host to its two nearest pivots, keeping most boundary pairs together.
_OVERLAPPING_LEVELS = 2


def nearest_hosts(
    profiles: DataFrame, k: int = 5, recall: float = 0.96, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Find ``k`` approximate neighbours per ``host``, with exact ``distance`` and rank (``place``).

    Measured on the probe hosts, the fraction of results among the true ``k`` nearest neighbours is
    at least ``recall``. If there are at most ``k`` other hosts, all of them are returned.
    """
    if not 0 <= recall <= 1:
        raise ValueError("recall must be from 0 to 1")
    profiles = materialize(profiles.select("host", "profile"), "profiles")
    n_hosts = profiles.count()
    n_buckets = max(_MIN_SPLITS, n_hosts // _PROBE_BATCH_SIZE)
    radii = _exact_kth_distances(profiles, k)
    candidates = []
    for iteration in count(1):
        bucket = deterministic_salt("host", n_buckets)
        pair_ids = array_distinct(array(bucket, (bucket + iteration) % n_buckets))
        cells = profiles.withColumn("cell", explode(pair_ids))
        candidates.append(
            _knn_within_cells(
                cells.unionByName(
                    _partition_into_cells(profiles, cell_size, iteration)
                ),
                k,
            )
        )
        top_k = materialize(
            _top_k_candidates(reduce(DataFrame.unionByName, candidates), k),
            "neighbours",
        )
        is_complete = top_k.count() == n_hosts * min(k, n_hosts - 1)
        if (
            iteration >= n_buckets // 2
            or is_complete
            and _estimate_recall(top_k, radii) >= recall
        ):
            return top_k
        candidates = [top_k.drop("place")]


def _partition_into_cells(profiles: DataFrame, cell_size: int, seed: int) -> DataFrame:
    """Add ``cell`` by partitioning the hosts and recursively splitting oversized cells.

    A host may be assigned to multiple cells.
    """
    members = profiles.withColumn("cell", lit(0).cast("bigint"))
    for level in count():
        row_hash = xxhash64("host", "cell", lit(seed))
        overlap = 2 if level < _OVERLAPPING_LEVELS else 1
        buckets = members.groupBy(
            "cell", pmod(row_hash, lit(_NUM_PIVOTS)).alias("lot")
        ).agg(min_by("profile", row_hash).alias("pivot"), F.count("*").alias("n"))
        sorted_pivots = sort_array(collect_list(struct("lot", "pivot")))["pivot"]
        n_pivots = least(ceil(2 * overlap * F.sum("n") / cell_size), lit(_NUM_PIVOTS))
        n_pivots = greatest(n_pivots, lit(_MIN_SPLITS)).cast("int")
        cells = buckets.groupBy("cell").agg(
            F.slice(sorted_pivots, 1, n_pivots).alias("pivots"), F.sum("n").alias("n")
        )
        needs_split = col("n") > (cell_size if level else 0)
        cells_to_split = materialize(cells.where(needs_split).drop("n"), "pivots")
        if cells_to_split.isEmpty():
            return members

        # Break distance ties by hash so that identical profiles are also spread across cells.
        pivot_distances = transform(
            "pivots",
            lambda pivot, i: struct(
                distance("profile", pivot),
                xxhash64("host", "cell", i),
                xxhash64("cell", i).alias("cell"),
            ),
        )
        target_cells = coalesce(
            F.slice(sort_array(pivot_distances)["cell"], 1, overlap), array("cell")
        )
        joined = salted_join(
            members,
            cells_to_split,
            ["cell"],
            deterministic_salt("host", _CELL_SALTS),
            "left",
        )
        reassigned = joined.select(
            "host", "profile", explode(target_cells).alias("cell")
        )
        members = materialize(reassigned, "cells")


def _knn_within_cells(members: DataFrame, k: int) -> DataFrame:
    """Find each host's exact ``k`` nearest neighbours within each of its cells."""

    def search_cell(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("host")
        hosts = cell["host"].to_numpy()
        profiles = np.stack(cell["profile"])
        squared_distances = _pairwise_squared_distances(profiles, profiles)
        np.fill_diagonal(squared_distances, np.inf)
        indices = squared_distances.argsort(axis=1, kind="stable")[
            :, : min(k, len(hosts) - 1)
        ]
        exact_distances = np.linalg.norm(profiles[:, None] - profiles[indices], axis=2)
        return pd.DataFrame(
            {
                "host": hosts.repeat(indices.shape[1]),
                "neighbour": hosts[indices].ravel(),
                "distance": exact_distances.ravel(),
            }
        )

    return members.groupBy("cell").applyInPandas(
        search_cell, "host string, neighbour string, distance double"
    )


def _pairwise_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    centroid = right.mean(axis=0)
    left, right = left - centroid, right - centroid
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T


def _top_k_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Deduplicate the candidates and keep the ``k`` nearest for each host.

    Each host has only a small multiple of ``k`` candidates, so the collected sets stay small.
    """
    nearest = F.slice(sort_array(collect_set(struct("distance", "neighbour"))), 1, k)
    nearest_by_host = candidates.groupBy("host").agg(nearest.alias("nearest"))
    ranked = nearest_by_host.select(
        "host", posexplode("nearest").alias("index", "each")
    )
    return ranked.select(
        "host", (col("index") + 1).alias("place"), "each.neighbour", "each.distance"
    )


def _exact_kth_distances(profiles: DataFrame, k: int) -> dict[str, float]:
    """Return the exact k-th neighbour distances for a fixed-size random sample of probe hosts."""
    probes = profiles.orderBy(xxhash64("host")).take(_NUM_PROBES)
    queries = np.array([probe.profile for probe in probes])

    def search_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = np.stack(batch["profile"])
            indices = _pairwise_squared_distances(queries, vectors).argsort(axis=1)[
                :, : k + 1
            ]
            exact_distances = np.linalg.norm(
                queries[:, None] - vectors[indices], axis=2
            )
            probe_ids = np.arange(len(queries)).repeat(indices.shape[1])
            yield pd.DataFrame(
                {"probe": probe_ids, "distance": exact_distances.ravel()}
            )

    # Each probe also matches itself, so its k-th neighbour has rank k + 1.
    rank = row_number().over(Window.partitionBy("probe").orderBy("distance"))
    candidates = profiles.mapInPandas(search_batches, "probe int, distance double")
    nearest = candidates.withColumn("place", rank).where(col("place") <= k + 1)
    radii = nearest.groupBy("probe").agg(F.max("distance"))
    return {probes[probe_id].host: radius for probe_id, radius in radii.collect()}


def _estimate_recall(neighbours: DataFrame, radii: dict[str, float]) -> float:
    probe_rows = neighbours.where(col("host").isin(list(radii))).collect()
    return float(
        np.mean([row.distance <= radii[row.host] + 1e-9 for row in probe_rows] or [1])
    )
