"""Cluster hosts by the shape of their daily profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    lit,
    posexplode,
    transform,
)

from tagtide.ml.features import HOURS_PER_DAY, array_sum, distance
from tagtide.runtime import materialize


def cluster_shapes(
    profiles: DataFrame, k: int, centroids_path: str, n_init: int = 2
) -> DataFrame:
    """Group hosts into ``k`` clusters, or fewer if there are fewer distinct shapes.

    A shape is a mean-centred profile. K-means can converge to a poor local optimum, so the best of
    ``n_init`` runs is kept. Each cluster's mean shape is saved as its centroid. Returns each host's
    ``cluster_no`` and its ``distance`` from that centroid.
    """
    with_mean = profiles.withColumn("mean", array_sum("profile") / HOURS_PER_DAY)
    shape = transform("profile", lambda value: value - col("mean"))
    shapes = materialize(with_mean.select("host", shape.alias("shape")), "shapes")
    assignments = _assign_clusters(shapes, k, n_init)

    mean_shape = array(*[avg(col("shape")[hour]) for hour in range(HOURS_PER_DAY)])
    clusters = sorted(assignments.groupBy("label").agg(mean_shape).collect())
    labels = [label for label, _ in clusters]
    centroids = [centroid for _, centroid in clusters]
    centroid_array = lit(centroids).cast("array<array<double>>")
    exploded = posexplode(centroid_array).alias("cluster_no", "centre")
    profiles.sparkSession.range(1, numPartitions=1).select(exploded).write.parquet(
        centroids_path
    )

    index = array_position(lit(labels).cast("array<int>"), col("label")).cast("int") - 1
    return assignments.select(
        "host",
        index.alias("cluster_no"),
        distance("shape", centroid_array[index]).alias("distance"),
    )


def _assign_clusters(shapes: DataFrame, k: int, n_init: int) -> DataFrame:
    """Add each shape's cluster ``label``."""
    distinct = [shape for (shape,) in shapes.select("shape").distinct().take(k + 1)]
    if len(distinct) <= k:
        label = array_position(
            lit(sorted(distinct)).cast("array<array<double>>"), col("shape")
        )
        return shapes.withColumn("label", label.cast("int"))
    vectors = shapes.withColumn("features", array_to_vector("shape"))
    kmeans = KMeans(k=k, predictionCol="label", initSteps=3, maxIter=100, tol=1e-4)
    models = [kmeans.setSeed(seed).fit(vectors) for seed in range(n_init)]
    return min(models, key=lambda model: model.summary.trainingCost).transform(vectors)
