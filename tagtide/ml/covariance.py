"""Principal components and Mahalanobis scores.

Spark aggregates the means and covariances in one pass. Only the resulting small matrix is
decomposed on the driver, and the result is applied using native column expressions.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, covar_samp, lit

from tagtide.functions.times import TimeLike, timestamp_literal

# A correlation matrix is numerically singular if its smallest eigenvalue is below this threshold.
_SINGULAR_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Axes:
    """A correlation-matrix PCA model, with the feature means and sample standard deviations.

    ``components`` has one unit vector per row, sorted by descending ``variances`` and signed so
    that its largest-magnitude entry is positive. A constant feature has a standard deviation of 0
    and standardises to 0.
    """

    n_rows: int
    means: np.ndarray
    deviations: np.ndarray
    variances: np.ndarray
    components: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, n_features: int) -> "Axes":
        """Fit the model to the ``features`` column, an array of length ``n_features``."""
        features = [col("features")[i] for i in range(n_features)]
        n_rows, has_variance, means, covariance = df.agg(
            count("*"),
            array(
                *[
                    (F.min(feature) < F.max(feature)).eqNullSafe(True)
                    for feature in features
                ]
            ),
            array(*map(avg, features)),
            array(*[array(*[covar_samp(a, b) for b in features]) for a in features]),
        ).first()
        means, covariance = (
            np.nan_to_num(np.array(stat, float)) for stat in (means, covariance)
        )
        # Merging moments across partitions leaves floating-point error even for constant features.
        covariance *= np.outer(has_variance, has_variance)
        stddevs = np.sqrt(covariance.diagonal())
        scales = _safe_reciprocal(stddevs)
        variances, eigenvectors = np.linalg.eigh(covariance * np.outer(scales, scales))
        components = eigenvectors.T[::-1]
        largest_loadings = components[
            np.arange(n_features), np.abs(components).argmax(axis=1)
        ]
        signed_components = components * np.sign(largest_loadings)[:, None]
        return cls(n_rows, means, stddevs, variances[::-1], signed_components)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Axes":
        """Load a model written by :meth:`save`."""
        n_rows, *arrays = spark.read.parquet(path).first()
        return cls(n_rows, *map(np.array, arrays))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table."""
        columns = [
            lit(np.asarray(value).tolist()).alias(name)
            for name, value in vars(self).items()
        ]
        spark.range(1, numPartitions=1).select(*columns).write.parquet(path)

    def coordinate(self, component: int) -> Column:
        """Project the standardised ``features`` onto one principal component."""
        weights = self.components[component] * _safe_reciprocal(self.deviations)
        return sum(
            (col("features")[i] - float(mean)) * float(weight)
            for i, (mean, weight) in enumerate(zip(self.means, weights))
        )

    def mahalanobis(self) -> Column:
        """Return the squared Mahalanobis distance of ``features``.

        The result is null if the covariance matrix is singular.
        """
        if self.variances.min() < _SINGULAR_TOLERANCE:
            return lit(None).cast("double")
        return sum(
            self.coordinate(i) ** 2 / float(var) for i, var in enumerate(self.variances)
        )


def _safe_reciprocal(values: np.ndarray) -> np.ndarray:
    return np.divide(1.0, values, out=np.zeros_like(values), where=values > 0)


def principal_components(
    df: DataFrame, n_features: int, k: int, model_path: str
) -> DataFrame:
    """Fit and save a PCA model, and add the columns ``pc1`` to ``pc<k>``.

    The result is empty if the input has fewer than two rows.
    """
    model = Axes.fit(df, n_features)
    model.save(df.sparkSession, model_path)
    projections = {f"pc{i + 1}": model.coordinate(i) for i in range(k)}
    return df.filter(lit(model.n_rows > 1)).withColumns(projections)


def outlier_scores(df: DataFrame, n_features: int, train_end: TimeLike) -> DataFrame:
    """Fit on rows before ``train_end`` and score the rest by squared Mahalanobis distance."""
    is_training = col("ts") < timestamp_literal(train_end)
    model = Axes.fit(df.filter(is_training), n_features)
    return df.filter(~is_training).withColumn("score", model.mahalanobis())
