"""Machine learning jobs on time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tagtide.functions.times import TimeLike, timestamp_literal
from tagtide.jobs.common import HOST_METRICS, read_finite_points
from tagtide.ml import covariance, supervised
from tagtide.ml.clusters import cluster_shapes
from tagtide.ml.features import complete_features, daily_profiles, filled_features
from tagtide.ml.neighbours import nearest_hosts
from tagtide.runtime import materialize, new_shared_path, save
from tagtide.sources.tables import read_table

# Train/test cutoff: models train on data before this time and are tested on the rest.
TRAIN_UNTIL = "2024-03-09 00:00"


def _build_hourly_host_features(spark: SparkSession, data_dir: str) -> DataFrame:
    features = complete_features(read_finite_points(spark, data_dir), HOST_METRICS)
    return materialize(features, "host-hours")


def ml_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build five features per host and hour. The saved table also has them as an MLlib vector."""
    out_dir = out_dir or new_shared_path(spark, "ml-features")
    features = filled_features(
        read_finite_points(spark, data_dir), [*HOST_METRICS, "http.latency"]
    )
    return save(features, f"{out_dir}/features").drop("vector")


def approx_similar_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each host's five approximate nearest neighbours by daily CPU profile."""
    return nearest_hosts(
        daily_profiles(read_finite_points(spark, data_dir), "cpu.user"), k=5
    )


def profile_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group hosts into four clusters by daily CPU profile and save the centroids."""
    out_dir = out_dir or new_shared_path(spark, "profile-clusters")
    profiles = daily_profiles(read_finite_points(spark, data_dir), "cpu.user")
    return cluster_shapes(profiles, 4, f"{out_dir}/centres")


def next_hour_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_until: TimeLike = TRAIN_UNTIL,
) -> DataFrame:
    """Forecast each host's CPU load one hour ahead over the holdout period."""
    out_dir = out_dir or new_shared_path(spark, "next-hour-forecast")
    points = read_finite_points(spark, data_dir)
    return supervised.forecast_next_hour(
        points, "cpu.user", train_until, f"{out_dir}/model"
    )


def incident_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_until: TimeLike = TRAIN_UNTIL,
) -> DataFrame:
    """Predict incident probability per host and hour, training on historical incident tickets."""
    out_dir = out_dir or new_shared_path(spark, "incident-classifier")
    features = _build_hourly_host_features(spark, data_dir)
    incidents = read_table(spark, data_dir, "incidents")
    return supervised.classify_incidents(
        features, incidents, train_until, f"{out_dir}/model"
    )


def feature_pca(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Project hourly host features onto two principal components, to plot the fleet in 2D."""
    out_dir = out_dir or new_shared_path(spark, "feature-pca")
    features = _build_hourly_host_features(spark, data_dir)
    projected = covariance.principal_components(
        features, len(HOST_METRICS), 2, f"{out_dir}/axes"
    )
    return projected.drop("features")


def multivariate_outliers(
    spark: SparkSession, data_dir: str, train_until: TimeLike = TRAIN_UNTIL
) -> DataFrame:
    """Score multivariate outliers per host and hour, such as high power draw with an idle CPU."""
    features = _build_hourly_host_features(spark, data_dir)
    return covariance.outlier_scores(features, len(HOST_METRICS), train_until).drop(
        "features"
    )


def pump_power_impute(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_until: TimeLike = TRAIN_UNTIL,
) -> DataFrame:
    """Impute missing pump power readings from speed, flow and pressure."""
    out_dir = out_dir or new_shared_path(spark, "pump-power-impute")
    readings = read_table(spark, data_dir, "pump_readings").filter(
        isnotnull("taken_at")
    )
    imputed = supervised.impute_measure(
        readings.drop("site", "pump").dropDuplicates(["reading_id"]),
        target="power_kw",
        inputs=["rpm", "flow", "pressure"],
        may_train=col("taken_at") < timestamp_literal(train_until),
        model_path=f"{out_dir}/model",
    )
    return imputed.select("reading_id", "actual", "predicted", "value")
