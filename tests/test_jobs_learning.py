"""Test ML jobs against NumPy where an exact result exists, and on held-out data otherwise."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.ml.stat import Summarizer

from tagtide.jobs import learning, streams
from tagtide.jobs.common import HOST_METRICS
from tagtide.ml.covariance import Axes
from tests.compare import (
    to_sorted_pandas,
    connect_duckdb,
    reference_anomaly_scores,
    load_usable_points,
)

CUTOFF = pd.Timestamp(learning.TRAIN_UNTIL)


@pytest.fixture(scope="module")
def points(data_dir):
    points_df = load_usable_points(data_dir)
    return points_df.assign(ts=points_df.ts.dt.floor("h"))


@pytest.fixture(scope="module")
def host_hours(points):
    return (
        points.groupby(["host", "ts", "metric"])
        .value.mean()
        .unstack()[list(HOST_METRICS)]
        .dropna()
    )


@pytest.fixture(scope="module")
def profiles(points):
    cpu_points = points[points.metric == "cpu.user"]
    return (
        cpu_points.groupby(["host", cpu_points.ts.dt.hour])
        .value.mean()
        .unstack()
        .dropna()
    )


def in_incident(data_dir: str, hourly_df: pd.DataFrame) -> pd.Series:
    connection = connect_duckdb(data_dir)
    connection.register("hours", hourly_df[["host", "ts"]])
    query = """
        SELECT count(incident_id) > 0 AS troubled FROM hours LEFT JOIN incidents
            ON hours.host = incidents.host
            AND epoch(started_at) < epoch(ts) + 3600 AND epoch(ended_at) > epoch(ts)
        GROUP BY hours.host, ts ORDER BY hours.host, ts"""
    return connection.execute(query).df().troubled


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def root_mean_square(errors: pd.Series) -> float:
    return (errors**2).mean() ** 0.5


def test_features_average_each_series_first(spark, data_dir, points, tmp_path):
    result = to_sorted_pandas(learning.ml_features(spark, data_dir, str(tmp_path)))
    series_means = points.groupby(["host", "ts", "metric", "series_key"]).value.mean()
    host_means = series_means.groupby(["host", "ts", "metric"]).mean().unstack()
    expected = host_means[[*HOST_METRICS, "http.latency"]].dropna(how="all")
    assert list(zip(result.host, result.ts)) == list(expected.index)
    assert list(result.n_filled) == list(expected.isna().sum(axis=1))
    assert_allclose(np.stack(result.features), expected.fillna(0), atol=1e-9)

    saved_df = spark.read.parquet(str(tmp_path / "features"))
    assert_allclose(
        saved_df.select(Summarizer.mean(saved_df.vector)).first()[0],
        expected.fillna(0).mean(),
    )


def test_principal_components_match_svd(spark, data_dir, host_hours, tmp_path):
    result = to_sorted_pandas(learning.feature_pca(spark, data_dir, str(tmp_path)))
    standardized = (host_hours - host_hours.mean()) / host_hours.std()
    components = [
        component * np.sign(max(component, key=abs))
        for component in np.linalg.svd(standardized, full_matrices=False).Vh[:2]
    ]
    assert_allclose(
        result[["pc1", "pc2"]], standardized @ np.transpose(components), atol=1e-9
    )
    assert_allclose(
        Axes.load(spark, str(tmp_path / "axes")).components[:2], components, atol=1e-9
    )


def test_outlier_scores_are_squared_mahalanobis_distances(spark, data_dir, host_hours):
    result = to_sorted_pandas(learning.multivariate_outliers(spark, data_dir))
    train_df = host_hours.query("ts < @CUTOFF")
    test_df = host_hours.query("ts >= @CUTOFF")
    centered = (test_df - train_df.mean()).to_numpy()
    assert list(zip(result.host, result.ts)) == list(test_df.index)
    assert_allclose(
        result.score, (centered @ np.linalg.inv(train_df.cov()) * centered).sum(axis=1)
    )


def test_similar_hosts_approximate_nearest_neighbours(spark, data_dir, profiles):
    result = to_sorted_pandas(learning.approx_similar_hosts(spark, data_dir))
    kth_distance = profiles.apply(
        lambda row: np.sort(np.linalg.norm(profiles - row, axis=1))[5], axis=1
    )
    diffs = (
        profiles.loc[result.host].to_numpy() - profiles.loc[result.neighbour].to_numpy()
    )
    assert list(result.place) == [1, 2, 3, 4, 5] * len(profiles)
    assert (result.host != result.neighbour).all()
    assert_allclose(result.distance, np.linalg.norm(diffs, axis=1))
    assert (
        result.distance <= kth_distance[result.host].to_numpy() + 1e-9
    ).mean() >= 0.94


def test_clusters_converge_with_low_inertia(spark, data_dir, profiles, tmp_path):
    result = to_sorted_pandas(learning.profile_clusters(spark, data_dir, str(tmp_path)))
    centered = profiles.sub(profiles.mean(axis=1), axis=0)
    centroids = centered.groupby(result.cluster_no.to_numpy()).mean()
    distances = np.linalg.norm(
        centered.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert_allclose(
        result.distance, distances[result.index, result.cluster_no], atol=1e-9
    )
    assert (distances.argmin(axis=1) == result.cluster_no).mean() >= 0.99
    assert (result.distance**2).sum() <= 0.5 * (
        (centered - centered.mean()) ** 2
    ).sum().sum()
    assert_allclose(
        np.stack(pd.read_parquet(tmp_path / "centres").centre), centroids, atol=1e-9
    )


def test_next_hour_forecast_outperforms_naive_baseline(spark, data_dir, points):
    result = to_sorted_pandas(learning.next_hour_forecast(spark, data_dir))
    hourly = (
        points[points.metric == "cpu.user"]
        .groupby(["host", "ts"], as_index=False)
        .value.mean()
    )
    pairs = hourly.merge(
        hourly.assign(ts=hourly.ts + pd.Timedelta(hours=1)), on=["host", "ts"]
    )
    assert_allclose(
        result[["actual", "previous"]],
        pairs[pairs.ts >= CUTOFF][["value_x", "value_y"]],
        atol=1e-9,
    )
    assert root_mean_square(
        result.predicted - result.actual
    ) <= 0.96 * root_mean_square(result.previous - result.actual)


def test_classifier_detects_held_out_incidents(spark, data_dir, host_hours):
    result = to_sorted_pandas(learning.incident_classifier(spark, data_dir))
    assert list(zip(result.host, result.ts)) == list(
        host_hours.query("ts >= @CUTOFF").index
    )
    assert list(result.label) == list(in_incident(data_dir, result))
    assert result.score.between(0, 1).all()
    assert roc_auc(result.score, result.label) >= 0.85


def test_imputed_power_is_close_to_measured_power(spark, data_dir):
    result = to_sorted_pandas(learning.pump_power_impute(spark, data_dir))
    query = f"""
        SELECT DISTINCT reading_id, power_kw::DOUBLE AS actual FROM pump_readings
        WHERE isfinite(rpm + flow + pressure) AND taken_at IS NOT NULL
            AND (power_kw IS NULL OR epoch(taken_at) >= {CUTOFF.timestamp()})
        ORDER BY reading_id"""
    assert_allclose(
        result[["reading_id", "actual"]], connect_duckdb(data_dir).execute(query).df()
    )
    assert list(result.value) == list(result.actual.fillna(result.predicted))
    assert (
        root_mean_square(result.predicted - result.actual) <= 0.15 * result.actual.std()
    )


def test_adaptive_anomalies_detect_incidents_without_labels(spark, data_dir):
    result = to_sorted_pandas(streams.stream_adaptive_anomalies(spark, data_dir))
    expected = reference_anomaly_scores(data_dir)
    assert list(zip(result.host, result.ts)) == list(expected.index)
    assert_allclose(result.score, expected, rtol=1e-6)
    scored_df = result.dropna().reset_index()
    is_incident = in_incident(data_dir, scored_df)
    assert roc_auc(scored_df.score, is_incident) >= 0.8
    assert scored_df.is_anomaly[~is_incident].mean() <= 0.05
    assert scored_df.is_anomaly[is_incident].mean() >= 0.4
