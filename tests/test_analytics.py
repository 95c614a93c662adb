"""Tests for statistics and models on edge cases and sizes that force distributed code paths."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col, create_map, lit

from tagtide.analytics import correlation, sketches, smoothing
from tagtide.analytics.forecast import forecast_with_intervals, forecast_year
from tagtide.analytics.shapes import compute_matrix_profile
from tagtide.analytics.thinning import compress_to_runs
from tagtide.analytics.trend import fit_huber_lines, fit_huber_trend
from tagtide.ml.clusters import cluster_shapes
from tagtide.ml.covariance import Axes, outlier_scores, principal_components
from tagtide.ml.neighbours import nearest_hosts
from tagtide.ml.supervised import build_load_features
from tests.compare import to_sorted_pandas
from tests.rows import (
    DAY,
    HOUR,
    START,
    at,
    make_df,
    make_points,
    series,
    collect_tuples,
)

PROFILES_SCHEMA = "host string, profile array<double>"
CURVES_SCHEMA = (
    "group string, member string, curve array<struct<hour bigint, value double>>"
)


@pytest.fixture
def dice():
    return np.random.default_rng(5)


@pytest.mark.parametrize(
    ("window", "seconds"), [("7m", 420), ("3h", 3 * HOUR), ("10h", 10 * HOUR)]
)
def test_moving_average_matches_window_means_after_spike(spark, dice, window, seconds):
    times = np.unique(np.append(dice.integers(0, 2 * DAY, 500), [0, seconds]))
    values = dice.random(len(times))
    values[3] = 1e200
    actual = to_sorted_pandas(
        smoothing.moving_average(
            make_points(spark, series("m", dict(zip(times.tolist(), values)))), window
        )
    )
    frames = [values[(times > time - seconds) & (times <= time)] for time in times]
    assert list(actual.n) == [len(frame) for frame in frames]
    assert_allclose(actual.moving_avg, [frame.mean() for frame in frames], rtol=1e-12)


@pytest.mark.parametrize("alpha", [0.001, 0.5, 0.999])
def test_exponential_smoothing_propagates_spike_across_chunks(spark, dice, alpha):
    values = pd.Series(dice.random(1500))
    values[7] = 1e200
    points_df = make_points(
        spark, series("m", {60 * i: value for i, value in values.items()})
    )
    actual = to_sorted_pandas(smoothing.exponential_smoothing(points_df, alpha))
    assert_allclose(
        actual.smoothed, values.ewm(alpha=alpha, adjust=False).mean(), rtol=1e-9
    )


def test_runs_merge_across_blocks_but_not_across_other_runs_or_days(spark):
    values = dict.fromkeys(range(0, 2 * DAY, 600), 1) | {HOUR: 9, HOUR + 600: 5}
    actual = collect_tuples(
        compress_to_runs(make_points(spark, series("m", values))), "first_ts", "level"
    )
    assert actual == [(0, 1), (HOUR, 9), (HOUR + 600, 5), (HOUR + 1200, 1), (DAY, 1)]


def test_run_spans_multiple_batches_in_dense_block(spark):
    values = {i / 10: float(i >= 25_000) for i in range(26_000)} | {4 * HOUR: 1}
    actual = collect_tuples(
        compress_to_runs(make_points(spark, series("m", values))), "level", "n_points"
    )
    assert actual == [(0, 25_000), (1, 1001)]


@pytest.mark.parametrize("spike", [1e3, 1e10])
def test_huber_fit_is_robust_to_spike(spike):
    days = np.arange(300) / 40
    values = np.where(days == 1, spike, 5 + 2 * days)
    level, slope, *_ = fit_huber_lines(days, values, np.array([300]), 1e-4)
    assert_allclose([*level, *slope], [5, 2], atol=0.02)


def test_centroid_trend_loss_matches_full_fit(spark, dice):
    times = np.append(np.arange(399) * 60, 300 * DAY)
    values_by_metric = {
        "flat": np.full(400, 7.0),
        "sawtooth": times % 5000 * 1e3,
        "spiky": times / DAY + dice.standard_cauchy(400),
    }
    rows = [
        row
        for metric, values in values_by_metric.items()
        for row in series(metric, dict(zip(times.tolist(), values)))
    ]
    actual = to_sorted_pandas(
        fit_huber_trend(make_points(spark, rows), START, first_cells=30)
    )
    lower_bounds = fit_huber_lines(
        np.tile(times / DAY, 3),
        np.concatenate(list(values_by_metric.values())),
        np.full(3, 400),
        1e-7,
    )[3]
    assert (actual.loss >= lower_bounds - 1e-6).all()
    assert (actual.loss <= lower_bounds * 1.001 + 1e-6).all()


def test_huber_trend_converges_in_few_passes_on_long_bimodal_series(spark, dice):
    seconds = np.arange(70_000) * 8
    values = dice.choice([0, 1e6], 70_000)
    points_df = make_points(spark, series("m", dict(zip(seconds.tolist(), values))))
    trend_df = fit_huber_trend(points_df, START)
    (fit,) = trend_df.collect()
    abs_errors = np.abs(values - fit.level - fit.slope_per_day * seconds / DAY)
    assert fit.loss == pytest.approx(
        np.where(abs_errors <= 1, abs_errors**2 / 2, abs_errors - 0.5).sum()
    )
    assert (
        fit.loss
        <= 1.001 * fit_huber_lines(seconds / DAY, values, np.array([70_000]), 1e-6)[3]
    )
    assert not any("pass=4" in path for path in trend_df.inputFiles())


@pytest.mark.parametrize("page_hours", [17, 2048])
def test_matrix_profile_matches_brute_force_across_pages(spark, dice, page_hours):
    values = dict(enumerate(dice.random(90))) | dict.fromkeys(range(60, 75), 0.1)
    del values[30]
    normalized = {}
    for start in values:
        subsequence = np.array([values.get(start + step, np.nan) for step in range(12)])
        if np.ptp(subsequence) > 0:
            normalized[start] = (subsequence - subsequence.mean()) / subsequence.std()
    expected = [
        min(
            (math.dist(query, normalized[b]), b * HOUR, a * HOUR)
            for b in normalized
            if abs(a - b) >= 12
        )
        for a, query in normalized.items()
    ]
    rows = series(
        "m", {hour * HOUR + 5: 1e6 + 50 * value for hour, value in values.items()}
    )
    rows += series("short", {hour * HOUR: hour % 3 for hour in range(23)})
    profile_df = compute_matrix_profile(make_points(spark, rows), page_hours=page_hours)
    assert_allclose(
        collect_tuples(profile_df, "ts", "match_ts", "distance"),
        np.fliplr(expected),
        atol=1e-7,
    )


def make_curves(spark, pdf: pd.DataFrame):
    return make_df(
        spark,
        CURVES_SCHEMA,
        [("g", name, list(values.dropna().items())) for name, values in pdf.items()],
    )


def test_correlations_cover_all_pairs_when_group_is_split_into_blocks(spark, dice):
    pdf = pd.DataFrame(
        1e6 + dice.normal(size=(60, 11)), columns=list("abcdefghijk")
    ).mask(dice.random((60, 11)) < 0.3)
    pdf["a"], pdf["b"] = 0.1, [0.1] * 28 + [1e9] * 32
    pdf["c"], pdf["d"] = pd.Series(dice.random(28)), np.append(
        dice.random(28), [1e7] * 32
    )
    actual = to_sorted_pandas(
        correlation.correlations(make_curves(spark, pdf), hand_size=3)
    )

    pairs = [pdf[list(pair)].dropna() for pair in itertools.combinations(pdf, 2)]
    pairs = [pair for pair in pairs if len(pair) >= 24]
    assert list(zip(actual.member_a, actual.member_b, actual.n_hours)) == [
        (*pair, len(pair)) for pair in pairs
    ]
    assert_allclose(
        actual.r,
        [
            np.corrcoef(pair.T)[0, 1] if pair.nunique().min() > 1 else np.nan
            for pair in pairs
        ],
        atol=1e-7,
    )


@pytest.mark.parametrize("hand_size", [2, 100])
def test_correlated_groups_are_connected_components(spark, dice, hand_size):
    noise = dice.normal(size=(12, 500))
    pdf = pd.DataFrame(
        {name: noise[i : i + 4].sum(axis=0) for i, name in enumerate("hbfcgd")}
        | {"a": noise[11]}
    )
    pdf["short"] = pdf["h"][:5]
    groups_df = correlation.find_correlated_groups(
        make_curves(spark, pdf), 0.65, hand_size=hand_size
    )
    assert collect_tuples(groups_df, "member", "root", "size") == [
        ("a", "a", 1),
        *[(name, "b", 6) for name in "bcdfgh"],
        ("short", "short", 1),
    ]


def test_cardinality_estimates_ignore_duplicates_above_exact_threshold(spark):
    points_df = spark.range(60_000).select(
        lit("m").alias("metric"),
        create_map(lit("id"), col("id").cast("string")).alias("tags"),
        lit(START).alias("ts"),
    )
    baseline, with_duplicates = (
        sketches.estimate_active_series(
            sketches.build_daily_series_sketches(df)
        ).first()
        for df in (points_df, points_df.union(points_df.limit(999)).repartition(3))
    )
    assert baseline == with_duplicates
    assert baseline.day_series == pytest.approx(60_000, rel=0.03)


def test_forecasts_do_not_leak_future_values(spark, dice):
    months = [
        (month - START).total_seconds()
        for month in pd.date_range("2020-03-01", periods=60, freq="MS", tz="UTC")
    ]
    history = dict(zip(months, dice.random(48)))
    rows = series("a", history | dict.fromkeys(months[48:], 1e6)) + series("b", history)
    actual = collect_tuples(
        forecast_with_intervals(make_points(spark, rows), START),
        "metric",
        "ts",
        "forecast",
        "low",
        "high",
    )
    assert [row[1:] for row in actual[:12]] == [row[1:] for row in actual[12:]]


@pytest.mark.parametrize(
    "offsets", [np.arange(-36, 0), np.arange(-500, -460), np.arange(-36, 0) * 12]
)
@pytest.mark.parametrize("level", [0.0, 5.0])
def test_forecast_preserves_constant_level_regardless_of_sparsity(offsets, level):
    assert_allclose(forecast_year(offsets, np.full(len(offsets), level), 0.8), level)


def test_load_features_do_not_leak_target_hour(spark):
    hourly_values = {hour * HOUR: hour % 5 for hour in range(60)}
    points_df = make_points(
        spark,
        series("m", hourly_values, host="a")
        + series("m", hourly_values | {59 * HOUR: 99}, host="b"),
    )
    first, second = collect_tuples(
        build_load_features(points_df, "m")
        .where(col("ts") == at(59 * HOUR))
        .drop("host", "actual")
    )
    assert first == second


def test_nearest_hosts_meets_recall_target_with_duplicate_profiles(spark, dice):
    vectors = np.vstack(
        [np.zeros((500, 24)), dice.normal(size=(1000, 6)) @ dice.normal(size=(6, 24))]
    )
    profiles_df = make_df(
        spark,
        PROFILES_SCHEMA,
        [(f"{i:04}", vector) for i, vector in enumerate(vectors)],
    )
    actual = to_sorted_pandas(nearest_hosts(profiles_df, cell_size=200))
    kth_distances = np.repeat(
        [np.sort(np.linalg.norm(vectors - vector, axis=1))[5] for vector in vectors], 5
    )
    assert list(actual.place) == [1, 2, 3, 4, 5] * len(vectors)
    assert not actual.duplicated(["host", "neighbour"]).any()
    assert (actual.distance <= kth_distances + 1e-9).mean() >= 0.94


@pytest.mark.parametrize("n_hosts", [0, 1, 3])
def test_nearest_hosts_and_clustering_handle_fewer_than_k_hosts(
    spark, tmp_path, n_hosts
):
    profiles_df = make_df(
        spark,
        PROFILES_SCHEMA,
        [(str(i), [i % 2 * 8 + i, *[i] * 23]) for i in range(n_hosts)],
    )
    assert nearest_hosts(profiles_df).count() == n_hosts * (n_hosts - 1)
    clusters = to_sorted_pandas(
        cluster_shapes(profiles_df, 4, str(tmp_path / "centres"))
    )
    assert sorted(set(clusters.cluster_no)) == list(range(min(n_hosts, 2)))
    assert_allclose(clusters.distance, 0, atol=1e-9)


def test_outlier_scores_and_pca_handle_degenerate_features(spark, tmp_path):
    df = make_df(
        spark,
        "ts timestamp, features array<double>",
        [(at(i), [i, 0.1 * i, 5]) for i in range(9)],
    )
    assert collect_tuples(outlier_scores(df, 2, at(8)), "score") == [(None,)]
    assert collect_tuples(outlier_scores(df.limit(1), 3, at(0)), "score") == [(None,)]
    assert principal_components(df.limit(1), 3, 2, str(tmp_path / "one")).count() == 0
    components = to_sorted_pandas(
        principal_components(df, 3, 2, str(tmp_path / "many"))
    )
    assert_allclose(components[["pc1", "pc2"]].var(), [2, 0], atol=1e-12)


def test_constant_features_have_zero_variance_across_partitions(
    spark, dice, tmp_path, scattered
):
    constants = [round(10 + 0.71 * n, 2) for n in range(24)]
    for start in range(0, 24, 6):
        features = [
            (at(i), [dice.random(), *constants[start : start + 6]]) for i in range(203)
        ]
        df = make_df(
            spark, "ts timestamp, features array<double>", features
        ).repartition(7, "ts")
        assert not Axes.fit(df, 7).deviations[1:].any()
    assert set(collect_tuples(outlier_scores(df, 7, at(150)), "score")) == {(None,)}
    assert set(
        collect_tuples(principal_components(df, 7, 2, str(tmp_path / "axes")), "pc2")
    ) == {(0,)}
