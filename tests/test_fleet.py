"""Tests for error budget burn rates, histograms and peer scores against hand-computed results."""

import math

from tagtide.analytics import fleet
from tests.rows import HOUR, make_points, series, collect_tuples


def test_alert_requires_high_burn_rate_in_both_windows(spark):
    rows = series("requests", {0: 96, HOUR: 32, 2 * HOUR: 32, 3 * HOUR: 16}, dc="a")
    rows += series("errors", {HOUR: 32, 2 * HOUR: 24, 9 * HOUR: 1}, dc="a")
    rows += series("errors", {0: 50})
    rates_df = fleet.compute_burn_rates(
        make_points(spark, rows), "errors", "requests", "dc", 0.125, 2, 3
    )
    assert collect_tuples(rates_df, "ts", "burn", "long_burn", "alert") == [
        (0, 0, 0, False),
        (HOUR, 8, 2, False),
        (2 * HOUR, 6, 7, True),
        (3 * HOUR, 0, 4, False),
        (9 * HOUR, None, None, False),
    ]


def test_histogram_bucket_boundaries_are_exact(spark):
    values = [0.0, -0.0, 2.0**29, math.nextafter(2**29, 0), -4, -7.9, 0.3, 1.7e308]
    histogram_df = fleet.exponential_histogram(
        make_points(spark, series("m", dict(enumerate(values))))
    )
    expected = [(-4, 2), (0, 2), (0.25, 1), (2**28, 1), (2**29, 1), (2**1023, 1)]
    assert collect_tuples(histogram_df, "bound", "n_points") == expected


def test_peer_scores_detect_outlier_but_not_group_wide_increase(spark, scattered):
    rows = []
    for host, value in enumerate([9, 10, 11, 12, 1011]):
        rows += series("m", {0: value, HOUR: 5000.1}, host=str(host), role="web")
    rows += series("m", {0: 1}, host="x", role="db") + series(
        "m", {0: 3}, host="y", role="db"
    )
    scores = dict(
        collect_tuples(
            fleet.compute_peer_scores(make_points(spark, rows), "role"),
            "value",
            "score",
        )
    )
    assert scores == {
        9: -2,
        10: -1,
        11: 0,
        12: 1,
        1011: 1000,
        5000.1: None,
        1: None,
        3: None,
    }
