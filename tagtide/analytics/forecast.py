"""Twelve-month forecasts for monthly series, using one small model per series."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    map_from_entries,
    pandas_udf,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from tagtide.functions.columns import evaluate_once
from tagtide.functions.times import (
    TimeLike,
    timestamp_literal,
    month_index,
    month_start,
)
from tagtide.operators.settle import SERIES_COLUMNS, aggregate_per_series

SEASON_LENGTH = 12

# Candidate exponential smoothing factors for the level; model selection tries them all.
_LEVEL_SMOOTHING_FACTORS = np.array([0.0, 0.03, 0.08, 0.15, 0.3, 0.6])
_VALIDATION_YEARS = 8


def holt_winters(
    points: DataFrame,
    level_gain: float = 0.3,
    trend_gain: float = 0.01,
    season_gain: float = 0.2,
    min_values: int = 24,
) -> DataFrame:
    """Forecast the twelve months after each series' last value with additive Holt-Winters.

    The first twelve calendar months initialize the level and seasonal components. Missing months
    are treated as having zero forecast error. The recurrence runs in the JVM as a fold over each
    series' array of monthly values.
    """
    history = map_from_entries(collect_list(struct(month_index(), "value")))
    series = aggregate_per_series(
        points,
        [],
        history.alias("history"),
        F.min(month_index()).alias("first"),
        F.max(month_index()).alias("last"),
    ).where(size("history") >= max(min_values, SEASON_LENGTH))
    monthly_values = F.transform(
        sequence("first", "last"), lambda month: col("history")[month]
    )
    dense_series = series.select("*", evaluate_once(months=monthly_values))

    first_year = F.slice("months", 1, SEASON_LENGTH)
    observed = array_compact(first_year)
    level = aggregate(observed, lit(0.0), lambda acc, value: acc + value) / size(
        observed
    )
    seasons = F.transform(first_year, lambda value: coalesce(value - level, lit(0.0)))

    def update_state(state: Column, value: Column) -> Column:
        predicted_level = state["level"] + state["trend"]
        season = state["seasons"][0]
        error = coalesce(value - (predicted_level + season), lit(0.0))
        return _build_state(
            predicted_level + level_gain * error,
            state["trend"] + trend_gain * error,
            concat(
                F.slice(state["seasons"], 2, SEASON_LENGTH),
                array(season + season_gain * error),
            ),
        )

    remaining_months = F.slice("months", SEASON_LENGTH + 1, size("months"))
    final_state = aggregate(
        remaining_months, _build_state(level, lit(0.0), seasons), update_state
    )
    horizon = col("index") + 1
    forecast = col("state.level") + horizon * col("state.trend") + col("season")
    return (
        dense_series.select(
            *SERIES_COLUMNS, "tags", "last", evaluate_once(state=final_state)
        )
        .select("*", posexplode("state.seasons").alias("index", "season"))
        .select(
            *SERIES_COLUMNS,
            "tags",
            horizon.alias("horizon"),
            month_start(col("last") + horizon).alias("ts"),
            forecast.alias("forecast"),
        )
    )


def _build_state(level: Column, trend: Column, seasons: Column) -> Column:
    """Build the Holt-Winters state struct. ``seasons`` must start with the upcoming month."""
    state = struct(level, trend, seasons)
    return state.cast("struct<level double, trend double, seasons array<double>>")


def forecast_with_intervals(
    points: DataFrame,
    first_month: TimeLike,
    coverage: float = 0.8,
    min_values: int = 36,
) -> DataFrame:
    """Forecast twelve months starting at ``first_month``, training only on earlier months.

    Returns ``forecast``, a prediction interval from ``low`` to ``high`` with the nominal
    ``coverage``, and the ``actual`` value where available, for backtesting.
    """
    if min_values < 2 * SEASON_LENGTH:
        raise ValueError("choosing a model takes at least two years of values")

    @pandas_udf("forecast array<double>, low array<double>, high array<double>")
    def forecast_udf(offsets: pd.Series, values: pd.Series) -> pd.DataFrame:
        forecasts = [
            forecast_year(*history, coverage) for history in zip(offsets, values)
        ]
        return pd.DataFrame(forecasts, columns=["forecast", "low", "high"])

    origin = month_index(timestamp_literal(first_month))
    entry = struct((month_index() - origin).alias("offset"), "value")
    series = aggregate_per_series(
        points.where(entry["offset"] < SEASON_LENGTH),
        [],
        collect_list(when(entry["offset"] < 0, entry)).alias("history"),
        map_from_entries(collect_list(when(entry["offset"] >= 0, entry))).alias(
            "actuals"
        ),
    ).where(size("history") >= min_values)
    offset = col("offset")
    return (
        series.withColumn("year", forecast_udf("history.offset", "history.value"))
        .withColumn("offset", explode(sequence(lit(0), lit(SEASON_LENGTH - 1))))
        .select(
            *SERIES_COLUMNS,
            "tags",
            month_start(origin + offset).alias("ts"),
            col("actuals")[offset].alias("actual"),
            *[
                col("year")[name][offset].alias(name)
                for name in ("forecast", "low", "high")
            ],
        )
    )


def forecast_year(
    offsets: np.ndarray, values: np.ndarray, coverage: float
) -> tuple[np.ndarray, ...]:
    """Return (forecast, low, high) for months 0 to 11 from ``values`` at negative ``offsets``.

    Candidate models are backtested on each recent year, training on the years before it. The model
    with the lowest mean absolute error is selected, and its errors determine the prediction
    interval. Positive series are also fitted on a log scale, which captures seasonality and noise
    that grow with the level.
    """
    n_years = -(offsets.min() // SEASON_LENGTH)
    history = np.full((n_years, SEASON_LENGTH), np.nan)
    history.flat[offsets + n_years * SEASON_LENGTH] = values
    counts = np.isfinite(history).sum(axis=1)
    has_history = counts.cumsum() - counts >= SEASON_LENGTH
    validation_years = np.flatnonzero(has_history & (counts > 0))[-_VALIDATION_YEARS:]

    candidates = []
    transforms = [(np.positive, np.positive)] + [(np.log, np.exp)] * bool(
        values.min() > 0
    )
    for transform, inverse in transforms:
        forecasts = _candidate_forecasts(
            transform(history), np.append(validation_years, n_years)
        )
        mae = np.nanmean(
            np.abs(inverse(forecasts[:, :-1]) - history[validation_years]), axis=(1, 2)
        )
        best_forecasts = forecasts[mae.argmin()]
        errors = transform(history[validation_years]) - best_forecasts[:-1]
        quantiles = [(1 - coverage) / 2, (1 + coverage) / 2]
        lower, upper = np.quantile(
            errors[np.isfinite(errors)], quantiles, method="median_unbiased"
        )
        prediction = [
            inverse(best_forecasts[-1] + shift)
            for shift in (0, min(lower, 0), max(upper, 0))
        ]
        candidates.append(
            (mae.min() if np.isfinite(prediction).all() else np.inf, tuple(prediction))
        )
    return min(candidates, key=lambda candidate: candidate[0])[1]


def _candidate_forecasts(history: np.ndarray, target_years: np.ndarray) -> np.ndarray:
    """Return forecasts indexed by [candidate, target year, month], each fitted on earlier years.

    Each candidate combines calendar-month means, an optional shared linear trend, and an
    exponentially weighted mean of the residuals.
    """
    time = np.arange(history.size).reshape(history.shape)
    train_mask = (
        np.isfinite(history)
        & (np.arange(len(history)) < target_years[:, None])[:, :, None]
    )
    month_counts = train_mask.sum(axis=1, keepdims=True)

    def average_by_month(values: np.ndarray) -> np.ndarray:
        totals = np.where(train_mask, values, 0).sum(axis=1, keepdims=True)
        overall_mean = totals.sum(axis=2, keepdims=True) / month_counts.sum(
            axis=2, keepdims=True
        )
        return np.where(
            month_counts > 0, totals / np.maximum(month_counts, 1), overall_mean
        )

    seasonal_means = average_by_month(history)
    mean_time = average_by_month(time)
    centered_values = np.where(train_mask, history - seasonal_means, 0)
    centered_time = np.where(train_mask, time - mean_time, 0)
    slope = (centered_values * centered_time).sum(axis=(1, 2)) / np.maximum(
        (centered_time**2).sum(axis=(1, 2)), 1
    )
    slopes = np.stack([np.zeros_like(slope), slope])[:, :, None, None]

    latest_time = np.where(train_mask, time, 0).max(axis=(1, 2), keepdims=True)
    weights = train_mask * (
        1 - _LEVEL_SMOOTHING_FACTORS[:, None, None, None]
    ) ** np.maximum(latest_time - time, 0)
    residuals = centered_values - slopes * centered_time
    # Axes: s = slope, g = gain (smoothing factor), t = target year, y = year, m = month.
    levels = np.einsum("gtym,stym->sgt", weights, residuals) / weights.sum(axis=(2, 3))

    target_offsets = (
        target_years[:, None] * SEASON_LENGTH
        + np.arange(SEASON_LENGTH)
        - mean_time[:, 0]
    )
    forecasts = (seasonal_means[:, 0] + slopes[..., 0] * target_offsets)[
        :, None
    ] + levels[..., None]
    return forecasts.reshape(-1, len(target_years), SEASON_LENGTH)
