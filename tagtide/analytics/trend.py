"""Linear trends per series: least squares for projections, Huber loss for outlier robustness."""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    avg,
    ceil,
    col,
    collect_list,
    element_at,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    log1p,
    regr_intercept,
    regr_slope,
    signum,
    sqrt,
    struct,
    transform,
    unix_micros,
    unix_millis,
    when,
    width_bucket,
    xxhash64,
)

from tagtide.functions.times import DAY, TimeLike, epoch_ms, timestamp_literal
from tagtide.operators.joins import LookupTable, deterministic_salt
from tagtide.operators.ordered import with_position
from tagtide.operators.runs import repartition_by_size, run_hash
from tagtide.operators.settle import SERIES_COLUMNS, aggregate_per_series
from tagtide.runtime import materialize, new_shared_path, save

INITIAL_CELLS = 2**15

# Number of time buckets per series. After the first pass, each cell lies within one bucket.
_SPANS = 32
# A fit has converged when the gap between its loss and lower bound is this small.
_ABSOLUTE_TOLERANCE = 1e-7
# Axis scale factors, relative to the cut, for the smallest ellipse enclosing half of another.
_ALONG, _ACROSS = 2 / 3, (4 / 3) ** 0.5
_FIT_SCHEMA = "level double, slope double, loss double, floor double"


def _days_since(origin: TimeLike) -> Column:
    return (unix_millis("ts") - epoch_ms(origin)) / DAY


def project_to_limit(
    points: DataFrame,
    limit: float,
    now: TimeLike,
    min_points: int = 10,
    min_slope: float = 0.001,
) -> DataFrame:
    """Fit a least-squares line to each series up to ``now`` and predict when it reaches ``limit``.

    ``days_to_limit`` is 0 if the line has already reached it. Otherwise it is null unless the
    slope exceeds ``min_slope`` per day.
    """
    now = epoch_ms(now)
    fits = aggregate_per_series(
        points.filter(col("ts") <= timestamp_literal(now)),
        [],
        F.count("*").alias("n_points"),
        regr_slope("value", _days_since(now)).alias("slope_per_day"),
        regr_intercept("value", _days_since(now)).alias("level_now"),
    )
    slope = col("slope_per_day")
    level = col("level_now")
    days = when(level >= limit, 0.0).when(slope > min_slope, (limit - level) / slope)
    return fits.filter(col("n_points") >= min_points).withColumn("days_to_limit", days)


def fit_huber_trend(
    points: DataFrame,
    origin: TimeLike,
    min_points: int = 10,
    tolerance: float = 5e-4,
    first_cells: int = INITIAL_CELLS,
) -> DataFrame:
    """Fit ``level + slope_per_day * days since origin`` to each series by minimizing Huber loss.

    The loss of a residual r is r * r / 2 for abs(r) <= 1 and abs(r) - 0.5 otherwise. The returned
    ``loss`` is guaranteed to be within a relative ``tolerance`` of the minimum.

    Spark aggregates a series into the centroids of a bounded number of cells, and one task fits
    them. The loss is convex, so the centroids' loss never exceeds that of their points, and the
    fit yields a lower bound (``floor``). A series converges once its loss on the original points
    is close enough to that bound. The initial cells are runs of consecutive points. Each later
    pass also splits cells by their residuals from the latest line, which makes the bound tight
    near that line, so no line fails the convergence check twice.
    """
    passes_path = new_shared_path(points.sparkSession, "trend")
    xy_columns = {"x": _days_since(origin), "y": col("value")}
    points = materialize(points.select(*SERIES_COLUMNS, "ts", "value"), "trend-points")
    x_range_aggs = {"first_x": (F.min, "x"), "last_x": (F.max, "x")}
    short_fits, long_fits = (
        _fit_centroids(cells.withColumns(xy_columns), tolerance, x_range_aggs)
        for cells in _assign_initial_cells(points, first_cells)
    )
    initial_fits = short_fits.unionByName(long_fits).filter(
        col("n_points") >= min_points
    )
    # If every cell holds a single point, the centroid loss equals the loss on the points.
    fits = initial_fits.select(
        *SERIES_COLUMNS,
        "n_points",
        "first_x",
        "last_x",
        array(struct("fit.level", "fit.slope")).alias("tried"),
        "fit.loss",
        "fit.floor",
        lit(0).cast("bigint").alias("cells_before"),
        (col("n_cells") == col("n_points")).alias("proven"),
    )

    remaining = points.withColumns(xy_columns).select(*SERIES_COLUMNS, *xy_columns)
    for pass_number in count():
        unconverged = save(fits, f"{passes_path}/pass={pass_number}").filter(
            ~col("proven")
        )
        if unconverged.isEmpty():
            break
        points_with_fit = LookupTable(unconverged, SERIES_COLUMNS).attach(
            remaining, deterministic_salt("x")
        )
        points_with_fit = materialize(points_with_fit, "unproven-points")
        remaining = points_with_fit.select(*SERIES_COLUMNS, *xy_columns)
        fits = _evaluate_and_refine(points_with_fit, unconverged, tolerance)

    converged = (
        points.sparkSession.read.schema(fits.schema)
        .parquet(passes_path)
        .filter("proven")
    )
    final_line = element_at("tried", -1)
    level = final_line["level"].alias("level")
    slope = final_line["slope"].alias("slope_per_day")
    return converged.select(*SERIES_COLUMNS, "n_points", level, slope, "loss")


def _assign_initial_cells(
    points: DataFrame, max_cells: int
) -> tuple[DataFrame, DataFrame]:
    """Add ``cell`` and return the points of short and long series separately.

    A short series gets one cell per point and is shuffled directly to the task that fits it. Only
    long series need row numbering.
    """
    sizes = points.groupBy(*SERIES_COLUMNS).agg(F.count("*").alias("size"))
    long_series = LookupTable(
        materialize(sizes.filter(col("size") > max_cells), "long-series"),
        SERIES_COLUMNS,
    )
    points_with_size = long_series.attach(points, run_hash(SERIES_COLUMNS), "left")
    short_points = repartition_by_size(
        points_with_size.filter(isnull("size")), *SERIES_COLUMNS
    )
    long_points = with_position(points_with_size.filter(isnotnull("size")))
    cell = floor(col("position") / ceil(col("n_positions") / max_cells))
    return short_points.withColumn("cell", unix_micros("ts")), long_points.withColumn(
        "cell", cell
    )


def _evaluate_and_refine(
    points_with_fit: DataFrame, fits: DataFrame, tolerance: float
) -> DataFrame:
    """Compute the loss of each series' latest line and append a refined one if not converged."""
    x = col("x")
    latest_line = element_at("tried", -1)

    def residual(line: Column) -> Column:
        return col("y") - line["level"] - line["slope"] * x

    def residual_bucket(line: Column) -> Column:
        """Bucket residuals so a centroid underestimates the loss by at most ``tolerance / 4``."""
        min_scale = sqrt(_ABSOLUTE_TOLERANCE / col("n_points"))
        log_steps = log1p(F.abs(residual(line)) / min_scale) / math.sqrt(tolerance)
        return signum(residual(line)) * ceil(log_steps)

    time_bucket = width_bucket(x, "first_x", "last_x", _SPANS)
    abs_residual = F.abs(residual(latest_line))
    bucketed = points_with_fit.select(
        *SERIES_COLUMNS,
        "x",
        residual(latest_line).alias("y"),
        xxhash64(time_bucket, transform("tried", residual_bucket)).alias("cell"),
        when(abs_residual <= 1, abs_residual * abs_residual / 2)
        .otherwise(abs_residual - 0.5)
        .alias("loss"),
    )
    residual_fits = _fit_centroids(bucketed, tolerance, {"loss": (F.sum, "loss")})

    lower_bound = greatest("floor", "fit.floor")
    gap = col("loss") - lower_bound * (1 + tolerance)
    # If a line splits no cell, the lower bound was already tight there, which implies convergence.
    cells_unchanged = col("n_cells") == col("cells_before")
    is_converged = (gap <= _ABSOLUTE_TOLERANCE) | cells_unchanged
    refined_line = struct(
        *[
            (latest_line[name] + col("fit")[name]).alias(name)
            for name in ("level", "slope")
        ]
    )
    history = when(is_converged, col("tried")).otherwise(
        array_append("tried", refined_line)
    )
    joined = fits.drop("loss", "n_points").join(residual_fits, list(SERIES_COLUMNS))
    updates = {
        "tried": history,
        "floor": lower_bound,
        "cells_before": col("n_cells"),
        "proven": is_converged,
    }
    return joined.withColumns(updates).select(fits.columns)


def _fit_centroids(
    points: DataFrame, tolerance: float, extra_aggs: dict[str, tuple]
) -> DataFrame:
    """Fit a line to each series' cell centroids and return it in the ``fit`` column.

    ``extra_aggs`` maps additional output column names to (aggregate function, column) pairs.
    """

    @arrow_udf(_FIT_SCHEMA)
    def fit(series: pa.Array) -> pa.Array:
        x, y, weights = (column.to_numpy() for column in series.flatten().flatten())
        fitted = fit_huber_lines(
            x, y, series.value_lengths().to_numpy(), tolerance / 5, weights
        )
        return pa.StructArray.from_arrays(fitted, ["level", "slope", "loss", "floor"])

    centroids = points.groupBy(*SERIES_COLUMNS, "cell").agg(
        struct(avg("x").alias("x"), avg("y").alias("y"), F.count("*").alias("n")).alias(
            "at"
        ),
        *[agg_fn(column).alias(name) for name, (agg_fn, column) in extra_aggs.items()],
    )
    return centroids.groupBy(*SERIES_COLUMNS).agg(
        fit(collect_list("at")).alias("fit"),
        F.count("*").alias("n_cells"),
        F.sum("at.n").alias("n_points"),
        *[agg_fn(name).alias(name) for name, (agg_fn, _) in extra_aggs.items()],
    )


def fit_huber_lines(
    x: np.ndarray,
    y: np.ndarray,
    sizes: np.ndarray,
    tolerance: float,
    weights: np.ndarray | float = 1.0,
) -> list[np.ndarray]:
    """Return the level, slope, loss and a lower bound on the minimum loss for each group.

    ``sizes`` gives the lengths of consecutive groups of points, and ``weights`` their per-point
    frequency weights.

    Uses the ellipsoid method, vectorized across groups: it maintains an ellipse containing the
    optimum and halves it using the gradient. Unlike iteratively reweighted least squares, it
    cannot stall on values far larger than 1, and each step yields a lower bound that serves as
    the stopping criterion.
    """
    starts = np.cumsum(sizes) - sizes

    def weighted_sum(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values * weights, starts)

    def repeat_per_point(values: np.ndarray) -> np.ndarray:
        return np.repeat(values, sizes)

    n = weighted_sum(np.ones(len(x)))
    x_mean = weighted_sum(x) / n
    x_std = np.sqrt(weighted_sum((x - repeat_per_point(x_mean)) ** 2) / n)
    x_std[x_std == 0] = 1
    x_scaled = (x - repeat_per_point(x_mean)) / repeat_per_point(x_std)

    def losses_and_derivatives(coefs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        residual = (
            y - repeat_per_point(coefs[:, 0]) - repeat_per_point(coefs[:, 1]) * x_scaled
        )
        derivative = np.clip(residual, -1, 1)
        return derivative * (residual - derivative / 2), derivative

    def loss_and_gradient(coefs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        losses, derivative = losses_and_derivatives(coefs)
        return weighted_sum(losses), -np.column_stack(
            [weighted_sum(derivative), weighted_sum(derivative * x_scaled)]
        )

    def typical_loss(coefs: np.ndarray) -> np.ndarray:
        """Return n times the shifted geometric mean of the losses, which is robust to outliers."""
        return n * np.expm1(
            weighted_sum(np.log1p(losses_and_derivatives(coefs)[0])) / n
        )

    coefs = np.column_stack([weighted_sum(y), weighted_sum(y * x_scaled)]) / n[:, None]
    loss, gradient = loss_and_gradient(coefs)
    best_coefs = coefs.copy()
    best_loss = loss
    lower_bound = np.zeros(len(sizes))
    # Residuals with a loss of L have a norm of at most L + sqrt(2L), and the least-squares line
    # differs from any other line by less than that line's residuals.
    axes = np.eye(2) * ((loss + np.sqrt(2 * loss)) / np.sqrt(n))[:, None, None]
    while True:
        direction = np.einsum("nij,ni->nj", axes, gradient)
        max_decrease = np.hypot(*direction.T)
        lower_bound = np.fmax(lower_bound, loss - max_decrease)
        # One extreme outlier makes any line look near-optimal, so also check the typical loss.
        gap = np.where(
            np.isfinite(max_decrease), best_loss * (1 - 1e-14) - lower_bound - 1e-9, 0
        )
        if (
            not (gap > tolerance * lower_bound).any()
            and not (gap > tolerance * typical_loss(best_coefs)).any()
        ):
            break
        direction /= np.where(max_decrease > 0, max_decrease, 1)[:, None]
        step = np.einsum("nij,nj->ni", axes, direction)
        coefs = coefs - step / 3
        axes = _ACROSS * axes + (_ALONG - _ACROSS) * np.einsum(
            "ni,nj->nij", step, direction
        )
        loss, gradient = loss_and_gradient(coefs)
        best_coefs[loss < best_loss] = coefs[loss < best_loss]
        best_loss = np.fmin(loss, best_loss)
    slope = best_coefs[:, 1] / x_std
    return [best_coefs[:, 0] - slope * x_mean, slope, best_loss, lower_bound]
