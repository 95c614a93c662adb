"""Jobs that analyse the monthly climate, rainfall and visitor series in the period tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tagtide.analytics import forecast, monthly
from tagtide.functions.times import TimeLike
from tagtide.jobs.common import read_monthly_series, tag_column
from tagtide.operators.select import select_points


def _select_with_name_tag(series: DataFrame, *columns: str) -> DataFrame:
    return series.select("metric", tag_column("name"), *columns)


def downsample_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each monthly series into quarterly and yearly totals, means and maxima."""
    aggregations = {
        "n_months": "count",
        "sum_value": "sum",
        "avg_value": "avg",
        "max_value": "max",
    }
    rollup_df = monthly.calendar_rollup(
        read_monthly_series(spark, data_dir), ["quarter", "year"], aggregations
    )
    result_df = rollup_df.withColumn("n_months", col("n_months").cast("int"))
    return _select_with_name_tag(result_df, "unit", "ts", *aggregations)


def temperature_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly temperature high, low and range for each location."""
    return monthly.high_low_spread(
        select_points(read_monthly_series(spark, data_dir), "temperature")
    )


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month with the same month of the prior year to control for seasonality."""
    yoy_df = monthly.year_over_year(read_monthly_series(spark, data_dir))
    return _select_with_name_tag(
        yoy_df, "ts", "value", "prior_value", "delta", "delta_pct"
    )


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each monthly series into trend, seasonal and remainder components."""
    components_df = monthly.decompose(read_monthly_series(spark, data_dir))
    return _select_with_name_tag(
        components_df, "ts", "value", "trend", "seasonal", "remainder"
    )


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the strongest level shift in each series, e.g. from a station relocation."""
    shifts_df = monthly.detect_level_shift(read_monthly_series(spark, data_dir))
    return _select_with_name_tag(shifts_df, "shift_ts", "mean_before", "mean_after")


def holt_winters_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next twelve months of each series using Holt-Winters smoothing."""
    forecast_df = forecast.holt_winters(read_monthly_series(spark, data_dir))
    return _select_with_name_tag(forecast_df, "horizon", "ts", "forecast")


def seasonal_forecast_backtest(
    spark: SparkSession, data_dir: str, first_month: TimeLike = "2008-09-01"
) -> DataFrame:
    """Return forecasts, 80% prediction intervals and actuals for the year from ``first_month``."""
    forecast_df = forecast.forecast_with_intervals(
        read_monthly_series(spark, data_dir), first_month
    )
    return _select_with_name_tag(
        forecast_df.filter(isnotnull("actual")),
        "ts",
        "actual",
        "forecast",
        "low",
        "high",
    )
