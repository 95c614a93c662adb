"""Models that are trained on earlier rows, saved, reloaded and applied to later rows."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, PolynomialExpansion, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    timestamp_millis,
    unix_micros,
)

from tagtide.functions.numbers import is_finite
from tagtide.functions.tags import has_tags, tag
from tagtide.functions.times import (
    HOUR,
    TimeLike,
    floor_time,
    hour_index,
    hour_of_day,
    timestamp_literal,
)
from tagtide.operators.select import select_points
from tagtide.runtime import materialize

_LOAD_FEATURES = ["previous", "latest", "two_ago", "day_mean", "usual", "usual_before"]

log = logging.getLogger(__name__)


def train_and_predict(
    df: DataFrame,
    is_training: Column,
    stages: list,
    model_path: str,
    fallback_columns: Mapping[str, Column],
) -> DataFrame:
    """Fit a pipeline on the training rows, save and reload it, and score the remaining rows.

    If there are no training rows, add ``fallback_columns`` to the remaining rows instead.
    """
    train_df = df.filter(is_training)
    scoring_df = df.filter(~is_training)
    if train_df.isEmpty():
        log.warning(
            "there are no rows to train on, so no model is saved at %s", model_path
        )
        return scoring_df.withColumns(fallback_columns)
    Pipeline(stages=stages).fit(train_df).save(model_path)
    return PipelineModel.load(model_path).transform(scoring_df)


def build_load_features(points: DataFrame, metric: str) -> DataFrame:
    """Build the ``actual`` hourly mean and its lag features per host and hour.

    Hours without a mean for the preceding hour are dropped. Features use only data available
    before the hour starts. ``usual`` is the host's mean for the same hour on earlier days.
    """
    hourly_df = (
        select_points(points, metric)
        .filter(has_tags(["host"]))
        .groupBy(tag("host").alias("host"), floor_time("ts", "1h").alias("hour_start"))
        .agg(
            avg("value").alias("actual"),
            F.max(struct("ts", "value", tag("role").alias("role"))).alias("last"),
        )
        .withColumnRenamed("hour_start", "ts")
        .withColumns({"hour": hour_index(), "clock": hour_of_day()})
    )
    host_window = Window.partitionBy("host").orderBy("hour")
    prev_hour_window = host_window.rangeBetween(-1, -1)
    seasonal_window = (
        Window.partitionBy("host", "clock").orderBy("hour").rowsBetween(-28, -1)
    )
    day_mean = avg("actual").over(host_window.rangeBetween(-24, -1))
    lag_1h = F.max("actual").over(prev_hour_window)
    lag_2h = F.max("actual").over(host_window.rangeBetween(-2, -2))
    return (
        hourly_df.withColumn(
            "usual", coalesce(avg("actual").over(seasonal_window), day_mean)
        )
        .select(
            "host",
            "ts",
            "actual",
            "usual",
            lag_1h.alias("previous"),
            F.max("last.value").over(prev_hour_window).alias("latest"),
            coalesce(lag_2h, lag_1h).alias("two_ago"),
            day_mean.alias("day_mean"),
            coalesce(F.max("usual").over(prev_hour_window), lag_1h).alias(
                "usual_before"
            ),
            concat_ws("@", F.max("last.role").over(prev_hour_window), "clock").alias(
                "role_clock"
            ),
        )
        .filter(isnotnull("previous"))
    )


def forecast_next_hour(
    points: DataFrame, metric: str, train_until: TimeLike, model_path: str
) -> DataFrame:
    """Fit one linear model for all hosts and return hourly ``predicted`` from ``train_until`` on.

    The features are each host's recent and typical load and the daily seasonality of its role,
    so the model also applies to hosts not seen during training.
    """
    features_df = materialize(build_load_features(points, metric), "load-history")
    stages = [
        FeatureHasher(inputCols=["role_clock"], outputCol="rhythm", numFeatures=512),
        VectorAssembler(inputCols=[*_LOAD_FEATURES, "rhythm"], outputCol="features"),
        LinearRegression(
            labelCol="actual", predictionCol="predicted", regParam=0.1, solver="normal"
        ),
    ]
    is_training = col("ts") < timestamp_literal(train_until)
    scored_df = train_and_predict(
        features_df, is_training, stages, model_path, {"predicted": col("previous")}
    )
    return scored_df.select("host", "ts", "actual", "previous", "predicted")


def label_incident_hours(host_hours: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add ``label``, which is true if a closed incident for the host overlaps the hour.

    Incidents are exploded into one row per hour, clipped to the time range of the data, so the
    overlap check is an equi-join regardless of how many incidents a host has.
    """
    min_hour, max_hour = host_hours.agg(
        F.min(hour_index()), F.max(hour_index())
    ).first()
    first_hour = greatest(hour_index("started_at"), lit(min_hour or 0))
    last_hour = least(
        floor((unix_micros("ended_at") - 1) / (HOUR * 1000)), lit(max_hour or 0)
    )
    incident_hours_df = (
        incidents.filter(isnotnull("ended_at") & (first_hour <= last_hour))
        .select("host", explode(sequence(first_hour, last_hour)).alias("hour"))
        .select(
            "host",
            timestamp_millis(col("hour") * HOUR).alias("ts"),
            lit(True).alias("label"),
        )
        .distinct()
    )
    return host_hours.join(incident_hours_df, ["host", "ts"], "left").fillna(
        False, ["label"]
    )


def classify_incidents(
    host_hours: DataFrame, incidents: DataFrame, train_until: TimeLike, model_path: str
) -> DataFrame:
    """Predict the incident probability (``score``) of each host-hour from ``train_until`` on."""
    labelled_df = materialize(label_incident_hours(host_hours, incidents), "labelled")
    features_df = labelled_df.withColumns(
        {"vector": array_to_vector("features"), "target": col("label").cast("double")}
    )
    classifier = LogisticRegression(
        featuresCol="vector",
        labelCol="target",
        family="binomial",
        regParam=0.01,
        tol=1e-4,
    )
    is_training = col("ts") < timestamp_literal(train_until)
    fallback_columns = {"probability": array_to_vector(lit([0.5, 0.5]))}
    scored_df = train_and_predict(
        features_df, is_training, [classifier], model_path, fallback_columns
    )
    return scored_df.select(
        "host", "ts", "label", vector_to_array("probability")[1].alias("score")
    )


def impute_measure(
    readings: DataFrame,
    target: str,
    inputs: Sequence[str],
    may_train: Column,
    model_path: str,
) -> DataFrame:
    """Impute ``target`` from ``inputs`` using quadratic regression with interaction terms.

    Only readings with finite inputs are used. Those that satisfy ``may_train`` and have a non-null
    target form the training set. The rest are returned with ``actual``, ``predicted`` and
    ``value``, which is ``actual`` if present and ``predicted`` otherwise.
    """
    valid_df = readings.filter(forall(array(*inputs), is_finite))
    labelled_df = materialize(
        valid_df.withColumn("actual", col(target).cast("double")), "readings"
    )
    stages = [
        VectorAssembler(inputCols=list(inputs), outputCol="measures"),
        PolynomialExpansion(degree=2, inputCol="measures", outputCol="features"),
        LinearRegression(
            labelCol="actual", predictionCol="predicted", regParam=1e-6, solver="normal"
        ),
    ]
    fallback_columns = {"predicted": lit(None).cast("double")}
    scored_df = train_and_predict(
        labelled_df,
        may_train & isnotnull("actual"),
        stages,
        model_path,
        fallback_columns,
    )
    value = coalesce("actual", "predicted")
    return scored_df.select(*labelled_df.columns, "predicted", value.alias("value"))
