"""Streaming versions of the ride, traffic and scoring jobs.

Each job stores its table and checkpoint in its own directory under `out_dir`. Rerunning with the
same `out_dir` processes only new files. Late data is always included, so there are no
watermarks. See `sinks` for the `every` and `expire` options.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.functions.rules import clip_negative
from foldspar.ml.base import ChainModel
from foldspar.ml.learners import load_preset
from foldspar.ml.preprocessing import TreePreprocessor
from foldspar.ml.training_set import training_set
from foldspar.operators.aggregate import Stat, column_stats, summarize
from foldspar.operators.joins import lookup
from foldspar.plans.cleaning import read_all_cars, enrich_rides
from foldspar.sources.submissions import SOURCE_KEYS
from foldspar.sources.tables import TARGETS, stream_table
from foldspar.sources.workspace import Workspace
from foldspar.streaming.distinct import with_first_occurrences
from foldspar.streaming.sinks import append_to_table, upsert_into_table

__all__ = [
    "stream_car_ride_stats",
    "stream_enrich_rides",
    "stream_fold_scores",
    "stream_host_counts",
    "stream_score_cars",
]


def stream_enrich_rides(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Normalize dates in incoming rides, join car and user columns, and append to a table."""
    workspace = Workspace(spark, data_dir, "stream_enrich_rides", out_dir)
    rides = stream_table(spark, data_dir, "rides_info")
    cars = read_all_cars(spark, data_dir)
    users = workspace.input("driver_info")
    enriched = enrich_rides(rides, cars, users, probe=workspace.input("rides_info"))
    return append_to_table(enriched, workspace.folder, every)


def stream_car_ride_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    expire: bool = False,
) -> DataFrame:
    """Maintain per-car ride and distinct user counts, and speed, distance and rating statistics."""
    workspace = Workspace(spark, data_dir, "stream_car_ride_stats", out_dir)
    rides = stream_table(spark, data_dir, "rides_info")
    measures = ["speed_avg", "distance", "rating"]
    events = with_first_occurrences(
        rides.selectExpr("car_id", "true AS is_ride", *measures),
        rides.select("car_id", "user_id"),
    )
    stats = [
        Stat("ride_count", "count", "is_ride"),
        Stat("nunique_user_id", "count", "user_id"),
        *column_stats(measures, ["min", "max", "mean", "std", "sum"]),
    ]
    car_stats = summarize(events, ["car_id"], stats)
    return upsert_into_table(car_stats, ["car_id"], workspace.folder, every, expire)


def stream_fold_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    expire: bool = False,
) -> DataFrame:
    """Maintain running row counts per fold, along with RMSE and MAE on the training cars."""
    workspace = Workspace(spark, data_dir, "stream_fold_scores", out_dir)
    labels = workspace.input("car_train").select("car_id", "target_reg")
    predictions = stream_table(spark, data_dir, "reg_predictions")
    joined = lookup(
        predictions, labels, ["car_id"], probe=workspace.input("reg_predictions")
    )
    errors = joined.withColumn(
        "error", clip_negative(F.col("prediction")) - F.col("target_reg")
    )
    scores = errors.groupBy(*SOURCE_KEYS).agg(
        F.expr("count(*) AS received"),
        F.expr("count_if(prediction IS NULL) AS missing"),
        F.expr("count(error) AS scored"),
        F.expr("sqrt(avg(error * error)) AS rmse"),
        F.expr("avg(abs(error)) AS mae"),
    )
    return upsert_into_table(scores, SOURCE_KEYS, workspace.folder, every, expire)


def stream_host_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    expire: bool = False,
) -> DataFrame:
    """Maintain request and exact distinct user counts per host and age group as shards arrive."""
    workspace = Workspace(spark, data_dir, "stream_host_counts", out_dir)
    keys = ["url_host", "age_group"]
    shards = stream_table(spark, data_dir, "host_counts")
    events = with_first_occurrences(
        shards.select(*keys, "request_count"),
        shards.selectExpr(*keys, "explode(users) AS visitor"),
    )
    stats = [
        Stat("request_count", "sum", "request_count"),
        Stat("user_count", "count", "visitor"),
    ]
    return upsert_into_table(
        summarize(events, keys, stats), keys, workspace.folder, every, expire
    )


def stream_score_cars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    preset: str = "main",
) -> DataFrame:
    """Predict days until breakdown for each incoming starter car and append it to a table.

    The first run fits a forest on the labelled cars and saves it, with its preprocessing, as
    `model`. Every run scores with that saved model.
    """
    workspace = Workspace(spark, data_dir, "stream_score_cars", out_dir)
    if not workspace.has("model"):
        labelled = workspace.input("starter_cars").filter("target_reg IS NOT NULL")
        encoder = TreePreprocessor(labelled.drop("car_id", *TARGETS).columns)
        training_data = training_set(labelled, ["car_id"], "target_reg", encoder)
        forest = load_preset(preset)["forest"].fit(training_data.rows)
        workspace.save_model("model", ChainModel([training_data.encoder, forest]))
    cars = stream_table(spark, data_dir, "starter_cars")
    scored = workspace.load_model("model", ChainModel).transform(cars)
    prediction = clip_negative(F.col("prediction")).alias("prediction")
    return append_to_table(
        scored.select("car_id", "target_reg", prediction), workspace.folder, every
    )
