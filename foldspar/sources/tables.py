"""Input table schemas, readers and the column groups shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BREAKDOWN_CLASSES = ("battery", "brakes", "cooling", "gearbox", "ignition", "steering")
CLASS_SCORE_COLUMNS = {name: f"{name}_proba" for name in BREAKDOWN_CLASSES}
LEARNERS = ("cb", "et", "lg", "rf", "xb")
TARGETS = ("target_reg", "target_class")
CAR_CATEGORICAL_COLUMNS = ("model", "car_type", "fuel_type")
CAR_NUMERIC_COLUMNS = ("car_rating", "year_to_start", "riders", "year_to_work")
RIDE_MEASURES = (
    "speed_max",
    "speed_avg",
    "ride_duration",
    "distance",
    "ride_cost",
    "rating",
    "stop_times",
    "refueling",
    "user_ride_quality",
    "deviation_normal",
)
USER_MEASURES = ("age", "user_rating", "user_rides", "user_time_accident")
REPAIR_MEASURES = ("destroy_degree", "work_duration")

_CAR_DDL = """car_id string, model string, car_type string, fuel_type string, car_rating double,
    year_to_start int, riders bigint, year_to_work int"""
_LABELS_DDL = "target_reg double, target_class string"
_PREDICTION_DDL = "car_id string, run bigint, learner string, fold int"
_SCORES_DDL = ", ".join(f"{column} double" for column in CLASS_SCORE_COLUMNS.values())

SCHEMAS = {
    "car_train": f"{_CAR_DDL}, {_LABELS_DDL}",
    "car_test": _CAR_DDL,
    "rides_info": """ride_id string, user_id string, car_id string, ride_date string,
        rating double, ride_duration double, ride_cost double, speed_avg double,
        speed_max double, stop_times int, distance double, refueling int,
        user_ride_quality double, deviation_normal double""",
    "driver_info": """user_id string, age int, sex int, user_rating double, user_rides int,
        user_time_accident double, first_ride_date string""",
    "fix_info": """car_id string, worker_id string, fix_date string, work_type string,
        destroy_degree double, work_duration double""",
    "starter_cars": f"""{_CAR_DDL}, rating_mean double, distance_total double, speed_top double,
        quality_median double, stops_mean double, deviation_mean double,
        deviation_normal_count int, driver_count int, {_LABELS_DDL}""",
    "reg_predictions": f"{_PREDICTION_DDL}, prediction double",
    "class_predictions": f"{_PREDICTION_DDL}, label string, {_SCORES_DDL}",
    "run_logs": "log_name string, content string",
    "host_counts": """shard_id bigint, url_host string, age_group int, request_count bigint,
        users array<bigint>""",
    "tagged_sentences": "sent_id bigint, tokens array<struct<word: string, tag: string>>",
    "scene_images": """path string, height int, width int, pixels array<array<smallint>>,
        embedding array<float>""",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}
FLEET_TABLES = ("car_train", "car_test", "rides_info", "driver_info", "fix_info")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name`, either a Parquet file or a directory of Parquet files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read an input table as a file stream.

    Any backlog is processed in micro-batches of `batch_bytes` (default: 256 MB per core).
    """
    batch_bytes = batch_bytes or spark.sparkContext.defaultParallelism * (256 << 20)
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # Include files of any age. The file source needs a glob pattern to read a single file.
    return reader.option("maxFileAge", "36500d").parquet(
        table_path(data_dir, f"{{{name}}}")
    )
