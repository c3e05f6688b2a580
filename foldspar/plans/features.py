"""Feature engineering jobs that aggregate ride, user and repair data per car."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.functions.dates import repaired_date
from foldspar.functions.rules import bucket_index, indicator_array
from foldspar.operators.aggregate import (
    Stat,
    category_conditions,
    column_stats,
    distinct_values,
    pivot_stats,
    summarize,
)
from foldspar.operators.columns import drop_constant_columns
from foldspar.operators.deep_features import Relationship, synthesize_features
from foldspar.operators.joins import attach_features, combine_splits
from foldspar.operators.partials import RunningStats
from foldspar.plans.cleaning import read_all_cars, prepare_rides
from foldspar.runtime import run_concurrently, small_table, spread
from foldspar.sources.store import KeyedTable
from foldspar.sources.tables import (
    FLEET_TABLES,
    REPAIR_MEASURES,
    RIDE_MEASURES,
    USER_MEASURES,
    read_table,
)
from foldspar.sources.workspace import Workspace

__all__ = [
    "age_bucket_indicators",
    "approx_car_medians",
    "car_feature_table",
    "car_repair_stats",
    "car_ride_stats",
    "deep_features",
    "refresh_repair_stats",
]

# Inclusive upper bounds of the age buckets. The last bucket is unbounded.
AGE_EDGES = (18, 25, 35, 45, 55, 65)
RIDE_FUNCTIONS = ("max", "median", "min", "std", "skew", "sum")
# Limit the pivot width, since each work type adds seven columns.
MAX_WORK_TYPES = 300

_REPAIR_RUNNING_STATS = RunningStats(
    ["car_id", "work_type"],
    {"repair_count": "*", "worker_count": "worker_id"},
    REPAIR_MEASURES,
)


def car_ride_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Aggregate rides by car: distinct users, demographics, and ride and user measure stats."""
    stats = [
        Stat("nunique_user_id", "nunique", "user_id"),
        *column_stats(["age", "sex"], ["mean"], "{function}_{column}"),
        *column_stats(
            RIDE_MEASURES + USER_MEASURES, RIDE_FUNCTIONS, "car_id_{column}_{function}"
        ),
    ]
    return summarize(
        prepare_rides(spark, data_dir, out_dir, rebuild=rebuild), ["car_id"], stats
    )


def car_repair_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    work_types: Sequence[str] | None = None,
) -> DataFrame:
    """Aggregate repairs by car: distinct counts, modal work type, and damage and hours per type.

    By default, pivots on every work type in the data and raises if there are more than
    `MAX_WORK_TYPES`. The pivot values are saved as `work_types`; pass them back in to get the same
    schema on new data. Repair counts exclude rows with a null `worker_id`.
    """
    ws = Workspace(spark, data_dir, "car_repair_stats", out_dir)
    repairs = ws.input("fix_info")
    if work_types is None:
        work_types = distinct_values(repairs, "work_type", MAX_WORK_TYPES)
        ws.save(
            "work_types",
            small_table(spark, zip(work_types), "work_type string").coalesce(1),
        )
    type_conditions = category_conditions(
        "work_type", work_types, reserved=["", "total"]
    )
    stats = [
        *column_stats(["worker_id", "work_type"], ["nunique"], "{function}_{column}"),
        Stat("mode_work_type", "mode", "work_type"),
        *pivot_stats(
            column_stats(REPAIR_MEASURES, ["min", "max", "mean"]), type_conditions
        ),
        *pivot_stats([Stat("count", "count", "worker_id")], type_conditions),
        Stat("total_count", "count", "if(work_type IS NULL, NULL, worker_id)"),
    ]
    return summarize(repairs, ["car_id"], stats)


def car_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rebuild: bool = False,
    work_types: Sequence[str] | None = None,
) -> DataFrame:
    """Build the handcrafted feature table: train and test cars with ride and repair statistics.

    Test cars have null targets, and cars without rides or repairs have nulls in those features.
    See `car_repair_stats` for `work_types`. The table is persisted and reused by every model job.
    """
    ws = Workspace(spark, data_dir, "car_feature_table", out_dir)

    def build_features() -> DataFrame:
        feature_groups = run_concurrently(
            spark,
            lambda: car_ride_stats(spark, data_dir, ws.out_dir, rebuild),
            lambda: car_repair_stats(spark, data_dir, ws.out_dir, work_types),
        )
        cars = combine_splits(ws.input("car_train"), ws.input("car_test"))
        return attach_features(cars, feature_groups, ["car_id"])

    return ws.stage(
        "car_features",
        build_features,
        FLEET_TABLES,
        {"work_types": work_types},
        rebuild,
    )


def deep_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    depth: int = 2,
    rebuild: bool = False,
) -> DataFrame:
    """Build a feature table by deep feature synthesis, as an alternative to `car_feature_table`.

    Aggregates every column of each car's raw rides and repairs, including date parts and the
    rides' user attributes, into features such as `mean_rides_users_age`. Drops constant features.
    """
    ws = Workspace(spark, data_dir, "deep_features", out_dir)
    cars = combine_splits(ws.input("car_train"), ws.input("car_test"))

    def read_with_parsed_date(table: str, date_column: str) -> DataFrame:
        return spread(ws.input(table)).withColumn(
            date_column, repaired_date(date_column)
        )

    def build_features() -> DataFrame:
        tables = {
            "cars": read_all_cars(spark, data_dir).select("car_id"),
            "rides": read_with_parsed_date("rides_info", "ride_date").drop("ride_id"),
            "users": read_with_parsed_date("driver_info", "first_ride_date"),
            "fixes": read_with_parsed_date("fix_info", "fix_date"),
        }
        relationships = [
            Relationship("cars", "car_id", "rides", "car_id"),
            Relationship("users", "user_id", "rides", "user_id"),
            Relationship("cars", "car_id", "fixes", "car_id"),
        ]
        features = synthesize_features(
            tables, relationships, "cars", depth, categorical=["sex"]
        )
        return attach_features(cars, [features], ["car_id"])

    staged = ws.stage(
        "deep_features", build_features, FLEET_TABLES, {"depth": depth}, rebuild
    )
    return drop_constant_columns(staged, keep=cars.columns)


def approx_car_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's ride count and the medians of its raw ride measures.

    Medians are exact unless a car has too many rides to fit in memory, in which case they come
    from a single-pass quantile sketch with a rank error of at most 0.1%.
    """
    medians = column_stats(RIDE_MEASURES, ["approx_median"], "{column}_median")
    rides = read_table(spark, data_dir, "rides_info")
    return summarize(rides, ["car_id"], [Stat("ride_count", "count", "1"), *medians])


def age_bucket_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's age bucket (0 to 6) and its one-hot encoding."""
    users = read_table(spark, data_dir, "driver_info")
    bucketed = users.select(
        "user_id", "age", bucket_index(F.col("age"), AGE_EDGES).alias("bucket")
    )
    return bucketed.withColumn(
        "indicators", indicator_array(F.col("bucket"), len(AGE_EDGES) + 1)
    )


def apply_repair_batch(repairs: DataFrame, path: str, batch_id: str) -> DataFrame:
    """Upsert a batch of repairs into the statistics at `path`, keyed by car and work type.

    Only affected keys are written, and replaying a `batch_id` is a no-op. Returns the full
    table with a `change` column giving each row's status in the latest batch: 'inserted',
    'updated' or 'unchanged'.
    """
    table = KeyedTable(repairs.sparkSession, path, _REPAIR_RUNNING_STATS.keys)
    table.merge(
        _REPAIR_RUNNING_STATS.of(repairs), _REPAIR_RUNNING_STATS.combine, batch_id
    )
    change_expr = f"""CASE WHEN {table.VERSION} < {table.last_upsert()} THEN 'unchanged'
        WHEN summaries = 1 THEN 'inserted' ELSE 'updated' END"""
    snapshot = table.read(with_version=True).withColumn("change", F.expr(change_expr))
    return _REPAIR_RUNNING_STATS.finish(snapshot, carry=["change"])


def _content_hash(df: DataFrame) -> str:
    """Return a hash of the rows that is independent of row order and file layout."""
    checksum_expr = (
        "coalesce(sum(CAST(xxhash64(to_json(struct(*))) AS decimal(38))), 0)"
    )
    return "_".join(map(str, df.selectExpr("count(*)", checksum_expr).first()))


def refresh_repair_stats(
    spark: SparkSession, batch_dir: str, out_dir: str, batch_id: str | None = None
) -> DataFrame:
    """Merge the `fix_info` table in `batch_dir` into the repair statistics in `out_dir`.

    `batch_id` defaults to a content hash, so reprocessing the same rows is idempotent.
    """
    ws = Workspace(spark, batch_dir, "refresh_repair_stats", out_dir)
    repairs = ws.input("fix_info")
    return apply_repair_batch(
        repairs, ws.path("table"), batch_id or _content_hash(repairs)
    )
