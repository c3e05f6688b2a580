"""Jobs that load and clean the fleet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.functions.dates import date_text, minute_text, repaired_date
from foldspar.functions.names import literal, quote
from foldspar.functions.text import contains_normalized, normalize_homoglyphs
from foldspar.operators.impute import (
    GroupFill,
    mean_fill,
    mean_or_ratio_fill,
    impute_from_groups,
)
from foldspar.operators.joins import (
    join_dimensions,
    plan_shuffles,
    merge_prefer_first,
    union_tables,
)
from foldspar.runtime import map_concurrently, measured, spread
from foldspar.sources.csv_files import read_csv
from foldspar.sources.tables import FLEET_TABLES, SCHEMAS, read_table, table_path
from foldspar.sources.workspace import Workspace

__all__ = [
    "homoglyph_match",
    "homoglyph_search",
    "import_fleet_csv",
    "normalize_dates",
    "prepare_rides",
]

RIDE_INPUTS = ("car_train", "car_test", "rides_info", "driver_info")

# Grouping keys used to impute missing values, in fallback order.
FILL_LEVELS = (("user_id", "model"), ("user_id", "car_type"), ("user_id",))
NO_ACCIDENT = -1.0


def import_fleet_csv(
    spark: SparkSession, csv_dir: str, out_dir: str, multi_line: bool | None = None
) -> DataFrame:
    """Import the five fleet files `{csv_dir}/{table}.csv` as Parquet inputs for the other jobs.

    All inputs are validated before writing, and existing tables are never overwritten. Returns the
    row count, null count and `total` (sum of values or string lengths) for each stored column.
    """

    def read_source(name: str) -> DataFrame:
        return read_csv(spark, f"{csv_dir}/{name}.csv", SCHEMAS[name], multi_line)

    def write_table(name: str) -> DataFrame:
        tables[name].write.parquet(table_path(out_dir, name))
        return _control_totals(name, read_table(spark, out_dir, name))

    tables = dict(zip(FLEET_TABLES, map_concurrently(spark, read_source, FLEET_TABLES)))
    return union_tables(map_concurrently(spark, write_table, FLEET_TABLES))


def _control_totals(table_name: str, df: DataFrame) -> DataFrame:
    def build_stats_sql(column: str, dtype: str) -> str:
        value_sql = f"length({quote(column)})" if dtype == "string" else quote(column)
        return f"""named_struct('column_name', {literal(column)}, 'row_count', count(*),
            'null_count', count(*) - count({quote(column)}),
            'total', coalesce(sum(double({value_sql})), 0D))"""

    structs_sql = ", ".join(
        build_stats_sql(column, dtype) for column, dtype in df.dtypes
    )
    totals = df.selectExpr(f"array({structs_sql}) AS records")
    return totals.selectExpr(f"{literal(table_name)} AS table_name", "inline(records)")


def read_all_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per car without target columns, preferring `car_train` over `car_test`."""
    train, test = (
        read_table(spark, data_dir, name) for name in ("car_train", "car_test")
    )
    return merge_prefer_first(train, test, "car_id")


def enrich_rides(
    rides: DataFrame,
    cars: DataFrame,
    users: DataFrame,
    fill_rules: Sequence[GroupFill] = (),
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join rides to the car and user dimensions, normalize dates and apply any `fill_rules`.

    Without fill rules, `rides` may be a streaming DataFrame; see `lookup` for how `probe` is used.
    """
    users = users.withColumn("first_ride_date", date_text("first_ride_date"))
    users = users.fillna({"user_time_accident": NO_ACCIDENT})
    dimensions = [(cars, "car_id"), (users, "user_id")]
    joined = (
        _enrich_and_impute(rides, dimensions, fill_rules)
        if fill_rules
        else join_dimensions(rides, dimensions, probe)
    )
    return joined.withColumn("ride_date", date_text("ride_date"))


def _enrich_and_impute(
    rides: DataFrame,
    dimensions: Sequence[tuple[DataFrame, str]],
    fill_rules: Sequence[GroupFill],
) -> DataFrame:
    """Join rides to their dimensions and impute missing values.

    For large inputs, imputation reuses the partitioning from the `user_id` join. Hot keys are
    imputed separately from group aggregates.
    """
    shuffle_plan = plan_shuffles(rides, dimensions, sized=True)

    def impute_from_aggregates(df: DataFrame) -> DataFrame:
        # Imputation scans its input three times, so materialize any shuffle joins first.
        joined = join_dimensions(df, dimensions, rides, shuffle_plan)
        return impute_from_groups(
            measured(joined) if shuffle_plan.salts else joined, FILL_LEVELS, fill_rules
        )

    if not shuffle_plan.tasks or "user_id" not in shuffle_plan.salts:
        return impute_from_aggregates(rides)
    is_hot_key = shuffle_plan.is_hot("user_id")
    unsalted_plan = shuffle_plan._replace(salts=shuffle_plan.salts | {"user_id": {}})
    non_skewed = join_dimensions(
        rides.filter(f"({is_hot_key}) IS NOT TRUE"), dimensions, rides, unsalted_plan
    )
    imputed = impute_from_groups(non_skewed, FILL_LEVELS, fill_rules, in_place=True)
    if not shuffle_plan.salts["user_id"]:
        return imputed
    return imputed.unionByName(impute_from_aggregates(rides.filter(is_hot_key)))


def prepare_rides(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fill_gaps: bool = True,
    rebuild: bool = False,
) -> DataFrame:
    """Join each ride to its car and user, and impute missing values from the user's other rides.

    A missing driving score is imputed with the user's mean for the same car model, falling back to
    the same car type and then to all of the user's rides. A missing maximum speed is imputed with
    the greater of the corresponding mean and the ride's average speed times the user's typical
    max-to-average speed ratio. The result is saved and reused as long as the inputs and parameters
    are unchanged, unless `rebuild` is set.
    """
    workspace = Workspace(spark, data_dir, "prepare_rides", out_dir)

    def build() -> DataFrame:
        rides = spread(workspace.input("rides_info"))
        fill_rules = [
            mean_fill("user_ride_quality"),
            mean_or_ratio_fill("speed_max", "speed_avg"),
        ]
        cars = read_all_cars(spark, data_dir)
        users = workspace.input("driver_info")
        return enrich_rides(rides, cars, users, fill_rules if fill_gaps else ())

    return workspace.stage(
        "prepared_rides", build, RIDE_INPUTS, {"fill_gaps": fill_gaps}, rebuild
    )


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert manually entered repair timestamps to standardized strings and valid dates.

    The source assumes 30-day months. The string columns preserve 30 February, while the date
    column clamps it to the end of the month.
    """
    return read_table(spark, data_dir, "fix_info").select(
        "car_id",
        "worker_id",
        "fix_date",
        date_text("fix_date").alias("date_text"),
        minute_text("fix_date").alias("minute_text"),
        repaired_date("fix_date").alias("repaired_date"),
    )


def homoglyph_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each repair to a car by ID, normalizing case and Cyrillic homoglyphs.

    Exact matches take precedence; otherwise the smallest ID with the same normalized form is used.
    """
    tables = [read_table(spark, data_dir, name) for name in ("car_train", "car_test")]
    car_ids = union_tables([table.select("car_id") for table in tables]).distinct()
    exact_lookup = car_ids.withColumn("exact_id", F.col("car_id"))
    normalized_lookup = car_ids.groupBy(
        normalize_homoglyphs("car_id").alias("match_key")
    ).agg(F.min("car_id").alias("similar_id"))
    repairs = read_table(spark, data_dir, "fix_info").select(
        "car_id",
        "worker_id",
        "fix_date",
        normalize_homoglyphs("car_id").alias("match_key"),
    )
    return join_dimensions(
        repairs, [(exact_lookup, "car_id"), (normalized_lookup, "match_key")]
    ).selectExpr(
        *repairs.columns,
        "coalesce(exact_id, similar_id) AS matched_car_id",
        """CASE WHEN exact_id IS NOT NULL THEN 'exact' WHEN similar_id IS NOT NULL THEN 'lookalike'
            ELSE 'none' END AS match_kind""",
    )


def homoglyph_search(spark: SparkSession, data_dir: str, text: str = "ка") -> DataFrame:
    """Return repairs whose car ID contains `text` after normalizing case and homoglyphs."""
    return read_table(spark, data_dir, "fix_info").filter(
        contains_normalized("car_id", text)
    )
