"""Exploratory analysis jobs: summary statistics, histograms, samples and conditional rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar import DEFAULT_SEED
from foldspar.functions.rules import first_match, matching_rule_index
from foldspar.operators.columns import numeric_columns
from foldspar.operators.joins import lookup, union_tables
from foldspar.operators.ordering import top_n_rows, random_order, with_position
from foldspar.operators.profile import (
    anova_scores,
    profile_counts,
    describe,
    describe_approx,
    histograms,
)
from foldspar.runtime import spread
from foldspar.sources.tables import (
    CAR_CATEGORICAL_COLUMNS,
    CAR_NUMERIC_COLUMNS,
    RIDE_MEASURES,
    TARGETS,
    read_table,
)

__all__ = [
    "anova_feature_scores",
    "approx_column_summary",
    "case_rules",
    "column_histograms",
    "column_profile",
    "conditional_value",
    "describe_columns",
    "group_summary",
    "sample_rows",
]

# Car models that `conditional_value` matches when the rating is above 3.
FEATURED_MODELS = ("Avenko Lira", "Brumio Tor", "Dovrin Pico", "Estavo Nim")


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, stddev, range and exact quartiles of each ride measure."""
    return describe(spread(read_table(spark, data_dir, "rides_info")), RIDE_MEASURES)


def approx_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ride measures in one pass, with approximate quartiles and distinct counts."""
    return describe_approx(
        spread(read_table(spark, data_dir, "rides_info")), RIDE_MEASURES
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and exact distinct counts for each column of the rides table."""
    return profile_counts(spread(read_table(spark, data_dir, "rides_info")))


def column_histograms(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Compute a histogram for each numeric column of `starter_cars`."""
    cars = read_table(spark, data_dir, "starter_cars")
    return histograms(cars, numeric_columns(cars), bins)


def anova_feature_scores(
    spark: SparkSession, data_dir: str, top_k: int = 5
) -> DataFrame:
    """Rank the ride measures by ANOVA F-score across breakdown classes and flag the `top_k`."""
    labels = read_table(spark, data_dir, "car_train").select("car_id", "target_class")
    rides = lookup(
        read_table(spark, data_dir, "rides_info"), labels, ["car_id"], "inner"
    )
    scores = anova_scores(rides, RIDE_MEASURES, "target_class")
    ranked = top_n_rows(
        scores, [F.desc_nulls_last("f_score"), "feature"], len(RIDE_MEASURES)
    )
    return ranked.withColumn("selected", F.col("place") <= top_k)


def group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate days until breakdown by car model and fuel type, with a dense ID per group."""
    groups = (
        read_table(spark, data_dir, "car_train")
        .groupBy(F.expr("coalesce(concat(model, fuel_type), 'nan') AS group_key"))
        .agg(
            F.count("*").alias("car_count"),
            F.min("target_reg").alias("target_min"),
            F.sum("target_reg").alias("target_sum"),
            F.avg("target_reg").alias("target_mean"),
        )
    )
    indexed, _ = with_position(groups, ["group_key"], "int_model")
    return indexed.select("int_model", *groups.columns)


def sample_rows(
    spark: SparkSession, data_dir: str, count: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the first `count` starter cars by ID and a seeded random sample of the same size."""
    columns = ["car_id", *CAR_CATEGORICAL_COLUMNS, *CAR_NUMERIC_COLUMNS, *TARGETS]
    cars = read_table(spark, data_dir, "starter_cars").select(*columns)
    orderings = {"first": ["car_id"], "random": random_order("car_id", seed)}
    return union_tables(
        [
            top_n_rows(cars, order_by, count).select(
                F.lit(kind).alias("kind"), "place", *columns
            )
            for kind, order_by in orderings.items()
        ]
    )


def conditional_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the car ID for old business cars and well-rated featured models, otherwise '-1'."""
    is_old_business = (F.col("year_to_start") < 2015) & (
        F.col("car_type") == "business"
    )
    is_well_rated = (F.col("car_rating") > 3) & F.col("model").isin(*FEATURED_MODELS)
    result = first_match(
        [(is_old_business | is_well_rated, F.col("car_id"))], default="-1"
    )
    return read_table(spark, data_dir, "starter_cars").select(
        "car_id", result.alias("result")
    )


def case_rules(spark: SparkSession, data_dir: str, model: str = "Korvane") -> DataFrame:
    """Score each car by its first matching rule: three for `model`, one on age and rating."""
    is_model = F.col("model") == model
    rating = F.col("car_rating")
    rules = [
        (is_model & (rating > 3), 0.0),
        (is_model & (F.col("fuel_type") == "petrol"), 1.0),
        (is_model, None),
        (
            F.col("year_to_start").between(2015, 2017) | (rating > 4),
            F.bround(rating - 4.5, 3) * 10,
        ),
    ]
    return read_table(spark, data_dir, "starter_cars").select(
        "car_id",
        matching_rule_index(rules).alias("rule_no"),
        first_match(rules, 3.0).alias("score"),
    )
