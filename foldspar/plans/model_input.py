"""Preprocessing jobs that convert feature tables into model input."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.functions.names import literal
from foldspar.ml.base import Chain, ChainModel
from foldspar.ml.encoders import ClassStatsEncoder, LabelEncoder
from foldspar.ml.preprocessing import (
    AnovaSelector,
    ColumnChoice,
    ImputerModel,
    Imputer,
    OneHotEncoder,
    Scaler,
)
from foldspar.operators.blend import average_predictions
from foldspar.operators.columns import (
    FLOAT_BYTES,
    INTEGER_BYTES,
    cast_columns,
    infer_column_roles,
    infer_downcasts,
    numeric_columns,
    require_same_columns,
)
from foldspar.operators.joins import attach_features, combine_splits, with_pseudo_labels
from foldspar.operators.vote import most_frequent
from foldspar.runtime import map_concurrently, run_concurrently, small_table
from foldspar.sources.files import HadoopPath
from foldspar.sources.tables import (
    BREAKDOWN_CLASSES,
    CAR_CATEGORICAL_COLUMNS,
    CAR_NUMERIC_COLUMNS,
    TARGETS,
    read_table,
    table_path,
)
from foldspar.sources.workspace import Workspace

__all__ = [
    "attach_predicted_label",
    "class_stats_encode",
    "downcast_types",
    "impute_scale_select",
    "label_encode",
    "one_hot_model_input",
    "pseudo_label_union",
    "select_model_columns",
]

MODEL_CLASS_STATS = ClassStatsEncoder(
    "model", "target_class", ["car_rating", "riders", "year_to_work"]
)

_FLAG_COLUMNS = [f"{column}_flags" for column in CAR_CATEGORICAL_COLUMNS]


def class_stats_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode each car's model with its per-class feature means and medians from the training set.

    Saves the fitted `encoder`, which covers every observed class and omits constant columns.
    The returned DataFrame always has the columns for the six breakdown classes.
    """
    ws = Workspace(spark, data_dir, "class_stats_encode", out_dir)
    train = ws.input("car_train")
    test = ws.input("car_test")
    encoder = MODEL_CLASS_STATS.fit(train)
    ws.save_model("encoder", encoder)
    require_same_columns(
        encoder.transform(train), encoder.transform(test), ignore=TARGETS
    )
    cars = combine_splits(train, test).select("split", "car_id", "model")
    return encoder.for_classes(BREAKDOWN_CLASSES).transform(cars)


def one_hot_model_input(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, scale: bool = True
) -> DataFrame:
    """Standardise numeric columns and one-hot encode categoricals, fitting on training cars only.

    Pass `scale=False` for tree models, which need no scaling. Saves the fitted `encoder`, and the
    ordered feature names as `features`.
    """
    ws = Workspace(spark, data_dir, "one_hot_model_input", out_dir)
    train = ws.input("car_train")
    steps = [
        OneHotEncoder(CAR_CATEGORICAL_COLUMNS),
        *([Scaler(CAR_NUMERIC_COLUMNS)] if scale else []),
    ]
    encoder = ChainModel(map_concurrently(spark, lambda step: step.fit(train), steps))
    indexed_features = enumerate(
        [*CAR_NUMERIC_COLUMNS, *encoder.steps[0].feature_names()], 1
    )
    ws.save_model("encoder", encoder)
    ws.save(
        "features", small_table(spark, indexed_features, "place int, feature string")
    )
    numeric_exprs = [f"double({column}) AS {column}" for column in CAR_NUMERIC_COLUMNS]
    encoded = encoder.transform(combine_splits(train, ws.input("car_test")))
    return encoded.selectExpr("split", "car_id", *numeric_exprs, *_FLAG_COLUMNS)


def impute_scale_select(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, top_k: int = 5
) -> DataFrame:
    """Impute and min-max scale the starter features, then select the `top_k` by ANOVA F-score.

    Fits on cars with a non-null class. `f1`, `f2`, ... hold the `selected` numeric features, and
    `flags` holds the one-hot encoded categoricals, with nulls imputed as 'Unknown'. Saves the
    fitted pipeline as `preprocessing`.
    """
    ws = Workspace(spark, data_dir, "impute_scale_select", out_dir)
    cars = ws.input("starter_cars")
    numeric = numeric_columns(cars, TARGETS)
    chains = [
        [
            Imputer(numeric),
            Scaler(numeric, "minmax"),
            AnovaSelector(numeric, "target_class", top_k),
        ],
        [
            ImputerModel(dict.fromkeys(CAR_CATEGORICAL_COLUMNS, "Unknown")),
            OneHotEncoder(CAR_CATEGORICAL_COLUMNS),
        ],
    ]
    train = cars.filter("target_class IS NOT NULL")
    num_model, cat_model = map_concurrently(
        spark, lambda steps: Chain(steps).fit(train), chains
    )
    preprocessing = ChainModel([num_model, cat_model])
    ws.save_model("preprocessing", preprocessing)
    selected = num_model.steps[-1].selected
    padded_columns = selected + ["NULL"] * (top_k - len(selected))
    return preprocessing.transform(cars).selectExpr(
        "car_id",
        f"CAST(array({', '.join(map(literal, selected))}) AS array<string>) AS selected",
        *[
            f"double({column}) AS f{index}"
            for index, column in enumerate(padded_columns, 1)
        ],
        f"concat({', '.join(_FLAG_COLUMNS)}) AS flags",
    )


def label_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode each ride's `user_id` as a dense integer, and save the `encoder` for decoding."""
    ws = Workspace(spark, data_dir, "label_encode", out_dir)
    rides = ws.input("rides_info").select("ride_id", "car_id", "user_id")
    encoder = LabelEncoder("user_id", "user_code").fit(rides)
    ws.save_model("encoder", encoder)
    return encoder.transform(rides)


def select_model_columns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    exclude: Collection[str] = ("driver_count", "mode_work_type"),
) -> DataFrame:
    """Infer each starter column's role and select features, skipping constant and excluded ones.

    Saves the `reduced` table, and the selector as `choice` for reuse on new data.
    """
    ws = Workspace(spark, data_dir, "select_model_columns", out_dir)
    cars = ws.input("starter_cars")
    roles = infer_column_roles(cars, ["car_id"], TARGETS, exclude)
    features = [role.column_name for role in roles if role.is_feature]
    selector = ColumnChoice(["car_id", *features], optional=list(TARGETS))
    ws.save_model("choice", selector)
    ws.save("reduced", selector.transform(cars))
    flags_ddl = "is_constant boolean, is_excluded boolean, is_feature boolean"
    return small_table(
        spark, roles, f"column_name string, place int, role string, {flags_ddl}"
    )


def downcast_types(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    exclude: Collection[str] = ("target_reg",),
) -> DataFrame:
    """Infer the narrowest type for each numeric starter column.

    Saves the downcast table as `narrowed`. Also saves `sizes`: the numeric columns' in-memory
    bytes and the table's on-disk bytes, before and after downcasting.
    """
    ws = Workspace(spark, data_dir, "downcast_types", out_dir)
    cars = ws.input("starter_cars")
    narrowed = ws.table("narrowed")
    downcasts = infer_downcasts(cars, exclude)
    target_types = {
        downcast.column_name: downcast.target_type for downcast in downcasts
    }
    _, row_count = run_concurrently(
        spark, lambda: narrowed.write(cast_columns(cars, target_types)), cars.count
    )
    byte_widths = INTEGER_BYTES | FLOAT_BYTES
    source_types = [downcast.source_type for downcast in downcasts]
    states = [
        ("before", source_types, table_path(data_dir, "starter_cars")),
        ("after", target_types.values(), narrowed.latest().path),
    ]
    sizes = [
        (
            state,
            row_count * sum(byte_widths[t] for t in dtypes),
            HadoopPath(spark, path).size(),
        )
        for state, dtypes, path in states
    ]
    ws.save(
        "sizes", small_table(spark, sizes, "state string, memory bigint, disk bigint")
    )
    ddl = """column_name string, source_type string, minimum double, maximum double,
        target_type string"""
    return small_table(spark, downcasts, ddl)


def _filter_latest_run(predictions: DataFrame) -> DataFrame:
    """Filter to the latest run, using a literal so the predicate is pushed down to the scan."""
    return predictions.filter(
        f"run = {literal(predictions.agg(F.max('run')).first()[0])}"
    )


def read_predicted_classes(
    spark: SparkSession, data_dir: str, learner: str = "cb"
) -> DataFrame:
    """Return each car's modal label in the learner's latest labelled run as `target_class`."""
    predictions = read_table(spark, data_dir, "class_predictions")
    labels = predictions.filter(f"learner = {literal(learner)} AND label IS NOT NULL")
    modal_labels = most_frequent(_filter_latest_run(labels), ["car_id"], "label")
    return modal_labels.selectExpr("car_id", "label AS target_class")


def read_predicted_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's mean prediction in the latest stored run as `target_reg`."""
    latest = _filter_latest_run(read_table(spark, data_dir, "reg_predictions"))
    return average_predictions(latest, ["car_id"]).withColumnRenamed(
        "prediction", "target_reg"
    )


def attach_predicted_label(
    spark: SparkSession, data_dir: str, learner: str = "cb"
) -> DataFrame:
    """Join the predicted breakdown class to the test cars as a feature for downstream models."""
    labels = read_predicted_classes(spark, data_dir, learner)
    return attach_features(
        read_table(spark, data_dir, "car_test"), [labels], ["car_id"]
    )


def pseudo_label_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training cars with test cars pseudo-labelled from the latest run's predictions."""
    train, test = (
        read_table(spark, data_dir, name) for name in ("car_train", "car_test")
    )
    return with_pseudo_labels(
        train, test, read_predicted_days(spark, data_dir), "car_id"
    )
