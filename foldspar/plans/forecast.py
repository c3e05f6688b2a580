"""End-to-end pipeline from the raw fleet tables to the final submission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar import DEFAULT_SEED
from foldspar.functions.rules import clip_negative
from foldspar.ml.learners import load_preset
from foldspar.operators.blend import compute_column_weights
from foldspar.operators.columns import require_same_columns
from foldspar.operators.joins import attach_features
from foldspar.plans.breakdown_models import classify_cars
from foldspar.plans.experiment import (
    CAR_KEYS,
    IS_TEST,
    IS_TRAIN,
    Run,
    assign,
    build_car_training_set,
    stratified_folds,
    with_test_classes,
)
from foldspar.plans.features import car_feature_table
from foldspar.plans.lifetime_models import fit_stack
from foldspar.runtime import run_concurrently
from foldspar.sources.tables import FLEET_TABLES, TARGETS, table_path
from foldspar.sources.workspace import Workspace

__all__ = ["fleet_forecast"]

_MEMBERS = ["boosted", "stacked"]


def fleet_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preset: str = "main",
    rebuild: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build features, predict the breakdown class, then use it to predict days until breakdown.

    Blends a boosted model and a stacked ensemble, weighted by inverse out-of-fold error.
    Features, predicted classes and ensemble member predictions are persisted as stages, so a
    restart skips completed ones. Writes submissions for the classes, each member and the blend,
    and logs their scores.
    """
    ws = Workspace(spark, data_dir, "fleet_forecast", out_dir)
    models = load_preset(preset)
    params = {"seed": seed} | {name: repr(learner) for name, learner in models.items()}
    # Read the files directly: the declared schemas would hide a column present in only one.
    raw_dfs = [
        spark.read.parquet(table_path(data_dir, name))
        for name in ("car_train", "car_test")
    ]
    require_same_columns(*raw_dfs, ignore=TARGETS)
    cars = car_feature_table(spark, data_dir, ws.out_dir, rebuild)

    def predict_classes() -> DataFrame:
        scored = classify_cars(
            build_car_training_set(cars, "target_class"), models["classifier"], IS_TRAIN
        )
        return scored.filter(IS_TEST).select(*CAR_KEYS, "predicted_class")

    def predict_days() -> DataFrame:
        labelled = with_test_classes(cars, class_preds.toDF(*CAR_KEYS, "target_class"))
        dataset = build_car_training_set(
            assign(labelled, stratified_folds(ws, seed)), "target_reg"
        )
        class_feature = labelled.selectExpr(*CAR_KEYS, "target_class AS class_feature")
        return attach_features(
            fit_stack(dataset, models).rows, [class_feature], CAR_KEYS
        ).select(
            *CAR_KEYS,
            "fold",
            "target_reg",
            "class_feature",
            clip_negative(F.col("boosted_deep")).alias("boosted"),
            clip_negative(F.col("prediction")).alias("stacked"),
        )

    run = Run(ws, None if rebuild else ws.fingerprint(FLEET_TABLES, params))
    class_preds = ws.stage(
        "forecast_classes", predict_classes, FLEET_TABLES, params, rebuild
    )
    run.submit_classes(class_preds, "gb")
    member_preds = ws.stage(
        "forecast_members", predict_days, FLEET_TABLES, params, rebuild
    )
    weights = compute_column_weights(member_preds, _MEMBERS, "target_reg")
    blended = member_preds.withColumn(
        "prediction", sum(F.col(c) * weights[c] for c in _MEMBERS)
    )

    output_columns = {name: name for name in _MEMBERS} | {"blend": "prediction"}
    run_concurrently(
        spark,
        lambda: run.submit_days(blended, output_columns),
        lambda: run.log_folds(blended, output_columns, params | {"weights": weights}),
    )
    return blended
