"""Shared training data preparation and run tracking for the fleet model jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.functions.names import column_label, literal, quote
from foldspar.functions.rules import clip_negative
from foldspar.ml.base import ChainModel
from foldspar.ml.folds import FoldModels, cross_fit
from foldspar.ml.preprocessing import TreePreprocessor, TreePreprocessorModel
from foldspar.ml.training_set import TrainingSet, training_set
from foldspar.operators.joins import attach_features
from foldspar.operators.metrics import REGRESSION_METRICS, regression_scores
from foldspar.operators.splits import stratified_kfold, stratified_split
from foldspar.plans.features import car_feature_table
from foldspar.plans.model_input import read_predicted_classes
from foldspar.runtime import (
    checkpoint,
    fits_broadcast,
    measured,
    has_small_inputs,
    run_concurrently,
    small_table,
    should_broadcast,
)
from foldspar.sources.run_log import with_summary_fold
from foldspar.sources.tables import FLEET_TABLES
from foldspar.sources.workspace import Workspace

FOLDS = 5
CAR_KEYS = ["split", "car_id"]
IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"
# Input tables for `build_regression_table`.
REGRESSION_INPUTS = (*FLEET_TABLES, "class_predictions")

# Features with an importance above this percentage are selected for the meta-model.
IMPORTANCE_THRESHOLD = 0.2


def stratified_folds(workspace: Workspace, seed: int) -> DataFrame:
    """Assign each training car a `fold`, stratified by breakdown class."""
    cars = workspace.input("car_train").select("car_id", "target_class")
    return stratified_kfold(cars, "car_id", "target_class", FOLDS, seed).drop(
        "target_class"
    )


def stratified_holdout(workspace: Workspace, seed: int) -> DataFrame:
    """Flag 20% of the training cars as `held_out`, stratified by breakdown class."""
    cars = workspace.input("car_train").select("car_id", "target_class")
    split_df = stratified_split(cars, "car_id", "target_class", 0.2, seed)
    return split_df.selectExpr("car_id", "split = 'valid' AS held_out")


def _broadcast_if_fits(lookup_df: DataFrame, cars: DataFrame) -> DataFrame:
    """Broadcast the narrow `lookup_df` if memory allows, to avoid shuffling the wide `cars` table.

    The broadcast hint is skipped when `cars` has small inputs.
    """
    if has_small_inputs(cars):
        return lookup_df
    lookup_df = measured(lookup_df)
    return (
        F.broadcast(lookup_df)
        if fits_broadcast(lookup_df) or should_broadcast(lookup_df, cars)
        else lookup_df
    )


def assign(cars: DataFrame, *assignments: DataFrame) -> DataFrame:
    """Add folds or holdout flags to the training cars. Test cars get nulls."""
    lookup_dfs = [
        assignment.withColumn("split", F.lit("train")) for assignment in assignments
    ]
    return attach_features(
        cars, [_broadcast_if_fits(df, cars) for df in lookup_dfs], CAR_KEYS
    )


def with_test_classes(cars: DataFrame, predicted_classes: DataFrame) -> DataFrame:
    """Fill in the test cars' missing `target_class` with the classifier's predictions."""
    test_classes = predicted_classes.selectExpr(
        "'test' AS split", "car_id", "target_class AS _guess"
    )
    joined = attach_features(cars, [_broadcast_if_fits(test_classes, cars)], CAR_KEYS)
    return joined.withColumn("target_class", F.coalesce("target_class", "_guess")).drop(
        "_guess"
    )


def build_regression_table(
    workspace: Workspace,
    assignment_fn: Callable[[], DataFrame],
    features_fn: Callable[..., DataFrame] = car_feature_table,
) -> DataFrame:
    """Join the stored car features to their fold or holdout assignments.

    Test cars get their class from a stored run's predictions.
    """
    cars, predicted_classes, assignments = run_concurrently(
        workspace.spark,
        lambda: features_fn(workspace.spark, workspace.data_dir, workspace.out_dir),
        lambda: checkpoint(read_predicted_classes(workspace.spark, workspace.data_dir)),
        assignment_fn,
    )
    return assign(with_test_classes(cars, predicted_classes), assignments)


def build_car_training_set(
    cars: DataFrame,
    target_col: str,
    exclude: Sequence[str] = (),
    passthrough_cols: Sequence[str] = (),
) -> TrainingSet:
    """Encode train and test cars for tree models. `target_reg` is never used as a feature.

    The features in `passthrough_cols` are also kept as separate columns.
    """
    split_cols = [column for column in ("fold", "held_out") if column in cars.columns]
    feature_cols = cars.drop(
        *CAR_KEYS, *split_cols, "target_reg", target_col, *exclude
    ).columns
    fit_on = (
        "fold IS NOT NULL"
        if "fold" in split_cols
        else "NOT held_out" if split_cols else IS_TRAIN
    )
    return training_set(
        cars,
        CAR_KEYS,
        target_col,
        TreePreprocessor(feature_cols),
        fit_on,
        [*split_cols, *passthrough_cols],
    )


def importance_table(
    spark: SparkSession, importances: Mapping[str, float]
) -> DataFrame:
    """Rank features by importance and flag those `selected` for the meta-model."""
    ranked = sorted(importances, key=lambda name: (-importances[name], name))
    selected = select_important_features(importances)
    rows = [
        (name, importances[name], rank, name in selected)
        for rank, name in enumerate(ranked, 1)
    ]
    schema = "feature string, importance double, place int, selected boolean"
    return small_table(spark, rows, schema)


def select_important_features(importances: Mapping[str, float]) -> list[str]:
    """Return the features above the importance threshold, plus `target_class` if present."""
    return [
        name
        for name, score in importances.items()
        if score > IMPORTANCE_THRESHOLD or name == "target_class"
    ]


class Run:
    """A single job run, numbered by incrementing the highest run number in the job's log.

    Logging is idempotent for runs with a `name`: a restarted run reuses its number.
    """

    def __init__(self, workspace: Workspace, name: str | None = None):
        self.work = workspace
        self.number = workspace.run_log.number_for(name)
        self.name = name or f"run{self.number}"

    def submit_days(
        self, predictions: DataFrame, prediction_cols: Mapping[str, str]
    ) -> None:
        """Write one submission per learner from the test rows' `prediction_cols`.

        Negative predictions are clipped to 0.
        """
        unpivoted = predictions.filter(IS_TEST).selectExpr(
            "car_id", _unpivot_sql(prediction_cols, "learner, target_reg")
        )
        unpivoted = unpivoted.withColumn(
            "target_reg", clip_negative(F.col("target_reg"))
        )
        self.work.submissions.write(unpivoted, "reg", run=self.number, fold=0)

    def submit_classes(self, predictions: DataFrame, learner: str) -> None:
        """Write the test rows' `predicted_class` as a submission."""
        submission = predictions.filter(IS_TEST).selectExpr(
            "car_id", "predicted_class AS target_class"
        )
        self.work.submissions.write(
            submission, "label", run=self.number, learner=learner, fold=0
        )

    def submit_probabilities(
        self, predictions: DataFrame, learner: str, classes: Sequence[str]
    ) -> None:
        """Write the test rows' `probabilities` as a submission with one column per class."""
        class_cols = [
            f"probabilities[{i}] AS {quote(column_label(c))}"
            for i, c in enumerate(classes)
        ]
        submission = predictions.filter(IS_TEST).selectExpr("car_id", *class_cols)
        self.work.submissions.write(
            submission, "proba", run=self.number, learner=learner, fold=0
        )

    def log(
        self,
        scores: DataFrame,
        params: Mapping[str, object],
        encoder: TreePreprocessorModel | None = None,
    ) -> None:
        """Log rows of `mdl`, `fold`, `scored` and metrics, with feature names and parameters."""
        self.work.run_log.append(
            scores.withColumn("num", F.lit(self.number)),
            metrics=scores.drop("mdl", "fold", "scored").columns,
            batch=self.name,
            model_columns=encoder.feature_names if encoder else (),
            cat_columns=list(encoder.categories) if encoder else (),
            params=params,
        )

    def log_folds(
        self,
        predictions: DataFrame,
        prediction_cols: Mapping[str, str],
        params: Mapping[str, object],
        encoder: TreePreprocessorModel | None = None,
    ) -> None:
        """Log each model's out-of-fold metrics per fold, and their mean as fold 0."""
        out_of_fold = predictions.filter("fold IS NOT NULL")
        unpivoted = out_of_fold.selectExpr(
            "fold", "target_reg", _unpivot_sql(prediction_cols, "mdl, output")
        )
        predicted_days = clip_negative(F.col("output"))
        scores = checkpoint(
            regression_scores(unpivoted, "target_reg", predicted_days, ["mdl", "fold"])
        )
        self.log(
            with_summary_fold(scores, ["mdl"], REGRESSION_METRICS), params, encoder
        )

    def record_folds(
        self,
        predictions: DataFrame,
        learners: Mapping[str, Estimator],
        encoder: TreePreprocessorModel | None = None,
    ) -> None:
        """Log per-fold metrics, and write the per-fold and fold-averaged test predictions.

        `predictions` must have a column per learner, and `{learner}_each` with per-fold outputs.
        """
        output_arrays = {
            n: f"array_prepend({quote(n + '_each')}, {quote(n)})" for n in learners
        }
        submissions = predictions.filter(IS_TEST).selectExpr(
            "car_id", _unpivot_sql(output_arrays, "learner, outputs")
        )
        submissions = submissions.selectExpr(
            "learner", "car_id", "posexplode(outputs) AS (fold, target_reg)"
        )
        run_concurrently(
            self.work.spark,
            lambda: self.work.submissions.write(submissions, "reg", run=self.number),
            lambda: self.log_folds(
                predictions, {n: quote(n) for n in learners}, learners, encoder
            ),
        )


def _unpivot_sql(exprs_by_label: Mapping[str, str], aliases: str) -> str:
    """Build a SQL `stack` expression that unpivots labelled expressions to (label, value) rows."""
    stack_args = ", ".join(
        f"{literal(label)}, {sql}" for label, sql in exprs_by_label.items()
    )
    return f"stack({len(exprs_by_label)}, {stack_args}) AS ({aliases})"


def cross_validate(
    workspace: Workspace, dataset: TrainingSet, learners: Mapping[str, Estimator]
) -> tuple[DataFrame, dict[str, FoldModels]]:
    """Cross-validate regressors in a new run and return their predictions and fold models.

    Predictions have one column per learner, with negative values clipped to 0. Logs per-fold
    metrics, and writes each fold model's test predictions and their mean as submissions.
    """
    run = Run(workspace)
    fold_models = cross_fit(dataset.rows, learners, FOLDS)
    stages = [
        replace(models, non_negative=True, keep_each=True)
        for models in fold_models.values()
    ]
    predictions = checkpoint(
        ChainModel(stages).transform(dataset.rows).drop("features", "label")
    )
    run.record_folds(predictions, learners, dataset.encoder)
    return predictions.select(*CAR_KEYS, "fold", "target_reg", *learners), fold_models
