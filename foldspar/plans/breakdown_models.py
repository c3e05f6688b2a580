"""Jobs that predict each car's breakdown class from the raw fleet tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar import DEFAULT_SEED
from foldspar.functions.scores import argmax_label
from foldspar.ml import search
from foldspar.ml.folds import cross_fit
from foldspar.ml.learners import load_preset, with_predictions
from foldspar.ml.training_set import TrainingSet, choose_fit_concurrency
from foldspar.operators.metrics import classification_metrics, roc_auc
from foldspar.plans.experiment import (
    CAR_KEYS,
    FOLDS,
    Run,
    assign,
    build_car_training_set,
    stratified_folds,
    stratified_holdout,
)
from foldspar.plans.features import car_feature_table
from foldspar.runtime import checkpoint, run_concurrently
from foldspar.sources.workspace import Workspace

__all__ = ["breakdown_classifier", "tuned_breakdown_classifier"]

SEARCH_SPACE = {
    "depth": search.integers(3, 7),
    "learning_rate": search.reals(0.01, 0.3),
}


def _with_predicted_class(predictions: DataFrame, dataset: TrainingSet) -> DataFrame:
    predicted_class = argmax_label(F.col("probabilities"), dataset.classes)
    return checkpoint(
        predictions.drop("features").withColumn("predicted_class", predicted_class)
    )


def classify_cars(dataset: TrainingSet, learner: Estimator, fit_on: str) -> DataFrame:
    """Fit on rows matching `fit_on`, then add `probabilities` and `predicted_class` to all cars."""
    model = learner.fit(dataset.rows.filter(fit_on))
    return _with_predicted_class(
        with_predictions(dataset.rows, model, "probabilities"), dataset
    )


def breakdown_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preset: str = "main",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train boosted trees on the car features and predict every car's breakdown class.

    Logs AUC and F1 on a stratified 20% holdout set. Writes the test cars' predicted labels and
    probabilities as submissions.
    """
    workspace = Workspace(spark, data_dir, "breakdown_classifier", out_dir)
    cars = assign(
        car_feature_table(spark, data_dir, workspace.out_dir),
        stratified_holdout(workspace, seed),
    )
    dataset = build_car_training_set(cars, "target_class", exclude=["mode_work_type"])
    run = Run(workspace)
    learner = load_preset(preset)["classifier"]
    predictions = classify_cars(dataset, learner, fit_on="NOT held_out")

    def log_validation_metrics() -> None:
        holdout = predictions.filter("held_out").selectExpr("*", "'gb' mdl", "0 fold")
        group_cols = ["mdl", "fold"]
        f1 = classification_metrics(
            holdout, "target_class", "predicted_class", group_cols
        )
        auc = roc_auc(holdout, "label", "probabilities", group_cols).drop("scored")
        run.log(f1.join(auc, group_cols), {"gb": learner}, dataset.encoder)

    run_concurrently(
        spark,
        log_validation_metrics,
        lambda: run.submit_classes(predictions, "gb"),
        lambda: run.submit_probabilities(predictions, "gb", dataset.classes),
    )
    output_cols = ["car_id", "target_class", "predicted_class", "probabilities"]
    return predictions.selectExpr("if(held_out, 'valid', split) AS split", *output_cols)


def tuned_breakdown_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trials: int = 50,
    budget_seconds: float = 60,
    preset: str = "main",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune the classifier's depth and learning rate by cross-validated macro AUC.

    All trials use the same folds, and each requires one fit per fold and class. After the first
    two trials, no new trial starts once the time budget is exhausted. The best trial's fold models
    produce out-of-fold predictions for training cars and ensemble predictions for test cars.
    Saves `trials`, logs the best trial's per-fold metrics and writes its labels as a submission.
    """
    workspace = Workspace(spark, data_dir, "tuned_breakdown_classifier", out_dir)
    cars = assign(
        car_feature_table(spark, data_dir, workspace.out_dir),
        stratified_folds(workspace, seed),
    )
    dataset = build_car_training_set(cars, "target_class")
    run = Run(workspace)
    base_learner = load_preset(preset)["fold_classifier"]

    def evaluate(params: dict) -> tuple[float | None, tuple[DataFrame, DataFrame]]:
        fold_models = cross_fit(
            dataset.rows, {"probabilities": replace(base_learner, **params)}, FOLDS
        )
        predictions = _with_predicted_class(
            fold_models["probabilities"].transform(dataset.rows), dataset
        )
        scores = checkpoint(roc_auc(predictions, "label", "probabilities", ["fold"]))
        return scores.agg(F.avg("auc_macro")).first()[0], (predictions, scores)

    candidates = search.sample_settings(SEARCH_SPACE, trials, seed)
    parallelism = min(2, choose_fit_concurrency(dataset.rows))
    trial_results = search.run_trials(
        spark, candidates, evaluate, budget_seconds, parallelism, at_least=2
    )
    best = search.best_trial(trial_results, higher_is_better=True)
    predictions, scores = best.result
    run_concurrently(
        spark,
        lambda: workspace.save(
            "trials", search.trials_table(spark, trial_results, best)
        ),
        lambda: run.log(
            scores.withColumn("mdl", F.lit("gb")), best.settings, dataset.encoder
        ),
        lambda: run.submit_classes(predictions, "gb"),
    )
    output_cols = [
        *CAR_KEYS,
        "fold",
        "target_class",
        "predicted_class",
        "probabilities",
    ]
    return predictions.select(
        *output_cols, *[F.lit(best.settings[name]).alias(name) for name in SEARCH_SPACE]
    )
