"""Evaluation jobs that score stored out-of-fold predictions per run, learner and fold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.functions.rules import clip_negative
from foldspar.functions.scores import has_score, score_array
from foldspar.ml.training_set import class_label
from foldspar.operators import metrics
from foldspar.operators.joins import lookup
from foldspar.sources.submissions import SOURCE_KEYS
from foldspar.sources.tables import BREAKDOWN_CLASSES, CLASS_SCORE_COLUMNS, read_table

__all__ = ["auc_mu", "f1_and_accuracy", "log_loss", "regression_metrics", "roc_auc"]


def labels_with_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the training cars' predicted labels to their ground-truth `target_class`."""
    predictions = read_table(spark, data_dir, "class_predictions").filter(
        "label IS NOT NULL"
    )
    ground_truth = read_table(spark, data_dir, "car_train").select(
        "car_id", "target_class"
    )
    return lookup(predictions, ground_truth, ["car_id"], "inner")


def _scores_with_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the training cars' class `scores` to `label`, their ground-truth class index."""
    columns = list(CLASS_SCORE_COLUMNS.values())
    predictions = read_table(spark, data_dir, "class_predictions").filter(
        has_score(columns)
    )
    scores = predictions.select(
        "car_id", *SOURCE_KEYS, score_array(columns).alias("scores")
    )
    cars = read_table(spark, data_dir, "car_train")
    ground_truth = cars.select("car_id", class_label("target_class", BREAKDOWN_CLASSES))
    return lookup(scores, ground_truth, ["car_id"], "inner")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six regression metrics per fold file, clipping negative predictions to 0."""
    ground_truth = read_table(spark, data_dir, "car_train").select(
        "car_id", "target_reg"
    )
    predictions = read_table(spark, data_dir, "reg_predictions").filter(
        "prediction IS NOT NULL"
    )
    joined = lookup(predictions, ground_truth, ["car_id"], "inner")
    return metrics.regression_scores(
        joined, "target_reg", clip_negative(F.col("prediction")), SOURCE_KEYS
    )


def f1_and_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and macro, micro and weighted F1 per fold file."""
    return metrics.classification_metrics(
        labels_with_truth(spark, data_dir), "target_class", "label", SOURCE_KEYS
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact one-vs-rest ROC AUC (macro, weighted and micro) per fold file."""
    return metrics.roc_auc(
        _scores_with_truth(spark, data_dir), "label", "scores", SOURCE_KEYS
    )


def auc_mu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC-mu, the pairwise separability of the breakdown classes, per fold file."""
    return metrics.auc_mu(
        _scores_with_truth(spark, data_dir), "label", "scores", SOURCE_KEYS
    )


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-entropy and perplexity per fold file."""
    return metrics.log_loss(
        _scores_with_truth(spark, data_dir), "label", "scores", SOURCE_KEYS
    )
