"""Voting ensembles over stored breakdown class predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.functions.scores import (
    argmax_label,
    has_score,
    normalize_scores,
    score_array,
)
from foldspar.operators import vote
from foldspar.operators.blend import with_proportional_weights
from foldspar.operators.metrics import accuracy
from foldspar.operators.ranks import average_ranks
from foldspar.plans.scoring import labels_with_truth
from foldspar.runtime import checkpoint
from foldspar.sources.submissions import SOURCE_KEYS
from foldspar.sources.tables import BREAKDOWN_CLASSES, CLASS_SCORE_COLUMNS, read_table
from foldspar.sources.workspace import Workspace

__all__ = [
    "accuracy_weights",
    "hard_vote",
    "normalize_class_scores",
    "rank_average",
    "soft_vote",
    "vote_share",
]

_RUN_CAR_KEYS = ["run", "car_id"]


def hard_vote(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each car's majority label across a run's learners and folds, with three tie-breakers.

    Ties resolve to the smallest label in `target_class`, and to the label seen first or second
    in `first_seen` and `second_seen`. Writes one submission per run and tie-breaker.
    """
    workspace = Workspace(spark, data_dir, "hard_vote", out_dir)
    predictions = workspace.input("class_predictions")
    votes = vote.hard_vote(
        predictions, _RUN_CAR_KEYS, "label", order=["learner", "fold"], nth=2
    )
    votes = checkpoint(votes.withColumnRenamed("nth_seen", "second_seen"))
    tie_break_rules = ["smallest", "first_seen", "second_seen"]
    votes_by_rule = votes.unpivot(
        _RUN_CAR_KEYS, tie_break_rules, "learner", "target_class"
    )
    workspace.submissions.write(votes_by_rule, "label", fold=0)
    return votes.withColumnRenamed("smallest", "target_class")


def soft_vote(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select the class with the highest total score per run and car; write a submission per run."""
    workspace = Workspace(spark, data_dir, "soft_vote", out_dir)
    totals = vote.soft_vote(
        workspace.input("class_predictions"), _RUN_CAR_KEYS, CLASS_SCORE_COLUMNS
    )
    totals = checkpoint(totals.withColumnRenamed("label", "target_class"))
    labels = totals.select(*_RUN_CAR_KEYS, "target_class")
    workspace.submissions.write(labels, "label", learner="soft", fold=0)
    return totals


def vote_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of learners that score each class highest, per run and car."""
    predictions = read_table(spark, data_dir, "class_predictions")
    return vote.vote_shares(predictions, _RUN_CAR_KEYS, "learner", CLASS_SCORE_COLUMNS)


def rank_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average learners' percentile ranks per run, car and class, independent of score scale."""
    columns = {f"{name}_rank": column for name, column in CLASS_SCORE_COLUMNS.items()}
    predictions = read_table(spark, data_dir, "class_predictions")
    return average_ranks(predictions, _RUN_CAR_KEYS, "learner", SOURCE_KEYS, columns)


def accuracy_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-run blend weights proportional to learner accuracy on the training cars."""
    labels = labels_with_truth(spark, data_dir)
    scores = accuracy(labels, "target_class", "label", ["run", "learner"])
    weights = with_proportional_weights(scores, F.col("accuracy"), by=["run"])
    return weights.withColumn("weight", F.bround("weight", 7))


def normalize_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize one-vs-rest scores to probabilities and add the predicted class."""
    columns = list(CLASS_SCORE_COLUMNS.values())
    scored = read_table(spark, data_dir, "class_predictions").filter(has_score(columns))
    scores = scored.withColumn("scores", score_array(columns))
    normalized = scores.withColumn("shares", normalize_scores(F.col("scores")))
    predicted_class = argmax_label(F.col("scores"), BREAKDOWN_CLASSES)
    return normalized.select(
        "car_id",
        *SOURCE_KEYS,
        *[
            F.expr(f"shares[{index}] AS {column}")
            for index, column in enumerate(columns)
        ],
        F.when(F.col("shares").isNotNull(), predicted_class).alias("predicted_class"),
    )
