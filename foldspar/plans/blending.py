"""Jobs that compare and blend stored predictions of days until breakdown.

Within a run, each learner's predictions for a car are averaged across all folds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldspar.functions.names import literal
from foldspar.functions.rows import pairwise_features, row_stats
from foldspar.functions.scores import quantize_score
from foldspar.operators import blend
from foldspar.operators.joins import lookup
from foldspar.operators.ranks import with_ranks
from foldspar.runtime import checkpoint, collect_bounded, measured_if_large, small_table
from foldspar.sources.submissions import SOURCE_KEYS
from foldspar.sources.tables import LEARNERS, read_table
from foldspar.sources.workspace import Workspace

__all__ = [
    "best_fold_predictions",
    "blend_subset_ranking",
    "mean_blend",
    "meta_feature_table",
    "pairwise_meta_features",
    "prediction_correlation",
    "rank_normalize",
    "weighted_blend",
]

_RUN_CAR_KEYS = ["run", "car_id"]
_RUN_LEARNER_KEYS = ["run", "learner"]


def _pivot_learner_predictions(
    spark: SparkSession, data_dir: str, learners: Sequence[str], **options: str
) -> DataFrame:
    predictions = read_table(spark, data_dir, "reg_predictions")
    return blend.pivot_predictions(
        predictions, _RUN_CAR_KEYS, "learner", learners, **options
    )


def _read_regression_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_train").select("car_id", "target_reg")


def _compute_rmse(
    predictions: DataFrame, data_dir: str, source_keys: Sequence[str]
) -> DataFrame:
    targets = _read_regression_targets(predictions.sparkSession, data_dir)
    return blend.compute_source_rmse(
        predictions, targets, "car_id", "target_reg", source_keys
    )


def meta_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learners: Sequence[str] = LEARNERS,
) -> DataFrame:
    """Pivot predictions to one column per learner for each run and car, with row-wise statistics.

    Saves the result as `meta_features`, partitioned into the meta-model's train and test sets.
    """
    workspace = Workspace(spark, data_dir, "meta_feature_table", out_dir)
    predictions = _pivot_learner_predictions(spark, data_dir, learners)
    prediction_cols = predictions.columns[len(_RUN_CAR_KEYS) :]
    is_complete = F.forall(F.array(*prediction_cols), lambda value: value.isNotNull())
    features = predictions.select(
        "*", is_complete.alias("complete"), *row_stats(prediction_cols)
    )
    meta_features = lookup(
        features, _read_regression_targets(spark, data_dir), ["car_id"]
    )
    meta_features = meta_features.withColumn(
        "split", F.expr("if(target_reg IS NULL, 'test', 'train')")
    )
    return workspace.save("meta_features", meta_features, partition_by=["split"]).drop(
        "split"
    )


def pairwise_meta_features(
    spark: SparkSession, data_dir: str, learners: Sequence[str] = LEARNERS
) -> DataFrame:
    """Return learner predictions per run and car, with their pairwise differences and ratios."""
    pairwise_cols = pairwise_features(
        {learner: f"target_{learner}" for learner in learners}
    )
    return _pivot_learner_predictions(spark, data_dir, learners).select(
        "*", *pairwise_cols
    )


def prediction_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prediction correlation for each pair of learners in a run.

    Less correlated learners make a better ensemble.
    """
    predictions = read_table(spark, data_dir, "reg_predictions")
    correlations = blend.pairwise_correlations(
        predictions, "car_id", "learner", by=["run"]
    )
    return correlations.withColumnRenamed("shared", "cars")


def rank_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each prediction within its run and learner."""
    return with_ranks(
        read_table(spark, data_dir, "reg_predictions"), _RUN_LEARNER_KEYS, "prediction"
    )


def mean_blend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learners: Sequence[str] = ("cb", "xb", "et"),
) -> DataFrame:
    """Average the selected learners' predictions and write one submission per run.

    Only cars with a prediction from every selected learner are blended.
    """
    workspace = Workspace(spark, data_dir, "mean_blend", out_dir)
    predictions = _pivot_learner_predictions(spark, data_dir, learners, how="inner")
    mean = sum(
        predictions[i] for i in range(len(_RUN_CAR_KEYS), len(predictions.columns))
    ) / len(learners)
    blended = checkpoint(predictions.select(*_RUN_CAR_KEYS, mean.alias("target_reg")))
    workspace.submissions.write(blended, "reg", learner="mean", fold=0)
    return blended


def weighted_blend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Blend each run's learners, weighted by inverse RMSE on the training cars.

    Saves each learner's RMSE and weight as `members`, and writes one submission per run.
    """
    workspace = Workspace(spark, data_dir, "weighted_blend", out_dir)
    predictions = blend.average_predictions(
        workspace.input("reg_predictions"), [*_RUN_LEARNER_KEYS, "car_id"]
    )
    predictions = measured_if_large(predictions)
    learner_rmse = _compute_rmse(predictions, data_dir, _RUN_LEARNER_KEYS)
    weights = workspace.save(
        "members", blend.with_inverse_error_weights(learner_rmse, by=["run"])
    )
    blended = blend.weighted_sum(predictions, weights, _RUN_CAR_KEYS, _RUN_LEARNER_KEYS)
    blended = checkpoint(blended.withColumnRenamed("prediction", "target_reg"))
    submissions = blended.select(*_RUN_CAR_KEYS, "target_reg")
    workspace.submissions.write(submissions, "reg", learner="weighted", fold=0)
    return blended


def blend_subset_ranking(
    spark: SparkSession, data_dir: str, learners: Sequence[str] = LEARNERS
) -> DataFrame:
    """Rank every subset of learners by the RMSE of its mean prediction on the training cars."""
    predictions = _pivot_learner_predictions(spark, data_dir, learners, prefix="")
    labelled = lookup(
        predictions, _read_regression_targets(spark, data_dir), ["car_id"], "inner"
    )
    subset_rmse = blend.compute_subset_rmse(
        labelled, learners, "target_reg", by=["run"]
    )
    rank_window = Window.partitionBy("run").orderBy(
        quantize_score(F.col("rmse")), "members"
    )
    ranked = subset_rmse.withColumn("place", F.row_number().over(rank_window))
    return ranked.withColumnRenamed("scored", "cars")


def best_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-fold and fold-averaged predictions per run, learner and test car."""
    predictions = read_table(spark, data_dir, "reg_predictions")
    fold_predictions = measured_if_large(
        blend.average_predictions(predictions, [*SOURCE_KEYS, "car_id"])
    )
    # Round RMSE to 12 decimal places so that floating-point error cannot break a tie.
    best_fold_expr = F.expr("min(struct(round(rmse, 12), fold, rmse)) AS best")
    best_folds = (
        _compute_rmse(fold_predictions, data_dir, SOURCE_KEYS)
        .groupBy(*_RUN_LEARNER_KEYS)
        .agg(best_fold_expr)
    )
    best_rows = collect_bounded(
        best_folds.select(*_RUN_LEARNER_KEYS, "best.fold", "best.rmse"), "learners"
    )

    schema = "run bigint, learner string, best_fold int, best_rmse double"
    car_predictions = (
        lookup(
            fold_predictions,
            small_table(spark, best_rows, schema),
            _RUN_LEARNER_KEYS,
            "inner",
        )
        .groupBy(*_RUN_LEARNER_KEYS, "car_id")
        .agg(
            F.expr(
                "max(prediction) FILTER (WHERE fold = best_fold) AS best_prediction"
            ),
            F.expr("avg(prediction) AS bagged_prediction"),
        )
    )
    structs_sql = ", ".join(
        f"struct({', '.join(map(literal, row))})" for row in best_rows
    )
    test_car_folds = read_table(spark, data_dir, "car_test").selectExpr(
        "car_id", f"inline(CAST(array({structs_sql}) AS array<struct<{schema}>>))"
    )
    return test_car_folds.join(car_predictions, [*_RUN_LEARNER_KEYS, "car_id"], "left")
