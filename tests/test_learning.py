"""Tests for learners, cross-fitting, stacking and hyperparameter search on small synthetic data."""

import time
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.sql import functions as F
from foldspar.ml.base import ChainModel
from foldspar.ml.learners import (
    BoostedTrees,
    Forest,
    OneVsRest,
    ConvergenceCheckedEstimator,
    best_tree_count,
    count_boosting_iterations,
    truncate_ensemble,
    load_preset,
    with_predictions,
)
from foldspar.ml.preprocessing import TreePreprocessor
from foldspar.ml.training_set import training_set
from foldspar.operators.metrics import regression_scores


def make_synthetic_data(spark, target_expr, rows=90):
    """Build a training set with folds 1 and 2; a third of the rows have a null fold and target."""
    noise = "pmod(xxhash64(id, {}), 1000) / 1000"
    df = spark.range(rows).selectExpr(
        "id",
        "int(nullif(id % 3, 0)) AS fold",
        f"{noise.format(1)} a",
        f"{noise.format(2)} b",
    )
    df = df.withColumn("y", F.expr(f"if(fold IS NULL, NULL, {target_expr})"))
    return training_set(
        df, ["id"], "y", TreePreprocessor(["a", "b"]), "fold > 0", ["fold", "a", "b"]
    )


@pytest.fixture(scope="module")
def numbers(spark):
    return make_synthetic_data(spark, "3 * a + b * b * fold * fold")


@pytest.fixture(scope="module")
def classes(spark):
    return make_synthetic_data(
        spark, "CASE WHEN a < 0.33 THEN 'low' WHEN a < 0.66 THEN 'mid' ELSE 'top' END"
    )


def predict_least_squares(train_pdf, test_pdf, columns, target):
    """Return ordinary least squares predictions, imputing nulls with the training means."""
    means = train_pdf[columns].mean()
    stddevs = train_pdf[columns].std().replace(0, 1)

    def build_design_matrix(pdf):
        return (
            ((pdf[columns] - means) / stddevs)
            .fillna(0)
            .assign(intercept=1)
            .to_numpy(float)
        )

    return (
        build_design_matrix(test_pdf)
        @ np.linalg.lstsq(build_design_matrix(train_pdf), train_pdf[target])[0]
    )


def test_one_vs_rest_scores_class_unseen_in_training(classes):
    model = OneVsRest(LinearSVC(maxIter=5)).fit(classes.rows.where("y != 'mid'"))
    scores = np.stack(
        with_predictions(classes.rows, model, "scores")
        .select("scores")
        .toPandas()
        .scores
    )
    assert scores.shape[1] == 3 and set(scores.argmax(axis=1)) == {0, 2}


def test_boosting_stops_early_when_loss_stops_improving(spark):
    noise_df = make_synthetic_data(
        spark, "pmod(xxhash64(id), 100)", rows=900
    ).rows.dropna()
    assert (
        count_boosting_iterations(
            BoostedTrees(trees=200, depth=3, watch_share=0.3).fit(noise_df)
        )
        < 10
    )


def test_boosting_continues_on_small_dataset_while_loss_improves(spark):
    df = make_synthetic_data(spark, "a + b", rows=300).rows.dropna()
    assert (
        count_boosting_iterations(
            BoostedTrees(trees=25, depth=1, learning_rate=0.05).fit(df)
        )
        > 20
    )


@pytest.mark.parametrize("rows", [1, 2])
def test_boosting_needs_only_one_row(numbers, rows):
    assert (
        count_boosting_iterations(
            BoostedTrees(patience=2).fit(numbers.rows.dropna().limit(rows))
        )
        == 1
    )


def test_early_stopping_respects_patience_and_keeps_best_iteration(numbers, out_dir):
    train = numbers.rows.where("fold = 1")
    validation = numbers.rows.where("fold = 2")
    model, losses = BoostedTrees(depth=2, learning_rate=0.5, patience=4).grow(
        train, validation
    )
    assert len(losses) == best_tree_count(losses) + 4
    ChainModel([truncate_ensemble(model, best_tree_count(losses))]).save(out_dir)
    scores = regression_scores(
        ChainModel.load(out_dir).transform(validation), "y", "prediction"
    )
    assert scores.first().mse == pytest.approx(min(losses))


def test_trees_handle_high_cardinality_categorical_features(spark):
    df = spark.range(2000).selectExpr(
        "id", "string(id % 200) AS model", "pmod(xxhash64(id % 200), 100) AS y"
    )
    train = training_set(df, ["id"], "y", TreePreprocessor(["model"])).rows
    scored = Forest(trees=3).fit(train).transform(train)
    assert regression_scores(scored, "y", "prediction").first().r2 > 0.9
    assert Forest(trees=1).fit(train.where("id < 50")).transform(train).count() == 2000
    with pytest.raises(ValueError, match="more than 199 categories in model"):
        TreePreprocessor(["model"], max_categories=199).fit(df)


def test_solver_logs_non_convergence_at_max_iterations(classes, caplog):
    binary_df = classes.rows.dropna().selectExpr(
        "features", "double(y = 'low') AS label"
    )
    ConvergenceCheckedEstimator(LinearSVC(regParam=0.1)).fit(binary_df)
    assert "converge" not in caplog.text
    ConvergenceCheckedEstimator(LinearSVC(regParam=0.1), max_iterations=2).fit(
        binary_df
    )
    assert "did not converge" in caplog.text


def test_thorough_preset_learners_fit_and_predict(numbers, classes):
    for name, learner in load_preset("thorough").items():
        df = (classes if "classifier" in name else numbers).rows.dropna()
        scored = with_predictions(df, replace(learner, trees=2).fit(df), "output")
        assert scored.where("output IS NULL").isEmpty()


def test_packaged_presets_define_same_learners():
    assert load_preset("main").keys() == load_preset("thorough").keys()
    with pytest.raises(FileNotFoundError, match="nonesuch"):
        load_preset("nonesuch")
