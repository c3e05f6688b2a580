"""Test metrics, ranking, blending and voting against hand-computed results."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldspar.operators import blend, metrics, ranks
from tests.helpers import assert_same_rows


def test_auc_counts_ties_as_half(table):
    df = table(
        "y boolean, s double", [(False, 0.1), (False, 0.5), (True, 0.5), (True, 0.9)]
    )
    assert_same_rows(metrics.binary_auc(df, "y", "s"), [(2, 2, 0.875)])


def test_auc_across_range_partitions_matches_pairwise_reference(table, large_plans):
    rng = np.random.default_rng(2)
    labels = (rng.random(300) < 0.3).tolist()
    scores = (rng.random(300) + np.array(labels) / 3).round(2).tolist()
    positives, negatives = (
        [s for s, y in zip(scores, labels) if y is label] for label in (True, False)
    )
    expected = np.mean(
        [(p > n) + (p == n) / 2 for p, n in product(positives, negatives)]
    )
    result_df = metrics.binary_auc(
        table("y boolean, s double", zip(labels, scores)), "y", "s"
    )
    assert result_df.first().auc == pytest.approx(expected)


def test_r2_and_explained_variance_are_null_for_constant_target(table):
    df = table("y double, p double", [(0.1, 0.1), (0.1, 2.1), (0.1, None)])
    scores = metrics.regression_scores(df, "y", "p").first()
    assert (scores.scored, scores.mse, scores.r2, scores.explained_variance) == (
        2,
        2,
        None,
        None,
    )


def test_ties_get_average_rank(table):
    ranked_df = ranks.with_ranks(table("x int", zip([10, 20, 20, 30, None])), [], "x")
    expected = [(10, 0.25), (20, 0.625), (20, 0.625), (30, 1.0), (None, None)]
    assert_same_rows(ranked_df.select("x", "pct_rank"), expected)


def test_weights_are_proportional_to_scores(table):
    weights_df = blend.with_proportional_weights(
        table("s double", zip([0.3, 0.5, 0.4])), F.col("s"), []
    )
    assert_same_rows(
        weights_df.select(F.bround("weight", 7)), zip([0.25, 0.4166667, 0.3333333])
    )


def test_missing_prediction_does_not_contribute_to_weighted_sum(table):
    errors_df = table("m string, rmse double", [("a", 1.0), ("b", 3.0), ("exact", 0.0)])
    predictions_df = table(
        "id int, m string, prediction double", [(1, "a", 10), (1, "b", 20), (2, "b", 8)]
    )
    blended_df = blend.weighted_sum(
        predictions_df, blend.with_inverse_error_weights(errors_df, []), ["id"], ["m"]
    )
    assert_same_rows(blended_df, [(1, 12.5, 1.0, 12.5), (2, 2.0, 0.25, 8.0)])


def test_zero_error_column_gets_full_weight(table):
    wide_df = table("y int, a int, b int, c int", [(0, 1, -3, 0)])
    assert blend.compute_column_weights(wide_df, ["a", "b"], "y") == pytest.approx(
        {"a": 0.75, "b": 0.25}
    )
    assert blend.compute_column_weights(wide_df, ["a", "c"], "y") == {"a": 0, "c": 1}


def test_pivot_predictions_supports_inner_and_outer_joins(table):
    rows = [(1, "a", 1.0), (1, "a", 3.0), (1, "b", 5.0), (2, "b", 7.0), (3, "c", 9.0)]
    long_df = table("id int, m string, prediction double", rows)
    assert_same_rows(
        blend.pivot_predictions(long_df, ["id"], "m", ["a", "b"], "inner"), [(1, 2, 5)]
    )
    assert_same_rows(
        blend.pivot_predictions(long_df, ["id"], "m", ["a", "b"]),
        [(1, 2, 5), (2, None, 7)],
    )
