"""Tests for the cost of training tree learners on Spark."""

from unittest.mock import Mock

import numpy as np
import pytest

from foldspar.ml import learners
from foldspar.ml.base import ChainModel
from foldspar.ml.learners import BoostedTrees, Forest, with_predictions
from foldspar.ml.preprocessing import TreePreprocessor
from foldspar.ml.training_set import (
    TrainingSet,
    join_to_checkpoint,
    class_label,
    checkpoint_by_keys,
    training_set,
)
from tests.helpers import force_shuffle_plans


@pytest.fixture(scope="module")
def rows(spark):
    """Return a small training DataFrame with the partition count of a large one."""
    df = spark.range(3000).selectExpr(
        "id",
        "int(1 + id % 5) fold",
        "id / 3000 a",
        "pmod(xxhash64(id), 9) b",
        "id / 300 AS y",
    )
    data = training_set(df, ["id"], "y", TreePreprocessor(["a", "b"]), carry=["fold"])
    return checkpoint_by_keys(
        data.rows, ["id"], 2 * spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize(
    "patience, loss, attempts, length",
    [
        (100, lambda i: 0.999**i, [116, 1000], 1000),
        (100, lambda i: 0.9 ** min(i, 30), [116, 232], 131),
        (10, lambda i: 0.99 ** min(i, 30), [26, 52], 41),
    ],
)
def test_steadily_improving_booster_is_refitted_only_once(
    rows, monkeypatch, patience, loss, attempts, length
):
    booster = Mock()
    booster.setMaxIter.side_effect = lambda max_iter: Mock(fit=lambda _: max_iter)
    monkeypatch.setattr(BoostedTrees, "_booster", lambda _, df, size: (df, booster))
    monkeypatch.setattr(
        learners, "loss_curve", lambda n, _: [loss(i) for i in range(n)]
    )
    _, losses = BoostedTrees(patience=patience).grow(rows, rows)
    assert len(losses) == length
    assert [call.args[0] for call in booster.setMaxIter.call_args_list] == attempts


@pytest.mark.parametrize("classify", [False, True])
def test_subforests_merge_into_single_forest(rows, monkeypatch, out_dir, classify):
    if classify:
        binary_df = rows.selectExpr(
            "id", "features", "if(y + id % 3 < 6, 'low', 'top') AS side"
        )
        rows = binary_df.select("*", class_label("side", ["low", "top"]))
    merge_spy = Mock(side_effect=learners._one_forest)
    monkeypatch.setattr(learners, "_one_forest", merge_spy)
    monkeypatch.setattr(learners, "own_cores", lambda _: 3)
    forest = Forest(trees=31, depth=2).fit(rows)
    (subforests,) = merge_spy.call_args.args
    assert forest.getNumTrees == len(forest.trees) == 31
    assert forest.featureImportances[0] > 0.9

    def collect_predictions(model):
        scored = with_predictions(rows, model, "output").orderBy("id").select("output")
        return np.array([row.output for row in scored.collect()])

    ChainModel([forest]).save(out_dir)
    subforest_predictions = [collect_predictions(subforest) for subforest in subforests]
    assert not np.array_equal(subforest_predictions[0], subforest_predictions[1])
    expected = np.average(subforest_predictions, axis=0, weights=[11, 10, 10])
    np.testing.assert_allclose(collect_predictions(ChainModel.load(out_dir)), expected)


def test_high_cardinality_column_keeps_distinct_values_without_extra_bins(
    spark, table, out_dir
):
    df = spark.range(15_000).selectExpr(
        "id", "concat('w', id % 12000) AS worker", "double(id % 12000 < 3000) AS y"
    )
    data = training_set(df, ["id"], "y", TreePreprocessor(["worker"]))
    assert data.encoder.feature_names == ["worker"]
    assert (
        data.rows.count() == 15_000
        and data.rows.select("features").distinct().count() == 12_000
    )
    forest = Forest(trees=2).fit(data.rows)
    assert forest.getMaxBins() == 32
    ChainModel([data.encoder, forest]).save(out_dir)
    test = table("worker string", [("w2000",), ("w5000",), ("unseen",), (None,)])
    scored = ChainModel.load(out_dir).transform(test).select("worker", "prediction")
    assert dict(scored.collect()) == {"w2000": 1, "w5000": 0, "unseen": 0, None: 0}


@pytest.fixture
def grown_lengths(monkeypatch):
    """Record maxIter for each fit of a mock booster whose per-tree gain decays quadratically."""
    max_iters, booster = [], Mock()
    booster.setMaxIter.side_effect = lambda n: Mock(
        fit=lambda _: max_iters.append(n) or n
    )
    losses = [float(np.exp(12 / (i + 10))) for i in range(1000)]
    monkeypatch.setattr(BoostedTrees, "_booster", lambda _, df, size: (df, booster))
    monkeypatch.setattr(learners, "loss_curve", lambda n, _: losses[:n])
    return max_iters


def test_tolerance_determines_refit_iteration_count(rows, grown_lengths):
    _, losses = BoostedTrees(tolerance=0.01).grow(rows, rows)
    assert len(losses) == 106
    assert len(grown_lengths) == 2 and sum(grown_lengths) < 1.75 * len(losses)


def test_all_classes_share_one_validation_split(rows, monkeypatch):
    multiclass_df = rows.selectExpr("features", "string(int(y / 4)) AS kind")
    multiclass_df = multiclass_df.select("*", class_label("kind", ["0", "1", "2"]))
    original_first, calls = type(rows).first, []
    monkeypatch.setattr(
        type(rows), "first", lambda df: calls.append(df) or original_first(df)
    )
    model = BoostedTrees(trees=2, depth=2, patience=1).fit(multiclass_df)
    assert len(model.models) == 3 and len(calls) == 1


def test_subsequent_booster_fits_need_only_one_attempt(rows, grown_lengths):
    learner = BoostedTrees(tolerance=0.01)
    _, losses = learner.grow(rows, rows)
    grown_lengths.clear()
    assert learner.copy().grow(rows, rows)[1] == losses
    assert len(grown_lengths) == 1 and grown_lengths[0] < 1.3 * len(losses)


def test_node_id_caching_respects_memory_limit_and_preserves_predictions(
    rows, monkeypatch
):
    cached = Forest(trees=3, depth=3).fit(rows)
    monkeypatch.setattr("foldspar.ml.training_set._CORE_CELLS", 1)
    uncached = Forest(trees=3, depth=3).fit(rows)
    assert cached.getCacheNodeIds() and not uncached.getCacheNodeIds()
    scored = with_predictions(
        with_predictions(rows, cached, "cached"), uncached, "walked"
    )
    assert scored.filter("cached != walked").isEmpty()


def test_join_to_checkpoint_preserves_partitioning(spark, rows, stored_plans):
    data = TrainingSet(rows, None, [], rows.rdd.getNumPartitions())
    labels = spark.range(0, 3000, 2).selectExpr("id", "-id AS guess")

    def collect_with_partition_ids():
        joined = join_to_checkpoint(data, labels, ["id"])
        return joined.selectExpr("spark_partition_id()", "id", "guess").collect()

    broadcast_rows = collect_with_partition_ids()
    assert not any("hashpartitioning" in plan for plan in stored_plans)
    with force_shuffle_plans(spark):
        assert collect_with_partition_ids() == broadcast_rows
    assert "hashpartitioning" in stored_plans[-1]
