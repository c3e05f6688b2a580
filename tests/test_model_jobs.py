"""End-to-end tests for model jobs, covering holdout accuracy and output artifacts."""

import inspect
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from foldspar.ml.learners import BoostedTrees
from foldspar.plans import (
    breakdown_models,
    corpus,
    forecast,
    scenes,
)
from foldspar.sources.tables import BREAKDOWN_CLASSES
from foldspar.sources.workspace import Workspace
from tests.helpers import assert_same_rows, frame_to_rows
from tests.presets import write_preset

pytestmark = pytest.mark.slow

REDUCED_TREE_COUNTS = {
    "classifier": 8,
    "fold_classifier": 4,
    "meta": 8,
    "forest": 20,
    "random_trees": 20,
}


@pytest.fixture(scope="module")
def run(spark, medium_dir, tmp_path_factory):
    """Provide a job runner that returns (result, workspace). All jobs share persisted features."""
    out_dir = str(tmp_path_factory.mktemp("models"))
    path = tmp_path_factory.mktemp("presets") / "short.json"
    preset_options = {
        "preset": write_preset(
            path, lambda name: {"trees": REDUCED_TREE_COUNTS.get(name, 12)}
        )
    }

    def run_job(job, **options):
        options = (
            preset_options if "preset" in inspect.signature(job).parameters else {}
        ) | options
        pdf = job(spark, medium_dir, out_dir, **options).toPandas()
        return pdf, Workspace(spark, medium_dir, job.__name__, out_dir)

    return run_job


def relative_rmse(pdf, column="prediction"):
    """Return the RMSE on labelled rows relative to a baseline that predicts their mean."""
    assert pdf[column].notna().all()
    return np.sqrt(((pdf[column] - pdf.target_reg) ** 2).mean()) / pdf.target_reg.std()


def accuracy(pdf, column="predicted_class", truth="target_class"):
    assert pdf[column].notna().all()
    return (pdf[column] == pdf[truth])[pdf[truth].notna()].mean()


def assert_predicted_class_is_argmax(pdf):
    probabilities = np.stack(pdf.probabilities)
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert list(pdf.predicted_class) == [
        BREAKDOWN_CLASSES[i] for i in probabilities.argmax(axis=1)
    ]


def assert_submitted(workspace, learner, pdf, column="prediction", run=1):
    kind = "reg" if column == "prediction" else "label"
    field = {"reg": "target_reg double", "label": "target_class string"}[kind]
    folder = workspace.submissions
    written = folder.read(
        folder.of_folds(kind, run, learner, [0]), f"car_id string, {field}"
    )
    expected = pdf.loc[pdf.split == "test", ["car_id", column]]
    assert_same_rows(written.select(*written.columns[:2]), frame_to_rows(expected))


def read_log_records(workspace):
    return {(r.num, r.mdl, r.fold): r for r in workspace.run_log.read().collect()}


def test_breakdown_classifier(run):
    pdf, workspace = run(breakdown_models.breakdown_classifier)
    validation = pdf[pdf.split == "valid"]
    record = read_log_records(workspace)[1, "gb", 0]
    assert (
        accuracy(validation) == pytest.approx(record.scores["accuracy"])
        and accuracy(validation) > 0.8
    )
    assert record.scores["auc_macro"] > 0.9
    assert not {"mode_work_type", "target_reg", "target_class"} & set(
        record.model_columns
    )
    assert_predicted_class_is_argmax(pdf)
    assert_submitted(workspace, "gb", pdf, "predicted_class")
    assert len(workspace.submissions.list("proba")) == 1


def test_tuned_breakdown_classifier(run):
    pdf, workspace = run(breakdown_models.tuned_breakdown_classifier, budget_seconds=0)
    assert workspace.load("trials").count() == 2
    assert accuracy(pdf) > 0.8
    assert_predicted_class_is_argmax(pdf)
    best_trial = workspace.load("trials").orderBy("score", ascending=False).first()
    assert best_trial.best and set(pdf.learning_rate) == {
        float(best_trial.settings["learning_rate"])
    }


def test_forecast_blends_by_inverse_error_and_reuses_stages(run, monkeypatch):
    pdf, workspace = run(forecast.fleet_forecast)
    members = ["boosted", "stacked"]
    weights = [1 / relative_rmse(pdf, member) for member in members]
    np.testing.assert_allclose(
        pdf.prediction, np.average(pdf[members], axis=1, weights=weights)
    )
    assert relative_rmse(pdf) < 0.65 and set(pdf.class_feature) == set(
        BREAKDOWN_CLASSES
    )
    assert_submitted(workspace, "blend", pdf)
    assert_submitted(workspace, "gb", pdf, "class_feature")

    monkeypatch.setattr(
        BoostedTrees, "_fit", Mock(side_effect=AssertionError("refitted"))
    )
    rerun_pdf, _ = run(forecast.fleet_forecast)
    assert_same_rows(frame_to_rows(rerun_pdf), frame_to_rows(pdf))
    assert workspace.run_log.read().count() == 3 * 6


def test_scene_classifier(run):
    pdf, workspace = run(scenes.scene_classifier)
    reported = (
        workspace.load("accuracy").toPandas().set_index(["layers", "split"]).accuracy
    )
    for layers, group in pdf[pdf.split == "test"].groupby("layers"):
        assert accuracy(group, truth="class_name") == pytest.approx(
            reported[layers, "test"]
        )
    assert reported.min() > 0.7 and len(reported) == 6


def test_context_tagger(run):
    pdf, workspace = run(corpus.context_tagger)
    assert accuracy(pdf[pdf.split == "test"], "predicted_tag", "tag") > 0.97
    assert pdf.groupby("sent_id").split.nunique().max() == 1
    assert workspace.load("trials").orderBy("score").first().best
