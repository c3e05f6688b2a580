"""Tests that model jobs predict every row despite null, unseen or irregularly spelled values."""

import numpy as np
import pytest

from foldspar.cli import get_all_jobs
from foldspar.plans.experiment import with_test_classes
from tests.awkward_data import generate_edge_case_rows
from tests.presets import write_preset

pytestmark = pytest.mark.slow

JOBS = get_all_jobs()
ROWS = generate_edge_case_rows()
FLEET_CAR_IDS = sorted(row[0] for row in ROWS["car_train"] + ROWS["car_test"])
STARTER_CAR_IDS = sorted(row[0] for row in ROWS["starter_cars"])
NULLABLE_COLUMNS = ["fold", "target_reg", "target_class", "pseudo_label", "rating_tenc"]


@pytest.fixture(scope="module")
def quick(tmp_path_factory) -> dict:
    """Return job options: a shared output folder and a preset with one shallow tree per learner."""
    folder = tmp_path_factory.mktemp("quick")
    preset = write_preset(
        folder / "quick.json", lambda _: {"trees": 1, "depth": 2, "min_leaf": 1}
    )
    return {"out_dir": str(folder / "out"), "preset": preset}


def complete(df):
    pdf = df.toPandas()
    assert len(pdf) and pdf.drop(columns=NULLABLE_COLUMNS, errors="ignore").notna().all(
        axis=None
    )
    return pdf


@pytest.mark.parametrize(
    "name, cars",
    [
        ("breakdown_classifier", FLEET_CAR_IDS),
        ("fleet_forecast", FLEET_CAR_IDS),
    ],
)
def test_every_car_has_prediction(spark, awkward_dir, quick, name, cars):
    assert sorted(complete(JOBS[name](spark, awkward_dir, **quick)).car_id) == cars


def test_probabilities_cover_all_training_classes(spark, awkward_dir, quick):
    pdf = complete(
        JOBS["tuned_breakdown_classifier"](spark, awkward_dir, trials=1, **quick)
    )
    classes = np.array(sorted({row[-1] for row in ROWS["car_train"]}))
    assert list(pdf.predicted_class) == list(
        classes[np.stack(pdf.probabilities).argmax(axis=1)]
    )


@pytest.mark.parametrize(
    "name, truth, predicted",
    [
        ("scene_classifier", "class_name", "predicted_class"),
        ("context_tagger", "tag", "predicted_tag"),
    ],
)
def test_only_training_classes_are_predicted(
    spark, awkward_dir, out_dir, name, truth, predicted
):
    pdf = complete(JOBS[name](spark, awkward_dir, out_dir))
    assert set(pdf[predicted]) <= set(pdf[truth][pdf.split == "train"])
