"""Test that joining narrow tables to the wide car feature table does not shuffle it."""

import pytest

from foldspar.plans import experiment
from foldspar.runtime import estimated_bytes, measured, settings
from tests.helpers import physical_plan


@pytest.fixture
def cars(spark):
    """Yield a car table that Spark estimates is too large to broadcast, even after projection."""
    key_exprs = ["if(id % 2 = 0, 'train', 'test') AS split", "id AS car_id"]
    feature_exprs = [f"xxhash64(id, {n}) AS x{n}" for n in range(30)]
    ids_df = spark.range(0, 4_000, 1, 1)
    cars_df = measured(
        ids_df.selectExpr(
            *key_exprs, "if(id % 2 = 0, 'a', NULL) target_class", *feature_exprs
        )
    )
    threshold = str(estimated_bytes(cars_df) // 40)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        yield cars_df


def test_fold_assignments_are_broadcast(cars):
    assigned_df = experiment.assign(
        cars, cars.selectExpr("car_id", "car_id % 5 AS fold")
    )
    assert "hashpartitioning" not in physical_plan(assigned_df)
    assert (
        assigned_df.filter("fold <=> if(split = 'train', car_id % 5, NULL)").count()
        == 4_000
    )


def test_predicted_classes_are_broadcast(cars):
    labeled_df = experiment.with_test_classes(
        cars, cars.selectExpr("car_id", "'b' AS target_class")
    )
    assert "hashpartitioning" not in physical_plan(labeled_df)
    assert (
        labeled_df.filter("target_class = if(split = 'train', 'a', 'b')").count()
        == 4_000
    )
