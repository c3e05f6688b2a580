"""Tests that streaming results match batch results across micro-batch boundaries and restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from foldspar.equivalent_sql import load_equivalent_sql
from foldspar.ml.base import ChainModel
from foldspar.runtime import settings
from foldspar.sources.store import KeyedTable
from foldspar.sources.workspace import Workspace
from foldspar.streaming import jobs
from foldspar.streaming.sinks import ROCKSDB_STATE_CONF
from tests.awkward_data import generate_edge_case_rows, write_table
from tests.helpers import assert_matches_sql, assert_same_rows

ROWS = generate_edge_case_rows()


@pytest.fixture
def arrive(spark, tmp_path):
    """Write the static tables and return a function that appends one half (0 or 1) of a table."""
    for name in ("car_train", "car_test", "driver_info"):
        write_table(tmp_path, name, ROWS[name])
    return lambda name, half: write_table(
        tmp_path, name, ROWS[name][half::2], f"half{half}"
    )


@pytest.mark.parametrize(
    "job, source",
    [
        (jobs.stream_enrich_rides, "rides_info"),
        (jobs.stream_car_ride_stats, "rides_info"),
        (jobs.stream_fold_scores, "reg_predictions"),
    ],
)
def test_restart_processes_only_new_files(spark, tmp_path, arrive, job, source):
    for half in (1, 0):
        arrive(source, half)
        job(spark, str(tmp_path))
    result = job(spark, str(tmp_path))
    checkpoint_dir = Path(
        Workspace(spark, str(tmp_path), job.__name__).path("progress")
    )
    assert len(list(checkpoint_dir.glob("commits/[0-9]"))) == 2
    assert_matches_sql(result, str(tmp_path), load_equivalent_sql(job.__name__))


@pytest.mark.parametrize(
    "stored", [False, True], ids=["before the upsert", "after the upsert"]
)
def test_mid_batch_failure_preserves_exactly_once_semantics(
    spark, tmp_path, out_dir, arrive, monkeypatch, stored
):
    original_upsert = KeyedTable.upsert

    def fail_upsert(*args):
        if stored:
            original_upsert(*args)
        raise RuntimeError("stopped")

    with settings(spark, ROCKSDB_STATE_CONF):
        arrive("host_counts", 0)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(KeyedTable, "upsert", fail_upsert)
            jobs.stream_host_counts(spark, str(tmp_path), out_dir)
        arrive("host_counts", 1)
        result = jobs.stream_host_counts(spark, str(tmp_path), out_dir)
    assert_matches_sql(result, str(tmp_path), load_equivalent_sql("stream_host_counts"))


def test_streamed_predictions_are_accurate(spark, medium_dir, out_dir):
    pdf = jobs.stream_score_cars(spark, medium_dir, out_dir).toPandas()
    assert (
        (pdf.prediction - pdf.target_reg) ** 2
    ).mean() ** 0.5 < 0.6 * pdf.target_reg.std()


def test_new_cars_are_scored_with_saved_model(spark, tmp_path, arrive):
    for half in (0, 1):
        arrive("starter_cars", half)
        result = jobs.stream_score_cars(spark, str(tmp_path))
    workspace = Workspace(spark, str(tmp_path), "stream_score_cars")
    assert len(list(Path(workspace.path("model")).iterdir())) == 1
    batch_df = workspace.load_model("model", ChainModel).transform(
        workspace.input("starter_cars")
    )
    assert_same_rows(
        result, batch_df.selectExpr("car_id", "target_reg", "greatest(prediction, 0)")
    )
