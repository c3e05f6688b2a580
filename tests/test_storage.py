"""Tests for table storage, stage caching and incremental updates."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from foldspar import runtime
from foldspar.plans.cleaning import prepare_rides
from foldspar.plans.features import (
    MAX_WORK_TYPES,
    car_repair_stats,
    refresh_repair_stats,
)
from foldspar.plans.traffic import approx_host_users
from foldspar.sources.files import ManagedFolders
from foldspar.sources.store import AppendTable, KeyedTable, SnapshotTable
from foldspar.sources.workspace import Workspace
from tests.awkward_data import write_table
from tests.helpers import assert_same_rows, read_frame


def failing_rows(spark):
    """Return a DataFrame whose last partition fails after the others have been written."""
    return spark.range(0, 4, 1, 4).selectExpr(
        "if(id = 3, raise_error('stopped'), id) AS id"
    )


def test_failed_write_preserves_previous_snapshot(spark, out_dir):
    snapshot_table = SnapshotTable(spark, out_dir)
    with pytest.raises(FileNotFoundError):
        snapshot_table.read()
    previous_df = snapshot_table.write(spark.range(2))
    with pytest.raises(PySparkException, match="stopped"):
        snapshot_table.write(failing_rows(spark))
    Path(out_dir, "00000009-0123abcd-data").mkdir()
    assert snapshot_table.read().count() == 2
    snapshot_table.write(spark.range(5))
    assert (snapshot_table.read().count(), previous_df.count()) == (5, 2)


def test_append_is_idempotent_per_batch(spark, out_dir):
    append_table = AppendTable(spark, out_dir)
    append_table.append(spark.range(2), "a")
    append_table.append(spark.range(3), "b")
    assert append_table.append(spark.range(9), "a").count() == 2
    assert append_table.read().count() == 5
    with pytest.raises(ValueError, match="tag"):
        append_table.append(spark.range(1), "../elsewhere")


def test_upsert_keeps_latest_row_across_compactions(spark, table, out_dir):
    target = KeyedTable(spark, out_dir, ["key"], compact_after=2)
    for batch in range(4):
        assert target.upsert(
            table("key int, v int", [(batch, batch), (9, batch)]), str(batch)
        )
    assert not target.upsert(table("key int, v int", [(9, -1)]), "0")
    assert_same_rows(target.read(), [(0, 0), (1, 1), (2, 2), (3, 3), (9, 3)])
    assert len({Path(file).parent for file in target.read().inputFiles()}) == 2


def test_writer_expires_only_its_own_superseded_versions(spark, table, out_dir):
    def upsert(target, batch):
        return target.upsert(
            table("key int, v int", [(batch, batch), (9, batch)]), str(batch)
        )

    upsert(KeyedTable(spark, out_dir, ["key"]), 0)
    target = KeyedTable(spark, out_dir, ["key"], compact_after=2, expire=True)
    for batch in range(1, 7):
        previous_df = target.read()
        upsert(target, batch)
    tags = [version.tag for version in target.versions()]
    assert tags == ["batch-0", "compacted", "batch-5", "batch-6", "compacted"]
    assert previous_df.count() == 7 and not upsert(target, 6)
    assert_same_rows(target.read(), [*((n, n) for n in range(7)), (9, 6)])


def test_reserve_rejects_existing_folder(spark, tmp_path):
    managed_folders = ManagedFolders(spark)
    with pytest.raises(FileExistsError):
        managed_folders.reserve(str(tmp_path))
    managed_folders.release()
    assert tmp_path.exists()


def test_scratch_tables_are_deleted_on_context_exit(spark):
    def write_scratch_file(_=None):
        return Path(urlparse(runtime.measured(spark.range(1)).inputFiles()[0]).path)

    existing_file = write_scratch_file()
    with runtime.temporary_scratch(spark):
        with pytest.raises(RuntimeError), runtime.temporary_scratch(spark):
            inner_file = write_scratch_file()
            raise RuntimeError("stopped")
        outer_files = runtime.map_concurrently(spark, write_scratch_file, range(2))
        with ThreadPoolExecutor() as pool:
            other_thread_file = pool.submit(write_scratch_file).result()
        assert not inner_file.exists() and all(map(Path.exists, outer_files))
    assert not any(map(Path.exists, outer_files))
    assert all(
        map(Path.exists, [existing_file, other_thread_file, write_scratch_file()])
    )


def test_stage_is_rebuilt_only_when_forced_or_inputs_or_params_change(
    spark, tmp_path, out_dir
):
    write_table(tmp_path, "run_logs", [("a", "")])
    build = Mock(side_effect=lambda: spark.range(1))

    def run_stage(params, **options):
        workspace = Workspace(spark, str(tmp_path), "job", out_dir)
        workspace.stage("stage", build, ["run_logs"], params, **options)
        return build.call_count

    assert [run_stage({"p": 1}), run_stage({"p": 1}), run_stage({"p": 2})] == [1, 1, 2]
    assert run_stage({"p": 1}, rebuild=True) == 3
    write_table(tmp_path, "run_logs", [("a", ""), ("b", "")])
    assert run_stage({"p": 1}) == 4


def test_prepared_rides_are_reused_unless_rebuild_is_forced(
    spark, awkward_dir, out_dir
):
    def get_prepared_files(**options):
        return set(
            prepare_rides(
                spark, awkward_dir, out_dir, fill_gaps=False, **options
            ).inputFiles()
        )

    assert (
        get_prepared_files() == get_prepared_files() != get_prepared_files(rebuild=True)
    )


def test_outputs_default_to_checkpoint_dir(spark, awkward_dir):
    folder = Workspace(spark, awkward_dir, "job").folder
    assert folder.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert folder == Workspace(spark, awkward_dir, "job").folder


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_spark = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_dir(cluster_spark)


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3 ids"):
        runtime.collect_bounded(spark.range(4), "ids", limit=3)


def test_repair_batches_update_only_affected_cars(spark, tmp_path, out_dir):
    def ingest_batch(name, *repairs):
        rows = [
            (car_id, "w", None, "tyres", damage, None) for car_id, damage in repairs
        ]
        if not (tmp_path / name).exists():
            write_table(tmp_path / name, "fix_info", rows)
        result = refresh_repair_stats(spark, str(tmp_path / name), out_dir)
        columns = [
            "repair_count",
            "destroy_degree_min",
            "destroy_degree_mean",
            "change",
        ]
        return result.select("car_id", *columns).collect()

    initial_stats = ingest_batch("history", ("a", None), ("b", 2.0), (None, 1.0))
    assert_same_rows(
        initial_stats, [("a", 1, 0, 0, "inserted"), ("b", 1, 2, 2, "inserted")]
    )
    expected = [
        ("a", 3, 4, 5, "updated"),
        ("b", 1, 2, 2, "unchanged"),
        ("c", 1, 1, 1, "inserted"),
    ]
    batch = [("a", 4.0), ("a", 6.0), ("c", 1.0)]
    for name, repairs in [
        ("march", batch),
        ("march", batch),
        ("sent again", batch[::-1]),
    ]:
        assert_same_rows(ingest_batch(name, *repairs), expected)


def test_work_types_are_inferred_and_persisted_for_reuse(spark, tmp_path, out_dir):
    def compute_stats(name, types, **options):
        write_table(
            tmp_path / name, "fix_info", [("a", "w", None, t, 1.0, 2.0) for t in types]
        )
        return (
            car_repair_stats(spark, str(tmp_path / name), out_dir, **options)
            .first()
            .asDict()
        )

    first = compute_stats("first", ["sails", "sails", "Sails", "total"])
    counts = {name: value for name, value in first.items() if name.endswith("_count")}
    assert (counts["sails_count"], counts["total_count"], len(counts)) == (2, 4, 4)
    types_df = Workspace(spark, str(tmp_path), "car_repair_stats", out_dir).load(
        "work_types"
    )
    second = compute_stats(
        "later", ["hull"], work_types=[t for (t,) in types_df.collect()]
    )
    assert list(second) == list(first) and second["sails_count"] == 0
    with pytest.raises(ValueError, match="values of work_type"):
        compute_stats("many", map(str, range(MAX_WORK_TYPES + 1)))


def test_new_shards_merge_into_stored_sketches(spark, tmp_path):
    write_table(tmp_path, "host_counts", [(1, "h", 1, 5, list(range(60_000)))], "first")
    approx_host_users(spark, str(tmp_path))
    # Corrupt the first shard to verify that it is not read again.
    (tmp_path / "host_counts.parquet" / "first.parquet").write_text("unreadable")
    write_table(
        tmp_path,
        "host_counts",
        [(2, "h", 2, 5, list(range(40_000, 100_000)))],
        "second",
    )
    for _ in range(2):
        merged = approx_host_users(spark, str(tmp_path)).first()
        assert merged.request_count == 10
        assert merged.user_estimate == pytest.approx(100_000, rel=0.03)


def test_user_estimate_is_exact_at_low_cardinality(spark, awkward_dir, out_dir):
    expected = [
        (host, host_pdf.request_count.sum(), host_pdf.users.explode().nunique())
        for host, host_pdf in read_frame(awkward_dir, "host_counts").groupby("url_host")
    ]
    assert_same_rows(approx_host_users(spark, awkward_dir, out_dir), expected)
