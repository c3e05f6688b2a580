from pathlib import Path
from urllib.parse import urlparse

import pytest

from foldspar.cli import main
from foldspar.runtime import measured


def test_runs_job_with_parameters_and_writes_output(spark, awkward_dir, out_dir):
    main(["stratified_kfold", awkward_dir, "folds=3", "--write", out_dir])
    assert {row.fold for row in spark.read.parquet(out_dir).collect()} == {1, 2, 3}


def test_clean_flag_removes_scratch_tables_and_keeps_output(spark, out_dir):
    scratch_files = []

    def job(spark, data_dir):
        """Return three rows materialized in a scratch table."""
        df = measured(spark.range(3))
        scratch_files.extend(Path(urlparse(uri).path) for uri in df.inputFiles())
        return df

    main(["job", "anywhere", "--write", out_dir, "--clean"], {"job": job})
    assert scratch_files and not any(map(Path.exists, scratch_files))
    assert spark.read.parquet(out_dir).count() == 3


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "fleet_forecast" in capsys.readouterr().out


def test_rejects_unknown_parameter_before_running_job(capsys):
    with pytest.raises(SystemExit):
        main(["kfold", "anywhere", "fold=3"])
    assert "'fold'" in capsys.readouterr().err
