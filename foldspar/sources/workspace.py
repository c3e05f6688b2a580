"""Access to a job's input tables, outputs and cached stages."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import TypeVar

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import DataFrame, SparkSession

from foldspar import __version__
from foldspar.runtime import shared_dir
from foldspar.sources.files import HadoopPath
from foldspar.sources.run_log import RunLog
from foldspar.sources.store import SnapshotTable, VersionedFolder
from foldspar.sources.submissions import SubmissionFolder
from foldspar.sources.tables import read_table, table_path

M = TypeVar("M", bound=MLReadable)

log = logging.getLogger(__name__)


def _short_hash(value: object) -> str:
    return hashlib.sha256(json.dumps(value, sort_keys=True).encode()).hexdigest()[:16]


class Workspace:
    """The input and output directories of a single job.

    The job writes under `{out_dir}/{job}`, and all jobs share the cached results in
    `{out_dir}/stages`. If `out_dir` is omitted, each data directory gets its own output directory
    under `spark.checkpoint.dir`, so later runs find earlier outputs even if input files are added.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, job: str, out_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        data_dir_hash = _short_hash(HadoopPath(spark, data_dir).qualified())
        self.out_dir = out_dir or f"{shared_dir(spark)}/foldspar/{data_dir_hash}"
        self.folder = f"{self.out_dir}/{job}"
        log.info("%s keeps its outputs in %s", job, self.folder)

    def input(self, table: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table)

    def fingerprint(self, tables: Sequence[str], params: Mapping | None = None) -> str:
        """Return a short hash of the tables' file signatures and the parameters."""
        signatures = [
            HadoopPath(self.spark, table_path(self.data_dir, t)).signature()
            for t in tables
        ]
        return _short_hash([signatures, params])

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    @property
    def submissions(self) -> SubmissionFolder:
        return SubmissionFolder(self.spark, self.path("predictions"))

    @property
    def run_log(self) -> RunLog:
        return RunLog(self.spark, self.path("run_log"))

    def table(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path(name))

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a job output and return a DataFrame backed by the saved table."""
        return self.table(name).write(df, partition_by)

    def load(self, name: str) -> DataFrame:
        return self.table(name).read()

    def has(self, name: str) -> bool:
        """Return whether a table or model with this name has been committed."""
        return VersionedFolder(self.spark, self.path(name)).exists()

    def save_model(self, name: str, model: MLWritable) -> None:
        folder = VersionedFolder(self.spark, self.path(name))
        folder.commit(
            lambda version_dir: model.write()
            .session(self.spark)
            .save(version_dir.path),
            "model",
        )

    def load_model(self, name: str, model_class: type[M]) -> M:
        path = VersionedFolder(self.spark, self.path(name)).latest().path
        return model_class.read().session(self.spark).load(path)

    def stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        inputs: Sequence[str],
        params: Mapping | None = None,
        rebuild: bool = False,
    ) -> DataFrame:
        """Return the cached result for these inputs and parameters, building it if needed."""
        cache_key = self.fingerprint(inputs, {"library": __version__, **(params or {})})
        path = f"{self.out_dir}/stages/{name}-{cache_key}"
        table = SnapshotTable(self.spark, path)
        if table.exists() and not rebuild:
            log.info("Reusing %s", path)
            return table.read()
        log.info("Building %s", path)
        return table.write(build())
