"""Versioned Parquet tables with atomic commits that tolerate interrupted writes.

Every write goes to a new numbered folder and is committed only once its `_SUCCESS` marker exists.
Nothing is overwritten, so readers see either the old or the new version, never a partial write.
Appends and upserts expect one writer per table at a time.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldspar.sources.files import HadoopPath, ManagedFolders

_SUCCESS_MARKER = "_SUCCESS"
_VERSION_FOLDER_PATTERN = re.compile(r"(\d{8})-[0-9a-f]{8}-([\w.-]+)", re.ASCII)


class Version(NamedTuple):
    number: int
    tag: str
    path: str


class VersionedFolder:
    """A folder that stores each write as a numbered, tagged version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = HadoopPath(spark, path)
        self._finished: set[str] = set()

    def _attempts(self) -> list[Version]:
        matches = filter(
            None, map(_VERSION_FOLDER_PATTERN.fullmatch, self.folder.names())
        )
        return [Version(int(m[1]), m[2], f"{self.folder.path}/{m[0]}") for m in matches]

    def _is_finished(self, path: str) -> bool:
        if (
            path not in self._finished
            and HadoopPath(self.spark, f"{path}/{_SUCCESS_MARKER}").exists()
        ):
            self._finished.add(path)
        return path in self._finished

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return [
            version for version in self._attempts() if self._is_finished(version.path)
        ]

    def exists(self) -> bool:
        return bool(self.versions())

    def find(self, tag: str) -> Version | None:
        """Return the first committed version with this tag, if any."""
        return next(
            (version for version in self.versions() if version.tag == tag), None
        )

    def latest(self) -> Version:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing is stored at {self.folder.path}.")
        return versions[-1]

    def commit(self, write: Callable[[Version], None], tag: str = "data") -> Version:
        """Call `write` to populate the next version folder, then mark it as committed."""
        number = 1 + max((attempt.number for attempt in self._attempts()), default=0)
        # The random token prevents path collisions between jobs that build the same table.
        name = f"{number:08d}-{secrets.token_hex(4)}-{tag}"
        if not _VERSION_FOLDER_PATTERN.fullmatch(name):
            raise ValueError(
                f"A tag may hold only letters, digits, '_', '.' and '-': {tag!r}"
            )
        version = Version(number, tag, f"{self.folder.path}/{name}")
        write(version)
        if not self._is_finished(version.path):
            HadoopPath(self.spark, f"{version.path}/{_SUCCESS_MARKER}").write_text("")
        return version


class SnapshotTable(VersionedFolder):
    """A table where each write is a full snapshot that supersedes the previous one."""

    def write(
        self, df: DataFrame, partition_by: Sequence[str] = (), tag: str = "data"
    ) -> DataFrame:
        """Write `df` as a new snapshot and read it back, truncating its lineage."""
        writer = df.write.partitionBy(*partition_by)
        version = self.commit(lambda v: writer.parquet(v.path), tag)
        stored = self.spark.read.schema(df.schema).parquet(version.path)
        return stored.select(*df.columns) if partition_by else stored

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.latest().path)


class AppendTable(VersionedFolder):
    """An append-only table with idempotent writes, keyed by batch name."""

    def append(self, df: DataFrame, batch: str) -> DataFrame:
        """Append `df` unless `batch` is already committed, and return the stored batch."""
        version = self.find(batch) or self.commit(
            lambda v: df.write.parquet(v.path), batch
        )
        return self.spark.read.schema(df.schema).parquet(version.path)

    def read(self) -> DataFrame:
        self.latest()
        return self.spark.read.parquet(*[version.path for version in self.versions()])


class KeyedTable(VersionedFolder):
    """A merge-on-read table with one row per key, updated by named batches of upserts.

    Each upsert writes only the changed rows, and reads select the latest row per key. After
    `compact_after` upserts, the table is compacted into a full snapshot to bound read cost.

    With `expire`, compaction also deletes versions this instance wrote before the previous
    compaction. This bounds storage and file listing costs for long-running writers, and gives
    readers a retention window of `compact_after` upserts. Replays of expired batches are no
    longer detected as duplicates.
    """

    VERSION = "stored_version"
    _COMPACTED = "compacted"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 16,
        expire: bool = False,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.compact_after = compact_after
        self._expiring = ManagedFolders(spark) if expire else None

    def _write(self, df: DataFrame, version: Version) -> None:
        if self._expiring:
            self._expiring.reserve(version.path)
        df.write.parquet(version.path)

    def _live(self) -> list[Version]:
        versions = self.versions()
        last_compaction = max(
            (v.number for v in versions if v.tag == self._COMPACTED), default=0
        )
        return [version for version in versions if version.number >= last_compaction]

    def last_upsert(self) -> int:
        """Return the version number of the most recent upsert."""
        return max(
            version.number
            for version in self.versions()
            if version.tag != self._COMPACTED
        )

    def upsert(self, changes: DataFrame, batch: str) -> bool:
        """Upsert rows by key. Return False without writing if `batch` is already committed."""

        def write_changes(version: Version) -> None:
            self._write(
                changes.withColumn(self.VERSION, F.lit(version.number)), version
            )

        if self.find(f"batch-{batch}"):
            return False
        self.commit(write_changes, f"batch-{batch}")
        if len(live_versions := self._live()) > self.compact_after:
            snapshot = self.read(with_version=True)
            self.commit(lambda v: self._write(snapshot, v), self._COMPACTED)
            if self._expiring:
                self._expiring.release(
                    keep=[self.latest().path, *(v.path for v in live_versions)]
                )
                self._finished.clear()
        return True

    def merge(
        self, partials: DataFrame, combine: Callable[[DataFrame], DataFrame], batch: str
    ) -> None:
        """Merge `partials` with stored rows for the same keys using `combine`, then upsert."""
        if self.exists():
            partials = combine(self.read(among=partials).unionByName(partials))
        self.upsert(partials, batch)

    def read(
        self, among: DataFrame | None = None, with_version: bool = False
    ) -> DataFrame:
        """Return the latest row per key, optionally restricted to the keys in `among`."""
        live_versions = self._live() or [self.latest()]
        df = self.spark.read.parquet(*[version.path for version in live_versions])
        if among is not None:
            df = df.join(among.select(*self.keys), self.keys, "left_semi")
        if len(live_versions) > 1:
            dedup_window = Window.partitionBy(*self.keys).orderBy(F.desc(self.VERSION))
            df = df.withColumn("_age", F.row_number().over(dedup_window))
            df = df.filter("_age = 1").drop("_age")
        return df if with_version else df.drop(self.VERSION)
