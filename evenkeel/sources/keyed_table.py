"""Atomic, retry-safe upserts on plain Parquet directories.

Each upsert writes only its changed rows to a new numbered version, with one directory per affected
partition. A manifest, written last, lists the directories in every partition as of that version,
and readers select the latest row per key (merge-on-read). Committed data is never rewritten in
place, so a failed write leaves the table unchanged.
"""

import json
import uuid
from collections import deque
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, max_by
from pyspark.sql.types import StructType

from evenkeel.workspace import resolve_hadoop_path

DELETED = "_deleted"

_PartitionFolders = dict[int, list[str]]


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table at ``path`` with ``keys`` as its primary key.

    ``partition_by`` is an integer SQL expression derived from the keys. A partition with
    ``merge_every`` directories is compacted into one on its next change; other partitions are
    neither read nor rewritten. Directories written by this instance are deleted ``keep_versions``
    versions after compaction. Those from earlier runs are retained; see :meth:`live_folders`.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    partition_by: str = "0"
    merge_every: int = 16
    keep_versions: int = 16
    _written: set[str] = field(default_factory=set, init=False, repr=False)
    _superseded: deque[list[str]] = field(default_factory=deque, init=False, repr=False)

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if the table has never been written."""
        fs, pattern = resolve_hadoop_path(
            self.spark, f"{self.path}/manifests/[0-9]*.json"
        )
        manifests = fs.globStatus(pattern)
        return (
            int(manifests[-1].getPath().getName().removesuffix(".json"))
            if manifests
            else -1
        )

    def live_folders(self) -> _PartitionFolders:
        """Return each partition's current data directories, relative to ``path``."""
        if (version := self.latest_version()) < 0:
            return {}
        fs, manifest_path = resolve_hadoop_path(
            self.spark, f"{self.path}/{_manifest_name(version)}"
        )
        stream = fs.open(manifest_path)
        try:
            manifest = json.loads(stream.readAllBytes())
        finally:
            stream.close()
        if manifest["partition_by"] != self.partition_by:
            raise ValueError(
                f"{self.path} is partitioned by {manifest['partition_by']}"
            )
        return {int(partition): dirs for partition, dirs in manifest["folders"].items()}

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Return a snapshot of some or all partitions, unaffected by later upserts."""
        live_dirs = self.live_folders()
        selected = (
            live_dirs.keys() if partitions is None else live_dirs.keys() & partitions
        )
        return self._newest_rows(
            {partition: live_dirs[partition] for partition in selected}
        ).drop(DELETED, "_version")

    def upsert(self, changes: DataFrame, version: int | None = None) -> None:
        """Upsert ``changes`` (at most one row per key) as ``version``, by default the next one.

        A row whose optional ``_deleted`` column is true is a tombstone that deletes its key.
        """
        latest_version, live_dirs = self.latest_version(), self.live_folders()
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            raise ValueError(f"{self.path} is already at version {latest_version}")
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, lit(False))
        versioned_changes = changes.withColumn("_version", lit(version)).to(
            self._stored_schema()
        )
        for partition, directory in self._write(versioned_changes, version).items():
            live_dirs.setdefault(partition, []).append(directory)
        dirs_to_compact = {
            partition: live_dirs.pop(partition)
            for partition in [*live_dirs]
            if len(live_dirs[partition]) > self.merge_every
        }
        if dirs_to_compact:
            compacted_dirs = self._write(self._newest_rows(dirs_to_compact), version)
            live_dirs |= {
                partition: [directory]
                for partition, directory in compacted_dirs.items()
            }
        self._commit(version, live_dirs)
        self._expire(
            [
                _manifest_name(latest_version),
                *chain.from_iterable(dirs_to_compact.values()),
            ]
        )

    def _stored_schema(self) -> StructType:
        return StructType.fromDDL(f"{self.schema}, {DELETED} boolean, _version bigint")

    def _newest_rows(self, partition_dirs: _PartitionFolders) -> DataFrame:
        schema = self._stored_schema()
        paths = [
            f"{self.path}/{directory}"
            for dirs in partition_dirs.values()
            for directory in dirs
        ]
        if not paths:
            null_cols = (
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            )
            return self.spark.range(0).select(*null_cols)
        df = self.spark.read.schema(schema).parquet(*paths)
        if len(paths) > len(partition_dirs):
            latest_values = (
                max_by(c, "_version").alias(c)
                for c in schema.names
                if c not in self.keys
            )
            df = df.groupBy(*self.keys).agg(*latest_values).select(*schema.names)
        return df.filter(f"NOT {DELETED}")

    def _write(self, df: DataFrame, version: int) -> dict[int, str]:
        """Write ``df`` to a new, unique directory and return its subdirectories by partition."""
        version_dir = f"{version:010d}-{uuid.uuid4().hex[:8]}"
        partitioned = df.withColumn("_part", expr(self.partition_by).cast("bigint"))
        if self.partition_by != "0":
            partitioned = partitioned.hint("rebalance", "_part")
        partitioned.write.partitionBy("_part").parquet(f"{self.path}/{version_dir}")
        fs, pattern = resolve_hadoop_path(
            self.spark, f"{self.path}/{version_dir}/_part=*"
        )
        subdirs = (entry.getPath().getName() for entry in fs.globStatus(pattern))
        partition_dirs = {
            int(subdir.removeprefix("_part=")): f"{version_dir}/{subdir}"
            for subdir in subdirs
        }
        self._written.update(partition_dirs.values())
        return partition_dirs

    def _commit(self, version: int, live_dirs: _PartitionFolders) -> None:
        manifest_name = _manifest_name(version)
        fs, temp_path = resolve_hadoop_path(
            self.spark, f"{self.path}/manifests/_{uuid.uuid4().hex}"
        )
        stream = fs.create(temp_path)
        try:
            stream.write(
                json.dumps(
                    {"partition_by": self.partition_by, "folders": live_dirs}
                ).encode()
            )
        finally:
            stream.close()
        if not fs.rename(
            temp_path,
            resolve_hadoop_path(self.spark, f"{self.path}/{manifest_name}")[1],
        ):
            raise OSError(f"could not commit version {version} of {self.path}")
        self._written.add(manifest_name)

    def _expire(self, superseded_paths: list[str]) -> None:
        self._superseded.append(superseded_paths)
        if len(self._superseded) > self.keep_versions:
            for relative_path in self._written.intersection(self._superseded.popleft()):
                fs, expired_path = resolve_hadoop_path(
                    self.spark, f"{self.path}/{relative_path}"
                )
                fs.delete(expired_path, True)
                self._written.remove(relative_path)


def _manifest_name(version: int) -> str:
    return f"manifests/{version:010d}.json"
