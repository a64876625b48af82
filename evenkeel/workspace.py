"""Materialize intermediate tables to shared storage so they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from evenkeel.sizing import is_plain_scan, is_small

_MATERIALIZE_SETTINGS = {
    # Upstream shuffle files are no longer needed once a table is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches of wide rows are copied off-heap several times during transfer to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_PROCESS_ID = uuid.uuid4().hex
_owned_scratch_folders: set[str] = set()
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)
_active_scopes: list[tuple[SparkSession, str]] = []
_settings_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without one; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="evenkeel-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this process's scratch directory on shared storage."""
    process_dir = f"{get_shared_folder(spark)}/evenkeel-{_PROCESS_ID}"
    _owned_scratch_folders.add(process_dir)
    return f"{_step_folder.get() or process_dir}/{prefix}-{uuid.uuid4().hex[:12]}"


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directories, invalidating DataFrames that read from them."""
    while _owned_scratch_folders:
        fs, hadoop_path = resolve_hadoop_path(spark, _owned_scratch_folders.pop())
        fs.delete(hadoop_path, True)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@contextmanager
def default_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Apply defaults for unset session configs until the last context using them exits."""
    with _settings_lock:
        managed_keys = [
            k
            for k in values
            if (spark, k) in _active_scopes or not spark.conf.get(k, None)
        ]
        for key in managed_keys:
            _active_scopes.append((spark, key))
            spark.conf.set(key, values[key])
    try:
        yield
    finally:
        with _settings_lock:
            for key in managed_keys:
                _active_scopes.remove((spark, key))
                if (spark, key) not in _active_scopes:
                    spark.conf.unset(key)


def materialize(
    frame: DataFrame, prefix: str, compression: str = "snappy"
) -> DataFrame:
    """Write ``frame`` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates the lineage, freezes nondeterministic results, and lets later size checks use
    the actual size instead of an estimate.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, prefix)
    with default_settings(spark, _MATERIALIZE_SETTINGS):
        frame.write.parquet(path, compression=compression)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_and_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    step_dir = new_scratch_path(spark, f"{prefix}-steps")
    token = _step_folder.set(step_dir)
    try:
        df = compute()
    finally:
        _step_folder.reset(token)
    result_df = materialize(df, prefix)
    fs, hadoop_path = resolve_hadoop_path(spark, step_dir)
    fs.delete(hadoop_path, True)
    return result_df


def materialize_if_needed(frame: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``frame`` for reuse, unless recomputing it is cheaper."""
    return (
        frame if is_plain_scan(frame) or is_small(frame) else materialize(frame, prefix)
    )


@contextmanager
def cached_for_iteration(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for iterative aggregation and unpersist it on exit.

    Spark reloads any partitions lost with an executor. A small DataFrame is coalesced to one
    partition to avoid a shuffle in every iteration.
    """
    frame = materialize_if_needed(frame, "iterated")
    cached_df = (frame.coalesce(1) if is_small(frame) else frame).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()
