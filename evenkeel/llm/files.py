"""Read and write binary files on shared storage directly from Spark tasks."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from evenkeel.workspace import resolve_hadoop_path

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_BUFFER_BYTES = 1 << 20


@dataclass(frozen=True)
class Folder:
    """A folder identified by a fully qualified URI, so it resolves identically on every node."""

    uri: str

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        file_system, path = fs.FileSystem.from_uri(self.uri)
        return file_system.open_input_file(f"{path}/{name}")

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it to ``name`` once the write completes.

        A failed attempt leaves behind a hidden temporary file, which readers ignore.
        """
        file_system, path = fs.FileSystem.from_uri(self.uri)
        temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
            yield stream
        file_system.move(temp_path, f"{path}/{name}")


def resolve_folder(spark: SparkSession, path: str) -> Folder:
    """Resolve ``path`` to a fully qualified folder the same way Spark does."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    scheme, _, rest = (
        file_system.makeQualified(hadoop_path).toUri().toASCIIString().partition(":")
    )
    return Folder(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}")


def create_output_folder(spark: SparkSession, path: str) -> Folder:
    """Create an output folder, raising ``ValueError`` if it exists and is not empty."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if (
        file_system.exists(hadoop_path)
        and file_system.listStatusIterator(hadoop_path).hasNext()
    ):
        raise ValueError(f"not writing to {path}: it is not empty")
    file_system.mkdirs(hadoop_path)
    return resolve_folder(spark, path)
