"""Streaming file sources and an exactly-once table sink.

A stream stores its checkpoint and output table in the same directory, because table versions are
tied to batch IDs. Restarting with the same directory resumes from the checkpoint.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from evenkeel.sources.keyed_table import KeyedTable
from evenkeel.sources.tables import SCHEMAS, table_path
from evenkeel.workspace import default_settings

BATCH_BYTES_KEY = "spark.evenkeel.streamBatchBytes"

_BATCH_BYTES_PER_CORE = 256 << 20
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LiveTable:
    """A streaming ``query`` and a function to ``read`` its result as of the last completed batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def final(self) -> DataFrame:
        """Wait for the query to terminate and return its result."""
        self.query.awaitTermination()
        return self.read()


def stream_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a table's existing and new Parquet files using its declared schema."""
    # The file source accepts a single file only through a glob, so convert the path to a glob.
    path_glob = re.sub(r"(.)\Z", r"[\1]", table_path(folder, table_name))
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table_name])
        .parquet(path_glob)
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the existing and new text files in ``folder`` as a single ``line`` column."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .text(folder)
        .withColumnRenamed("value", "line")
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a reader that limits each batch by file count if given, otherwise by bytes."""
    # By default, Spark ignores files that are more than a week older than the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    default_max_bytes = str(
        spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    )
    return reader.option(
        "maxBytesPerTrigger", spark.conf.get(BATCH_BYTES_KEY, default_max_bytes)
    )


def start_resumable(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a checkpointed query triggered every ``interval``, or with ``availableNow`` if unset.

    Late data is never dropped, so state never expires and may outgrow the heap. State is kept in
    RocksDB unless the session configures another state store provider.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with default_settings(spark, _STATE_SETTINGS):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{folder}/checkpoint"
        )


def upsert_stream(
    stream_df: DataFrame,
    folder: str,
    schema: str,
    keys: Sequence[str],
    interval: str | None = None,
    write_batch: Callable[[KeyedTable, DataFrame, int], None] | None = None,
    partition_by: str = "0",
) -> LiveTable:
    """Upsert each batch into a table in ``folder``, delegating to ``write_batch`` if given.

    Writes are idempotent: the batch ID is used as the table version, so a batch replayed after a
    failure is not applied twice.
    """
    table = KeyedTable(
        stream_df.sparkSession, f"{folder}/table", schema, keys, partition_by
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.latest_version():
            (write_batch or KeyedTable.upsert)(table, batch_df, batch_id)
        else:
            # The batch is already committed, but it must still run to update the state store.
            batch_df.write.format("noop").mode("overwrite").save()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return LiveTable(
        start_resumable(stream_df.sparkSession, writer, folder, interval), table.read
    )
