"""Bucketed Parquet tables. Identically bucketed tables join on the bucket key without a shuffle."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from evenkeel.sizing import input_bytes, shuffle_partitions
from evenkeel.sources.output import safe_overwrite_writer


def write_bucketed(
    df: DataFrame,
    path: str,
    key: str,
    num_buckets: int,
    target_file_bytes: int = 256 << 20,
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` bucketed by ``key``, and return the table.

    The number of tasks per bucket scales with the input size, and each task writes one file.
    A hot key is distributed across its bucket's tasks by input partition ID.
    """
    table_name = _catalog_table_name(path, key, num_buckets)
    files_by_size = 1 + input_bytes(df) // (num_buckets * target_file_bytes)
    files_per_bucket = min(files_by_size, shuffle_partitions(df.sparkSession))
    task_id_sql = f"pmod(hash(`{key}`), {num_buckets:d}) * {files_per_bucket} + pmod(spark_partition_id(), {files_per_bucket})"
    repartitioned = df.withColumn("_task", expr(task_id_sql)).repartitionById(
        num_buckets * files_per_bucket, "_task"
    )
    writer = (
        safe_overwrite_writer(repartitioned.drop("_task"), path)
        .bucketBy(num_buckets, key)
        .sortBy(key)
    )
    writer.saveAsTable(table_name, "parquet", path=path)
    return df.sparkSession.table(table_name)


def append_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Append one sorted file per bucket to the table at ``path``. ``df`` must have no hot keys."""
    writer = (
        df.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    writer.saveAsTable(
        _catalog_table_name(path, key, num_buckets), "parquet", "append", path=path
    )


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, num_buckets: int
) -> DataFrame:
    """Read a table written by :func:`write_bucketed`, possibly in another session."""
    table_name = _catalog_table_name(path, key, num_buckets)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({schema}) USING parquet "
        f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {num_buckets:d} BUCKETS LOCATION {{path}}",
        path=path,
    )
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)


def stored_bucket() -> Column:
    """Return each row's bucket ID, which Spark encodes in the source file name."""
    return expr(
        "int(substring_index(substring_index(_metadata.file_name, '_', -1), '.', 1))"
    )


def _catalog_table_name(path: str, key: str, num_buckets: int) -> str:
    """Derive a table name for a layout, since Spark keeps bucket metadata only in its catalog."""
    return (
        "bucketed_"
        + hashlib.sha256(f"{path}|{key}|{num_buckets}".encode()).hexdigest()[:16]
    )
