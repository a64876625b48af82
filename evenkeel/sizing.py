"""Input size checks that decide when an operator needs skew handling.

Detecting hot keys costs an extra Spark job, which is wasted on an input that a single task could
process quickly. The checks count rows because hot keys compress well, making byte sizes
misleading. They only choose between plans that produce the same rows.
"""

from dataclasses import dataclass, field
from functools import lru_cache

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SMALL_INPUT_ROWS_CONF = "spark.evenkeel.smallInputRows"
HOT_KEY_ROWS_CONF = "spark.evenkeel.hotKeyRows"

# Converts bytes to an equivalent row count, so inputs with wide rows are not underestimated.
_BYTES_PER_ROW = 16
# Evaluating a join condition on a row pair is far cheaper than the jobs needed to prune the pair.
_PAIRS_PER_ROW = 25_000
_MAX_FOOTERS_READ_DIRECTLY = 16


def small_input_rows(spark: SparkSession) -> int:
    """Return the maximum input row count for which skew handling is skipped."""
    return int(spark.conf.get(SMALL_INPUT_ROWS_CONF, "400000"))


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count at which a key is considered hot and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, "100000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the sources of ``df``, or a very large value if it is unknown."""
    return sum(int(source.stats().sizeInBytes()) for source in _get_leaf_nodes(df))


def input_rows(df: DataFrame) -> int:
    """Return the total row count of the sources of ``df``.

    Parquet row counts come from file footers. Other sources require a Spark job.
    """
    return sum(
        _count_source_rows(source, df.sparkSession) for source in _get_leaf_nodes(df)
    )


def input_roots(df: DataFrame) -> list[str]:
    """Return the fully qualified root paths of the file sources of ``df``."""
    file_indexes = (
        source.relation().location()
        for source in _get_leaf_nodes(df)
        if _is_file_source(source)
    )
    return [
        root
        for index in file_indexes
        for root in index.rootPaths().mkString("\n").splitlines()
    ]


def is_small(df: DataFrame) -> bool:
    """Return whether the input of ``df`` is too small for any key to overload a task."""
    max_rows = small_input_rows(df.sparkSession)
    return input_bytes(df) <= max_rows * _BYTES_PER_ROW and input_rows(df) <= max_rows


def is_small_cross_join(left: DataFrame, right: DataFrame) -> bool:
    """Return whether the inputs of both DataFrames are small enough to cross join."""
    max_pairs = small_input_rows(left.sparkSession) * _PAIRS_PER_ROW
    return (
        is_small(left)
        and is_small(right)
        and input_rows(left) * input_rows(right) <= max_pairs
    )


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a table scan with no transformations."""
    return df._jdf.queryExecution().analyzed().children().isEmpty()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast join threshold."""
    estimated_bytes = int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def task_count(df: DataFrame) -> int:
    """Return a task count for ``df`` that uses all cores, adding waves as the input grows."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    max_tasks = shuffle_partitions(spark)

    def estimate_tasks(num_rows: int) -> int:
        return min(
            max_tasks, cores * (1 + num_rows // max(cores * small_input_rows(spark), 1))
        )

    tasks_by_size = estimate_tasks(input_bytes(df) // _BYTES_PER_ROW)
    return (
        max_tasks
        if tasks_by_size == max_tasks
        else max(tasks_by_size, estimate_tasks(input_rows(df)))
    )


def sample_fraction(df: DataFrame, target_rows: int) -> float:
    """Return the fraction that samples about ``target_rows`` rows from the input of ``df``."""
    return min(1.0, target_rows / max(input_rows(df), 1))


def _get_leaf_nodes(df: DataFrame) -> list[JavaObject]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def _is_file_source(source: JavaObject) -> bool:
    is_relation = source.nodeName() == "LogicalRelation"
    return (
        is_relation
        and source.relation().getClass().getSimpleName() == "HadoopFsRelation"
    )


@dataclass(frozen=True)
class _FileListing:
    """Cache key for a file listing. Spark never changes a listing, so its rows are counted once."""

    identity: str
    source: JavaObject = field(compare=False)
    spark: SparkSession = field(compare=False)


def _count_source_rows(source: JavaObject, spark: SparkSession) -> int:
    if (row_count := source.stats().rowCount()).isDefined():
        return int(row_count.get())
    if _is_file_source(source) and source.relation().toString() == "parquet":
        file_index = source.relation().location()
        identity = f"{file_index} {file_index.sizeInBytes()} {spark._jvm.System.identityHashCode(file_index)}"
        return _count_parquet_rows(_FileListing(identity, source, spark))
    return _count_rows_with_job(source, spark)


@lru_cache(maxsize=64)
def _count_parquet_rows(listing: _FileListing) -> int:
    jvm = listing.spark._jvm
    hadoop_conf = listing.spark._jsc.hadoopConfiguration()
    files = listing.source.relation().location().allFiles()
    if files.size() > _MAX_FOOTERS_READ_DIRECTLY:
        return _count_rows_with_job(listing.source, listing.spark)
    reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footers = (
        reader.readFooter(hadoop_conf, files.apply(i)) for i in range(files.size())
    )
    return sum(
        row_group.getRowCount()
        for footer in footers
        for row_group in footer.getBlocks().toArray()
    )


def _count_rows_with_job(source: JavaObject, spark: SparkSession) -> int:
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return dataset_class.ofRows(spark._jsparkSession, source).count()
