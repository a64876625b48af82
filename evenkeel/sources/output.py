"""Overwrite previous Spark output without deleting unrelated files."""

from bisect import bisect_left

from pyspark.sql import DataFrame, DataFrameWriter

from evenkeel.sizing import input_roots
from evenkeel.workspace import resolve_hadoop_path

# Hadoop glob matching the files and staging directories created by a Spark write.
_SPARK_OUTPUT_GLOB = "{,.}{part-,_SUCCESS,_temporary,__magic,spark-staging-}*"


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that ``path`` is safe to overwrite.

    Overwrite mode deletes everything at the target, so a mistyped path could destroy unrelated
    data. Raises ``ValueError`` if the path contains anything but Spark output, or if it is an input
    of ``df`` and would be deleted before being read. File names are matched in the JVM.
    """
    spark = df.sparkSession
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        output_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(_SPARK_OUTPUT_GLOB)
        entries = fs.listStatus(hadoop_path)
        output_entries = fs.listStatus(hadoop_path, output_filter)
        if len(entries) > len(output_entries):
            # The two listings match up to the first entry that is not Spark output.
            mismatch_index = bisect_left(
                range(len(output_entries)),
                True,
                key=lambda i: entries[i] != output_entries[i],
            )
            name = entries[mismatch_index].getPath().getName()
            raise ValueError(
                f"not replacing {path}: {name} is not output of an earlier run"
            )
        output_dir = fs.makeQualified(hadoop_path).toString()
        if any(_overlaps_folder(root, output_dir) for root in input_roots(df)):
            raise ValueError(f"not replacing {path}: it is an input of this job")
    return df.write.mode("overwrite")


def _overlaps_folder(root: str, output_dir: str) -> bool:
    """Return whether ``root`` equals ``output_dir``, is under it, or has it as a partition."""
    is_partition = output_dir.startswith(f"{root}/") and "=" in output_dir.removeprefix(
        root
    )
    return is_partition or f"{root}/".startswith(f"{output_dir}/")
