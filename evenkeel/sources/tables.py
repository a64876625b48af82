"""Read the Parquet input tables used by the queries, and write Parquet output.

A table called ``name`` is stored as the file or directory ``name.parquet`` in a data directory.
Schemas are declared here to avoid running a Spark job for schema inference.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id

from evenkeel.sizing import input_bytes
from evenkeel.sources.output import safe_overwrite_writer
from evenkeel.workspace import materialize

SCHEMAS = {
    "candidates": "candidate_id bigint, candidate_name string",
    "encounters": "person_id string, approach_value double, seen_at timestamp_ntz",
    "exam_emails": "candidate_id bigint, email string, updated_at timestamp_ntz",
    "exam_lines": "line_id bigint, file_kind string, line string",
    "exam_scores": "candidate_id bigint, score double, taken_at timestamp_ntz",
    "laptop_models": "make string, model string",
    "laptop_offers": (
        "offer_id bigint, make string, model string, proc_speed double, sale_price double, "
        "listed_at timestamp_ntz"
    ),
    "laptops": (
        "registration string, make string, model string, proc_speed double, "
        "stocked_at timestamp_ntz"
    ),
    "metric_lines": "line_id bigint, line string",
    "movie_lines": "line_id bigint, line string",
    "text_lines": "line_id bigint, sent_at timestamp_ntz, line string",
    "word_list": "word string",
}
_BYTES_PER_ROW_GROUP = 8 * 1024 * 1024


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of ``table_name`` in ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet files at ``path`` using the schema declared for ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``table_name`` from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, table_name), table_name)


def read_lines_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of lines that are expensive to process, repartitioning it to use every core.

    Parquet splits only at row group boundaries, so a small table would leave most cores idle.
    Tables large enough to use all cores are not repartitioned.
    """
    lines = read_table(spark, data_dir, table_name)
    cores = spark.sparkContext.defaultParallelism
    needs_repartition = input_bytes(lines) < cores * _BYTES_PER_ROW_GROUP
    return lines.repartition(cores, "line_id") if needs_repartition else lines


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it."""
    safe_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_file_position_hash(df: DataFrame, output_col: str) -> DataFrame:
    """Tell identical rows of a Parquet table apart by a hash of where each one is stored."""
    return df.withColumn(
        output_col, expr("xxhash64(_metadata.file_name, _metadata.row_index)")
    )


def with_row_ids(df: DataFrame, output_col: str) -> DataFrame:
    """Add unique row IDs to any DataFrame, materializing it so they are stable across reads."""
    return materialize(
        df.withColumn(output_col, monotonically_increasing_id()), "row-ids"
    )
