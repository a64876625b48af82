"""Create DataFrames from integer ranges and in-memory records."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_PARTITION = 2_000_000


def number_range(
    spark: SparkSession, first: int, last: int, output_col: str
) -> DataFrame:
    """Return the integers from ``first`` to ``last`` inclusive, in partitions of bounded size."""
    min_partitions = (last - first) // _ROWS_PER_PARTITION + 1
    num_partitions = max(spark.sparkContext.defaultParallelism, min_partitions)
    return spark.range(first, last + 1, numPartitions=num_partitions).toDF(output_col)


def from_records(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow so that Spark has size statistics."""
    struct_type = StructType.fromDDL(schema)
    rows = [dict(zip(struct_type.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )
