"""Lossless reading and writing of CSV files with a header."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from evenkeel.sources.output import safe_overwrite_writer

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Limit file size because multiline CSV is not splittable: a single task reads each file.
_ROWS_PER_FILE = 5_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV, writing nulls as empty fields and empty strings as ``""``."""
    safe_overwrite_writer(df, path).option("maxRecordsPerFile", _ROWS_PER_FILE).csv(
        path, **_CSV_OPTIONS
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files, matching columns to ``schema`` by position and failing on malformed rows."""
    # Spark also reads quoted empty strings as null unless nullValue is overridden. Unquoted empty
    # fields stay null regardless of nullValue, so use a sentinel that appears in no file.
    null_sentinel = uuid.uuid4().hex
    return spark.read.csv(
        path,
        schema,
        multiLine=True,
        nullValue=null_sentinel,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )
