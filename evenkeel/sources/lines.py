"""Line-based text I/O and malformed line handling.

Every parser keeps all rows and adds a ``problem`` column that is null for valid lines. The caller
decides whether to skip, count, quarantine or fail on malformed lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from evenkeel.sources.output import safe_overwrite_writer
from evenkeel.workspace import materialize_if_needed

_MAX_EXCERPT_CHARS = 200


class MalformedLineError(ValueError):
    """Raised when a line fails to parse in strict mode."""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` into a ``line`` column, one row per line."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_lines(lines: DataFrame, path: str) -> None:
    """Overwrite the text files at ``path`` with the ``line`` column."""
    safe_overwrite_writer(lines.select("line"), path).text(path)


def materialize_parsed(parsed: DataFrame) -> DataFrame:
    """Materialize parsed lines for reuse if needed, keeping raw text only for malformed lines."""
    return materialize_if_needed(
        parsed.withColumn("line", expr("if(problem IS NULL, NULL, line)")), "parsed"
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the valid records, without the ``line`` and ``problem`` columns."""
    return parsed.filter("problem IS NULL").drop("line", "problem")


def get_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with the reason in ``problem``."""
    return parsed.filter("problem IS NOT NULL")


def require_no_malformed_lines(parsed: DataFrame) -> None:
    """Raise :class:`MalformedLineError` if any line failed to parse."""
    malformed_row = get_malformed_lines(parsed).select("problem", "line").first()
    if malformed_row is not None:
        raise MalformedLineError(
            f"{malformed_row.problem}: {malformed_row.line!r:.{_MAX_EXCERPT_CHARS}}"
        )


def count_malformed_lines(parsed: DataFrame, strict: bool = False) -> int:
    """Count malformed lines. In strict mode, raise :class:`MalformedLineError` if any exist."""
    if strict:
        require_no_malformed_lines(parsed)
        return 0
    return get_malformed_lines(parsed).count()
