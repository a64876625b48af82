"""Parsers for text lines in the format ``SENDER // BODY``."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.sources.lines import read_lines

TAG_DELIMITER = "//"

_BEFORE_DELIMITER = f"substring_index(line, '{TAG_DELIMITER}', 1)"
# Slicing by byte offset is a simple copy, whereas slicing by character would scan the whole line.
_AFTER_DELIMITER = f"string(substring(binary(line), octet_length({_BEFORE_DELIMITER}) + {len(TAG_DELIMITER) + 1}))"
_HAS_DELIMITER = f"contains(line, '{TAG_DELIMITER}')"


def parse_tagged(lines: DataFrame) -> DataFrame:
    """Split each line at the first delimiter into trimmed ``sender`` and ``body`` columns.

    Later delimiters stay in the body. Without a delimiter, the line is the body and the sender is
    empty. ``problem`` is ``no_tag`` for a missing delimiter or ``no_sender`` for a blank sender.
    """
    return lines.selectExpr(
        "*",
        f"if({_HAS_DELIMITER}, trim({_BEFORE_DELIMITER}), '') AS sender",
        f"trim(if({_HAS_DELIMITER}, {_AFTER_DELIMITER}, line)) AS body",
        f"""CASE WHEN {_HAS_DELIMITER} IS NOT TRUE THEN 'no_tag'
                 WHEN trim({_BEFORE_DELIMITER}) = '' THEN 'no_sender' END AS problem""",
    )


def parse_tagged_untrimmed(lines: DataFrame) -> DataFrame:
    """Add ``sender`` and ``body`` columns using Java's ``String.split`` semantics.

    Neither is trimmed, and text after a second delimiter is discarded. Java drops trailing empty
    tokens, so a line with only delimiters after its sender is flagged as ``no_body``.
    """
    return lines.selectExpr(
        "*",
        f"{_BEFORE_DELIMITER} AS sender",
        f"substring_index({_AFTER_DELIMITER}, '{TAG_DELIMITER}', 1) AS body",
        f"""CASE WHEN {_HAS_DELIMITER} IS NOT TRUE THEN 'no_tag'
                 WHEN endswith(line, '{TAG_DELIMITER}') AND replace({_AFTER_DELIMITER}, '{TAG_DELIMITER}') = ''
                 THEN 'no_body' END AS problem""",
    )


def read_tagged(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` and parse them with :func:`parse_tagged`."""
    return parse_tagged(read_lines(spark, path))
