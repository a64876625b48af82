"""Read and write headerless text files with a single-character field delimiter."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    isnull,
    raise_error,
    split,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from evenkeel.functions.columns import evaluate_once
from evenkeel.functions.numbers import (
    finite_or_null,
    is_finite,
    parse_double,
    parse_long,
)
from evenkeel.sources.lines import read_lines, write_lines

_PARSERS = {
    "bigint": parse_long,
    "double": parse_double,
    "string": lambda text: when(text != "", text),
}


def parse_delimited(
    lines: DataFrame, fields: Mapping[str, str], delimiter: str = " "
) -> DataFrame:
    """Parse the leading fields of ``line`` into typed columns, ignoring any extra fields.

    ``fields`` maps names to ``bigint``, ``double`` or ``string``, in file order. Consecutive
    delimiters produce an empty field. Missing or empty fields and invalid or non-finite numbers
    become null, and ``problem`` identifies the first such field.
    """
    unsupported_types = set(fields.values()) - set(_PARSERS)
    if unsupported_types:
        raise ValueError(f"unsupported field types: {sorted(unsupported_types)}")
    tokens = split("line", re.escape(delimiter), len(fields) + 1)
    parsed_cols = {
        name: _PARSERS[data_type](get(tokens, index))
        for index, (name, data_type) in enumerate(fields.items())
    }
    validated_cols = {
        name: finite_or_null(name) if data_type == "double" else col(name)
        for name, data_type in fields.items()
    }
    problem = coalesce(
        *(when(isnull(validated_cols[name]), f"bad_{name}") for name in fields)
    )
    return evaluate_once(lines, **parsed_cols).withColumns(
        {**validated_cols, "problem": problem}
    )


def read_delimited(
    spark: SparkSession, path: str, fields: Mapping[str, str], delimiter: str = " "
) -> DataFrame:
    """Read the text files at ``path`` and parse them with :func:`parse_delimited`."""
    return parse_delimited(read_lines(spark, path), fields, delimiter)


def write_delimited(
    df: DataFrame, path: str, delimiter: str = " ", line_breaks: str = "\r\n"
) -> None:
    """Overwrite the files at ``path`` with one line per record, preserving row order.

    The format has no quoting, so the write fails on values that would not round-trip, such as
    those containing the delimiter or any of ``line_breaks``, the target reader's line terminators.
    """
    serialized_cols = (
        _serialize_field(field, delimiter + line_breaks) for field in df.schema
    )
    write_lines(df.select(concat_ws(delimiter, *serialized_cols).alias("line")), path)


def _serialize_field(field: StructField, separators: str) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, StringType):
        is_serializable = value.rlike(rf"\A[^{re.escape(separators)}]+\z")
    elif isinstance(field.dataType, DoubleType | FloatType):
        is_serializable = is_finite(value)
    else:
        is_serializable = value.isNotNull()
    error = raise_error(
        f"a value of {field.name} cannot be written as a delimited field"
    )
    return when(is_serializable, value.cast("string")).otherwise(error)
