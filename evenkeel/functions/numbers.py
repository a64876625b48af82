"""Strict numeric parsing and checks for finite floating-point values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from evenkeel.functions.columns import ColumnOrName, as_column

# Input files must use these formats. Spark's casts would also accept padding, "NaN", "1." and "1d".
INTEGER_PATTERN = r"\A[-+]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[-+]?[0-9]+(?:[.][0-9]+)?(?:[eE][-+]?[0-9]+)?\z"


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def parse_long(text: ColumnOrName) -> Column:
    """Parse ``text`` as a 64-bit integer, returning null if it is malformed or out of range."""
    text = as_column(text)
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_double(text: ColumnOrName) -> Column:
    """Parse ``text`` as a double, returning null if it is malformed and infinity on overflow."""
    text = as_column(text)
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
