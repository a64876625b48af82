"""Threshold comparisons with explicitly inclusive or exclusive bounds."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from evenkeel.functions.columns import ColumnOrName, as_column


def passes_threshold(
    value: ColumnOrName, threshold: float, *, inclusive: bool
) -> Column:
    """Return ``value >= threshold`` if ``inclusive``, otherwise ``value > threshold``."""
    value = as_column(value)
    return value >= threshold if inclusive else value > threshold


def label_by_threshold(
    value: ColumnOrName,
    threshold: float,
    pass_label: str,
    fail_label: str,
    *,
    inclusive: bool
) -> Column:
    """Label ``value`` by whether it passes the threshold. Null values get a null label."""
    passed = passes_threshold(value, threshold, inclusive=inclusive)
    return when(passed, pass_label).when(~passed, fail_label)
