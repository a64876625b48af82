"""Cogroup any number of DataFrames by key. PySpark's built-in cogroup supports only two."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, expr

from evenkeel.operators.aggregates import value_counts
from evenkeel.operators.ordering import number_rows
from evenkeel.sizing import is_small
from evenkeel.workspace import materialize, materialize_if_needed

PAGE_SIZE = 1000
# Half of Spark's 2 GB row size limit.
MAX_ROW_BYTES = 1 << 30
_BYTES_PER_ELEMENT = 8


class OversizedKeyError(ValueError):
    """A key's values exceed the row size limit; :func:`cogroup_pages` has no such limit."""


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cogroup(dfs: Sequence[DataFrame], keys: Sequence[str]) -> GroupedData:
    """Union the DataFrames and group by ``keys``, for aggregation over any of their columns.

    This is equivalent to a full outer join of per-input aggregates, in a single shuffle. There is
    no join fan-out, and hot keys benefit from map-side aggregation.
    """
    return union_by_name(dfs).groupBy(*keys)


def cogroup_lists(
    sides: Mapping[str, DataFrame],
    keys: Sequence[str],
    max_row_bytes: int = MAX_ROW_BYTES,
) -> DataFrame:
    """Return one row per key in any side, with each side's values in a sorted list named after it.

    Each side must have the key columns and one value column. Duplicates are preserved, a side
    without the key yields an empty list, and null values are excluded and counted in ``n_missing``.

    Duplicates are shuffled as one row with a count and expanded only in the result. A key's lists
    must still fit in one row. For large inputs, a key that would exceed ``max_row_bytes`` raises
    :class:`OversizedKeyError` before any list is built.
    """
    counts = _count_values(sides, keys)
    if not is_small(counts):
        counts = materialize(counts, "counted-values")
        values_sql = ", ".join(f"string(`{name}`)" for name in sides)
        size_sql = f"sum(_copies * ({_BYTES_PER_ELEMENT} + octet_length(coalesce({values_sql})))) AS _bytes"
        oversized = (
            counts.groupBy(*keys)
            .agg(expr(size_sql))
            .filter(col("_bytes") > max_row_bytes)
        )
        if row := oversized.first():
            raise OversizedKeyError(
                f"the lists of the key {row[:-1]} would take {row[-1]} bytes in one row"
            )
    return counts.groupBy(*keys).agg(
        *map(_collect_sorted_values, sides), _count_missing(sides)
    )


def cogroup_pages(
    sides: Mapping[str, DataFrame], keys: Sequence[str], page_size: int = PAGE_SIZE
) -> DataFrame:
    """Like :func:`cogroup_lists`, but paginated to bound the row size for arbitrarily large keys.

    Each distinct value is listed once, with its count at the same index in ``<side>_copies``.
    A key with more than ``page_size`` distinct values spans multiple rows, which different tasks
    may build. ``page`` starts at 1, and each side's values are in ascending order across pages.
    """
    if page_size < 1:
        raise ValueError(f"page_size must be at least 1, got {page_size}")
    counts = materialize_if_needed(_count_values(sides, keys), "counted-values")
    paginated = number_rows(counts, keys, list(sides), "_place").withColumn(
        "page", expr(f"(_place - 1) div {page_size:d} + 1")
    )
    pages = paginated.groupBy(*keys, "page").agg(
        *(expr(_sorted_value_counts_sql(name)).alias(name) for name in sides),
        _count_missing(sides),
    )
    value_exprs = (f"`{name}`.value AS `{name}`" for name in sides)
    count_exprs = (f"`{name}`.n AS `{name}_copies`" for name in sides)
    return pages.selectExpr(*keys, "page", *value_exprs, *count_exprs, "n_missing")


def _count_values(sides: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Count each value's occurrences per key as ``_copies``, with one value column per side."""
    renamed = []
    for name, side in sides.items():
        (value_col,) = (column for column in side.columns if column not in keys)
        renamed.append(side.withColumnRenamed(value_col, name))
    return value_counts(union_by_name(renamed), [*keys, *sides], "_copies")


def _count_missing(names: Iterable[str]) -> Column:
    all_null = " AND ".join(f"`{name}` IS NULL" for name in names)
    return expr(f"sum(if({all_null}, _copies, 0)) AS n_missing")


def _sorted_value_counts_sql(name: str) -> str:
    """Build SQL that collects a column's non-null values into a sorted list of ``(value, n)``."""
    entry_sql = f"if(`{name}` IS NULL, NULL, struct(`{name}` AS value, _copies AS n))"
    return f"sort_array(collect_list({entry_sql}))"


def _collect_sorted_values(name: str) -> Column:
    """Collect a column's non-null values into a sorted list, repeating each ``_copies`` times."""
    repeated_sql = f"transform({_sorted_value_counts_sql(name)}, run -> array_repeat(run.value, int(run.n)))"
    return expr(f"flatten({repeated_sql}) AS `{name}`")
