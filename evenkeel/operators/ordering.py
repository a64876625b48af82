"""Row numbers and running aggregates over groups that are too large for one task.

A Spark window sends a whole group, or the whole table if there are no keys, to a single task. This
module uses a bounded sample to range-partition rows into slices of roughly equal size, so a hot
key can span several slices. Each slice runs an ordinary window. Only boundary keys have rows in
more than one slice, so slices exchange at most two rows of partial aggregates per boundary.

The input is read three times and must be deterministic. Rows that tie on all sort columns stay in
one slice, so end the sort order with a tie-breaker column.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    expr,
    greatest,
    least,
    lit,
    struct,
)

from evenkeel.functions.columns import ColumnOrName
from evenkeel.operators.slices import Slices
from evenkeel.sizing import is_small, task_count

_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}


class WindowFrame(Enum):
    """The rows of a group that an aggregate covers, relative to the current row."""

    BEFORE = auto()
    THROUGH = auto()
    ONWARD = auto()
    WHOLE = auto()


@dataclass(frozen=True)
class Running:
    """An aggregate of ``column`` over the window frame given by ``span``."""

    how: Literal["sum", "min", "max"]
    column: ColumnOrName
    span: WindowFrame = WindowFrame.THROUGH

    @classmethod
    def count(cls, span: WindowFrame = WindowFrame.THROUGH) -> "Running":
        """Count the rows in the window frame; by default, this is the 1-based row number."""
        return cls("sum", lit(1), span)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str = "place",
) -> DataFrame:
    """Add 1-based row numbers in ascending ``order_by`` order, per key or globally without keys."""
    return running(df, keys, order_by, {output_col: Running.count()})


def running(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Running],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates per key, sorted by ``order_by`` ascending with nulls first.

    ``sample_from`` can be a cheaper DataFrame with a similar distribution of keys and sort values.
    Each output partition keeps a key's rows contiguous and ordered, so files written from the
    result are sorted, provided that they include a measure and no measure uses ``ONWARD``.
    """
    if keys and is_small(df):
        return df.withColumns(_window_columns(keys, order_by, measures))
    return running_aggregates_by_slice(df, keys, order_by, measures, sample_from)


def running_aggregates_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Running],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`running`, but always use the range-partitioned plan, even for small inputs."""
    sample_source = df if sample_from is None else sample_from
    slices = Slices.fit(sample_source, keys, order_by, task_count(df))
    group_cols = ["_key", *keys]
    sliced = slices.assign(df).repartitionById(slices.count, "_slice")
    local_aggs = sliced.withColumns(
        _window_columns([*group_cols, "_slice"], order_by, measures)
    )
    cross_slice_aggs = _aggregate_across_slices(
        slices.of_cut_keys(df), group_cols, measures
    )
    # Safe to broadcast: the size is bounded by the number of slices, regardless of input size.
    joined = local_aggs.withColumn("_part", struct(*group_cols, "_slice")).join(
        broadcast(cross_slice_aggs), "_part", "left"
    )
    totals = {
        name: _combine(m, name, f"_carried_{name}") for name, m in measures.items()
    }
    return joined.withColumns(totals).select(*df.columns, *measures)


def _build_window_spec(
    group_cols: Sequence[str], order_by: Sequence[str], span: WindowFrame, last: int
) -> WindowSpec:
    window = Window.partitionBy(*group_cols)
    if span is WindowFrame.WHOLE:
        return window
    # Spark recomputes an UNBOUNDED FOLLOWING frame for every row, so reverse the sort instead.
    sort_cols = (
        [desc(name) for name in order_by] if span is WindowFrame.ONWARD else order_by
    )
    return window.orderBy(*sort_cols).rowsBetween(Window.unboundedPreceding, last)


def _window_columns(
    group_cols: Sequence[str], order_by: Sequence[str], measures: Mapping[str, Running]
) -> dict[str, Column]:
    windows = {
        span: _build_window_spec(
            group_cols, order_by, span, last=-1 if span is WindowFrame.BEFORE else 0
        )
        for span in {measure.span for measure in measures.values()}
    }
    return {
        name: _AGGREGATES[measure.how](measure.column).over(windows[measure.span])
        for name, measure in measures.items()
    }


def _aggregate_across_slices(
    df: DataFrame, group_cols: Sequence[str], measures: Mapping[str, Running]
) -> DataFrame:
    """For each key and slice, aggregate each measure over the preceding, following or all slices."""
    per_slice = df.groupBy(*group_cols, "_slice").agg(
        *(_AGGREGATES[m.how](m.column).alias(name) for name, m in measures.items())
    )
    cross_slice_cols = (
        _AGGREGATES[measure.how](name)
        .over(_build_window_spec(group_cols, ["_slice"], measure.span, last=-1))
        .alias(f"_carried_{name}")
        for name, measure in measures.items()
    )
    return per_slice.select(
        struct(*group_cols, "_slice").alias("_part"), *cross_slice_cols
    )


def _combine(measure: Running, local_col: str, cross_slice_col: str) -> Column:
    if measure.span is WindowFrame.WHOLE:
        return coalesce(cross_slice_col, local_col)
    if measure.how == "sum":
        return expr(
            f"coalesce(`{local_col}` + `{cross_slice_col}`, `{local_col}`, `{cross_slice_col}`)"
        )
    return (
        least(local_col, cross_slice_col)
        if measure.how == "min"
        else greatest(local_col, cross_slice_col)
    )
