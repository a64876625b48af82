"""Exact order statistics. Spark's ``percentile`` would buffer a group's values in one task."""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, expr, row_number

from evenkeel.operators.ordering import Running, WindowFrame, running
from evenkeel.operators.slices import Slices
from evenkeel.sizing import is_small, task_count
from evenkeel.sources.records import from_records

_MIN_FINE_SLICES = 1024
_MEDIAN_RANK_PREDICATES = (
    "(n_ranked + 1) div 2 BETWEEN first_rank AND last_rank",
    "n_ranked div 2 + 1 BETWEEN first_rank AND last_rank",
)


def with_ranks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Add each row's ``first_rank`` and ``last_rank`` by ``order_by``, and its key's ``n_ranked``.

    Each row represents ``weight`` equal values, or a single value if no weight is given.
    """
    weight_sql = f"`{weight}`" if weight else "1"
    measures = {
        "last_rank": Running("sum", expr(weight_sql)),
        "n_ranked": Running("sum", expr(weight_sql), WindowFrame.WHOLE),
    }
    ranked = running(df, keys, order_by, measures)
    return ranked.selectExpr("*", f"last_rank - {weight_sql} + 1 AS first_rank")


def contains_median_rank() -> Column:
    """Return a predicate for rows from :func:`with_ranks` that cover a median rank of their key."""
    return expr(" OR ".join(_MEDIAN_RANK_PREDICATES))


def ranked_median(value: str) -> Column:
    """Aggregate :func:`with_ranks` output to the median, averaging the middle two for even counts."""
    lower, upper = (
        f"max(if({predicate}, `{value}`, NULL))"
        for predicate in _MEDIAN_RANK_PREDICATES
    )
    return expr(f"{lower} / 2 + {upper} / 2")


def exact_percentiles(df: DataFrame, value: str, tie_breaker: str) -> DataFrame:
    """Return the nearest-rank percentile of ``value`` for each ``pct`` from 0 to 100.

    The rank is ``max(1, ceil(pct * n / 100))``, with no interpolation. Empty input yields no rows.
    ``tie_breaker`` is any column that distinguishes rows with equal values. Rows are counted in
    fine-grained slices, and only the slices containing a target rank are shuffled and sorted.
    """
    n_slices = max(task_count(df), 1 if is_small(df) else _MIN_FINE_SLICES)
    slices = Slices.fit(df, [], [value, tie_breaker], n_slices, samples_per_slice=5)
    sliced = slices.assign(df).select("_slice", value)
    slice_counts = sorted(sliced.groupBy("_slice").count().collect())
    cumulative_counts = list(accumulate(count for _, count in slice_counts))

    targets = []
    for pct in range(101 if slice_counts else 0):
        rank = max(1, (pct * cumulative_counts[-1] + 99) // 100)
        i = bisect_left(cumulative_counts, rank)
        slice_id, count = slice_counts[i]
        targets.append((pct, slice_id, rank - (cumulative_counts[i] - count)))
    target_ranks = from_records(
        df.sparkSession, targets, "pct int, _slice int, _rank int"
    )

    candidates = sliced.join(broadcast(target_ranks), "_slice", "left_semi")
    rank_in_slice = row_number().over(Window.partitionBy("_slice").orderBy(value))
    matched = candidates.withColumn("_rank", rank_in_slice).join(
        broadcast(target_ranks), ["_slice", "_rank"]
    )
    return matched.select("pct", value)
