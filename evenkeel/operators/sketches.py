"""Approximate aggregations using mergeable sketches whose size is independent of row count."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import hll_sketch_agg, isnotnull, lit

from evenkeel.functions.columns import ColumnOrName, sql_expressions, sql_double

# 2**14 registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# A KLL sketch of this size has a rank error below 0.04% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192
# A frequent-items sketch tracking m items has a count error of at most this factor times n / m.
_MISCOUNT_FACTOR = 3.5
_MERGE_GROUPS = 256


def distinct_sketch(column: ColumnOrName) -> Column:
    """Aggregate into a HyperLogLog sketch for ``hll_union_agg`` and ``hll_sketch_estimate``."""
    return hll_sketch_agg(column, _DISTINCT_SKETCH_BITS)


def estimated_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> DataFrame:
    """Return one row with an array of approximate ``quantiles``, one per probability.

    The rank error is well within 0.1%. Returns no rows if the column has no non-null values.
    """
    sketch_df = _build_global_sketch(
        df,
        column,
        f"kll_sketch_agg_double(value, {_QUANTILE_SKETCH_SIZE})",
        f"kll_merge_agg_double(sketch, {_QUANTILE_SKETCH_SIZE})",
    )
    ranks_sql = ", ".join(sql_double(probability) for probability in probabilities)
    return sketch_df.selectExpr(
        f"kll_sketch_get_quantile_double(sketch, array({ranks_sql})) AS quantiles"
    )


def frequent_values(
    df: DataFrame, column: str, support: float, error: float
) -> DataFrame:
    """Return values in at least a ``support`` fraction of non-null rows, with estimated ``n_rows``.

    The count error is at most ``error`` times the row count. There are no false negatives, and no
    value with a frequency below ``support - 2 * error`` is returned.
    """
    if not 0 < 2 * error < support <= 1:
        raise ValueError("need 0 < 2 * error < share <= 1")
    max_items_tracked = math.ceil(_MISCOUNT_FACTOR / error)
    max_results = math.ceil(1 / (support - 2 * error))
    sketch_df = _build_global_sketch(
        df,
        column,
        f"approx_top_k_accumulate(value, {max_items_tracked})",
        f"approx_top_k_combine(sketch, {max_items_tracked})",
    )
    estimates = sketch_df.selectExpr(
        "n", f"inline(approx_top_k_estimate(sketch, {max_results}))"
    )
    frequent = estimates.filter(f"count >= n * {sql_double(support - error)}")
    return frequent.selectExpr(f"item AS `{column}`", "count AS n_rows")


def _build_global_sketch(
    df: DataFrame, column: str, build_sql: str, merge_sql: str
) -> DataFrame:
    """Return the ``sketch`` and count ``n`` of all non-null values, or no rows if there are none.

    Sketches are merged in two stages so that no single task receives every partial sketch.
    """
    values = df.filter(isnotnull(column)).selectExpr(
        f"`{column}` AS value", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group"
    )
    partial = values.groupBy("merge_group").agg(
        *sql_expressions(f"{build_sql} AS sketch", "count(*) AS n")
    )
    return partial.groupBy(lit("all")).agg(
        *sql_expressions(f"{merge_sql} AS sketch", "sum(n) AS n")
    )
