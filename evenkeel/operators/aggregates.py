"""Grouped aggregations that use map-side partial aggregation before the shuffle."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from evenkeel.functions.columns import sql_expressions
from evenkeel.workspace import materialize

log = logging.getLogger(__name__)


def argmax_by_key(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the full row with the largest ``value_col`` for each key.

    Ties are broken by the largest values in the remaining columns, compared left to right with
    nulls lowest, so the result does not depend on input order.
    """
    other_cols = [name for name in df.columns if name != value_col and name not in keys]
    max_rows = df.groupBy(*keys).agg(
        F.max(struct(value_col, *other_cols)).alias("_best")
    )
    return max_rows.select(
        *(name if name in keys else f"_best.{name}" for name in df.columns)
    )


def totals_by_key(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the count ``n`` and sum ``total`` of ``value_col`` per key, for a mergeable mean."""
    return df.groupBy(*keys).agg(
        *sql_expressions(f"count(`{value_col}`) AS n", f"sum(`{value_col}`) AS total")
    )


def merge_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-aggregate the output of :func:`totals_by_key` by different keys."""
    return totals.groupBy(*keys).agg(
        *sql_expressions("sum(n) AS n", "sum(total) AS total")
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], count_col: str = "n"
) -> DataFrame:
    """Count the rows for each distinct combination of ``columns``."""
    return df.groupBy(*columns).agg(expr(f"count(*) AS `{count_col}`"))


def downcast_counts(df: DataFrame, *count_cols: str) -> DataFrame:
    """Cast decimal ``count_cols`` to bigint. Warn about and skip any that would overflow."""
    materialized = materialize(df, "counts")
    for name, max_count in zip(
        count_cols, materialized.agg(*map(F.max, count_cols)).first()
    ):
        if max_count is None or max_count < 1 << 63:
            materialized = materialized.withColumn(name, col(name).cast("bigint"))
        else:
            log.warning(
                "%s reaches %s, beyond 64 bits, and is given as a decimal",
                name,
                max_count,
            )
    return materialized
