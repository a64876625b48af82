"""Sigma clipping: iteratively remove each key's outliers until none remain."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from evenkeel.functions.columns import sql_expressions
from evenkeel.operators.aggregates import value_counts
from evenkeel.operators.joins import lookup_join
from evenkeel.sizing import hot_key_rows, is_small
from evenkeel.workspace import materialize


def sigma_clip(
    df: DataFrame, keys: Sequence[str], value: str, sigmas: float, tolerance: float
) -> DataFrame:
    """Return ``n_kept``, ``n_dropped`` and the ``mean`` of the retained values for each key.

    Each iteration drops all values farther from the current mean than ``sigmas`` population
    standard deviations plus ``tolerance``. Keys and values must not be null.

    The input is pre-aggregated into value counts. A key with few distinct values then runs all
    iterations within one task. A high-cardinality key runs each iteration as a Spark job.
    """
    if sigmas < 1 or tolerance < 0:
        raise ValueError(
            "need sigmas >= 1 and slack >= 0, or every value could be dropped"
        )
    counts = value_counts(df.selectExpr(*keys, f"`{value}` AS x"), [*keys, "x"])
    if is_small(df):
        return _clip_local(counts, keys, sigmas, tolerance)

    counts = materialize(counts, "value-counts")
    cardinalities = value_counts(counts, keys, "n_values")
    large_keys = cardinalities.filter(
        f"n_values > {hot_key_rows(df.sparkSession)}"
    ).select(*keys)
    if large_keys.isEmpty():
        return _clip_local(counts, keys, sigmas, tolerance)
    large_keys = materialize(large_keys, "large-keys")
    small_key_counts = lookup_join(counts, large_keys, keys, "left_anti")
    large_key_counts = materialize(
        lookup_join(counts, large_keys, keys, "left_semi"), "value-counts"
    )
    return _clip_local(small_key_counts, keys, sigmas, tolerance).unionByName(
        _clip_distributed(large_key_counts, keys, sigmas, tolerance)
    )


def _clip_local(
    counts: DataFrame, keys: Sequence[str], sigmas: float, tolerance: float
) -> DataFrame:
    """Collect each key's value counts into one row and clip them with a vectorized Arrow UDF."""

    @arrow_udf("n_kept bigint, n_dropped bigint, mean double")
    def clip(count_lists: pa.Array) -> pa.Array:
        entries = count_lists.flatten()
        n_keys = len(count_lists)
        key_idx = count_lists.value_parent_indices().to_numpy()
        x = entries.field("x").to_numpy()
        n = entries.field("n").to_numpy()
        n_total = np.bincount(key_idx, n, n_keys)
        while True:
            n_kept = np.bincount(key_idx, n, n_keys)
            mean = np.bincount(key_idx, n * x, n_keys) / n_kept
            distance = np.abs(x - mean[key_idx])
            stddev = np.sqrt(np.bincount(key_idx, n * distance**2, n_keys) / n_kept)
            is_outlier = distance > (sigmas * stddev + tolerance)[key_idx]
            if not is_outlier.any():
                columns = [
                    n_kept.astype(np.int64),
                    (n_total - n_kept).astype(np.int64),
                    mean,
                ]
                return pa.StructArray.from_arrays(
                    columns, ["n_kept", "n_dropped", "mean"]
                )
            key_idx = key_idx[~is_outlier]
            x = x[~is_outlier]
            n = n[~is_outlier]

    collected = counts.groupBy(*keys).agg(expr("collect_list(struct(x, n)) AS counted"))
    return collected.select(*keys, clip("counted").alias("result")).select(
        *keys, "result.*"
    )


def _clip_distributed(
    counts: DataFrame, keys: Sequence[str], sigmas: float, tolerance: float
) -> DataFrame:
    """Clip by iteratively narrowing per-key bounds, since retained values always form an interval."""
    initial_bounds = counts.groupBy(*keys).agg(
        *sql_expressions("sum(n) AS n_all", "min(x) AS low", "max(x) AS high")
    )
    bounds = materialize(initial_bounds, "clip-bounds")
    while True:
        inliers = lookup_join(counts, bounds, keys).filter("x BETWEEN low AND high")
        means = inliers.groupBy(*keys).agg(expr("sum(x * n) / sum(n) AS mean"))
        with_means = lookup_join(inliers, materialize(means, "clip-means"), keys)
        moments = with_means.groupBy(*keys, "n_all", "mean").agg(
            *sql_expressions(
                "sum(n) AS n_kept",
                "min(x) AS low",
                "max(x) AS high",
                "sqrt(sum(n * pow(x - mean, 2)) / sum(n)) AS deviation",
            )
        )
        threshold = col("deviation") * sigmas + tolerance
        state = materialize(moments.withColumn("reach", threshold), "clip-moments")
        if state.filter("low < mean - reach OR high > mean + reach").isEmpty():
            return state.selectExpr(
                *keys, "n_kept", "n_all - n_kept AS n_dropped", "mean"
            )
        bounds = state.selectExpr(
            *keys,
            "n_all",
            "greatest(low, mean - reach) AS low",
            "least(high, mean + reach) AS high",
        )
