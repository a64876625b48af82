"""Skew-aware equi-joins that use salting to spread hot keys across tasks.

Hot keys are detected by sampling. Their rows are distributed across salts, and the matching rows
on the other side are replicated for each salt. Other keys are joined as usual. The sample affects
only load balancing, never the result.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

from evenkeel.functions.columns import nested_literal
from evenkeel.sizing import fits_broadcast, hot_key_rows, is_small, shuffle_partitions
from evenkeel.workspace import materialize

# A key outside the top 1,000 has under 0.1% of the rows and is left to adaptive query execution.
_MAX_HOT_KEYS = 1000
_SAMPLES_PER_HOT_KEY = 30
# Emitting a joined pair costs far less than shuffling and sorting a row.
_PAIRS_PER_ROW = 100
# Doubles are excluded from the salt hash, since a retried task may sum them in a different order.
_SALTED_TYPES = ("bigint", "string")


def estimate_hot_key_splits(
    df: DataFrame, keys: Sequence[str], rows_per_split: int
) -> dict[int, int]:
    """Return split counts by key hash for keys estimated to exceed ``rows_per_split`` rows."""
    if is_small(df):
        return {}
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / rows_per_split)
    samples_per_split = rows_per_split * fraction
    sample_counts = df.sample(fraction, seed=1).groupBy(xxhash64(*keys)).count()
    hot_keys = sample_counts.filter(f"count > {samples_per_split}").orderBy(
        desc("count")
    )
    max_splits = shuffle_partitions(df.sparkSession)
    return {
        key_hash: min(max_splits, math.ceil(count / samples_per_split))
        for key_hash, count in hot_keys.take(_MAX_HOT_KEYS)
    }


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup`` with few rows per key.

    The lookup is broadcast if it is small enough. ``how`` is ``inner``, ``left``, ``left_semi`` or
    ``left_anti``. The join keys must have the same types on both sides.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type: {how}")
    if is_small(lookup) and not is_small(df) and not fits_broadcast(lookup):
        # Size estimates after a join are far too high, and the actual size is cheap to get here.
        lookup = materialize(lookup, "lookup")
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    splits = estimate_hot_key_splits(df, keys, hot_key_rows(df.sparkSession))
    if not splits:
        return df.join(lookup, list(keys), how)
    df, lookup = _salt([df, lookup], 0, keys, splits, "_salt")
    return df.join(lookup, [*keys, "_salt"], how).drop("_salt")


def skew_join(
    dfs: Sequence[DataFrame],
    keys: Sequence[str],
    lookups: Sequence[DataFrame] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Inner-join several DataFrames on the same keys, handling skew in any of them.

    A key that is hot in several inputs is salted once for each, distributing its output pairs as
    well as its input rows. ``lookups`` are additional inputs known to have few rows per key, so
    they are not sampled. Each input is shuffled at most once: if ``partitions`` is set, all are
    co-partitioned into that many partitions, or the session's shuffle partition count if higher.
    The join keys must have the same types in all inputs.
    """
    rows_per_split = math.isqrt(hot_key_rows(dfs[0].sparkSession) * _PAIRS_PER_ROW)
    inputs, join_keys = [*dfs, *lookups], list(keys)
    for index, df in enumerate(dfs):
        if splits := estimate_hot_key_splits(df, keys, rows_per_split):
            join_keys.append(f"_salt_{index}")
            inputs = _salt(inputs, index, keys, splits, join_keys[-1])
    if partitions is not None:
        inputs = [
            df.hint("merge") for df in co_partition(inputs, join_keys, partitions)
        ]
    return reduce(lambda left, right: left.join(right, join_keys), inputs).drop(
        *join_keys[len(keys) :]
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, as a substitute for joining against duplicate rows.

    Counts must be positive. For large inputs, a row's copies are generated in bounded chunks
    across multiple tasks.
    """
    spark = df.sparkSession
    columns = [f"`{name}`" for name in df.columns if name != count_col]
    chunk_rows = hot_key_rows(spark)
    chunks = df.selectExpr(
        "*", f"explode(sequence(0L, `{count_col}` - 1, {chunk_rows})) AS _done"
    )
    if not is_small(df):
        with_partition_id = chunks.withColumn("_source", spark_partition_id())
        chunks = with_partition_id.repartition(
            shuffle_partitions(spark), "_source", "_done", *columns
        )
    explode_sql = f"explode(sequence(1L, least(`{count_col}` - _done, {chunk_rows})))"
    return chunks.selectExpr(*columns, explode_sql).selectExpr(*columns)


def co_partition(
    dfs: Sequence[DataFrame], keys: Sequence[str], partitions: int
) -> list[DataFrame]:
    """Hash-partition the inputs identically so later joins and groupings on ``keys`` avoid a shuffle.

    All rows for a key end up in one partition, so pre-aggregate or salt hot keys first.
    """
    return [df.repartition(partitions, *keys) for df in dfs]


def _salt(
    dfs: Sequence[DataFrame],
    skewed_idx: int,
    keys: Sequence[str],
    splits: dict[int, int],
    salt_col: str,
) -> list[DataFrame]:
    """Assign one salt to each row of ``dfs[skewed_idx]`` and replicate the other inputs per salt."""
    if len({tuple(df.schema[key].dataType for key in keys) for df in dfs}) > 1:
        raise ValueError(f"the keys {list(keys)} must have the same types on all sides")
    n_salts = _split_count_for_key(keys, splits)
    # Hashing the source partition id spreads duplicate rows. Unlike a random salt, this does not
    # depend on row order, so a retried task sends every row to the same partition as before.
    hash_cols = (
        name for name, data_type in dfs[skewed_idx].dtypes if data_type in _SALTED_TYPES
    )
    row_salt = pmod(xxhash64(spark_partition_id(), *hash_cols), n_salts).cast("int")
    all_salts = explode(sequence(lit(0), n_salts - 1))
    return [
        df.withColumn(salt_col, row_salt if i == skewed_idx else all_salts)
        for i, df in enumerate(dfs)
    ]


def _split_count_for_key(keys: Sequence[str], splits: dict[int, int]) -> Column:
    splits_by_hash = map_from_arrays(
        nested_literal(list(splits), "array<bigint>"),
        nested_literal(list(splits.values()), "array<int>"),
    )
    return coalesce(try_element_at(splits_by_hash, xxhash64(*keys)), lit(1))
