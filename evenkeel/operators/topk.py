"""Bottom-k selection, globally or per key, without sorting or shuffling the whole input."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    isnotnull,
    sort_array,
    spark_partition_id,
    struct,
)

from evenkeel.functions.columns import ColumnOrName
from evenkeel.sizing import (
    fits_broadcast,
    hot_key_rows,
    is_small,
    sample_fraction,
    task_count,
)
from evenkeel.workspace import materialize


def bottom_k(df: DataFrame, order_by: Sequence[str], k: int) -> DataFrame:
    """Return the ``k`` smallest rows by ``order_by``, with a 1-based row number in ``place``.

    Duplicate rows are numbered separately, and the remaining columns break ties. Each task keeps
    only its own ``k`` smallest rows.
    """
    _require_positive(k)
    sort_columns = [*order_by, *(name for name in df.columns if name not in order_by)]
    smallest = df.orderBy(*sort_columns).limit(k)
    collected = smallest.agg(
        sort_array(collect_list(struct(*sort_columns))).alias("rows")
    )
    return collected.selectExpr("posexplode(rows)").selectExpr(
        "pos + 1 AS place", *(f"col.`{name}`" for name in df.columns)
    )


def bottom_k_distinct(df: DataFrame, value_col: str, k: int) -> DataFrame:
    """Return the smallest row for each of the ``k`` smallest distinct non-null numeric values."""
    candidates = bottom_k_per_partition(
        df.filter(isnotnull(value_col)), value_col, k, distinct=True
    )
    smallest = candidates.groupBy(value_col).agg(
        F.min(struct(*df.columns)).alias("_row")
    )
    return bottom_k(smallest.select("_row.*"), [value_col], k)


def bottom_k_per_partition(
    df: DataFrame, value_col: str, k: int, distinct: bool
) -> DataFrame:
    """Return each partition's ``k`` smallest rows, only the smallest per value if ``distinct``.

    Rows are sorted by the numeric ``value_col`` and then the other columns, so input order has no
    effect. A partition with null values emits an extra all-null row with their count in ``n_null``.
    """
    _require_positive(k)
    tie_breakers = [(name, "ascending") for name in df.columns if name != value_col]

    def take_bottom_k(table: pa.Table) -> pa.Table:
        if tie_breakers:
            table = table.sort_by(tie_breakers, null_placement="at_start")
        values = table[value_col].to_numpy()
        if distinct:
            return table.take(np.unique(values, return_index=True)[1][:k])
        return table.take(np.argsort(values, kind="stable")[:k])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_null = [], 0
        for batch in batches:
            n_null += batch[value_col].null_count
            table = pa.concat_tables(
                [*buffer, pa.table(batch.filter(batch[value_col].is_valid()))]
            )
            values = table[value_col].to_numpy()
            threshold = np.unique(values)[:k][-1:]
            buffer = [take_bottom_k(table.filter(~(values > threshold)))]
        for table in buffer:
            null_indices = [None] if n_null else []
            result = table.take(
                pa.array([*range(len(table)), *null_indices], pa.int64())
            )
            null_counts = pa.array(
                [0] * len(table) + [n_null] * len(null_indices), pa.int64()
            )
            yield from result.append_column("n_null", null_counts).to_batches()

    return df.mapInArrow(
        process_partition, df.schema.toNullable().add("n_null", "long")
    )


def bottom_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key by ``order_by``, with a 1-based row number in ``place``.

    Spark also applies row number filters before the shuffle, so a hot key receives at most ``k``
    rows per task. If ``k`` exceeds ``windowGroupLimitThreshold``, an extra step applies that limit.
    """
    _require_positive(k)

    def take_bottom_k(input_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_keys).orderBy(*order_by)
        )
        return input_df.withColumn("place", row_number).filter(f"place <= {k:d}")

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn("_source", spark_partition_id())
        df = take_bottom_k(with_partition_id, [*keys, "_source"]).drop(
            "_source", "place"
        )
    return take_bottom_k(df, keys)


def prefilter_bottom_k_per_key(
    df: DataFrame, keys: Sequence[str], value_col: str, k: int
) -> DataFrame:
    """Drop rows that cannot be among their key's ``k`` smallest by ``value_col``.

    :func:`bottom_k_per_key` sorts every partition. When ``df`` is cheap to scan twice, this avoids
    most of that sort by using each key's ``k``-th smallest sampled value as an upper bound.
    """
    if is_small(df):
        return df
    fraction = sample_fraction(df, hot_key_rows(df.sparkSession) * task_count(df) // 2)
    sample_df = df.selectExpr(*keys, f"`{value_col}` AS _bound").sample(
        fraction, seed=1
    )
    kth_values = (
        bottom_k_per_key(sample_df, keys, ["_bound"], k)
        .filter(f"place = {k:d}")
        .drop("place")
    )
    bounds = materialize(kth_values, "contender-bounds")
    if not fits_broadcast(bounds):
        return df
    with_bounds = df.join(broadcast(bounds), list(keys), "left")
    return with_bounds.filter(f"(`{value_col}` > _bound) IS NOT TRUE").select(
        *df.columns
    )


def _require_positive(k: int) -> None:
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
