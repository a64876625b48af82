"""Bounded, deterministic stratified sampling of labelled rows for training classifiers."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, least, lit, pmod, try_element_at, xxhash64

from evenkeel.functions.columns import nested_literal
from evenkeel.operators.topk import bottom_k_per_key

_HASH_RANGE = 1 << 40
# Oversample so the quota is still met despite sampling variance and duplicate rows.
_OVERSAMPLING = 2
_VALUES_PER_PARTITION = 500


def sample_per_label(
    df: DataFrame, value_column: str, label_counts: Mapping[object, int], quota: int
) -> DataFrame:
    """Sample up to ``quota`` distinct values for each ``label``.

    ``label_counts`` maps each label to its row count; other labels are excluded. Rows are sampled
    by content hash before any shuffle, so the result is independent of partitioning. A large quota
    is split across hash buckets, and ``place`` is each value's 1-based rank within its bucket.
    """
    max_buckets = math.ceil(quota / _VALUES_PER_PARTITION)
    counts_map = nested_literal(
        {str(label): n for label, n in label_counts.items()}, "map<string, double>"
    )
    n_rows = try_element_at(counts_map, col("label").cast("string"))
    hash_fraction = pmod(xxhash64("*"), lit(_HASH_RANGE)) / _HASH_RANGE
    sampled = (
        df.filter(hash_fraction * n_rows < _OVERSAMPLING * quota)
        .select("label", value_column)
        .distinct()
    )
    n_buckets = least(ceil(n_rows * max_buckets / quota), lit(max_buckets))
    bucketed = sampled.withColumn("part", pmod(xxhash64(value_column), n_buckets))
    sort_keys = [xxhash64(value_column), value_column]
    return bottom_k_per_key(
        bucketed, ["label", "part"], sort_keys, quota // max_buckets
    ).drop("part")
