"""Deterministic range partitioning into contiguous slices of roughly equal size.

``repartitionByRange`` resamples on every execution, so two evaluations can assign the same row to
different partitions. Here the boundaries are sampled once and embedded in the plan as literals, so
a row's slice is a pure function of the row. The sample only affects how balanced the slices are.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    from_json,
    lit,
    rand,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from evenkeel.functions.columns import evaluate_once
from evenkeel.sizing import sample_fraction

_MAX_SLICES = 20_000
_MAX_SAMPLES = 500_000
_SAMPLES_PER_SLICE = 100
# Oversample so that enough rows remain when a DataFrame filters out much of its input.
_OVERSAMPLING = 4


@dataclass(frozen=True)
class Slices:
    """A partitioning into ``count`` ranges of ``(key hash, *order_by)``, ascending, nulls first.

    ``cut_keys`` holds the key hashes at the boundaries. Only these keys can span multiple slices.
    """

    count: int
    key_hash: Column
    position: Column
    cuts: Column
    cut_keys: frozenset[int]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        num_slices: int,
        samples_per_slice: int = _SAMPLES_PER_SLICE,
    ) -> "Slices":
        """Compute boundaries for up to ``num_slices`` slices from a bounded sample of ``df``."""
        sample_df = df.sample(
            cls.share_to_sample(df, num_slices, samples_per_slice), seed=1
        )
        return cls.of_sample(sample_df, keys, order_by, num_slices, samples_per_slice)

    @staticmethod
    def share_to_sample(
        df: DataFrame, num_slices: int, samples_per_slice: int = _SAMPLES_PER_SLICE
    ) -> float:
        """Return the sampling fraction needed to split ``df`` into ``num_slices`` slices."""
        return sample_fraction(
            df, _sample_size(num_slices, samples_per_slice) * _OVERSAMPLING
        )

    @classmethod
    def of_sample(
        cls,
        sample_df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        num_slices: int,
        samples_per_slice: int = _SAMPLES_PER_SLICE,
    ) -> "Slices":
        """Compute boundaries for up to ``num_slices`` slices from an existing sample."""
        num_slices = min(num_slices, _MAX_SLICES)
        key_hash = xxhash64(lit(0), *keys)
        sort_key = struct(key_hash.alias("_key"), *order_by)
        sampled_keys = sample_df.select(sort_key.alias("at"))
        capped_sample = sampled_keys.orderBy(rand(2)).limit(
            _sample_size(num_slices, samples_per_slice)
        )
        bounds_df = capped_sample.selectExpr(
            "sort_array(collect_list(at)) AS sorted"
        ).selectExpr(
            f"filter(sorted, (at, i) -> i > 0 AND i % ceil(size(sorted) / {num_slices}) = 0) AS cuts"
        )
        # Prepend a null so that boundary n is the lower bound of slice n.
        bounds_json, hashes = bounds_df.selectExpr(
            "to_json(array_prepend(cuts, NULL))", "cuts._key"
        ).first()

        # JSON truncates timestamps, which can reorder boundaries. Any ascending ones are valid.
        key_type = sampled_keys.schema["at"].dataType.toNullable()
        bounds = sort_array(from_json(lit(bounds_json), ArrayType(key_type)))
        return cls(
            len(hashes) + 1,
            key_hash,
            sort_key.cast(key_type),
            bounds,
            frozenset(hashes),
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the key hash ``_key`` and the index ``_slice``, found by unrolled binary search."""
        index_sql, steps = "0", []
        for bit in reversed(range((self.count - 1).bit_length())):
            candidate_sql = f"{index_sql} | {1 << bit}"
            condition_sql = f"get(_cuts, {candidate_sql}) <= _position"
            steps.append(
                f"if({condition_sql}, {candidate_sql}, {index_sql}) AS _step_{bit}"
            )
            index_sql = f"_step_{bit}"
        with_bounds = df.withColumns({"_position": self.position, "_cuts": self.cuts})
        with_steps = with_bounds.selectExpr("*", "_position._key", *steps)
        # Each step uses the previous one three times, so a pushed-down filter would grow exponentially.
        with_slice = evaluate_once(with_steps, _slice=expr(index_sql))
        return with_slice.select(*df.columns, "_key", "_slice")

    def of_cut_keys(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to keys that may span multiple slices and assign each row its slice."""
        hashes_sql = ", ".join(f"{key}L" for key in sorted(self.cut_keys))
        with_hash = df.withColumn("_key", self.key_hash)
        return self.assign(
            with_hash.filter(f"_key IN ({hashes_sql})" if hashes_sql else "false").drop(
                "_key"
            )
        )


def _sample_size(num_slices: int, samples_per_slice: int) -> int:
    return min(min(num_slices, _MAX_SLICES) * samples_per_slice, _MAX_SAMPLES)
