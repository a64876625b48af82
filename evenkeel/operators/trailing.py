"""Event counts and sums over each probe row's trailing window, without joining probes to events.

Times are integers, and each window covers the interval ``(time - length, time]``.
Each probe produces one or more rows of partial ``n`` and ``total`` values that the caller must
sum, or no rows if its window is empty.
"""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    pmod,
    shiftleft,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from evenkeel.functions.times import period_index
from evenkeel.operators.aggregates import value_counts
from evenkeel.operators.band import BLOCK_COLUMNS, Band
from evenkeel.operators.cogroup import union_by_name
from evenkeel.operators.joins import lookup_join
from evenkeel.operators.slices import Slices
from evenkeel.sizing import is_small_cross_join, task_count
from evenkeel.sources.tables import with_row_ids
from evenkeel.workspace import materialize

_BATCHES_PER_CHUNK = 32
_SAMPLING_RANGE = 1 << 40
# The row hash _turn acts as a salt, so distinct rows at a hot timestamp can be split across slices.
_ORDER_COLUMNS = ["_at", "_turn"]


def trailing_totals(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    amount: str,
    length: int,
) -> DataFrame:
    """Compute window totals over the events matching each probe's ``keys``, which must be non-null.

    Time is bucketed into periods of the window length, so a window is a suffix of one period plus
    a prefix of the next. Both parts are running sums. Nothing is subtracted, so a very large
    amount outside a window cannot cause precision loss in the window's total.

    Rows are sorted by their offset within the period, which co-locates both ends of a window.
    Events are shuffled once and never materialized. Each bounded chunk of sorted rows computes
    sums for its own probes and emits carry totals only for periods that continue in other chunks.
    """
    timeline = _timeline(probes, events, keys, time, amount, length)
    slices = Slices.fit(timeline, [], _ORDER_COLUMNS, task_count(timeline))
    return _window_totals(timeline, slices, keys, length)


def _time_bits(length: int) -> int:
    return length.bit_length() + 1


def _timeline(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    amount: str,
    length: int,
) -> DataFrame:
    """Union probes and events, adding ``_period`` and the columns in ``_ORDER_COLUMNS``.

    Spark sorts fastest on a single numeric key, so ``_at`` packs, from high to low bits: the key
    hash, the offset within the period, and a flag that sorts events before probes at the same time.
    """
    salt_sql = "hash(*) AS _turn"
    tagged_probes = probes.selectExpr("*", salt_sql, "1 AS _is_probe")
    tagged_events = events.selectExpr(
        *keys, time, salt_sql, "0 AS _is_probe", f"`{amount}` AS _amount"
    )
    hash_prefix = shiftleft(xxhash64(lit(0), *keys), _time_bits(length))
    sort_key = hash_prefix + 2 * pmod(time, lit(length)) + col("_is_probe")
    new_columns = {"_period": period_index(col(time), length), "_at": sort_key}
    return (
        union_by_name([tagged_probes, tagged_events])
        .withColumns(new_columns)
        .drop(time, "_is_probe")
    )


def _window_totals(
    timeline: DataFrame, slices: Slices, keys: Sequence[str], length: int
) -> DataFrame:
    group_keys = [*keys, "_period"]
    partitioned = (
        slices.assign(timeline)
        .drop("_key", "_turn")
        .repartitionById(slices.count, "_slice")
    )
    sorted_df = partitioned.sortWithinPartitions("_at")
    local_sums = materialize(
        _sums_within_chunks(sorted_df, group_keys, _time_bits(length)), "window-parts"
    )
    carry_sums = materialize(
        _sums_across_chunks(local_sums.where("_is_edge"), keys), "window-carries"
    )
    joined = lookup_join(
        local_sums.where("NOT _is_edge"), carry_sums, [*group_keys, "_chunk"], "left"
    )
    return joined.selectExpr(
        *(
            f"`{name}`"
            for name in timeline.drop(*_ORDER_COLUMNS, "_period", "_amount").columns
        ),
        "n + coalesce(_n_beyond, 0) AS n",
        "total + coalesce(_total_beyond, 0) AS total",
    ).where("n > 0")


def _sums_within_chunks(
    sorted_df: DataFrame, group_keys: Sequence[str], time_bits: int
) -> DataFrame:
    """Return chunk-local probe sums, plus an edge row per group of the first and last key hash.

    A probe's sums cover earlier events in its own period and later offsets in the previous period.
    """
    computed_schema = StructType.fromDDL(
        "_chunk bigint, _is_edge boolean, n bigint, total double"
    )
    passthrough_schema = sorted_df.drop("_amount", "_slice", "_at").schema.toNullable()

    def get_group_ids(keys_pdf: pd.DataFrame) -> np.ndarray:
        return (
            keys_pdf.groupby(group_keys, sort=False, dropna=False).ngroup().to_numpy()
        )

    def aggregate_chunk(chunk: pa.Table, chunk_index: int) -> pa.Table:
        sort_keys = chunk["_at"].to_numpy()
        keys_pdf = chunk.select(group_keys).to_pandas()
        key_hashes = sort_keys >> time_bits
        is_probe = sort_keys & 1
        end_group_ids = get_group_ids(keys_pdf)
        start_group_ids = get_group_ids(
            keys_pdf.assign(_period=keys_pdf["_period"] - is_probe)
        )
        amounts = chunk["_amount"].to_pandas()
        values = pd.DataFrame(
            {"n": amounts.notna(), "total": amounts.fillna(0)}, dtype=float
        )
        prefix_sums = values.groupby(end_group_ids).cumsum().to_numpy()
        suffix_sums = (
            values[::-1].groupby(start_group_ids[::-1]).cumsum().to_numpy()[::-1]
        )

        probe_idx = np.flatnonzero(is_probe)
        boundary_idx = np.flatnonzero(
            (key_hashes == key_hashes[0]) | (key_hashes == key_hashes[-1])
        )[::-1]
        edge_idx = boundary_idx[
            np.unique(end_group_ids[boundary_idx], return_index=True)[1]
        ]
        output_idx = np.append(probe_idx, edge_idx)
        n, total = np.vstack(
            [prefix_sums[probe_idx] + suffix_sums[probe_idx], prefix_sums[edge_idx]]
        ).T
        chunk_id = np.full(
            len(output_idx), chunk["_slice"][0].as_py() << 32 | chunk_index
        )
        computed = [
            chunk_id,
            np.arange(len(output_idx)) >= len(probe_idx),
            n.astype(np.int64),
            total,
        ]
        passthrough = chunk.select(passthrough_schema.names).take(output_idx).columns
        return pa.table(
            [*passthrough, *computed],
            names=[*passthrough_schema.names, *computed_schema.names],
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk_index, chunk_batches in enumerate(
            batched(batches, _BATCHES_PER_CHUNK)
        ):
            yield from aggregate_chunk(
                pa.Table.from_batches(chunk_batches), chunk_index
            ).to_batches()

    return sorted_df.mapInArrow(
        process_partition, StructType([*passthrough_schema, *computed_schema])
    )


def _sums_across_chunks(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the window sums that other chunks contribute to each period and chunk's probes."""
    group_keys = [*keys, "_period", "_chunk"]
    # Events contribute to probes in both their own period and the next.
    exploded = edges.selectExpr("*", "explode(array(0, 1)) AS _ahead")
    grouped = exploded.withColumn("_period", expr("_period + _ahead")).groupBy(
        *group_keys
    )
    chunk_totals = grouped.agg(
        *(
            expr(f"sum(if(_ahead = {offset}, {name}, 0)) AS {name}_{offset}")
            for name in ("n", "total")
            for offset in (0, 1)
        )
    )
    window = Window.partitionBy(*keys, "_period").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def sum_other_chunks(name: str) -> Column:
        preceding = F.sum(f"{name}_0").over(window.orderBy("_chunk"))
        following = F.sum(f"{name}_1").over(window.orderBy(desc("_chunk")))
        return (zeroifnull(preceding) + zeroifnull(following)).alias(f"_{name}_beyond")

    return chunk_totals.select(
        *group_keys, sum_other_chunks("n"), sum_other_chunks("total")
    )


def trailing_band_totals(
    probes: DataFrame,
    events: DataFrame,
    band: Band,
    *,
    value: str,
    time: str,
    amount: str,
    length: int,
) -> DataFrame:
    """Compute window totals over the events matching each probe's keys with ``value`` in its band.

    The probes for a value and each block of events in their band must share a timeline. Either the
    probes are replicated to the block's timeline or the events to the probes' timeline, whichever
    moves fewer rows for that pair. This avoids replicating many probes for every rare value in
    their band, or many events for every rare probe.

    The events are scanned twice: once to count and sample them, and once to sum them.
    """
    point_keys = [*band.keys, value]
    block_keys = [*band.keys, *BLOCK_COLUMNS]

    def merge_counts(counts: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        return counts.groupBy(*group_keys).agg(expr("sum(n_events) AS n_events"))

    all_times = union_by_name([probes.select(time), events.select(time)])
    num_tasks = task_count(all_times)
    fraction = Slices.share_to_sample(all_times, num_tasks)
    partial_counts = materialize(
        _count_and_sample_events(events, point_keys, time, fraction), "event-counts"
    )
    event_counts = merge_counts(partial_counts, point_keys)
    if not is_small_cross_join(probes, events):
        band = band.refined_for(event_counts, value)
    # Identify each timeline by its block or point id, which sorts faster than the composite key.
    blocks = with_row_ids(
        band.summarise_blocks(event_counts, value, merge_counts), "_block_id"
    )
    points = with_row_ids(value_counts(probes, point_keys, "n_probes"), "_point_id")
    timeline_sql = "if(n_events < 2 * n_probes, -1 - _point_id, _block_id) AS _timeline"
    pairs = band.join_blocks(points, value, blocks).selectExpr(
        *block_keys, f"`{value}`", timeline_sql
    )
    routes = materialize(pairs, "timeline-routes")

    def assign_timelines(df: DataFrame, join_keys: list[str]) -> DataFrame:
        return lookup_join(
            df, routes.select(*join_keys, "_timeline").distinct(), join_keys
        ).drop(*join_keys)

    def build_timelines(probes_df: DataFrame, events_df: DataFrame) -> DataFrame:
        routed_probes = assign_timelines(probes_df, point_keys)
        routed_events = assign_timelines(band.into_blocks(events_df, value), block_keys)
        return _timeline(
            routed_probes, routed_events, ["_timeline"], time, amount, length
        )

    sampled_events = partial_counts.where("_lot IS NOT NULL").withColumn(
        amount, lit(0.0)
    )
    slices = Slices.of_sample(
        build_timelines(probes.sample(fraction, seed=1), sampled_events),
        [],
        _ORDER_COLUMNS,
        num_tasks,
    )
    totals = _window_totals(
        build_timelines(probes, events), slices, ["_timeline"], length
    )
    return totals.drop("_timeline")


def _count_and_sample_events(
    events: DataFrame, point_keys: Sequence[str], time: str, fraction: float
) -> DataFrame:
    """Return partial ``n_events`` counts per point. Only sampled events keep ``_lot`` and time."""
    hashed = events.selectExpr(
        *point_keys, time, f"pmod(xxhash64(*), {_SAMPLING_RANGE}) AS _lot"
    )
    is_sampled = col("_lot") < fraction * _SAMPLING_RANGE
    masked = hashed.withColumns(
        {name: when(is_sampled, col(name)) for name in (time, "_lot")}
    )
    return value_counts(masked, masked.columns, "n_events")
