"""Streaming sessionization of encounter readings.

Spark's session windows need a watermark to emit changes, so they would drop late readings, and
they shuffle all of a person's readings to one task. Instead, readings are pre-aggregated into
slots: tumbling windows as long as the session gap. A slot never spans two sessions, and a person
has at most 48 half-hour slots per day regardless of how many readings they send.

The table is partitioned by a hash of the person ID and by the period in which a session starts.
Sessions longer than a day share a sentinel period, so a new reading can only affect sessions in
that period or the periods covering the preceding day. Each micro-batch prunes all other partitions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count_if,
    desc,
    every,
    explode,
    isnotnull,
    sequence,
    when,
)

from evenkeel.functions.columns import sql_expressions
from evenkeel.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    epoch_micros,
    period_index,
)
from evenkeel.operators.cogroup import union_by_name
from evenkeel.plans.encounters.distances import filter_valid_readings
from evenkeel.sources.keyed_table import DELETED, KeyedTable
from evenkeel.streaming.runtime import LiveTable, upsert_stream

GAP_MINUTES = 30
_KEYS = ["person_id", "started_at", "period"]
_SCHEMA = (
    "person_id string, started_at timestamp_ntz, ended_at timestamp_ntz, n_readings bigint, "
    "closest double, period bigint"
)
_MICROS_PER_DAY = 24 * MICROS_PER_HOUR
_MICROS_PER_PERIOD = 7 * _MICROS_PER_DAY
# Sentinel value below the period index of any valid timestamp.
_LONG_SESSION_PERIOD = -(10**9)


def track_sessions(
    encounters: DataFrame,
    folder: str,
    interval: str | None = None,
    gap_minutes: int = GAP_MINUTES,
    person_buckets: int = 8,
) -> LiveTable:
    """Maintain a table of per-person sessions, split at gaps longer than ``gap_minutes``.

    A late reading may extend a session backwards or merge two sessions, replacing the old rows.
    ``person_buckets`` must stay the same when a stream is resumed.
    """
    partition_by = (
        f"period * {person_buckets:d} + pmod(xxhash64(person_id), {person_buckets:d})"
    )

    def upsert_batch(table: KeyedTable, batch: DataFrame, version: int) -> None:
        slots = _aggregate_slot_spans(batch, gap_minutes).persist()
        try:
            # Safe to collect: at most one row per period and bucket.
            candidate_partitions = (
                _get_candidate_periods(slots, gap_minutes)
                .selectExpr(partition_by)
                .distinct()
            )
            candidate_sessions = table.read(
                {partition for (partition,) in candidate_partitions.collect()}
            )
            stored_sessions = candidate_sessions.join(
                slots.select("person_id").distinct(), "person_id", "semi"
            )
            spans = union_by_name([slots, stored_sessions]).withColumn(
                "is_stored", isnotnull("period")
            )
            table.upsert(_merge_sessions(spans, gap_minutes), version)
        finally:
            slots.unpersist()

    readings = filter_valid_readings(encounters).filter("seen_at IS NOT NULL")
    live_table = upsert_stream(
        readings, folder, _SCHEMA, _KEYS, interval, upsert_batch, partition_by
    )
    return LiveTable(live_table.query, lambda: live_table.read().drop("period"))


def _get_candidate_periods(slots: DataFrame, gap_minutes: int) -> DataFrame:
    """Return the ``(person_id, period)`` pairs that may hold sessions affected by each slot."""
    gap_micros = gap_minutes * MICROS_PER_MINUTE
    first_period = period_index(
        epoch_micros("started_at") - gap_micros - _MICROS_PER_DAY, _MICROS_PER_PERIOD
    )
    last_period = period_index(
        epoch_micros("ended_at") + gap_micros, _MICROS_PER_PERIOD
    )
    periods = array_append(sequence(first_period, last_period), _LONG_SESSION_PERIOD)
    return slots.select("person_id", explode(periods).alias("period"))


def _aggregate_slot_spans(readings: DataFrame, gap_minutes: int) -> DataFrame:
    slot = period_index(epoch_micros("seen_at"), gap_minutes * MICROS_PER_MINUTE)
    slot_spans = readings.groupBy("person_id", slot.alias("slot")).agg(
        *sql_expressions(
            "min(seen_at) AS started_at",
            "max(seen_at) AS ended_at",
            "count(*) AS n_readings",
            "min(approach_value) AS closest",
        )
    )
    return slot_spans.drop("slot")


def _merge_sessions(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge new spans with stored sessions and return the resulting upserts and tombstones."""
    person_window = Window.partitionBy("person_id").orderBy(
        "started_at", desc("is_stored")
    )
    max_previous_end = F.max("ended_at").over(
        person_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flags = spans.withColumn("reach", max_previous_end).selectExpr(
        "*",
        f"(started_at - reach <= INTERVAL {gap_minutes:d} MINUTES) IS NOT TRUE AS opens",
    )
    cumulative_window = person_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sessionized = with_start_flags.withColumn(
        "session_no", count_if("opens").over(cumulative_window)
    )

    session_window = Window.partitionBy("person_id", "session_no")
    merged = sessionized.withColumns(
        {
            "ended_at": F.max("ended_at").over(session_window),
            "n_readings": F.sum("n_readings").over(session_window),
            "closest": F.min("closest").over(session_window),
            "is_unchanged": every("is_stored").over(session_window),
        }
    )
    start_micros = epoch_micros("started_at")
    is_short = epoch_micros("ended_at") - start_micros <= _MICROS_PER_DAY
    target_period = when(
        is_short, period_index(start_micros, _MICROS_PER_PERIOD)
    ).otherwise(_LONG_SESSION_PERIOD)
    changed = merged.filter("NOT is_unchanged").withColumn(
        "due", when(col("opens"), target_period)
    )
    # Delete a stored row if it merges into another session or moves to the long-session period.
    actions_sql = "array((due AS place, false AS gone), (nullif(period, due) AS place, true AS gone))"
    change_records = changed.selectExpr("*", f"inline({actions_sql})").filter(
        "place IS NOT NULL"
    )
    return change_records.withColumns({"period": col("place"), DELETED: col("gone")})
