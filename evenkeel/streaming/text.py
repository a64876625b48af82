"""Text statistics over a stream of tagged lines."""

from pyspark.sql import DataFrame

from evenkeel.functions.times import hour_start
from evenkeel.plans.text import stats
from evenkeel.sources.lines import accepted
from evenkeel.sources.tagged import parse_tagged
from evenkeel.streaming.runtime import LiveTable, upsert_stream

_HOURLY_SCHEMA = "sender string, hour_start timestamp_ntz, n_lines bigint, n_words bigint, occurrences bigint"


def track_senders(
    lines: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain per-sender statistics. Each batch upserts only the senders it contains."""
    totals_df = stats.summarise(accepted(parse_tagged(lines)))
    schema = f"sender string, {stats.STATS_SCHEMA}"
    return upsert_stream(totals_df, folder, schema, ["sender"], interval)


def track_sender_hours(
    lines: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain counts per sender and ``sent_at`` hour. Late rows update their original hour."""
    keys = ["sender", "hour_start"]
    valid_df = accepted(parse_tagged(lines.filter("sent_at IS NOT NULL")))
    hourly_df = valid_df.withColumn("hour_start", hour_start("sent_at"))
    totals_df = stats.summarise(hourly_df, keys).drop("max_word_length")
    return upsert_stream(totals_df, folder, _HOURLY_SCHEMA, keys, interval)
