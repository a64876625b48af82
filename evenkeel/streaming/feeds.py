"""Registry of named streaming feeds that read from a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.sources.tables import read_table
from evenkeel.streaming import deliveries, encounters, exams, laptops, metrics, text
from evenkeel.streaming.runtime import LiveTable, stream_table

# Feed name -> (start function, input table names).
FEEDS = {
    "sender-stats": (text.track_senders, ["text_lines"]),
    "sender-hours": (text.track_sender_hours, ["text_lines"]),
    "best-metrics": (metrics.track_best, ["metric_lines"]),
    "exam-ingest": (deliveries.load_lines, ["exam_lines"]),
    "verdicts": (exams.track_verdicts, ["exam_scores", "exam_emails"]),
    "distinct-scores": (exams.pass_on_new_scores, ["exam_scores"]),
    "laptop-prices": (laptops.track_prices, ["laptops", "laptop_offers"]),
    "encounter-sessions": (encounters.track_sessions, ["encounters"]),
}
_STATIC_TABLES = {"laptops"}


def start_feed(
    spark: SparkSession,
    feed: str,
    tables: str,
    folder: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> LiveTable:
    """Start or resume one of ``FEEDS``, reading files as they arrive under ``tables``."""
    if feed not in FEEDS:
        raise ValueError(f"unknown feed {feed!r}; choose from {', '.join(FEEDS)}")

    def read_source(table_name: str) -> DataFrame:
        if table_name in _STATIC_TABLES:
            return read_table(spark, tables, table_name)
        return stream_table(spark, tables, table_name, files_per_batch)

    start_stream, table_names = FEEDS[feed]
    return start_stream(*map(read_source, table_names), folder, interval)
