"""Streaming jobs. Without a trigger interval, each stops after processing all available data."""

from pyspark.sql import SparkSession

from evenkeel.plans.report import Report
from evenkeel.streaming import deliveries, metrics, text
from evenkeel.streaming.feeds import start_feed
from evenkeel.streaming.runtime import stream_lines


def stream(
    spark: SparkSession,
    feed: str,
    tables: str,
    folder: str,
    interval: str = "",
    files_per_batch: int = 0,
) -> Report:
    """Start or resume a feed that reads incoming Parquet files from a directory of tables.

    The feeds are sender-stats, sender-hours, best-metrics, exam-ingest, verdicts, distinct-scores,
    laptop-prices and encounter-sessions. The trigger interval is a duration such as '1 minute'.
    """
    result_df = start_feed(
        spark, feed, tables, folder, interval, files_per_batch
    ).final()
    return Report(result_df, rows_to_show=20)


def watch_text(
    spark: SparkSession, arrivals: str, folder: str, interval: str = ""
) -> Report:
    """Start or resume computing per-sender statistics from incoming tagged text files."""
    result_df = text.track_senders(
        stream_lines(spark, arrivals), folder, interval
    ).final()
    return Report(result_df, rows_to_show=20)


def watch_metrics(
    spark: SparkSession, arrivals: str, folder: str, interval: str = ""
) -> Report:
    """Start or resume tracking the smallest readings in incoming metric files."""
    result_df = metrics.track_best(
        stream_lines(spark, arrivals), folder, interval
    ).final()
    return Report(result_df.orderBy("place"), rows_to_show=20)


def watch_exam_files(
    spark: SparkSession, arrivals: str, folder: str, interval: str = ""
) -> Report:
    """Start or resume ingesting exam files, with one subdirectory per delivery."""
    lines = deliveries.stream_deliveries(spark, arrivals)
    result_df = deliveries.load_lines(lines, folder, interval).final()
    return Report(
        result_df, dict(sorted(result_df.groupBy("destination").count().collect()))
    )
