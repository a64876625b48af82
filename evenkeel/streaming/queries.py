"""Streaming queries that start from a fresh checkpoint and process all available table data."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.sources.tables import read_table
from evenkeel.streaming import deliveries, encounters, exams, laptops, metrics, text
from evenkeel.streaming.runtime import stream_table
from evenkeel.workspace import new_scratch_path


def stream_sender_text_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute text statistics per sender incrementally."""
    lines = stream_table(spark, tables, "text_lines")
    return text.track_senders(lines, new_scratch_path(spark, "sender-stats")).final()


def stream_sender_hourly_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Count lines, words and critical-word occurrences per sender and event-time hour."""
    lines = stream_table(spark, tables, "text_lines")
    return text.track_sender_hours(
        lines, new_scratch_path(spark, "sender-hours")
    ).final()


def stream_best_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the ten smallest readings, updating the result after each batch."""
    lines = stream_table(spark, tables, "metric_lines")
    return metrics.track_best(lines, new_scratch_path(spark, "best-metrics")).final()


def stream_exam_files_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest each exam line once, parsing it into typed values or quarantining it with a reason."""
    lines = stream_table(spark, tables, "exam_lines")
    return deliveries.load_lines(lines, new_scratch_path(spark, "exam-ingest")).final()


def stream_exam_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each candidate's verdict and latest email from the score and email streams."""
    scores = stream_table(spark, tables, "exam_scores")
    emails = stream_table(spark, tables, "exam_emails")
    return exams.track_verdicts(
        scores, emails, new_scratch_path(spark, "verdicts")
    ).final()


def stream_distinct_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Emit each distinct (candidate ID, score) pair exactly once."""
    scores = stream_table(spark, tables, "exam_scores")
    return exams.pass_on_new_scores(
        scores, new_scratch_path(spark, "distinct-scores")
    ).final()


def stream_similar_avg_price(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the average price of similar offers for each laptop in stock."""
    inventory = read_table(spark, tables, "laptops")
    offers = stream_table(spark, tables, "laptop_offers")
    return laptops.track_prices(
        inventory, offers, new_scratch_path(spark, "laptop-prices")
    ).final()


def stream_encounter_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize each person's encounters and compute the minimum distance per session."""
    readings = stream_table(spark, tables, "encounters")
    return encounters.track_sessions(
        readings, new_scratch_path(spark, "sessions")
    ).final()
