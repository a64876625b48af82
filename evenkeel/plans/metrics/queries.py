"""Metric queries over a directory of tables.

``metric_lines`` holds the lines of a metric file. The entry point in ``jobs`` runs the same logic
on the file itself, prints the result, counts the skipped lines and has a strict mode.
"""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.operators.topk import bottom_k, bottom_k_distinct
from evenkeel.plans.metrics import readings
from evenkeel.sources.delimited import read_delimited
from evenkeel.sources.lines import accepted
from evenkeel.sources.tables import read_table
from evenkeel.workspace import new_scratch_path


def _read_parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.parse_metric_lines(read_table(spark, tables_dir, "metric_lines"))


def _load_valid_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accepted(_read_parsed_lines(spark, tables_dir))


def parsed_metric_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each line's successfully parsed fields and any parse error."""
    return _read_parsed_lines(spark, tables_dir).drop("line")


def best_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten smallest readings."""
    return readings.best(_load_valid_readings(spark, tables_dir))


def best_distinct_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten smallest distinct values, each with one metric name."""
    return readings.best_distinct(_load_valid_readings(spark, tables_dir))


def best_metric_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the lines with the ten smallest readings, breaking ties by lowest ``line_id``."""
    return bottom_k(
        _load_valid_readings(spark, tables_dir),
        ["metric_value", "line_id"],
        readings.DEFAULT_K,
    )


def first_lines_of_best_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the line on which each of the ten smallest distinct values first appears."""
    return bottom_k_distinct(
        _load_valid_readings(spark, tables_dir), "metric_value", readings.DEFAULT_K
    )


def best_metric_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten metric names with the lowest minimum values."""
    return readings.bottom_k_names(_load_valid_readings(spark, tables_dir))


def best_metrics_per_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten smallest readings per metric name."""
    return readings.bottom_k_per_name(_load_valid_readings(spark, tables_dir))


def metrics_ascending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all readings in ascending order of value."""
    return readings.ascending(_load_valid_readings(spark, tables_dir))


def metrics_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all readings as sorted text files and return them with their global rank.

    LF is the only line terminator in these files, so carriage returns in names are preserved.
    """
    ranked = readings.rank_readings(_load_valid_readings(spark, tables_dir))
    readings.write_metric_file(
        ranked, new_scratch_path(spark, "sorted-metrics"), line_breaks="\n"
    )
    return ranked


def export_clean_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a metric file without malformed lines or extra fields, and read it back."""
    path = new_scratch_path(spark, "clean-metrics")
    readings.write_metric_file(_load_valid_readings(spark, tables_dir), path)
    return accepted(read_delimited(spark, path, readings.FIELDS))


def metric_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the exact percentiles of all values."""
    return readings.compute_percentiles(_load_valid_readings(spark, tables_dir))


def approx_metric_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the percentiles of all values in a single pass."""
    return readings.estimate_percentiles(_load_valid_readings(spark, tables_dir))


def similar_metric_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find pairs of readings with the same metric name and values within 0.1 of each other."""
    return readings.find_similar_pairs(_load_valid_readings(spark, tables_dir))
