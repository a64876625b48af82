"""Metric jobs on text files."""

from pyspark.sql import SparkSession

from evenkeel.operators.topk import bottom_k_per_partition
from evenkeel.plans.metrics import readings
from evenkeel.plans.report import Report
from evenkeel.sources.delimited import read_delimited
from evenkeel.sources.lines import (
    accepted,
    count_malformed_lines,
    require_no_malformed_lines,
)
from evenkeel.sources.tables import with_row_ids
from evenkeel.workspace import materialize


def best_metrics(
    spark: SparkSession,
    path: str,
    count: int = readings.DEFAULT_K,
    distinct: bool = False,
    strict: bool = False,
) -> Report:
    """Report the smallest readings in a metric file, or its smallest distinct values."""
    parsed = read_delimited(spark, path, readings.FIELDS)
    # Map malformed lines to null so one pass both counts them and keeps each partition's bottom k.
    values = parsed.selectExpr(
        "metric_name", "if(problem IS NULL, metric_value, NULL) AS value"
    )
    candidates = materialize(
        bottom_k_per_partition(values, "value", count, distinct), "contenders"
    )
    malformed_count = candidates.selectExpr("coalesce(sum(n_null), 0)").first()[0]
    if strict and malformed_count:
        require_no_malformed_lines(parsed)
    valid_readings = candidates.filter("n_null = 0").withColumnRenamed(
        "value", "metric_value"
    )
    select_best = readings.best_distinct if distinct else readings.best
    return Report(
        select_best(valid_readings, count),
        {"skipped lines": malformed_count},
        rows_to_show=count,
    )


def sort_metrics(
    spark: SparkSession, path: str, output: str, strict: bool = False
) -> Report:
    """Sort a metric file by value and name, writing part files that are ordered by filename."""
    parsed = with_row_ids(read_delimited(spark, path, readings.FIELDS), "line_id")
    malformed_count = count_malformed_lines(parsed, strict)
    sorted_readings = readings.ascending(accepted(parsed))
    readings.write_metric_file(sorted_readings, output)
    return Report(sorted_readings, {"skipped lines": malformed_count})
