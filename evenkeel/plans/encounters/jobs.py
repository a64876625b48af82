"""Encounter jobs that read or write CSV files."""

from pyspark.sql import SparkSession

from evenkeel.plans.encounters import distances
from evenkeel.plans.report import Report
from evenkeel.sources.tables import read_table, with_row_ids, write_table


def sort_encounters(spark: SparkSession, path: str, output: str) -> Report:
    """Write the readings from a CSV file grouped by person and sorted by ascending distance."""
    encounters = with_row_ids(distances.read_encounters(spark, path), "row_id")
    result_df = write_table(distances.secondary_sort(encounters), output)
    return Report(result_df, {"readings": result_df.count()})


def export_encounters(spark: SparkSession, tables: str, output: str) -> Report:
    """Export person ids and distances from the encounters table as CSV with a header."""
    distances.write_encounters(read_table(spark, tables, "encounters"), output)
    return Report(distances.read_encounters(spark, output))
