"""Encounter queries over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.plans.encounters import distances
from evenkeel.sources.tables import read_table, with_file_position_hash, write_table
from evenkeel.workspace import new_scratch_path


def _read_encounters_table(spark: SparkSession, tables: str) -> DataFrame:
    return with_file_position_hash(read_table(spark, tables, "encounters"), "row_id")


def encounters_secondary_sort(spark: SparkSession, tables: str) -> DataFrame:
    """Write readings grouped by person and sorted by ascending distance, then read them back."""
    sorted_df = distances.secondary_sort(_read_encounters_table(spark, tables))
    return write_table(sorted_df, new_scratch_path(spark, "sorted-encounters"))


def encounter_distance_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return distance statistics for each person."""
    return distances.build_distance_profiles(_read_encounters_table(spark, tables))


def export_encounters_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Write the readings as CSV with a header and read them back unchanged."""
    path = new_scratch_path(spark, "encounters-csv")
    distances.write_encounters(read_table(spark, tables, "encounters"), path)
    return distances.read_encounters(spark, path)
