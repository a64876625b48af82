"""Per-person sorting and aggregation of distance readings, with CSV import and export.

Functions that sort readings require a ``row_id`` to break ties between duplicate rows, so that
even a single reading that makes up a third of the input is spread across many tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from evenkeel.functions.columns import sql_expressions
from evenkeel.functions.numbers import finite_or_null, is_finite
from evenkeel.operators.ordering import Running, WindowFrame, running
from evenkeel.operators.quantiles import ranked_median, with_ranks
from evenkeel.sources.csv_files import read_csv, write_csv

# Column names used in encounter CSV files.
CSV_HEADER = ("personId", "approachValue")
_DISTANCE_ORDER = ["approach_value", "row_id"]


def filter_valid_readings(encounters: DataFrame) -> DataFrame:
    """Keep rows with a person id and a finite distance, dropping negative ones (device errors)."""
    non_negative = encounters.filter("person_id IS NOT NULL AND approach_value >= 0")
    return non_negative.filter(is_finite("approach_value"))


def secondary_sort(encounters: DataFrame) -> DataFrame:
    """Sort readings by distance per person, adding ``place`` and the ``gap`` from the prior row."""
    readings = filter_valid_readings(encounters).select("person_id", *_DISTANCE_ORDER)
    aggregates = {
        "place": Running.count(),
        "previous": Running("max", "approach_value", WindowFrame.BEFORE),
    }
    return running(readings, ["person_id"], _DISTANCE_ORDER, aggregates).selectExpr(
        "person_id", "place", "approach_value", "approach_value - previous AS gap"
    )


def build_distance_profiles(encounters: DataFrame) -> DataFrame:
    """Compute each person's minimum, median and mean distance, and the mean of the ten smallest."""
    readings = filter_valid_readings(encounters).select("person_id", *_DISTANCE_ORDER)
    return (
        with_ranks(readings, ["person_id"], _DISTANCE_ORDER)
        .groupBy("person_id")
        .agg(
            *sql_expressions(
                "count(*) AS n_readings", "min(approach_value) AS closest"
            ),
            ranked_median("approach_value").alias("median_distance"),
            expr("avg(approach_value) AS avg_distance"),
            expr("avg(if(last_rank <= 10, approach_value, NULL)) AS avg_ten_closest"),
        )
    )


def write_encounters(encounters: DataFrame, path: str) -> None:
    """Overwrite the CSV files at ``path``. Non-finite distances are written as null."""
    output_df = encounters.select("person_id", finite_or_null("approach_value"))
    write_csv(output_df.toDF(*CSV_HEADER), path)


def read_encounters(spark: SparkSession, path: str) -> DataFrame:
    """Read person ids and distances from the CSV files at ``path``."""
    person_col, distance_col = CSV_HEADER
    raw_df = read_csv(spark, path, f"{person_col} string, {distance_col} double")
    return raw_df.toDF("person_id", "approach_value")
