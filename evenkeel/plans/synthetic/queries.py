"""Generate synthetic versions of the tables in a directory, each sized to match its source.

The entry points in ``jobs`` take the sizes, the seed and the output path as arguments instead.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from evenkeel.plans.encounters.distances import write_encounters
from evenkeel.plans.exams.files import write_exam_files
from evenkeel.plans.exams.rules import ALLOWED_ATTEMPTS
from evenkeel.plans.metrics.readings import write_metric_file
from evenkeel.plans.synthetic import tables as synthetic
from evenkeel.plans.synthetic.filler_text import generate_filler_lines
from evenkeel.sources.lines import write_lines
from evenkeel.sources.tables import read_table
from evenkeel.workspace import new_scratch_path

_READINGS_PER_PERSON = 40
_HOT_PERSON_FRACTION = 0.1
_WORDS_PER_LINE = 20
_NUM_SENDERS = 200


def _generate_matching_size(
    table: DataFrame, generate: Callable[[int], DataFrame]
) -> DataFrame:
    """Call ``generate`` with the row count of ``table``.

    Generators reject a size of 0, so for an empty table use size 1 and filter out all rows.
    """
    n_rows = table.count()
    return generate(n_rows) if n_rows else generate(1).filter("false")


def _generate_metrics(spark: SparkSession, tables: str, limit: float) -> DataFrame:
    source_df = read_table(spark, tables, "metric_lines")
    return _generate_matching_size(
        source_df, lambda n: synthetic.metrics(spark, n, limit)
    )


def _candidates(spark: SparkSession, tables: str) -> DataFrame:
    source_df = read_table(spark, tables, "candidates")
    return _generate_matching_size(
        source_df,
        lambda n: synthetic.generate_exam_candidates(spark, n, ALLOWED_ATTEMPTS),
    )


def _generate_laptops(spark: SparkSession, tables: str, uniform: bool) -> DataFrame:
    catalog = read_table(spark, tables, "laptop_models")
    source_df = read_table(spark, tables, "laptops")
    return _generate_matching_size(
        source_df, lambda n: synthetic.laptops(catalog, n, uniform)
    )


def _generate_offers(spark: SparkSession, tables: str, uniform: bool) -> DataFrame:
    catalog = read_table(spark, tables, "laptop_models")
    source_df = read_table(spark, tables, "laptop_offers")
    return _generate_matching_size(
        source_df, lambda n: synthetic.laptop_offers(catalog, n, uniform)
    )


def _generate_encounters(spark: SparkSession, tables: str, skew: float) -> DataFrame:
    def generate(n_rows: int) -> DataFrame:
        n_persons = math.ceil(n_rows / _READINGS_PER_PERSON)
        return synthetic.encounters(spark, n_persons, _READINGS_PER_PERSON, skew)

    return _generate_matching_size(read_table(spark, tables, "encounters"), generate)


def _text(spark: SparkSession, tables: str, senders: int) -> DataFrame:
    words = read_table(spark, tables, "word_list")
    source_df = read_table(spark, tables, "text_lines")
    return _generate_matching_size(
        source_df,
        lambda n: generate_filler_lines(words, n * _WORDS_PER_LINE, n, senders),
    )


def generate_random_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Generate uniform random numbers and strings, matching the row count of ``metric_lines``."""
    source_df = read_table(spark, tables, "metric_lines")
    return _generate_matching_size(
        source_df, lambda n: synthetic.generate_random_table(spark, n)
    )


def generate_metric_file(spark: SparkSession, tables: str) -> DataFrame:
    """Write a metric file with values below one million and return its rows."""
    df = _generate_metrics(spark, tables, synthetic.METRIC_LIMIT)
    write_metric_file(df, new_scratch_path(spark, "generated-metrics"))
    return df


def generate_unit_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Generate metrics with values in ``[0, 1)``."""
    return _generate_metrics(spark, tables, 1.0)


def generate_exam_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write matching id, email and score files and return the candidates."""
    df = _candidates(spark, tables)
    write_exam_files(
        synthetic.candidates_to_exam_tables(df),
        new_scratch_path(spark, "generated-exam"),
    )
    return df


def generate_exam_attempts(spark: SparkSession, tables: str) -> DataFrame:
    """Generate a denormalized exam table with one row per candidate and distinct score."""
    candidates = _candidates(spark, tables)
    return candidates.selectExpr("* EXCEPT (scores)", "explode_outer(scores) AS score")


def generate_laptops(spark: SparkSession, tables: str) -> DataFrame:
    """Generate skewed laptop data in which one model accounts for over half the rows."""
    return _generate_laptops(spark, tables, uniform=False)


def generate_uniform_laptops(spark: SparkSession, tables: str) -> DataFrame:
    """Generate laptops with uniformly distributed models, as a baseline for skew tests."""
    return _generate_laptops(spark, tables, uniform=True)


def generate_laptop_offers(spark: SparkSession, tables: str) -> DataFrame:
    """Generate skewed offer data in which one model accounts for over half the rows."""
    return _generate_offers(spark, tables, uniform=False)


def generate_uniform_laptop_offers(spark: SparkSession, tables: str) -> DataFrame:
    """Generate offers with uniformly distributed models, as a baseline for skew tests."""
    return _generate_offers(spark, tables, uniform=True)


def generate_skewed_models(spark: SparkSession, tables: str) -> DataFrame:
    """Return only the row numbers and skewed join keys of the generated laptops."""
    return _generate_laptops(spark, tables, uniform=False).select(
        "row_no", "make", "model"
    )


def generate_encounters_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Write an encounter file in which one person has a tenth of the rows, and return all rows."""
    df = _generate_encounters(spark, tables, _HOT_PERSON_FRACTION)
    write_encounters(df, new_scratch_path(spark, "generated-encounters"))
    return df


def generate_uniform_encounters(spark: SparkSession, tables: str) -> DataFrame:
    """Generate encounters with uniformly distributed person ids, as a baseline for skew tests."""
    return _generate_encounters(spark, tables, 0.0)


def generate_tagged_text(spark: SparkSession, tables: str) -> DataFrame:
    """Write filler text from 200 senders and return its lines."""
    df = _text(spark, tables, _NUM_SENDERS)
    write_lines(df, new_scratch_path(spark, "generated-text"))
    return df


def generate_plain_text(spark: SparkSession, tables: str) -> DataFrame:
    """Generate filler text without sender tags."""
    return _text(spark, tables, 0)
