"""Jobs that write load-test data of a configurable size."""

from pyspark.sql import SparkSession

from evenkeel.plans.encounters.distances import write_encounters
from evenkeel.plans.exams.files import write_exam_files
from evenkeel.plans.metrics.readings import write_metric_file
from evenkeel.plans.report import Report
from evenkeel.plans.synthetic import tables as synthetic
from evenkeel.plans.synthetic.filler_text import generate_filler_lines
from evenkeel.plans.synthetic.tables import DEFAULT_SEED
from evenkeel.sources.lines import read_lines, write_lines
from evenkeel.sources.tables import read_parquet, write_table


def generate_exam_files(
    spark: SparkSession,
    folder: str,
    candidates: int,
    attempts: int,
    seed: int = DEFAULT_SEED,
) -> Report:
    """Write matching id, email and score files to a directory."""
    df = synthetic.generate_exam_candidates(spark, candidates, attempts, seed)
    write_exam_files(synthetic.candidates_to_exam_tables(df), folder)
    return Report(df, {"candidates": candidates})


def generate_metrics(
    spark: SparkSession,
    output: str,
    metrics: int,
    limit: float = synthetic.METRIC_LIMIT,
    seed: int = DEFAULT_SEED,
) -> Report:
    """Write a metric file with random names and uniformly distributed values."""
    df = synthetic.metrics(spark, metrics, limit, seed)
    write_metric_file(df, output)
    return Report(df, {"metrics": metrics})


def generate_laptops(
    spark: SparkSession,
    catalog: str,
    output: str,
    laptops: int,
    uniform: bool = False,
    seed: int = DEFAULT_SEED,
) -> Report:
    """Write a Parquet table of laptops with models sampled from a Parquet catalog."""
    df = synthetic.laptops(
        read_parquet(spark, catalog, "laptop_models"), laptops, uniform, seed
    )
    return Report(write_table(df.drop("row_no"), output), {"laptops": laptops})


def generate_offers(
    spark: SparkSession,
    catalog: str,
    output: str,
    offers: int,
    uniform: bool = False,
    seed: int = DEFAULT_SEED,
) -> Report:
    """Write a Parquet table of laptop offers with models sampled from a Parquet catalog."""
    models = read_parquet(spark, catalog, "laptop_models")
    df = synthetic.laptop_offers(models, offers, uniform, seed)
    output_df = write_table(df.withColumnRenamed("row_no", "offer_id"), output)
    return Report(output_df, {"offers": offers})


def generate_encounters(
    spark: SparkSession,
    output: str,
    persons: int,
    readings_per_person: int,
    skew: float = 0.0,
    seed: int = DEFAULT_SEED,
) -> Report:
    """Write an encounter CSV file; skew is the fraction of rows assigned to a single person."""
    df = synthetic.encounters(spark, persons, readings_per_person, skew, seed)
    write_encounters(df, output)
    return Report(df, {"readings": persons * readings_per_person})


def generate_text(
    spark: SparkSession,
    word_file: str,
    output: str,
    words: int,
    lines: int,
    senders: int = 0,
    seed: int = DEFAULT_SEED,
) -> Report:
    """Write filler text sampled from a file with one word per line, with optional sender tags."""
    word_list = read_lines(spark, word_file).selectExpr(
        "nullif(trim(line), '') AS word"
    )
    df = generate_filler_lines(word_list, words, lines, senders, seed)
    write_lines(df, output)
    return Report(df, {"lines": lines, "words": words})
