"""Synthetic data generators for exams, metrics, laptops, offers and encounters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    concat,
    expr,
    lit,
    sort_array,
    transform,
    when,
)

from evenkeel.functions.draws import ALPHANUMERIC, SeededRandom
from evenkeel.plans.exams.files import ExamTables
from evenkeel.plans.synthetic.choices import Choices
from evenkeel.sources.records import number_range

DEFAULT_SEED = 42

# Formats and distributions of the generated values. Ranges are half-open: [start, end).
NAME_LENGTH = 16
REGISTRATION_LENGTH = 7
EMAIL_DOMAIN = "example.com"
SCORE_RANGE_TENTHS = (0, 100)
SPEED_RANGE_TENTHS = (30, 39)
PRICE_RANGE = (500, 2000)
HOT_MODEL_PROBABILITY = 0.5
METRIC_LIMIT = 1_000_000.0
DISTANCE_LIMIT = 10_000.0


def require_at_least(minimum: int, **sizes: int) -> None:
    """Raise ``ValueError`` if any of the named sizes is below ``minimum``."""
    for name, size in sizes.items():
        if size < minimum:
            raise ValueError(f"{name} must be at least {minimum}, got {size}")


def generate_row_numbers(spark: SparkSession, n_rows: int) -> DataFrame:
    """Return a DataFrame with ``row_no`` from 1 to ``n_rows`` inclusive."""
    require_at_least(1, n_rows=n_rows)
    return number_range(spark, 1, n_rows, "row_no")


def generate_random_table(
    spark: SparkSession, n_rows: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a general-purpose table of uniformly distributed numeric and string columns."""
    rng = SeededRandom(seed)
    return generate_row_numbers(spark, n_rows).withColumns(
        {
            "fraction": rng.uniform("fraction", 1.0),
            "big_number": rng.integer("big number", 0, 2**63 - 1),
            "percent": rng.integer("percent", 0, 100).cast("int"),
            "offset": rng.integer("offset", -50, 50).cast("int"),
            "label": rng.text("label", NAME_LENGTH),
        }
    )


def metrics(
    spark: SparkSession,
    n_rows: int,
    limit: float = METRIC_LIMIT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate metrics with random names and values uniformly distributed in ``[0, limit)``."""
    rng = SeededRandom(seed)
    return generate_row_numbers(spark, n_rows).withColumns(
        {
            "metric_name": rng.text("metric", NAME_LENGTH),
            "metric_value": rng.uniform("value", limit),
        }
    )


def generate_exam_candidates(
    spark: SparkSession, n_candidates: int, n_attempts: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate candidates with unique ids and sorted, deduplicated attempt ``scores``."""
    require_at_least(1, n_candidates=n_candidates, n_attempts=n_attempts)
    rng = SeededRandom(seed)
    attempts = expr(f"sequence(1, {n_attempts:d})")
    scores = transform(
        attempts, lambda n: rng.integer("score", *SCORE_RANGE_TENTHS, n) / 10
    )
    candidates = generate_row_numbers(spark, n_candidates).withColumns(
        {
            "candidate_id": rng.unique_id("id"),
            "candidate_name": rng.text("name", NAME_LENGTH),
        }
    )
    return candidates.withColumns(
        {
            "email": concat("candidate_name", lit(f"@{EMAIL_DOMAIN}")),
            "scores": sort_array(array_distinct(scores)),
        }
    )


def candidates_to_exam_tables(candidates: DataFrame) -> ExamTables:
    """Split the output of :func:`generate_exam_candidates` into id, email and score tables."""
    return ExamTables(
        candidates.select("candidate_id", "candidate_name"),
        candidates.select("candidate_id", "email"),
        candidates.selectExpr("candidate_id", "explode_outer(scores) AS score"),
    )


def laptops(
    catalog: DataFrame, n_rows: int, uniform: bool = False, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate laptops from ``catalog``. Unless ``uniform`` is set, over half use its first model."""
    rng = SeededRandom(seed)
    return _sample_catalog_models(catalog, n_rows, uniform, rng, "laptop").select(
        "row_no",
        rng.text("registration", REGISTRATION_LENGTH, ALPHANUMERIC).alias(
            "registration"
        ),
        "make",
        "model",
        _random_speed(rng, "laptop"),
    )


def laptop_offers(
    catalog: DataFrame, n_rows: int, uniform: bool = False, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate offers with whole-number prices, sampling models and speeds as in :func:`laptops`."""
    rng = SeededRandom(seed)
    price = rng.integer("price", *PRICE_RANGE).cast("double").alias("sale_price")
    return _sample_catalog_models(catalog, n_rows, uniform, rng, "offer").select(
        "*", _random_speed(rng, "offer"), price
    )


def encounters(
    spark: SparkSession,
    n_persons: int,
    readings_per_person: int,
    skew: float = 0.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate readings for random person ids starting at ``person_1``.

    With probability ``skew``, a reading is assigned to the hot key ``person_0`` instead.
    """
    require_at_least(1, n_persons=n_persons, readings_per_person=readings_per_person)
    rng = SeededRandom(seed)
    random_person = rng.integer("person", 1, n_persons + 1)
    person = when(rng.chance("hot person", skew), 0).otherwise(random_person)
    return generate_row_numbers(spark, n_persons * readings_per_person).withColumns(
        {
            "person_id": concat(lit("person_"), person.cast("string")),
            "approach_value": rng.uniform("distance", DISTANCE_LIMIT),
        }
    )


def _sample_catalog_models(
    catalog: DataFrame, n_rows: int, uniform: bool, rng: SeededRandom, entity: str
) -> DataFrame:
    row_numbers = generate_row_numbers(catalog.sparkSession, n_rows)
    models = Choices.of(catalog.select("make", "model"))
    is_hot_key = rng.chance(f"hot {entity}", 0.0 if uniform else HOT_MODEL_PROBABILITY)
    position = when(is_hot_key, 0).otherwise(
        rng.integer(f"{entity} model", 0, models.size)
    )
    return models.pick(row_numbers, {"picked": position}).select("row_no", "picked.*")


def _random_speed(rng: SeededRandom, entity: str) -> Column:
    return (rng.integer(f"{entity} speed", *SPEED_RANGE_TENTHS) / 10).alias(
        "proc_speed"
    )
