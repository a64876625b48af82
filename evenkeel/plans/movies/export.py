"""Parse and profile a movie export, and rank its movies by rating."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, expr, inline
from pyspark.sql.types import NumericType, StructType

from evenkeel.functions.columns import sql_double
from evenkeel.operators.aggregates import value_counts
from evenkeel.operators.cogroup import union_by_name
from evenkeel.operators.ordering import number_rows
from evenkeel.operators.topk import bottom_k_per_key
from evenkeel.sources.json_lines import json_field_types, parse_json_objects, write_json
from evenkeel.sources.lines import accepted, materialize_parsed, get_malformed_lines
from evenkeel.sources.tables import with_row_ids, write_table
from evenkeel.workspace import materialize

# Export fields used by the jobs, mapped to the type each is parsed as.
FIELDS = {
    "Title": "text",
    "Major_Genre": "text",
    "Release_Date": "text",
    "IMDB_Rating": "number",
}
# Movies rated strictly above this threshold are considered good.
RATING_THRESHOLD = 6.5


def parse_movie_lines(lines: DataFrame, named_genres_only: bool = False) -> DataFrame:
    """Parse each line, adding ``title``, ``major_genre``, ``release_date``, ``rating`` and ``problem``.

    With ``named_genres_only``, a genre that is not a JSON string is set to null instead of being
    read as text.
    """
    fields = {**FIELDS, "Major_Genre": "string"} if named_genres_only else FIELDS
    return parse_json_objects(lines, fields).selectExpr(
        *lines.columns,
        "record.Title AS title",
        "record.Major_Genre AS major_genre",
        "record.Release_Date AS release_date",
        "record.IMDB_Rating AS rating",
        "problem",
    )


def detect_schema_drift(inferred_schema: StructType) -> list[str]:
    """Return a message for each mismatch between the inferred schema and ``FIELDS``."""
    mismatches = []
    for field, expected_type in FIELDS.items():
        if field not in inferred_schema.names:
            mismatches.append(f"no line has the field {field}")
        elif expected_type == "number" and not isinstance(
            inferred_schema[field].dataType, NumericType
        ):
            mismatches.append(f"{field} is not always a number")
    return mismatches


def to_listing(movies: DataFrame) -> DataFrame:
    """Select and rename the columns used in published listings."""
    return movies.selectExpr(
        "title AS Title", "rating AS Rating", "release_date AS Release"
    )


def filter_by_genre_and_rating(
    lines: DataFrame, genre: str, threshold: float = RATING_THRESHOLD
) -> DataFrame:
    """Parse ``lines`` and return the movies in ``genre`` rated above ``threshold``."""
    # Prefilter to avoid parsing every line: a match contains either the literal genre or a JSON escape.
    line = col("line")
    candidate_lines = lines.filter(line.contains(genre) | line.contains("\\"))
    movies = accepted(parse_movie_lines(candidate_lines, named_genres_only=True))
    return movies.filter((col("major_genre") == genre) & (col("rating") > threshold))


def write_listing(movies: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with a JSON Lines listing sorted by descending rating; return its rows."""
    # Row ids let the sort split a skewed rating or a heavily duplicated movie across partitions.
    # Materializing them also keeps the sort's sampling pass from parsing the whole export again.
    listing = with_row_ids(to_listing(movies), "row_id")
    return write_json(
        listing.orderBy(desc_nulls_last("Rating"), "row_id").drop("row_id"), path
    )


def sort_by_rating(movies: DataFrame) -> DataFrame:
    """Sort movies by descending rating, nulls last, breaking ties by ``line_id``."""
    return movies.orderBy(desc_nulls_last("rating"), "line_id")


def rank_by_rating(movies: DataFrame) -> DataFrame:
    """Return each movie with its global rank (``place``) in :func:`sort_by_rating` order."""
    materialized = materialize(movies.select("line_id", "title", "rating"), "movies")
    with_sort_keys = materialized.selectExpr(
        "*", "rating IS NULL AS unrated", "-rating AS shortfall"
    )
    ranked = number_rows(with_sort_keys, [], ["unrated", "shortfall", "line_id"])
    return ranked.select("line_id", "place", "title", "rating")


def top_k_per_genre(
    movies: DataFrame, k: int = 10, threshold: float = RATING_THRESHOLD
) -> DataFrame:
    """Return the top ``k`` movies per genre rated above ``threshold``, breaking ties by ``line_id``."""
    eligible = movies.filter(
        f"major_genre IS NOT NULL AND rating > {sql_double(threshold)}"
    )
    top_movies = bottom_k_per_key(
        eligible, ["major_genre"], [desc("rating"), "line_id"], k
    )
    return top_movies.select("major_genre", "place", "line_id", "title", "rating")


def ingest(parsed: DataFrame, output: str) -> DataFrame:
    """Overwrite the ``movies`` and ``quarantine`` tables in ``output``; return one row per input line."""
    parsed = materialize_parsed(parsed)
    movies = write_table(accepted(parsed), f"{output}/movies")
    quarantined = write_table(
        get_malformed_lines(parsed).select("line_id", "line"), f"{output}/quarantine"
    )
    return union_by_name(
        [
            movies.selectExpr("line_id", "true AS is_valid", "* EXCEPT (line_id)"),
            quarantined.selectExpr("line_id", "false AS is_valid"),
        ]
    )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Count lines by top-level field and JSON type, along with the lines missing each field."""
    counts = value_counts(
        json_field_types(lines), ["field_name", "json_type"], "n_lines"
    )
    per_field = counts.groupBy("field_name").agg(
        expr("collect_list(struct(json_type, n_lines)) AS types"),
        expr("sum(n_lines) AS n"),
    )
    per_field = materialize(per_field, "field-counts")
    n_objects = per_field.filter("field_name IS NULL").select("n").scalar()
    fields = per_field.filter("field_name IS NOT NULL")
    n_missing = n_objects - col("n")
    return fields.select("field_name", inline("types"), n_missing.alias("n_missing"))
