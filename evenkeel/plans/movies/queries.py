"""Movie queries over a directory of tables.

``movie_lines`` holds the raw lines of an export. The entry points in ``jobs`` run the same logic
directly on files and write to a caller-specified path.
"""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.plans.movies import export
from evenkeel.sources.json_lines import write_inferred_table, write_json
from evenkeel.sources.lines import accepted
from evenkeel.sources.tables import read_lines_table, read_table
from evenkeel.workspace import new_scratch_path

_CHART_LENGTH = 100


def _read_movie_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_lines_table(spark, tables, "movie_lines")


def _read_movies(spark: SparkSession, tables: str) -> DataFrame:
    return accepted(export.parse_movie_lines(_read_movie_lines(spark, tables)))


def _read_good_comedies(spark: SparkSession, tables: str) -> DataFrame:
    return export.filter_by_genre_and_rating(
        read_table(spark, tables, "movie_lines"), "Comedy"
    )


def good_comedies(spark: SparkSession, tables: str) -> DataFrame:
    """Write comedies rated above 6.5 as JSON Lines, highest rated first, and read them back."""
    return export.write_listing(
        _read_good_comedies(spark, tables), new_scratch_path(spark, "good-comedies")
    )


def good_comedy_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Return the line id and title of each comedy rated above 6.5."""
    return _read_good_comedies(spark, tables).select("line_id", "title")


def movie_listing(spark: SparkSession, tables: str) -> DataFrame:
    """Return each movie's title, rating and release date, using the published column names."""
    return export.to_listing(_read_movies(spark, tables))


def movies_best_first(spark: SparkSession, tables: str) -> DataFrame:
    """Return all movies sorted by descending rating, nulls last."""
    return export.sort_by_rating(_read_movies(spark, tables))


def movie_chart(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 100 movies by rating."""
    return export.sort_by_rating(_read_movies(spark, tables)).limit(_CHART_LENGTH)


def movies_by_rating(spark: SparkSession, tables: str) -> DataFrame:
    """Write all movies with their global rank as sorted JSON Lines, and read them back."""
    ranked = export.rank_by_rating(_read_movies(spark, tables))
    return write_json(ranked, new_scratch_path(spark, "movies-by-rating"))


def best_movies_per_genre(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 10 movies rated above 6.5 in each genre."""
    parsed = export.parse_movie_lines(
        _read_movie_lines(spark, tables), named_genres_only=True
    )
    return export.top_k_per_genre(accepted(parsed))


def export_clean_movies(spark: SparkSession, tables: str) -> DataFrame:
    """Write the export's valid records with a consistent schema, and read them back."""
    return write_json(
        _read_movies(spark, tables), new_scratch_path(spark, "clean-movies")
    )


def movies_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Load the export into a typed table, quarantine malformed lines, and return each line's status."""
    parsed = export.parse_movie_lines(_read_movie_lines(spark, tables))
    return export.ingest(parsed, new_scratch_path(spark, "movie-tables"))


def movies_inferred_table(spark: SparkSession, tables: str) -> DataFrame:
    """Load all export fields into a table whose schema is inferred from every valid line."""
    return write_inferred_table(
        _read_movie_lines(spark, tables), new_scratch_path(spark, "inferred-movies")
    )


def movie_field_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return the export's fields with their JSON types and frequencies."""
    return export.profile_fields(_read_movie_lines(spark, tables))
