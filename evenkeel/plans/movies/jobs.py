"""Movie jobs on JSON Lines files."""

import logging

from pyspark.sql import SparkSession
from pyspark.sql.functions import desc, monotonically_increasing_id

from evenkeel.plans.movies import export
from evenkeel.plans.report import Report
from evenkeel.sources.json_lines import infer_schema, write_inferred_table, write_json
from evenkeel.sources.lines import accepted, read_lines
from evenkeel.sources.tables import with_row_ids

log = logging.getLogger(__name__)


def good_comedies(spark: SparkSession, path: str, output: str) -> Report:
    """Export comedies rated above 6.5 as JSON Lines, highest rated first, and show the top rows.

    The export's schema is inferred to warn about missing or mixed-type fields. Values are still
    parsed per line, since a single ``"unrated"`` causes the whole rating column to be inferred as
    a string.
    """
    for mismatch in export.detect_schema_drift(infer_schema(spark, path)):
        log.warning("%s: %s", path, mismatch)
    listing = export.write_listing(
        export.filter_by_genre_and_rating(read_lines(spark, path), "Comedy"), output
    )
    return Report(listing.orderBy(desc("Rating"), "Title", "Release"), rows_to_show=20)


def rank_movies(spark: SparkSession, path: str, output: str) -> Report:
    """Write all movies with their rank as JSON Lines, sorted by descending rating, nulls last."""
    lines = read_lines(spark, path).withColumn("line_id", monotonically_increasing_id())
    ranked = export.rank_by_rating(accepted(export.parse_movie_lines(lines)))
    return Report(write_json(ranked, output))


def ingest_movies(spark: SparkSession, path: str, output: str) -> Report:
    """Load a movie export into a typed table and quarantine malformed lines."""
    lines = with_row_ids(read_lines(spark, path), "line_id")
    df = export.ingest(export.parse_movie_lines(lines), output)
    n_quarantined = df.filter("NOT is_valid").count()
    return Report(df, {"lines": df.count(), "quarantined lines": n_quarantined})


def json_to_table(spark: SparkSession, path: str, output: str) -> Report:
    """Convert JSON Lines to a Parquet table, inferring a schema that covers all fields."""
    df = write_inferred_table(read_lines(spark, path), output)
    return Report(df, {"rows": df.count(), "fields": len(df.columns)})
