"""Exam data storage: bucketed tables, the best-score table, exports and the pass Bloom filter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from evenkeel.functions.columns import sql_expressions
from evenkeel.operators.bloom import BloomTable
from evenkeel.operators.cogroup import cogroup, union_by_name
from evenkeel.plans.exams.files import SCORE_FIELDS, ExamTables
from evenkeel.plans.exams.rules import ID_COLUMNS, above_pass_mark, filter_finite_scores
from evenkeel.sources.buckets import read_bucketed, stored_bucket, write_bucketed
from evenkeel.sources.delimited import read_delimited, write_delimited
from evenkeel.sources.keyed_table import KeyedTable
from evenkeel.sources.lines import accepted
from evenkeel.sources.tables import SCHEMAS, read_table
from evenkeel.workspace import materialize

TABLE_NAMES = ("candidates", "exam_emails", "exam_scores")
STORE_BUCKETS = 10


def read_base_tables(spark: SparkSession, tables_dir: str) -> ExamTables:
    """Read the three base tables from ``tables_dir``."""
    return ExamTables._make(read_table(spark, tables_dir, name) for name in TABLE_NAMES)


def write_bucketed_tables(
    exam_tables: ExamTables, store_dir: str, num_buckets: int = STORE_BUCKETS
) -> ExamTables:
    """Overwrite the three tables in ``store_dir``, bucketing them identically by id."""
    return ExamTables._make(
        write_bucketed(table, f"{store_dir}/{name}", "candidate_id", num_buckets)
        for name, table in zip(TABLE_NAMES, exam_tables)
    )


def read_bucketed_tables(
    spark: SparkSession, store_dir: str, num_buckets: int = STORE_BUCKETS
) -> ExamTables:
    """Read the bucketed tables, which can be joined on id without a shuffle."""
    return ExamTables._make(
        read_bucketed(
            spark, f"{store_dir}/{name}", SCHEMAS[name], "candidate_id", num_buckets
        )
        for name in TABLE_NAMES
    )


def summarise_buckets(bucketed_tables: ExamTables) -> DataFrame:
    """Return the row count and bucket number for each id in each bucketed table."""
    bucket_assignments = [
        table.select(
            lit(name).alias("table_name"),
            *ID_COLUMNS,
            stored_bucket().alias("bucket_no"),
        )
        for name, table in zip(TABLE_NAMES, bucketed_tables)
    ]
    counts = (
        union_by_name(bucket_assignments)
        .groupBy("table_name", *ID_COLUMNS, "bucket_no")
        .count()
    )
    return counts.selectExpr("table_name", *ID_COLUMNS, "count AS n_rows", "bucket_no")


def best_score_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed table that stores each id's best score."""
    return KeyedTable(spark, path, "candidate_id bigint, best_score double", ID_COLUMNS)


def upsert_best_scores(table: KeyedTable, scores: DataFrame) -> DataFrame:
    """Upsert incoming ``scores`` and return each id's ``outcome``: inserted, raised or kept.

    Only changed ids are written, and the upsert is idempotent.
    """
    existing_scores = table.read().withColumnRenamed("best_score", "previous_score")
    merged = cogroup(
        [existing_scores, filter_finite_scores(scores).select(*ID_COLUMNS, "score")],
        ID_COLUMNS,
    ).agg(
        *sql_expressions(
            "max(previous_score) AS previous_score",
            "greatest(max(previous_score), max(score)) AS best_score",
            """CASE WHEN max(previous_score) IS NULL THEN 'inserted'
                    WHEN max(score) > max(previous_score) THEN 'raised'
                    ELSE 'kept' END AS outcome""",
        )
    )
    outcomes = materialize(merged, "merge-outcomes")
    table.upsert(outcomes.filter("outcome != 'kept'"))
    return outcomes


def export_scores(scores: DataFrame, path: str) -> DataFrame:
    """Overwrite the score file at ``path`` with distinct (id, score) pairs and read them back."""
    write_delimited(distinct_scores(scores), path)
    return accepted(read_delimited(scores.sparkSession, path, SCORE_FIELDS))


def distinct_scores(scores: DataFrame) -> DataFrame:
    """Return the distinct (id, score) pairs with a finite score."""
    return filter_finite_scores(scores).select(*SCORE_FIELDS).distinct()


def build_pass_filter(scores: DataFrame, path: str) -> BloomTable:
    """Build and save a Bloom filter of the ids with a score above the pass mark."""
    return BloomTable.build(
        filter_finite_scores(scores).filter(above_pass_mark("score")),
        "candidate_id",
        path,
    )


def apply_pass_filter(candidates: DataFrame, filter_path: str) -> DataFrame:
    """Return registered ids matching the Bloom filter: all who passed, plus any false positives."""
    bloom_filter = BloomTable.load(candidates.sparkSession, filter_path)
    return bloom_filter.screen(
        candidates.select(*ID_COLUMNS), "candidate_id"
    ).distinct()
