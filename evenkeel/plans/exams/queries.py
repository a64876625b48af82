"""Exam queries over a directory of tables.

``exam_lines`` holds the raw lines of one incoming batch of exam files. The entry points in ``jobs``
run the same logic directly on the files, count skipped lines and support a strict mode.
"""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.operators.aggregates import argmax_by_key, value_counts
from evenkeel.operators.cogroup import cogroup_pages, union_by_name
from evenkeel.operators.joins import co_partition, skew_join
from evenkeel.plans.exams import (
    attempts,
    files,
    passing,
    register,
    rules,
    storage,
    verdicts,
)
from evenkeel.sizing import shuffle_partitions
from evenkeel.sources.lines import accepted
from evenkeel.sources.records import from_records
from evenkeel.sources.tables import read_table
from evenkeel.workspace import new_scratch_path

# Letter grades, indexed by whole points from 0 to 9.
_GRADES = "FFFFFEDCBA"


def _read_parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.parse_exam_lines(read_table(spark, tables_dir, "exam_lines"))


def _read_incoming_tables(spark: SparkSession, tables_dir: str) -> files.ExamTables:
    return files.to_exam_tables(_read_parsed_lines(spark, tables_dir))


def _candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "candidates")


def _read_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "exam_scores")


def exam_pass_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the registered candidates in the incoming files who scored above the pass mark."""
    return passing.count_passed(_read_parsed_lines(spark, tables_dir)).select(
        "n_passed"
    )


def exam_verdicts_matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a verdict per email address for ids present in all three incoming files."""
    return verdicts.compute_verdicts_by_registration(
        accepted(_read_parsed_lines(spark, tables_dir))
    )


def exam_verdicts_all_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every id in any incoming file, with its email and verdict if it has both."""
    return verdicts.compute_verdicts_by_id(
        accepted(_read_parsed_lines(spark, tables_dir))
    )


def exam_files_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest incoming files into typed tables and a quarantine; return each line's destination."""
    return files.ingest(
        _read_parsed_lines(spark, tables_dir), new_scratch_path(spark, "exam-tables")
    )


def merge_exam_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert incoming scores into the existing best scores and return each id's outcome."""
    table = storage.best_score_table(spark, new_scratch_path(spark, "best-scores"))
    table.upsert(rules.best_scores(_read_scores(spark, tables_dir)))
    return storage.upsert_best_scores(
        table, _read_incoming_tables(spark, tables_dir).scores
    )


def export_distinct_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a deduplicated score file and read it back."""
    return storage.export_scores(
        _read_scores(spark, tables_dir), new_scratch_path(spark, "score-file")
    )


def exam_store_by_candidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the base tables with identical bucketing and return each id's bucket per table."""
    base_tables = storage.read_base_tables(spark, tables_dir)
    return storage.summarise_buckets(
        storage.write_bucketed_tables(
            base_tables, new_scratch_path(spark, "exam-store")
        )
    )


def verdict_mail_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue one verdict email per candidate in an outbox directory. Nothing is sent."""
    messages = verdicts.build_verdict_emails(
        storage.read_base_tables(spark, tables_dir)
    )
    return verdicts.queue_emails(messages, new_scratch_path(spark, "outbox"))


def approx_passed_id_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the registered ids that may have passed, according to a saved Bloom filter."""
    path = new_scratch_path(spark, "pass-filter")
    storage.build_pass_filter(_read_scores(spark, tables_dir), path)
    return storage.apply_pass_filter(_candidates(spark, tables_dir), path)


def standing_verdicts_matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a verdict per email row for ids present in all three base tables."""
    return verdicts.matched_verdicts(storage.read_base_tables(spark, tables_dir))


def standing_verdicts_all_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every id in the base tables, with its email and verdict if it has both."""
    return verdicts.verdicts_for_all_ids(storage.read_base_tables(spark, tables_dir))


def attempt_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every scored attempt as passed or failed."""
    return rules.filter_finite_scores(_read_scores(spark, tables_dir)).withColumn(
        "verdict", rules.verdict("score")
    )


def attempts_with_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each attempt to the name of its registered candidate."""
    return register.join_candidate_names(
        _candidates(spark, tables_dir), _read_scores(spark, tables_dir)
    )


def contact_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each email address to the name of its registered candidate."""
    emails = read_table(spark, tables_dir, "exam_emails")
    return skew_join([_candidates(spark, tables_dir), emails], rules.ID_COLUMNS)


def name_badges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the name badge text for each registration row."""
    return register.build_name_badges(_candidates(spark, tables_dir))


def distinct_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the distinct (id, score) pairs."""
    return storage.distinct_scores(_read_scores(spark, tables_dir))


def best_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the highest score for each id."""
    return rules.best_scores(_read_scores(spark, tables_dir))


def best_attempt_per_candidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each id's best attempt and its timestamp, breaking ties by the latest attempt."""
    best_attempts = argmax_by_key(
        rules.filter_finite_scores(_read_scores(spark, tables_dir)),
        rules.ID_COLUMNS,
        "score",
    )
    return best_attempts.withColumnRenamed("score", "best_score")


def passing_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ids, registered or not, whose best score is above the pass mark."""
    return passing.get_passing_best_scores(_read_scores(spark, tables_dir))


def passed_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return registration rows above the pass mark, filtering and aggregating before the join."""
    return passing.get_passed_candidates(
        _candidates(spark, tables_dir), _read_scores(spark, tables_dir)
    )


def passed_candidates_filtered_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return registration rows above the pass mark, filtering after the join to best scores."""
    scored_candidates = passing.join_best_scores(
        _candidates(spark, tables_dir), _read_scores(spark, tables_dir)
    )
    return scored_candidates.filter(rules.above_pass_mark("best_score"))


def passed_candidates_co_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return registration rows above the pass mark, aggregating before a co-partitioned join."""
    return passing.get_passed_candidates_co_partitioned(
        _candidates(spark, tables_dir),
        _read_scores(spark, tables_dir),
        shuffle_partitions(spark),
    )


def passed_candidates_listed_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per registered id above the pass mark, aggregating after a co-partitioned join."""
    best_attempts = passing.get_best_attempts_with_names(
        _candidates(spark, tables_dir),
        _read_scores(spark, tables_dir),
        shuffle_partitions(spark),
    )
    return best_attempts.filter(rules.above_pass_mark("best_score"))


def candidate_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each registered candidate's rank and percentile by best score."""
    return passing.rank_candidates(
        _candidates(spark, tables_dir), _read_scores(spark, tables_dir)
    )


def pass_mark_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the registered candidates who would pass at each threshold, strict and inclusive."""
    return passing.sweep_pass_marks(
        _candidates(spark, tables_dir), _read_scores(spark, tables_dir)
    )


def grade_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count attempts per letter grade."""
    grade_scale = from_records(spark, enumerate(_GRADES), "points bigint, grade string")
    return passing.count_grades(_read_scores(spark, tables_dir), grade_scale)


def attempt_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each candidate's first five scores, the deltas between them and their first pass."""
    return attempts.build_attempt_histories(_read_scores(spark, tables_dir))


def score_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrange each candidate's scores in the fixed slots of a score sheet."""
    return attempts.build_score_sheets(_read_scores(spark, tables_dir))


def pass_rate_by_attempt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the mean score and pass rate of first, second and later attempts."""
    return attempts.summarise_by_attempt(_read_scores(spark, tables_dir))


def approx_weekly_active_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of distinct ids with an attempt on each day and in its trailing week."""
    return attempts.estimate_active_candidates(_read_scores(spark, tables_dir))


def retake_pass_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the fitted probability of passing a retake for each failing first score."""
    return attempts.estimate_retake_pass_probability(_read_scores(spark, tables_dir))


def candidate_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cogroup all names, scores and emails into one record per id."""
    return register.cogroup_by_candidate(storage.read_base_tables(spark, tables_dir))


def candidate_cogroup_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cogroup each id's names, scores and emails, with their counts, into pages of bounded size."""
    return register.cogroup_by_candidate_paginated(
        storage.read_base_tables(spark, tables_dir)
    )


def candidate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each id's distinct names and emails, and its best score as a list of at most one item.

    An id with too many values for one record is split across multiple pages.
    """
    base_tables = storage.read_base_tables(spark, tables_dir)
    inputs = {
        "candidate_names": base_tables.candidates,
        "best_scores": rules.best_scores(base_tables.scores),
        "emails": base_tables.emails.select(*rules.ID_COLUMNS, "email"),
    }
    return cogroup_pages(inputs, rules.ID_COLUMNS).select(
        *rules.ID_COLUMNS, "page", *inputs
    )


def exam_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find missing data, duplicates and score anomalies that make pass counts and verdicts differ."""
    return register.find_quality_issues(storage.read_base_tables(spark, tables_dir))


def linked_candidate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group ids that belong to the same person, linked transitively by shared email addresses."""
    return register.link_ids_by_email(read_table(spark, tables_dir, "exam_emails"))


def exam_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the rows in each base table."""
    return union_by_name(
        [
            table.selectExpr(f"'{name}' AS table_name", "count(*) AS n_rows")
            for name, table in zip(
                storage.TABLE_NAMES, storage.read_base_tables(spark, tables_dir)
            )
        ]
    )


def candidate_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each id's hash partition and attempt count."""
    attempt_counts = value_counts(
        _read_scores(spark, tables_dir), rules.ID_COLUMNS, "n_attempts"
    )
    (partitioned,) = co_partition(
        [attempt_counts], rules.ID_COLUMNS, shuffle_partitions(spark)
    )
    return partitioned.selectExpr("*", "spark_partition_id() AS partition_no")
