"""Jobs over exam text files and base tables."""

from pyspark.sql import SparkSession

from evenkeel.plans.exams import files, passing, storage, verdicts
from evenkeel.plans.report import Report
from evenkeel.sources.lines import get_malformed_lines, require_no_malformed_lines
from evenkeel.sources.records import from_records
from evenkeel.sources.tables import read_table, with_row_ids, write_table


def exam_pass_count(spark: SparkSession, folder: str, strict: bool = False) -> Report:
    """Count the registered candidates with a score above 9.0 in a directory of exam files."""
    parsed = files.parse_exam_lines(
        files.read_exam_lines(spark, folder, ["ids", "scores"])
    )
    n_passed, n_skipped = passing.count_passed(parsed).first()
    if strict and n_skipped:
        require_no_malformed_lines(parsed)
    result_df = from_records(spark, [(n_passed,)], "n_passed bigint")
    return Report(result_df, {"passed": n_passed, "skipped lines": n_skipped})


def exam_verdicts(
    spark: SparkSession,
    folder: str,
    output: str,
    all_ids: bool = False,
    strict: bool = False,
) -> Report:
    """Write verdicts for the ids in all three exam files, or in any of them if ``all_ids``."""
    exam_tables, n_skipped = files.read_exam_files(spark, folder, strict=strict)
    build_verdicts = (
        verdicts.verdicts_for_all_ids if all_ids else verdicts.matched_verdicts
    )
    result_df = write_table(build_verdicts(exam_tables), output)
    return Report(
        result_df,
        {
            "ids" if all_ids else "verdicts": result_df.count(),
            "skipped lines": n_skipped,
        },
    )


def ingest_exam_files(
    spark: SparkSession, folder: str, output: str, strict: bool = False
) -> Report:
    """Ingest a directory of exam files into three typed tables, quarantining malformed lines."""
    parsed = files.parse_exam_lines(
        with_row_ids(files.read_exam_lines(spark, folder), "line_id")
    )
    if strict:
        require_no_malformed_lines(parsed)
    result_df = files.ingest(parsed, output)
    return Report(
        result_df,
        {
            "lines": result_df.count(),
            "quarantined lines": get_malformed_lines(result_df).count(),
        },
    )


def merge_exam_scores(
    spark: SparkSession, folder: str, table: str, strict: bool = False
) -> Report:
    """Upsert a directory's score file into the persistent table of best scores."""
    batch, n_skipped = files.read_exam_files(spark, folder, ["scores"], strict)
    result_df = storage.upsert_best_scores(
        storage.best_score_table(spark, table), batch.scores
    )
    outcome_counts = dict(result_df.groupBy("outcome").count().collect())
    return Report(result_df, {**outcome_counts, "skipped lines": n_skipped})


def store_exam_tables(
    spark: SparkSession, tables: str, output: str, buckets: int = storage.STORE_BUCKETS
) -> Report:
    """Write copies of the three base exam tables, bucketed by candidate."""
    bucketed_tables = storage.write_bucketed_tables(
        storage.read_base_tables(spark, tables), output, buckets
    )
    row_counts = {
        name: table.count() for name, table in zip(storage.TABLE_NAMES, bucketed_tables)
    }
    return Report(storage.summarise_buckets(bucketed_tables), row_counts)


def queue_verdict_emails(spark: SparkSession, tables: str, outbox: str) -> Report:
    """Queue a verdict email for each candidate in the base tables who does not have one yet."""
    emails = verdicts.build_verdict_emails(storage.read_base_tables(spark, tables))
    result_df = verdicts.queue_emails(emails, outbox)
    return Report(result_df, {"mails in the outbox": result_df.count()})


def export_scores(spark: SparkSession, tables: str, output: str) -> Report:
    """Export the exam scores table as a deduplicated score file."""
    result_df = storage.export_scores(read_table(spark, tables, "exam_scores"), output)
    return Report(result_df, {"lines": result_df.count()})


def save_pass_filter(spark: SparkSession, tables: str, output: str) -> Report:
    """Save a Bloom filter of passing ids for screening candidate tables later."""
    bloom_filter = storage.build_pass_filter(
        read_table(spark, tables, "exam_scores"), output
    )
    return Report(bloom_filter.words, {"64-bit words": bloom_filter.n_words})


def screen_candidates(
    spark: SparkSession, tables: str, pass_filter: str, output: str
) -> Report:
    """Write the registered ids that match a saved pass filter. May include false positives."""
    candidates = read_table(spark, tables, "candidates")
    result_df = write_table(storage.apply_pass_filter(candidates, pass_filter), output)
    return Report(result_df, {"shortlisted ids": result_df.count()})
