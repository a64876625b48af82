"""Pass/fail verdicts and candidate notification emails."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, when

from evenkeel.functions.columns import sql_expressions
from evenkeel.functions.strings import ascii_capitalize
from evenkeel.operators.cogroup import cogroup, union_by_name
from evenkeel.operators.joins import lookup_join, repeat_rows
from evenkeel.plans.exams.files import ExamTables
from evenkeel.plans.exams.rules import (
    ID_COLUMNS,
    get_emails_with_sort_key,
    filter_finite_scores,
    verdict,
)
from evenkeel.sources.keyed_table import KeyedTable

OUTBOX_SCHEMA = "candidate_id bigint, email string, verdict string, message string"


def matched_verdicts(sitting: ExamTables) -> DataFrame:
    """Apply :func:`compute_verdicts_by_registration` to the union of the three exam tables."""
    return compute_verdicts_by_registration(_union_exam_tables(sitting))


def verdicts_for_all_ids(sitting: ExamTables) -> DataFrame:
    """Apply :func:`compute_verdicts_by_id` to the union of the three exam tables."""
    return compute_verdicts_by_id(_union_exam_tables(sitting))


def _union_exam_tables(sitting: ExamTables) -> DataFrame:
    return union_by_name(
        [
            sitting.candidates.selectExpr(*ID_COLUMNS, "'ids' AS file_kind"),
            sitting.emails.selectExpr(*ID_COLUMNS, "'emails' AS file_kind", "email"),
            filter_finite_scores(sitting.scores).selectExpr(
                *ID_COLUMNS, "'scores' AS file_kind", "score"
            ),
        ]
    )


def compute_verdicts_by_registration(records: DataFrame) -> DataFrame:
    """Return a verdict for each (registration row, email row) pair of every id with a score.

    Registrations and scores are aggregated together to one row per id, so only the email side of
    the join can be skewed. Each matched row is then replicated once per registration.
    """
    per_id = records.filter("file_kind != 'emails'").groupBy(*ID_COLUMNS)
    verdicts = per_id.agg(
        expr("count_if(file_kind = 'ids') AS n_entries"),
        verdict(F.max("score")).alias("verdict"),
    )
    emails = records.filter("file_kind = 'emails'").select(*ID_COLUMNS, "email")
    matched = lookup_join(
        emails, verdicts.filter("n_entries > 0 AND verdict IS NOT NULL"), ID_COLUMNS
    )
    return repeat_rows(matched, "n_entries")


def compute_verdicts_by_id(records: DataFrame) -> DataFrame:
    """Return each id's minimum email and its verdict, from records with nullable email and score.

    Both are null unless the id has both an email and a score. The id need not be registered.
    """
    per_id = records.groupBy(*ID_COLUMNS).agg(
        *sql_expressions("min(email) AS email", "max(score) AS score")
    )
    has_email_and_score = expr("email IS NOT NULL AND score IS NOT NULL")
    return per_id.select(
        *ID_COLUMNS,
        when(has_email_and_score, col("email")).alias("email"),
        when(has_email_and_score, verdict("score")).alias("verdict"),
    )


def build_verdict_emails(sitting: ExamTables) -> DataFrame:
    """Build one message per id with a score and a valid email, using its latest valid address."""
    inputs = [
        sitting.candidates.selectExpr(
            *ID_COLUMNS, "nullif(trim(candidate_name), '') AS name"
        ),
        get_emails_with_sort_key(sitting.emails),
        filter_finite_scores(sitting.scores).select(*ID_COLUMNS, "score"),
    ]
    per_id = cogroup(inputs, ID_COLUMNS).agg(
        *sql_expressions(
            "coalesce(min(name), 'candidate') AS name", "min(address).email AS email"
        ),
        verdict(F.max("score")).alias("verdict"),
    )
    message = concat_ws(": ", ascii_capitalize("name"), "verdict")
    recipients = per_id.filter("email IS NOT NULL AND verdict IS NOT NULL")
    return recipients.select(*ID_COLUMNS, "email", "verdict", message.alias("message"))


def queue_emails(messages: DataFrame, outbox_path: str) -> DataFrame:
    """Insert messages for candidates not already in the outbox and return the full outbox."""
    outbox = KeyedTable(messages.sparkSession, outbox_path, OUTBOX_SCHEMA, ID_COLUMNS)
    outbox.upsert(messages.join(outbox.read(), ID_COLUMNS, "left_anti"))
    return outbox.read()
