"""Exam business rules: score and email validity, and pass criteria.

The two pass rules differ intentionally. Pass counts and pass lists require a score strictly above
the pass mark, while the verdict reported to a candidate also accepts a score equal to it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from evenkeel.functions.columns import ColumnOrName, sql_expressions
from evenkeel.functions.numbers import is_finite
from evenkeel.functions.thresholds import passes_threshold, label_by_threshold
from evenkeel.functions.times import epoch_micros
from evenkeel.operators.cogroup import cogroup

ID_COLUMNS = ["candidate_id"]

# The pass mark, the maximum score, and the maximum number of attempts per candidate.
PASS_MARK = 9.0
MAX_SCORE = 9.9
ALLOWED_ATTEMPTS = 5


def above_pass_mark(score: ColumnOrName) -> Column:
    """Return whether the score is strictly above the pass mark; an equal score fails."""
    return passes_threshold(score, PASS_MARK, inclusive=False)


def verdict(score: ColumnOrName) -> Column:
    """Return ``PASSED`` at or above the pass mark, ``FAILED`` below it, or null without a score."""
    return label_by_threshold(score, PASS_MARK, "PASSED", "FAILED", inclusive=True)


def filter_finite_scores(scores: DataFrame) -> DataFrame:
    """Keep only attempts with a finite score."""
    return scores.filter(is_finite("score"))


def best_scores(scores: DataFrame) -> DataFrame:
    """Return the ``best_score`` for each id with a finite score."""
    return (
        filter_finite_scores(scores)
        .groupBy(*ID_COLUMNS)
        .agg(expr("max(score) AS best_score"))
    )


def get_registered_best_scores(candidates: DataFrame, scores: DataFrame) -> DataFrame:
    """Return one ``best_score`` per registered id with a score, ignoring duplicate registrations."""
    inputs = [
        candidates.selectExpr(*ID_COLUMNS, "true AS listed"),
        filter_finite_scores(scores).select(*ID_COLUMNS, "score"),
    ]
    per_id = cogroup(inputs, ID_COLUMNS).agg(
        *sql_expressions("any(listed) AS listed", "max(score) AS best_score")
    )
    return per_id.filter("listed AND best_score IS NOT NULL").drop("listed")


def get_emails_with_sort_key(emails: DataFrame) -> DataFrame:
    """Wrap each valid email in an ``address`` struct whose minimum per id is the latest email.

    Emails without a timestamp count as oldest. Ties are broken by the smallest ``address.email``.
    """
    sort_key = struct(
        expr("updated_at IS NULL AS undated"),
        (-epoch_micros("updated_at")).alias("age"),
        expr("trim(email) AS email"),
    )
    return emails.filter("contains(email, '@')").select(
        *ID_COLUMNS, sort_key.alias("address")
    )
