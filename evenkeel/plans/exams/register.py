"""Per-candidate views of the base tables: cogroups, data quality checks and record linkage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, array_join, expr, transform, trim

from evenkeel.functions.columns import sql_expressions
from evenkeel.functions.numbers import finite_or_null
from evenkeel.functions.strings import ascii_capitalize, ascii_lower, split_words
from evenkeel.operators.aggregates import value_counts
from evenkeel.operators.cogroup import (
    MAX_ROW_BYTES,
    PAGE_SIZE,
    OversizedKeyError,
    cogroup,
    cogroup_lists,
    cogroup_pages,
)
from evenkeel.operators.components import connected_components
from evenkeel.operators.joins import lookup_join, skew_join
from evenkeel.operators.topk import bottom_k_per_key
from evenkeel.plans.exams.files import ExamTables
from evenkeel.plans.exams.rules import MAX_SCORE, ID_COLUMNS, PASS_MARK

MAX_IDS_PER_EMAIL = 5

QUALITY_CHECKS = {
    "not_registered": "count(listed) = 0",
    "listed_twice": "count(listed) > 1",
    "no_score": "count(score) = 0",
    "no_email": "count_if(addressed) = 0",
    "several_emails": "count_if(addressed) > 1",
    "score_out_of_range": f"min(score) < 0 OR max(score) > {MAX_SCORE}",
    "borderline": f"max(score) = {PASS_MARK}",
}


def join_candidate_names(candidates: DataFrame, scores: DataFrame) -> DataFrame:
    """Join attempts to registration rows on id, replacing non-finite scores with null."""
    return skew_join([candidates, _nullify_non_finite_scores(scores)], ID_COLUMNS)


def cogroup_by_candidate(
    exam_tables: ExamTables, max_row_bytes: int = MAX_ROW_BYTES
) -> DataFrame:
    """Collect each id's names, scores and emails into sorted lists, with missing-value counts."""
    try:
        return cogroup_lists(_sides(exam_tables), ID_COLUMNS, max_row_bytes)
    except OversizedKeyError as error:
        raise OversizedKeyError(
            f"{error}; use the query candidate_cogroup_pages"
        ) from None


def cogroup_by_candidate_paginated(
    exam_tables: ExamTables, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Like :func:`cogroup_by_candidate`, but count duplicates and paginate long lists."""
    return cogroup_pages(_sides(exam_tables), ID_COLUMNS, page_size)


def find_quality_issues(exam_tables: ExamTables) -> DataFrame:
    """Return one row per id and issue flagged by ``QUALITY_CHECKS``."""
    # Deduplicating emails inside the aggregate would make Spark sort all the scores as well.
    distinct_emails = exam_tables.emails.selectExpr(
        *ID_COLUMNS, "nullif(trim(email), '') AS email"
    ).distinct()
    inputs = [
        exam_tables.candidates.selectExpr(*ID_COLUMNS, "true AS listed"),
        distinct_emails.selectExpr(*ID_COLUMNS, "email IS NOT NULL AS addressed"),
        _nullify_non_finite_scores(exam_tables.scores).select(*ID_COLUMNS, "score"),
    ]
    checks_sql = ", ".join(
        f"if({condition}, '{issue}', NULL)"
        for issue, condition in QUALITY_CHECKS.items()
    )
    per_id = cogroup(inputs, ID_COLUMNS).agg(expr(f"array({checks_sql}) AS found"))
    return per_id.selectExpr(*ID_COLUMNS, "explode(found) AS issue").filter(
        "issue IS NOT NULL"
    )


def build_name_badges(candidates: DataFrame) -> DataFrame:
    """Build a badge like ``Ana Lee (#7)`` per registration row; hyphens in names become spaces."""
    name_parts = split_words(expr("replace(coalesce(candidate_name, ''), '-', ' ')"))
    id_suffix = expr("concat('(#', candidate_id, ')')")
    badge = array_join(
        array_append(transform(name_parts, ascii_capitalize), id_suffix), " "
    )
    return candidates.select(*ID_COLUMNS, badge.alias("badge"))


def link_ids_by_email(emails: DataFrame) -> DataFrame:
    """Return each id's ``group_id`` and ``group_size``, linking ids that share an email address.

    Emails are trimmed and lowercased before comparison. An email shared by more than
    ``MAX_IDS_PER_EMAIL`` ids is treated as a placeholder and creates no links. Collecting just
    one id over that limit is enough to detect it.
    """
    valid_emails = emails.filter("contains(email, '@')")
    id_email_pairs = valid_emails.select(
        *ID_COLUMNS, ascii_lower(trim("email")).alias("address")
    ).distinct()
    capped_pairs = bottom_k_per_key(
        id_email_pairs, ["address"], ID_COLUMNS, MAX_IDS_PER_EMAIL + 1
    )
    ids_per_email = capped_pairs.groupBy("address").agg(
        expr("collect_list(candidate_id) AS ids")
    )
    edges = ids_per_email.filter(
        f"size(ids) BETWEEN 2 AND {MAX_IDS_PER_EMAIL}"
    ).selectExpr("array_min(ids) AS first_id", "explode(ids) AS other_id")
    components = connected_components(edges, "first_id", "other_id")

    component_sizes = value_counts(components, ["root"]).selectExpr(
        "root", "n + 1 AS size"
    )
    inputs = [
        emails.select(*ID_COLUMNS),
        lookup_join(components, component_sizes, ["root"]).withColumnRenamed(
            "node", "candidate_id"
        ),
        component_sizes.selectExpr("root AS candidate_id", "root", "size"),
    ]
    return cogroup(inputs, ID_COLUMNS).agg(
        *sql_expressions(
            "coalesce(max(root), candidate_id) AS group_id",
            "coalesce(max(size), 1) AS group_size",
        )
    )


def _sides(exam_tables: ExamTables) -> dict[str, DataFrame]:
    return {
        "candidate_names": exam_tables.candidates.select(*ID_COLUMNS, "candidate_name"),
        "scores": _nullify_non_finite_scores(exam_tables.scores).select(
            *ID_COLUMNS, "score"
        ),
        "emails": exam_tables.emails.select(*ID_COLUMNS, "email"),
    }


def _nullify_non_finite_scores(scores: DataFrame) -> DataFrame:
    return scores.withColumn("score", finite_or_null("score"))
