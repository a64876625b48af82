"""Passing candidates, pass counts, rankings and grade distributions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, expr, isnotnull, when

from evenkeel.functions.columns import sql_expressions
from evenkeel.operators.aggregates import argmax_by_key, value_counts
from evenkeel.operators.joins import lookup_join, skew_join
from evenkeel.operators.quantiles import with_ranks
from evenkeel.plans.exams.rules import (
    MAX_SCORE,
    ID_COLUMNS,
    above_pass_mark,
    best_scores,
    get_registered_best_scores,
    filter_finite_scores,
)
from evenkeel.workspace import materialize_if_needed


def count_passed(parsed: DataFrame) -> DataFrame:
    """Return one row: ``n_passed`` distinct registered ids and ``n_skipped`` malformed lines.

    Both counts come from a single scan of the parsed id and score lines. Failed attempts are
    dropped before the shuffle, and all malformed lines are grouped under a null id.
    """
    is_malformed = isnotnull("problem")
    is_registration = expr("file_kind = 'ids'")
    lines = parsed.filter("file_kind IN ('ids', 'scores')")
    filtered = lines.filter(is_malformed | is_registration | above_pass_mark("score"))
    per_id = filtered.groupBy(when(~is_malformed, col("candidate_id"))).agg(
        bool_or(is_registration).alias("listed"),
        bool_or(~is_registration).alias("passed"),
        count("problem").alias("n_bad"),
    )
    return per_id.selectExpr(
        "count_if(listed AND passed AND n_bad = 0) AS n_passed",
        "coalesce(sum(n_bad), 0) AS n_skipped",
    )


def get_passing_best_scores(scores: DataFrame) -> DataFrame:
    """Return ``best_score`` for ids above the pass mark, dropping failed attempts at the scan."""
    return best_scores(scores.filter(above_pass_mark("score")))


def get_passed_candidates(candidates: DataFrame, scores: DataFrame) -> DataFrame:
    """Return passing candidate rows with ``best_score``. Filters and aggregates before the join."""
    return lookup_join(candidates, get_passing_best_scores(scores), ID_COLUMNS)


def get_passed_candidates_co_partitioned(
    candidates: DataFrame, scores: DataFrame, num_partitions: int
) -> DataFrame:
    """Like :func:`get_passed_candidates`, but co-partition the join into ``num_partitions``."""
    return skew_join(
        [candidates], ID_COLUMNS, [get_passing_best_scores(scores)], num_partitions
    )


def join_best_scores(candidates: DataFrame, scores: DataFrame) -> DataFrame:
    """Return every scored candidate row with its ``best_score``. Aggregates before the join."""
    return lookup_join(candidates, best_scores(scores), ID_COLUMNS)


def get_best_attempts_with_names(
    candidates: DataFrame, scores: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return the best attempt for each registered id with a score. Joins before aggregating.

    Unlike the plans that aggregate first, this deduplicates ids, keeping the name that sorts last.
    """
    attempts = filter_finite_scores(scores).selectExpr(
        *ID_COLUMNS, "score AS best_score"
    )
    joined = skew_join(
        [candidates.distinct(), attempts], ID_COLUMNS, partitions=num_partitions
    )
    return argmax_by_key(joined, ID_COLUMNS, "best_score")


def rank_candidates(candidates: DataFrame, scores: DataFrame) -> DataFrame:
    """Rank registered ids by best score, adding ``place`` and ``percentile``. Ties share a rank.

    Only the distinct scores are sorted, and their ranks are then joined back to the candidates.
    """
    best_df = materialize_if_needed(
        get_registered_best_scores(candidates, scores), "best-scores"
    )
    score_counts = materialize_if_needed(
        value_counts(best_df, ["best_score"]), "score-counts"
    )
    score_ranks = with_ranks(score_counts, [], ["best_score"], weight="n").selectExpr(
        "best_score",
        "n_ranked - last_rank + 1 AS place",
        "100D * last_rank / n_ranked AS percentile",
    )
    ranked = lookup_join(best_df, score_ranks, ["best_score"])
    return ranked.select(*ID_COLUMNS, "best_score", "place", "percentile")


def sweep_pass_marks(candidates: DataFrame, scores: DataFrame) -> DataFrame:
    """Count the registered ids above, and at or above, each possible pass mark in steps of 0.1."""
    max_tenths = round(MAX_SCORE * 10)
    rounded_scores = get_registered_best_scores(candidates, scores).selectExpr(
        "best_score",
        f"int(greatest(0, least({max_tenths}, rint(best_score * 10)))) AS tenths",
    )
    # Even positions are scores exactly on a mark, and odd positions are scores between marks.
    positions = rounded_scores.selectExpr(
        "2 * tenths + int(sign(best_score - tenths / 10)) AS position"
    )
    zero_count_df = scores.sparkSession.sql("SELECT 0 AS position, 0L AS n")
    per_mark = (
        value_counts(positions, ["position"])
        .union(zero_count_df)
        .selectExpr("*", f"explode(sequence(0, {max_tenths})) AS mark_tenths")
    )
    return per_mark.groupBy("mark_tenths").agg(
        *sql_expressions(
            "sum(if(position > 2 * mark_tenths, n, 0)) AS n_above",
            "sum(if(position >= 2 * mark_tenths, n, 0)) AS n_at_least",
        )
    )


def count_grades(scores: DataFrame, grade_scale: DataFrame) -> DataFrame:
    """Count attempts per ``grade``, using a lookup table that maps integer ``points`` to grades.

    Attempts with no match in ``grade_scale`` are counted under a null grade.
    """
    per_points = value_counts(
        filter_finite_scores(scores).selectExpr("floor(score) AS points"), ["points"]
    )
    graded = per_points.join(grade_scale, "points", "left")
    return graded.groupBy("grade").agg(expr("sum(n) AS n_attempts"))
