"""Per-candidate attempt histories and retake statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    arrays_zip,
    col,
    concat,
    expr,
    get,
    inline,
    lit,
)

from evenkeel.functions.columns import sql_expressions
from evenkeel.operators.logistic import fit_logistic
from evenkeel.operators.ordering import Running, WindowFrame, running
from evenkeel.operators.sketches import distinct_sketch
from evenkeel.plans.exams.rules import (
    ALLOWED_ATTEMPTS,
    MAX_SCORE,
    ID_COLUMNS,
    PASS_MARK,
    filter_finite_scores,
)
from evenkeel.workspace import materialize


def number_attempts(scores: DataFrame) -> DataFrame:
    """Deduplicate timestamped attempts and add ``attempt_no`` and the candidate's ``best_before``.

    Attempts are ordered by timestamp and then by score.
    """
    attempts = (
        filter_finite_scores(scores)
        .filter("taken_at IS NOT NULL")
        .select(*ID_COLUMNS, "taken_at", "score")
    )
    aggregates = {
        "attempt_no": Running.count(),
        "best_before": Running("max", "score", WindowFrame.BEFORE),
    }
    return running(
        attempts.distinct(),
        ID_COLUMNS,
        ["taken_at", "score"],
        aggregates,
        sample_from=attempts,
    )


def build_attempt_histories(scores: DataFrame) -> DataFrame:
    """Return each candidate's allowed-attempt scores, score gains and first passing attempt."""
    score_exprs = (
        f"max(if(attempt_no = {n + 1}, score, NULL))" for n in range(ALLOWED_ATTEMPTS)
    )
    per_candidate = (
        number_attempts(scores)
        .groupBy(*ID_COLUMNS)
        .agg(
            *sql_expressions(
                "count(*) AS n_attempts",
                f"array_compact(array({', '.join(score_exprs)})) AS first_scores",
                "max_by(score, attempt_no) AS last_score",
                f"min(if(score >= {PASS_MARK}, attempt_no, NULL)) AS passing_attempt",
            )
        )
    )
    retake_scores_sql = f"slice(first_scores, 2, {ALLOWED_ATTEMPTS})"
    return per_candidate.selectExpr(
        *ID_COLUMNS,
        "n_attempts",
        "first_scores",
        f"transform({retake_scores_sql}, (score, i) -> score - first_scores[i]) AS gains",
        "last_score",
        "passing_attempt",
    )


def build_score_sheets(scores: DataFrame) -> DataFrame:
    """Build each candidate's score sheet: one row per allowed attempt, plus the latest score.

    Unused attempts are padded with null scores. ``change`` is relative to the first attempt.
    """
    slot_labels = [f"attempt {n + 1}" for n in range(ALLOWED_ATTEMPTS)] + ["latest"]
    null_padding = array_repeat(lit(None).cast("double"), ALLOWED_ATTEMPTS)
    slot_scores = array_append(
        F.slice(concat("first_scores", null_padding), 1, ALLOWED_ATTEMPTS),
        col("last_score"),
    )
    sheets = build_attempt_histories(scores).select(
        *ID_COLUMNS,
        get("first_scores", 0).alias("first_score"),
        inline(arrays_zip(lit(slot_labels).alias("slot"), slot_scores.alias("score"))),
    )
    return sheets.selectExpr(
        *ID_COLUMNS, "slot", "score", "score - first_score AS change"
    )


def summarise_by_attempt(scores: DataFrame) -> DataFrame:
    """Compute mean score and pass rate by attempt number, pooling all attempts over the limit."""
    capped_attempt_no = expr(
        f"int(least(attempt_no, {ALLOWED_ATTEMPTS + 1})) AS attempt_no"
    )
    passed_sql = f"score >= {PASS_MARK}"
    passed_before_sql = f"best_before >= {PASS_MARK}"
    return (
        number_attempts(scores)
        .groupBy(capped_attempt_no)
        .agg(
            *sql_expressions(
                "count(*) AS n_attempts",
                "avg(score) AS avg_score",
                f"count_if({passed_sql}) / count(*) AS pass_rate",
                f"count_if({passed_sql} AND ({passed_before_sql}) IS NOT TRUE) AS n_first_passes",
            )
        )
    )


def estimate_active_candidates(scores: DataFrame, days: int = 7) -> DataFrame:
    """Return each exam day's row count and approximate distinct ids, daily and over ``days`` days.

    A single scan builds one sketch per day, and the trailing windows only merge those sketches.
    """
    by_day = scores.filter("taken_at IS NOT NULL").groupBy(
        expr("date(taken_at) AS day")
    )
    daily_sketches = by_day.agg(
        expr("count(*) AS n"), distinct_sketch("candidate_id").alias("ids")
    )
    exploded = daily_sketches.selectExpr(
        "*", f"explode(sequence(0, {days - 1:d})) AS age"
    )
    per_window = exploded.groupBy(expr("date_add(day, age) AS exam_day")).agg(
        *sql_expressions(
            "max(if(age = 0, n, NULL)) AS n_rows",
            "max(if(age = 0, hll_sketch_estimate(ids), NULL)) AS day_candidates",
            "hll_sketch_estimate(hll_union_agg(ids)) AS week_candidates",
        )
    )
    return per_window.filter("n_rows IS NOT NULL")


def estimate_retake_pass_probability(scores: DataFrame) -> DataFrame:
    """Estimate the retake pass probability for each failing first score by logistic regression.

    Falls back to the observed pass rate if no finite fit exists.
    """
    attempts = scores.filter(
        f"score BETWEEN 0 AND {MAX_SCORE} AND taken_at IS NOT NULL"
    )
    # Detect retakes by comparing each candidate's first and last attempts, which avoids a sort.
    per_candidate = attempts.groupBy(*ID_COLUMNS).agg(
        *sql_expressions(
            "min(struct(taken_at, score)) AS first",
            "max(struct(taken_at, score)) AS last",
            f"max(score) >= {PASS_MARK} AS passed",
        )
    )
    retake_candidates = per_candidate.filter(
        f"first.score < {PASS_MARK} AND first != last"
    )
    per_score = retake_candidates.groupBy(expr("first.score AS first_score")).agg(
        *sql_expressions("count(*) AS n_candidates", "count_if(passed) AS n_passed")
    )
    outcomes = materialize(per_score, "retake-outcomes")
    model = fit_logistic(outcomes, "first_score", "n_candidates", "n_passed")
    probability = (
        model.probability("first_score") if model else expr("n_passed / n_candidates")
    )
    return outcomes.withColumn("pass_probability", probability)
