"""Predict the sender of untagged lines with multinomial naive Bayes.

A sender's log score for a line is decomposed into a constant cost per in-vocabulary word and a
gain for each word the sender used in training. This keeps the model sparse: it stores only
observed (word, sender) pairs, and each line is joined only to the words it contains.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array_append, array_min, explode, expr, get

from evenkeel.functions.columns import nested_literal, sql_expressions, sql_double
from evenkeel.functions.strings import split_words
from evenkeel.operators.aggregates import value_counts
from evenkeel.operators.joins import lookup_join
from evenkeel.sources.records import from_records
from evenkeel.workspace import materialize

KNOWN_SENDERS = tuple(str(number) for number in range(1, 201))
SMOOTHING = 0.1
_SCORE_TIE_TOLERANCE = 1e-6

# Sentinel token added once per line to carry the sender priors. Words are never empty, so it cannot collide.
_LINE_TOKEN = ""
# Sentinel sender number used to count a line's in-vocabulary words.
_WORD_COUNTER = -1


def predict_senders(
    parsed: DataFrame, senders: Sequence[str] = KNOWN_SENDERS
) -> DataFrame:
    """Train on lines from ``senders`` and predict the sender of each non-empty untagged line."""
    return WordHabits.learn(parsed, senders).attribute(
        parsed.filter("sender = '' AND body != ''")
    )


@dataclass(frozen=True)
class WordHabits:
    """A trained naive Bayes model. ``sender_no`` is an index into the sorted ``senders``.

    ``gains`` has one row per token with an array of ``(sender_no, gain)``, at most one per sender.
    """

    senders: list[str]
    cost_per_word: list[float]
    gains: DataFrame

    @classmethod
    def learn(
        cls, messages: DataFrame, senders: Sequence[str], smoothing: float = SMOOTHING
    ) -> "WordHabits":
        """Fit the model on the word counts of ``senders``, ignoring all other lines."""
        senders = sorted(set(senders))
        token_counts = materialize(
            _count_tokens_by_sender(messages, senders), "word-uses"
        )
        totals = _collect_sender_totals(token_counts)
        n_lines = sum(row.n_lines for row in totals)
        total_pseudocount = smoothing * max(
            1, sum(row.vocabulary_part for row in totals)
        )
        costs = [0.0] * len(senders)
        for row in totals:
            costs[row.sender_no] = math.log(
                smoothing / (row.n_words + total_pseudocount)
            )

        def build_gains_expr(gain_expr: str) -> str:
            return f"transform(uses, u -> struct(u.sender_no AS sender_no, {gain_expr} AS gain))"

        log_priors = build_gains_expr(f"ln(u.n / {n_lines})")
        word_gains = build_gains_expr(f"log1p(u.n / {sql_double(smoothing)})")
        gains_with_counter = f"array_append({word_gains}, struct({_WORD_COUNTER} AS sender_no, 1D AS gain))"
        gains = (
            f"if(token = '{_LINE_TOKEN}', {log_priors}, {gains_with_counter}) AS gains"
        )
        return cls(senders, costs, token_counts.selectExpr("token", gains))

    def attribute(self, lines: DataFrame) -> DataFrame:
        """Return the most likely ``sender`` of each ``body`` and its ``log_score``, by ``line_id``.

        Out-of-vocabulary words are ignored. Ties go to the first sender in sort order.
        """
        gains = lookup_join(_explode_tokens(lines, "line_id"), self.gains, ["token"])
        per_sender = (
            gains.selectExpr("line_id", "inline(gains)")
            .groupBy("line_id", "sender_no")
            .agg(expr("sum(gain) AS gain"))
        )
        per_line = per_sender.groupBy("line_id").agg(
            *sql_expressions(
                f"sum(if(sender_no = {_WORD_COUNTER}, gain, 0)) AS n_known",
                "collect_list(if(sender_no >= 0, struct(sender_no, gain), NULL)) AS gains",
            )
        )
        costs = nested_literal(self.cost_per_word, "array<double>")
        scored = per_line.withColumn("costs", costs).selectExpr(
            "line_id",
            "transform(gains, g -> g.gain + n_known * costs[g.sender_no]) AS scores",
            "array_max(scores) AS log_score",
            f"filter(gains.sender_no, (n, i) -> scores[i] >= log_score - {_SCORE_TIE_TOLERANCE}) AS tied",
        )
        sender = get(nested_literal(self.senders, "array<string>"), array_min("tied"))
        return scored.select("line_id", sender.alias("sender"), "log_score")


def _explode_tokens(lines: DataFrame, key: str) -> DataFrame:
    tokens = array_append(split_words("body"), _LINE_TOKEN)
    return lines.select(key, explode(tokens).alias("token"))


def _count_tokens_by_sender(messages: DataFrame, senders: Sequence[str]) -> DataFrame:
    """Return one row per token with an array of ``(sender_no, n)`` counts, at most one per sender."""
    spark = messages.sparkSession
    sender_lookup = from_records(
        spark, enumerate(senders), "sender_no int, sender string"
    )
    tokens = _explode_tokens(
        lookup_join(messages, sender_lookup, ["sender"]), "sender_no"
    )
    counts = value_counts(tokens, ["token", "sender_no"])
    return counts.groupBy("token").agg(
        expr("collect_list(struct(sender_no, n)) AS uses")
    )


def _collect_sender_totals(token_counts: DataFrame) -> list[Row]:
    """Collect line and word totals for each sender in the training data.

    Each distinct word counts toward exactly one sender's ``vocabulary_part``, so that column sums
    to the vocabulary size.
    """
    entries = token_counts.selectExpr(
        f"token = '{_LINE_TOKEN}' AS is_line", "posexplode(uses) AS (i, u)"
    )
    totals = entries.groupBy("u.sender_no").agg(
        *sql_expressions(
            "sum(if(is_line, u.n, 0)) AS n_lines",
            "sum(if(is_line, 0, u.n)) AS n_words",
            "count_if(i = 0 AND NOT is_line) AS vocabulary_part",
        )
    )
    return totals.collect()
