"""Compute line, word and critical word counts and maximum word length, per line or per key."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, length, size

from evenkeel.functions.strings import (
    count_equal,
    longest_length,
    split_words,
    utf16_length,
)
from evenkeel.operators.custom import Aggregator, aggregate_by_key
from evenkeel.sources.lines import accepted, get_malformed_lines
from evenkeel.sources.tables import write_table

# Default word whose occurrences are counted.
CRITICAL_WORD = "imperdiet"
MEASURE_COLUMNS = ("n_words", "max_word_length", "occurrences")
STATS_SCHEMA = "n_lines bigint, n_words bigint, max_word_length int, occurrences bigint"


def with_text_measures(messages: DataFrame, word: str = CRITICAL_WORD) -> DataFrame:
    """Add ``MEASURE_COLUMNS`` for each ``body``. Words are case-sensitive and include punctuation."""
    measures = {
        "n_words": size("words").cast("bigint"),
        "max_word_length": longest_length("words"),
        "occurrences": count_equal("words", word).cast("bigint"),
    }
    return (
        messages.withColumn("words", split_words("body"))
        .withColumns(measures)
        .drop("words")
    )


def summarise(
    messages: DataFrame, keys: Sequence[str] = ("sender",), word: str = CRITICAL_WORD
) -> DataFrame:
    """Aggregate message bodies by ``keys`` into ``n_lines`` and ``MEASURE_COLUMNS``."""
    tokens = messages.selectExpr(
        *keys, "posexplode(split(body, ' ')) AS (position, piece)"
    )
    return _aggregate_tokens(tokens, keys, word, expr("piece != ''"), length("piece"))


def summarise_untrimmed(
    messages: DataFrame, keys: Sequence[str] = ("sender",), word: str = CRITICAL_WORD
) -> DataFrame:
    """Compute the :func:`summarise` statistics with Java ``String.split(" ")`` semantics.

    Empty tokens count as words unless they are trailing, so a leading space adds one word, and an
    empty body counts as one empty word. Lengths are in UTF-16 code units.
    """
    bodies = messages.selectExpr(
        *keys, "body = '' OR rtrim(body) != '' AS has_words", "body"
    )
    tokens = bodies.selectExpr(
        "*", "posexplode(split(rtrim(body), ' ')) AS (position, piece)"
    )
    return _aggregate_tokens(
        tokens, keys, word, col("has_words"), utf16_length("piece")
    )


def _aggregate_tokens(
    tokens: DataFrame,
    keys: Sequence[str],
    word: str,
    is_word: Column,
    token_length: Column,
) -> DataFrame:
    """Aggregate exploded tokens into text statistics per key.

    Unlike higher-order array functions, this compiles to a single loop with whole-stage codegen.
    The tokens themselves are never shuffled.
    """
    return tokens.groupBy(*keys).agg(
        expr("count_if(position = 0) AS n_lines"),
        count_if(is_word).alias("n_words"),
        F.max(token_length).alias("max_word_length"),
        count_if(col("piece") == word).alias("occurrences"),
    )


def summarise_longest_lines(measures: DataFrame, k: int = 3) -> DataFrame:
    """Return each sender's line count, word count and fraction of words in its ``k`` longest lines."""

    def merge(left: tuple, right: tuple) -> tuple:
        return (
            left[0] + right[0],
            left[1] + right[1],
            sorted(left[2] + right[2], reverse=True)[:k],
        )

    def add_batch(state: tuple, word_counts: np.ndarray) -> tuple:
        return merge(
            state,
            (
                len(word_counts),
                int(word_counts.sum()),
                np.sort(word_counts)[-k:].tolist(),
            ),
        )

    aggregator = Aggregator(
        "n_lines bigint, n_words bigint, longest array<bigint>",
        (0, 0, []),
        add_batch,
        merge,
    )
    return aggregate_by_key(measures, ["sender"], ["n_words"], aggregator).selectExpr(
        "* EXCEPT (longest)",
        "try_divide(aggregate(longest, 0L, (sum, n) -> sum + n), n_words) AS share_in_longest",
    )


def ingest(parsed: DataFrame, output: str) -> DataFrame:
    """Overwrite the ``messages`` and ``quarantine`` tables in ``output``; return the messages."""
    write_table(
        get_malformed_lines(parsed).select("line_id", "line", "problem"),
        f"{output}/quarantine",
    )
    messages = with_text_measures(accepted(parsed)).select(
        "line_id", "sender", "body", *MEASURE_COLUMNS
    )
    return write_table(messages, f"{output}/messages")
