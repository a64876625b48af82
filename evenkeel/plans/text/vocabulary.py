"""Word frequency and vocabulary statistics, overall and per sender."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    desc,
    explode,
    explode_outer,
    hll_sketch_estimate,
    regexp_replace,
)

from evenkeel.functions.columns import sql_expressions
from evenkeel.functions.strings import ascii_lower, split_words
from evenkeel.operators.aggregates import value_counts
from evenkeel.operators.cogroup import cogroup
from evenkeel.operators.sketches import distinct_sketch
from evenkeel.operators.topk import bottom_k_per_key

# Matches trailing commas and periods. The lookbehind keeps matching linear-time on long runs.
_TRAILING_PUNCTUATION = r"[,.](?<![,.]{2})[,.]*+(?= |\z)"


def count_words_per_sender(messages: DataFrame) -> DataFrame:
    """Count ``n_uses`` per sender and word, ignoring ASCII case and trailing commas and periods."""
    normalized_body = regexp_replace(ascii_lower("body"), _TRAILING_PUNCTUATION, "")
    words = messages.select(
        "sender", explode(split_words(normalized_body)).alias("word")
    )
    return value_counts(words, ["sender", "word"], "n_uses")


def compute_word_frequencies(messages: DataFrame, word_list: DataFrame) -> DataFrame:
    """Return each used word's frequency, sender count and whether it is in ``word_list``."""
    inputs = [
        count_words_per_sender(messages),
        word_list.selectExpr("word", "true AS listed"),
    ]
    word_stats = cogroup(inputs, ["word"]).agg(
        *sql_expressions(
            "sum(n_uses) AS n_uses",
            "count(n_uses) AS n_senders",
            "count(listed) > 0 AS is_listed",
        )
    )
    return word_stats.filter("n_senders > 0")


def get_top_words(messages: DataFrame, k: int = 10) -> DataFrame:
    """Return each sender's ``k`` most frequent words, breaking ties by ascending word order."""
    top_words = bottom_k_per_key(
        count_words_per_sender(messages), ["sender"], [desc("n_uses"), "word"], k
    )
    return top_words.select("sender", "place", "word", "n_uses")


def estimate_vocabulary_sizes(messages: DataFrame) -> DataFrame:
    """Return each sender's exact word count and approximate distinct word count."""
    words = messages.select("sender", explode_outer(split_words("body")).alias("word"))
    return words.groupBy("sender").agg(
        count("word").alias("n_words"),
        hll_sketch_estimate(distinct_sketch("word")).alias("distinct_words"),
    )
