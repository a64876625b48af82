"""Generate sentences of filler text with an exact total word count."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, expr, lit, when

from evenkeel.functions.draws import SeededRandom
from evenkeel.functions.strings import capitalize
from evenkeel.plans.synthetic.choices import Choices
from evenkeel.plans.synthetic.tables import (
    DEFAULT_SEED,
    generate_row_numbers,
    require_at_least,
)
from evenkeel.sources.tagged import TAG_DELIMITER

# Sentence length bounds, and the probability of a comma after any word but the last.
MIN_SENTENCE_WORDS = 2
MAX_SENTENCE_WORDS = 13
COMMA_PROBABILITY = 0.2


def generate_filler_lines(
    word_list: DataFrame,
    n_words: int,
    n_lines: int,
    n_senders: int = 0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate ``n_lines`` lines with ``n_words`` words in total, sampled uniformly from ``word_list``.

    Each line has between 0.5 and 1.5 times the average word count. If ``n_senders`` is nonzero,
    each line is prefixed with a sender tag from 1 to ``n_senders``.
    """
    require_at_least(1, n_lines=n_lines)
    require_at_least(max(2, n_lines), n_words=n_words)
    require_at_least(0, n_senders=n_senders)
    rng = SeededRandom(seed)
    vocabulary = Choices.of(word_list.select("word"))

    lines = generate_row_numbers(word_list.sparkSession, n_lines).withColumn(
        "n_words", _line_length(n_words, n_lines, seed)
    )
    sentences = _with_sentence_text(_split_into_sentences(lines, rng), vocabulary, seed)
    # Sentences are still partitioned by row_no, so this aggregation needs no shuffle.
    bodies = sentences.groupBy("row_no").agg(
        expr(
            "array_join(sort_array(collect_list(struct(start, text))).text, ' ') AS line"
        )
    )
    if not n_senders:
        return bodies
    sender = rng.integer("sender", 1, n_senders + 1).cast("string")
    return bodies.withColumn("line", concat(sender, lit(f" {TAG_DELIMITER} "), "line"))


def _line_length(n_words: int, n_lines: int, seed: int) -> Column:
    """Return each line's word count, giving paired lines opposite deviations from the average.

    The deviations cancel out, so the total is exact even though each row is computed independently.
    """
    average, remainder = divmod(n_words, n_lines)
    max_deviation = (average - 1) // 2
    deviation = SeededRandom(seed, "(row_no + 1) div 2").integer(
        "line length", -max_deviation, max_deviation + 1
    )
    n_paired_lines = n_lines - n_lines % 2
    sign = expr(f"if(row_no > {n_paired_lines}, 0, row_no % 2 * 2 - 1)")
    return (expr(f"{average} + int(row_no <= {remainder})") + sign * deviation).cast(
        "int"
    )


def _split_into_sentences(lines: DataFrame, rng: SeededRandom) -> DataFrame:
    """Return one row per sentence, with its word offset in the line (``start``) and its ``length``."""
    explode_expr = (
        f"explode(sequence(0, (n_words - 1) div {MIN_SENTENCE_WORDS})) AS turn"
    )
    sampled_length = rng.integer(
        "sentence length", MIN_SENTENCE_WORDS, MAX_SENTENCE_WORDS + 1, "turn"
    )
    running_window = (
        Window.partitionBy("row_no")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    candidates = lines.selectExpr("*", explode_expr).withColumn("drawn", sampled_length)
    with_offsets = candidates.withColumn(
        "start", F.sum("drawn").over(running_window) - col("drawn")
    )
    return with_offsets.filter("start < n_words").selectExpr(
        "row_no", "start", "least(drawn, n_words - start) AS length"
    )


def _with_sentence_text(
    sentences: DataFrame, vocabulary: Choices, seed: int
) -> DataFrame:
    """Add each sentence's ``text``, using a column per word instead of a lambda to allow codegen."""
    rng = SeededRandom(seed, "sentence_id")
    word_indices = range(MAX_SENTENCE_WORDS)
    positions = {
        f"pick_{i}": rng.integer(f"word {i}", 0, vocabulary.size) for i in word_indices
    }
    parts = [capitalize("pick_0.word")]
    for i in word_indices[1:]:
        separator = when(rng.chance(f"comma {i}", COMMA_PROBABILITY), ", ").otherwise(
            " "
        )
        parts.append(when(expr(f"length > {i}"), concat(separator, f"pick_{i}.word")))
    with_ids = sentences.selectExpr("*", "xxhash64(row_no, start) AS sentence_id")
    with_words = vocabulary.pick(with_ids, positions)
    return with_words.withColumn("text", concat_ws("", *parts, lit(".")))
