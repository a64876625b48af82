"""Text queries over a directory of tables.

``text_lines`` holds the raw lines of a tagged text file. The entry points in ``jobs`` run the same
logic directly on the file, count skipped lines and support a strict mode.
"""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.plans.text import attribution, stats, vocabulary
from evenkeel.sources.lines import accepted
from evenkeel.sources.tables import read_lines_table, read_table
from evenkeel.sources.tagged import parse_tagged, parse_tagged_untrimmed
from evenkeel.workspace import new_scratch_path


def _read_text_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "text_lines")


def _read_messages(spark: SparkSession, tables: str) -> DataFrame:
    return accepted(parse_tagged(_read_text_lines(spark, tables)))


def _parse_lines_in_parallel(spark: SparkSession, tables: str) -> DataFrame:
    return parse_tagged(read_lines_table(spark, tables, "text_lines"))


def sender_text_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Return each sender's line count, word count, maximum word length and critical word count."""
    return stats.summarise(_read_messages(spark, tables))


def sender_text_stats_as_coded(spark: SparkSession, tables: str) -> DataFrame:
    """Return statistics with untrimmed senders and empty tokens, to reconcile with legacy results."""
    return stats.summarise_untrimmed(
        accepted(parse_tagged_untrimmed(_read_text_lines(spark, tables)))
    )


def daily_text_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Return text statistics by send date, grouping lines without a timestamp under a null date."""
    messages = _read_messages(spark, tables).selectExpr(
        "date(sent_at) AS sent_on", "body"
    )
    return stats.summarise(messages, ["sent_on"])


def line_measures(spark: SparkSession, tables: str) -> DataFrame:
    """Return the word count, maximum word length and critical word count of each tagged line."""
    return stats.with_text_measures(_read_messages(spark, tables)).select(
        "line_id", *stats.MEASURE_COLUMNS
    )


def sender_longest_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return the fraction of each sender's words that are in its three longest lines."""
    return stats.summarise_longest_lines(
        stats.with_text_measures(_read_messages(spark, tables))
    )


def tagged_text_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Write messages with their text measures, quarantine malformed lines, and return the messages."""
    return stats.ingest(
        _parse_lines_in_parallel(spark, tables), new_scratch_path(spark, "text-tables")
    )


def word_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    """Return each word's frequency, its distinct sender count and whether it is in the word list."""
    messages = accepted(_parse_lines_in_parallel(spark, tables))
    return vocabulary.compute_word_frequencies(
        messages, read_table(spark, tables, "word_list")
    )


def sender_top_words(spark: SparkSession, tables: str) -> DataFrame:
    """Return each sender's 10 most frequent words."""
    return vocabulary.get_top_words(accepted(_parse_lines_in_parallel(spark, tables)))


def approx_sender_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Return the approximate distinct word count for each sender."""
    return vocabulary.estimate_vocabulary_sizes(
        accepted(_parse_lines_in_parallel(spark, tables))
    )


def untagged_line_senders(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the most likely sender of each untagged line from its words."""
    return attribution.predict_senders(_parse_lines_in_parallel(spark, tables))
