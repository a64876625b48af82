"""Text jobs on tagged text files."""

from pyspark.sql import SparkSession

from evenkeel.plans.report import Report
from evenkeel.plans.text import stats
from evenkeel.sources.lines import read_lines, require_no_malformed_lines
from evenkeel.sources.tables import with_row_ids, write_table
from evenkeel.sources.tagged import parse_tagged, parse_tagged_untrimmed
from evenkeel.workspace import materialize


def sender_stats(
    spark: SparkSession,
    path: str,
    output: str,
    word: str = stats.CRITICAL_WORD,
    strict: bool = False,
    untrimmed: bool = False,
) -> Report:
    """Write each sender's line count, word count, maximum word length and critical word count.

    Untrimmed mode reproduces a naive split, which keeps the spaces around a sender and counts
    empty tokens as words. Use it to reconcile with legacy results.
    """
    parse = parse_tagged_untrimmed if untrimmed else parse_tagged
    summarise = stats.summarise_untrimmed if untrimmed else stats.summarise
    parsed = parse(read_lines(spark, path))
    # Group malformed lines under a null sender so they are counted in the same pass.
    messages = parsed.selectExpr("if(problem IS NULL, sender, NULL) AS sender", "body")
    totals = materialize(summarise(messages, word=word), "sender-totals")
    (n_skipped,) = (
        totals.filter("sender IS NULL").selectExpr("coalesce(sum(n_lines), 0)").first()
    )
    if strict and n_skipped:
        require_no_malformed_lines(parsed)
    df = write_table(totals.filter("sender IS NOT NULL"), output)
    return Report(
        df, {"senders": df.count(), "skipped lines": n_skipped}, rows_to_show=20
    )


def ingest_text(
    spark: SparkSession, path: str, output: str, strict: bool = False
) -> Report:
    """Load tagged text into a table of messages with text measures and quarantine malformed lines."""
    lines = with_row_ids(read_lines(spark, path), "line_id")
    parsed = parse_tagged(lines)
    if strict:
        require_no_malformed_lines(parsed)
    messages = stats.ingest(parsed, output)
    n_valid = messages.count()
    return Report(
        messages, {"messages": n_valid, "quarantined lines": lines.count() - n_valid}
    )
