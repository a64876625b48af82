"""Text jobs on a small file. Its lines are made up for the tests."""

import pytest

from evenkeel.plans.text import attribution, jobs, stats
from evenkeel.sources.lines import MalformedLineError, accepted, read_lines
from evenkeel.sources.tables import read_table
from evenkeel.sources.tagged import parse_tagged, parse_tagged_untrimmed
from tests.compare import assert_same_rows, collect_rows
from tests.tables import write_text

LINES = [
    "1 // imperdiet sed imperdiet.",
    "1 // Imperdiet a, b.",
    "2 // x imperdiet y // z",
    "lost",
]


@pytest.fixture
def text_file(tmp_path):
    return write_text(tmp_path / "text.txt", LINES)


def test_sender_stats(spark, text_file, tmp_path):
    report = jobs.sender_stats(spark, text_file, str(tmp_path / "out"))
    assert_same_rows(report.rows, [("1", 2, 6, 10, 1), ("2", 1, 5, 9, 1)])
    assert report.figures == {"senders": 2, "skipped lines": 1}


def test_sender_stats_counts_custom_keyword(spark, text_file, tmp_path):
    report = jobs.sender_stats(spark, text_file, str(tmp_path / "out"), word="//")
    assert_same_rows(report.rows.select("sender", "occurrences"), [("1", 0), ("2", 1)])


def test_untrimmed_stats_count_leading_space_and_truncate_at_second_delimiter(
    spark, text_file
):
    messages = accepted(parse_tagged_untrimmed(read_lines(spark, text_file)))
    assert_same_rows(
        stats.summarise_untrimmed(messages), [("1 ", 2, 8, 10, 1), ("2 ", 1, 4, 9, 1)]
    )


@pytest.mark.parametrize("job", [jobs.sender_stats, jobs.ingest_text])
def test_strict_mode_error_includes_malformed_line(spark, text_file, tmp_path, job):
    with pytest.raises(MalformedLineError, match="no_tag: 'lost'"):
        job(spark, text_file, str(tmp_path / "out"), strict=True)


def test_valid_and_quarantined_counts_reconcile_after_rerun(spark, text_file, tmp_path):
    for _ in range(2):
        report = jobs.ingest_text(spark, text_file, str(tmp_path / "out"))
    assert report.figures == {"messages": 3, "quarantined lines": 1}
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert_same_rows(quarantine_df.drop("line_id"), [("lost", "no_tag")])


def test_sender_attribution_beats_majority_class_baseline(spark, large_tables):
    tagged_df = accepted(parse_tagged(read_table(spark, large_tables, "text_lines")))
    masked_df = tagged_df.selectExpr(
        "line_id", "body", "if(line_id % 50 = 0, '', sender) AS sender"
    )
    labels = dict(collect_rows(tagged_df.select("line_id", "sender")))
    predictions = collect_rows(attribution.predict_senders(masked_df))
    holdout_labels = [labels[line_id] for line_id, _, _ in predictions]
    n_correct = sum(labels[line_id] == sender for line_id, sender, _ in predictions)
    assert n_correct > 2 * max(map(holdout_labels.count, set(holdout_labels)))


def test_untrimmed_stats_distinguish_empty_sender_from_malformed_lines(spark, tmp_path):
    # The last two lines are intentionally malformed.
    path = write_text(
        tmp_path / "text.txt", ["7 // a imperdiet", "//bb", "no tag", "8 //"]
    )
    report = jobs.sender_stats(spark, path, f"{tmp_path}/out", untrimmed=True)
    assert_same_rows(report.rows, [("7 ", 1, 3, 9, 1), ("", 1, 1, 2, 0)])
    assert report.figures == {"senders": 2, "skipped lines": 2}
