"""Test that streams match batch results regardless of batching, arrival order and restarts."""

import os
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from evenkeel.catalog import duckdb_sql
from evenkeel.sources.keyed_table import KeyedTable
from evenkeel.sources.tables import table_path
from evenkeel.streaming import jobs, queries
from evenkeel.streaming.feeds import FEEDS, start_feed
from tests.compare import assert_same_rows, assert_same_table, run_duckdb_query
from tests.tables import arrow_table, write_text

QUERY_BY_FEED = {
    "sender-stats": queries.stream_sender_text_stats,
    "sender-hours": queries.stream_sender_hourly_stats,
    "best-metrics": queries.stream_best_metrics,
    "exam-ingest": queries.stream_exam_files_ingest,
    "verdicts": queries.stream_exam_verdicts,
    "distinct-scores": queries.stream_distinct_scores,
    "laptop-prices": queries.stream_similar_avg_price,
    "encounter-sessions": queries.stream_encounter_sessions,
}
APPEND_ONLY_FEEDS = ("distinct-scores", "exam-ingest")
NUM_PARTS = 4


def add_file(input_dir, table_name, table):
    table_dir = Path(table_path(input_dir, table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / "_incomplete")
    (table_dir / "_incomplete").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


class Replay:
    """Replay a feed's source tables in batches of interleaved rows."""

    def __init__(self, spark, feed, source_dir, input_dir):
        self.spark = spark
        self.feed = feed
        self.source = source_dir
        self.arrivals = str(input_dir)
        self.state = str(input_dir / "state")
        shutil.copy(table_path(source_dir, "laptops"), input_dir)

    def deliver(self, part_index):
        for name in set(FEEDS[self.feed][1]) - {"laptops"}:
            table = pq.read_table(table_path(self.source, name))
            add_file(
                self.arrivals,
                name,
                table.take(list(range(part_index, len(table), NUM_PARTS))),
            )

    def catch_up(self):
        report = jobs.stream(
            self.spark, self.feed, self.arrivals, self.state, files_per_batch=1
        )
        expected = run_duckdb_query(self.arrivals, duckdb_sql(QUERY_BY_FEED[self.feed]))
        assert_same_table(report.rows.toArrow(), expected)


def test_ingests_exam_files_incrementally(spark, tmp_path):
    # The email address is synthetic, and the second score line is intentionally malformed.
    write_text(tmp_path / "in" / "march" / "examScores.txt", ["1 9.5", "2 absent"])
    report = jobs.watch_exam_files(spark, f"{tmp_path}/in", f"{tmp_path}/loaded")
    assert report.figures == {"quarantine": 1, "scores": 1}

    write_text(tmp_path / "in" / "march" / "examIds.txt", ["1 ana"])
    write_text(
        tmp_path / "in" / "april" / "examEmails.txt" / "part-0", ["1 ana@example.com"]
    )
    write_text(tmp_path / "in" / "april" / "examScores.txt", ["1 9.5"])
    report = jobs.watch_exam_files(spark, f"{tmp_path}/in", f"{tmp_path}/loaded")
    assert report.figures == {"emails": 1, "ids": 1, "quarantine": 1, "scores": 2}
    (bad_row,) = report.rows.filter("destination = 'quarantine'").collect()
    assert (bad_row.line, bad_row.problem, bad_row.candidate_id) == (
        "2 absent",
        "bad_score",
        None,
    )
    assert bad_row.source_file.endswith("march/examScores.txt")


def test_late_event_merges_two_sessions_in_running_stream(spark, tmp_path):
    def event_time(minutes):
        return datetime(2026, 1, 5) + timedelta(minutes=minutes)

    def send_readings(*minutes):
        rows = [("p", 100.0 - minute, event_time(minute)) for minute in minutes]
        add_file(str(tmp_path), "encounters", arrow_table("encounters", rows))

    send_readings(0, 60, 91)
    stream = start_feed(
        spark, "encounter-sessions", str(tmp_path), f"{tmp_path}/state", "0 seconds"
    )
    try:
        stream.query.processAllAvailable()
        assert stream.read().count() == 3
        send_readings(30, -5)
        stream.query.processAllAvailable()
        expected = [
            ("p", event_time(-5), event_time(60), 4, 40.0),
            ("p", event_time(91), event_time(91), 1, 9.0),
        ]
        assert_same_rows(stream.read(), expected)
    finally:
        stream.query.stop()


def test_small_batch_reads_and_writes_only_nearby_session_partitions(
    spark, tmp_path, monkeypatch
):
    def process_readings(readings):
        rows = [
            (person_id, 1.0, start_time + timedelta(hours=hours))
            for person_id, hours in readings
        ]
        add_file(str(tmp_path), "encounters", arrow_table("encounters", rows))
        return start_feed(
            spark, "encounter-sessions", str(tmp_path), f"{tmp_path}/state"
        ).final()

    def read_spy(table, partitions=None):
        df = original_read(table, partitions)
        file_counts.append(len(df.inputFiles()))
        return df

    start_time = datetime(2026, 1, 5)
    original_read = KeyedTable.read
    file_counts = []
    weekly_readings = [(f"p{n}", 168 * week) for n in range(30) for week in range(6)]
    process_readings([*weekly_readings, *(("tireless", n / 2) for n in range(1000))])
    assert len(list(tmp_path.glob("state/table/0000000000-*/_part=*"))) > 40
    monkeypatch.setattr(KeyedTable, "read", read_spy)
    sessions_df = process_readings([("p1", 336.25), ("tireless", 500)])
    assert file_counts[0] <= 3
    assert len(list(tmp_path.glob("state/table/0000000001-*/_part=*"))) == 2
    expected = run_duckdb_query(
        str(tmp_path), duckdb_sql(queries.stream_encounter_sessions)
    )
    assert_same_table(sessions_df.toArrow(), expected)
    updated_df = process_readings([("p2", n / 2) for n in range(60)]).filter(
        "person_id = 'p2'"
    )
    assert sorted(row.n_readings for row in updated_df.collect()) == [1] * 5 + [61]


def test_ingests_raw_text_files_incrementally(spark, tmp_path):
    for n, (message, reading) in enumerate(
        [("1 // a bb", "b 2"), ("1 // imperdiet", "a 1")]
    ):
        write_text(tmp_path / "text" / f"{n}.txt", [message])
        write_text(tmp_path / "metrics" / f"{n}.txt", [reading])
        sender_stats_df = jobs.watch_text(
            spark, f"{tmp_path}/text", f"{tmp_path}/senders"
        ).rows
        best_metrics_df = jobs.watch_metrics(
            spark, f"{tmp_path}/metrics", f"{tmp_path}/best"
        ).rows
    assert_same_rows(sender_stats_df, [("1", 2, 3, 9, 1)])
    assert_same_rows(best_metrics_df, [(1, "a", 1.0), (2, "b", 2.0)])


def test_ingests_files_regardless_of_modification_time(spark, tmp_path):
    write_text(tmp_path / "in" / "new.txt", ["new 2"])
    jobs.watch_metrics(spark, f"{tmp_path}/in", f"{tmp_path}/best")
    os.utime(write_text(tmp_path / "in" / "old.txt", ["old 1"]), (0, 0))
    best_metrics_df = jobs.watch_metrics(
        spark, f"{tmp_path}/in", f"{tmp_path}/best"
    ).rows
    assert_same_rows(best_metrics_df, [(1, "old", 1.0), (2, "new", 2.0)])


def test_rejects_unknown_feed(spark, tmp_path):
    with pytest.raises(ValueError, match="sender-stats"):
        start_feed(spark, "weather", str(tmp_path), str(tmp_path))
