"""Tests for metric jobs on small files. The malformed input is synthetic."""

import pytest

from evenkeel.plans.metrics import jobs, queries, readings
from evenkeel.sizing import input_rows
from evenkeel.sources.lines import MalformedLineError, accepted
from evenkeel.sources.tables import read_table
from tests.compare import collect_rows
from tests.tables import read_part_lines, write_tables, write_text


@pytest.fixture
def metric_file(tmp_path):
    return write_text(
        tmp_path / "m.txt", ["e 4", "b 1.0", "c 2", "a 1E0 x", "d 3", "f NaN"]
    )


def test_best_metrics_are_sorted_ascending(session, metric_file):
    report = jobs.best_metrics(session, metric_file, count=3)
    assert collect_rows(report.rows) == [(1, "a", 1.0), (2, "b", 1.0), (3, "c", 2.0)]
    assert report.figures == {"skipped lines": 1}


def test_distinct_deduplicates_by_numeric_value(session, metric_file):
    report = jobs.best_metrics(session, metric_file, count=3, distinct=True)
    assert collect_rows(report.rows) == [(1, "a", 1.0), (2, "c", 2.0), (3, "d", 3.0)]


def test_strict_mode_error_includes_malformed_line(spark, metric_file):
    with pytest.raises(MalformedLineError, match="f NaN"):
        jobs.best_metrics(spark, metric_file, strict=True)


def test_metric_file_is_sorted_numerically(spark, metric_file, tmp_path):
    assert jobs.sort_metrics(spark, metric_file, f"{tmp_path}/out").figures == {
        "skipped lines": 1
    }
    assert read_part_lines(tmp_path / "out") == [
        "a 1.0",
        "b 1.0",
        "c 2.0",
        "d 3.0",
        "e 4.0",
    ]


def test_part_files_are_globally_sorted_in_filename_order(
    session, medium_tables, tmp_path
):
    parsed = readings.parse_metric_lines(
        read_table(session, medium_tables, "metric_lines")
    )
    readings.write_metric_file(readings.rank_readings(accepted(parsed)), str(tmp_path))
    written = [
        (name, float(value))
        for name, value in (x.split(" ") for x in read_part_lines(tmp_path))
    ]
    assert len(list(tmp_path.glob("part-*"))) > 1
    assert written == collect_rows(
        queries.metrics_ascending(session, medium_tables).drop("line_id")
    )


def test_best_metrics_does_not_materialize_full_descending_input(spark, tmp_path):
    path = write_text(
        tmp_path / "m.txt", [f"m {n}" for n in range(50_000, 0, -1)] + ["bad"] * 999
    )
    report = jobs.best_metrics(spark, path, count=2)
    assert collect_rows(report.rows) == [(1, "m", 1.0), (2, "m", 2.0)]
    assert report.figures == {"skipped lines": 999}
    assert input_rows(report.rows) == 3


def test_sorting_preserves_carriage_return_in_name(spark, tmp_path):
    tables = write_tables(tmp_path, metric_lines=[(7, "a\rb 2"), (8, "c 1")])
    assert collect_rows(queries.metrics_sorted(spark, tables)) == [
        (8, 1, "c", 1.0),
        (7, 2, "a\rb", 2.0),
    ]
