"""Exam jobs on small files. The names, addresses and broken lines are made up for the tests."""

from collections import Counter

import numpy as np
import pytest

from evenkeel.operators.cogroup import OversizedKeyError
from evenkeel.plans.exams import jobs, passing, queries, register, storage
from evenkeel.plans.exams.files import FILE_NAMES
from evenkeel.sources.lines import MalformedLineError
from evenkeel.sources.tables import read_table
from tests.compare import (
    assert_same_rows,
    assert_same_table,
    collect_rows,
    run_duckdb_query,
)
from tests.inspection import physical_plan, count_shuffles
from tests.tables import read_part_lines, write_tables, write_text

SCORES = ["1 9.5", "1 3.0", "2 9.0", "2 8.9", "3 4.2", "5 9.9", "6 9.7"]


def write_exam_files(directory, scores=SCORES):
    write_text(directory / FILE_NAMES["ids"], [f"{n} name{n}" for n in (1, 2, 3, 4, 5)])
    write_text(
        directory / FILE_NAMES["emails"],
        [f"{n} {n}@example.com" for n in (1, 2, 3, 4, 6)],
    )
    write_text(directory / FILE_NAMES["scores"], scores)
    return str(directory)


@pytest.fixture
def clean(tmp_path):
    return write_exam_files(tmp_path / "clean")


@pytest.fixture
def dirty(tmp_path):
    return write_exam_files(tmp_path / "dirty", [*SCORES, "3 9,9", "x 9.9"])


def test_pass_count_excludes_score_at_threshold(session, clean, dirty):
    assert jobs.exam_pass_count(session, clean, strict=True).figures["passed"] == 2
    assert jobs.exam_pass_count(session, dirty).figures == {
        "passed": 2,
        "skipped lines": 2,
    }


def test_verdict_is_passed_for_score_at_threshold(spark, dirty, tmp_path):
    matched = [
        (n, f"{n}@example.com", v)
        for n, v in [(1, "PASSED"), (2, "PASSED"), (3, "FAILED")]
    ]
    report = jobs.exam_verdicts(spark, dirty, str(tmp_path / "out"))
    assert_same_rows(report.rows, matched)
    assert report.figures == {"verdicts": 3, "skipped lines": 2}

    unmatched = [(4, None, None), (5, None, None), (6, "6@example.com", "PASSED")]
    report = jobs.exam_verdicts(spark, dirty, str(tmp_path / "out"), all_ids=True)
    assert_same_rows(report.rows, matched + unmatched)
    assert report.figures["ids"] == 6


@pytest.mark.parametrize(
    "job", [jobs.exam_verdicts, jobs.ingest_exam_files, jobs.merge_exam_scores]
)
def test_strict_mode_fails_before_writing_output(spark, dirty, tmp_path, job):
    with pytest.raises(MalformedLineError, match="bad_score: '3 9,9'"):
        job(spark, dirty, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


def test_ingest_routes_each_line_to_one_table_and_rerun_overwrites(
    spark, dirty, clean, tmp_path
):
    def read_output(name):
        return spark.read.parquet(str(tmp_path / "out" / name))

    report = jobs.ingest_exam_files(spark, dirty, str(tmp_path / "out"))
    assert report.figures == {"lines": 19, "quarantined lines": 2}
    quarantine_df = read_output("quarantine").select("line", "problem")
    assert_same_rows(quarantine_df, [("3 9,9", "bad_score"), ("x 9.9", "bad_id")])

    jobs.ingest_exam_files(spark, clean, str(tmp_path / "out"))
    counts = {
        name: read_output(name).count()
        for name in ("candidates", "emails", "scores", "quarantine")
    }
    assert counts == {"candidates": 5, "emails": 5, "scores": 7, "quarantine": 0}


def test_merge_exam_scores_is_idempotent(spark, clean, tmp_path):
    target_path = str(tmp_path / "best")
    jobs.merge_exam_scores(spark, clean, target_path)
    batch_dir = write_exam_files(
        tmp_path / "later", ["1 2.0", "3 9.1", "8 5.0", "8 5.0"]
    )
    first, rerun = (
        jobs.merge_exam_scores(spark, batch_dir, target_path).figures for _ in range(2)
    )
    assert first == {"kept": 4, "raised": 1, "inserted": 1, "skipped lines": 0}
    assert rerun == {"kept": 6, "skipped lines": 0}
    expected = {1: 9.5, 2: 9.0, 3: 9.1, 5: 9.9, 6: 9.7, 8: 5.0}
    assert_same_rows(
        storage.best_score_table(spark, target_path).read(), expected.items()
    )


def test_restart_skips_candidates_with_queued_email(spark, tmp_path):
    def queue_emails(scores):
        tables = write_tables(tmp_path, exam_scores=scores)
        return jobs.queue_verdict_emails(spark, tables, str(tmp_path / "outbox")).rows

    emails = [(n, f"{n}@example.com", None) for n in (1, 2)]
    write_tables(tmp_path, candidates=[(1, "ana")], exam_emails=emails)
    queue_emails([(1, 5.0, None)])
    outbox = queue_emails([(1, 9.9, None), (2, 9.0, None)])
    assert_same_rows(
        outbox.select("message"), [("Ana: FAILED",), ("Candidate: PASSED",)]
    )


def test_export_scores_preserves_precision_and_deduplicates(spark, tmp_path):
    scores = [(2**63 - 1, 9.5, None)] * 2 + [(1, 0.1 + 0.2, None), (1, None, None)]
    jobs.export_scores(
        spark, write_tables(tmp_path, exam_scores=scores), f"{tmp_path}/out"
    )
    assert sorted(read_part_lines(tmp_path / "out")) == [
        f"1 {0.1 + 0.2}",
        f"{2**63 - 1} 9.5",
    ]


def test_saved_pass_filter_applies_to_new_candidates_table(spark, tmp_path):
    tables = write_tables(
        tmp_path, exam_scores=[(1, 9.1, None), (2, 9.0, None), (3, 9.9, None)]
    )
    jobs.save_pass_filter(spark, tables, f"{tmp_path}/filter")
    write_tables(
        tmp_path, exam_scores=[], candidates=[(1, "a"), (1, "b"), (2, "c"), (4, "d")]
    )
    report = jobs.screen_candidates(
        spark, tables, f"{tmp_path}/filter", f"{tmp_path}/out"
    )
    assert_same_rows(report.rows, [(1,)])


def test_bucketed_tables_preserve_rows_and_join_without_shuffle(
    splitting, awkward_tables, tmp_path
):
    for drop_from_catalog in (False, True, True):
        jobs.store_exam_tables(splitting, awkward_tables, str(tmp_path))
        for table in (
            splitting.catalog.listTables(pattern="bucketed_*")
            if drop_from_catalog
            else ()
        ):
            splitting.sql(f"DROP TABLE {table.name}")

    bucketed_tables = storage.read_bucketed_tables(splitting, str(tmp_path))
    for name, df in zip(storage.TABLE_NAMES, bucketed_tables):
        assert_same_table(
            df.toArrow(), read_table(splitting, awkward_tables, name).toArrow()
        )
    joined = bucketed_tables.candidates.join(bucketed_tables.scores, "candidate_id")
    assert count_shuffles(joined) == 0
    assert (
        joined.count() == queries.attempts_with_names(splitting, awkward_tables).count()
    )


def test_id_maps_to_same_bucket_across_tables(spark, medium_tables):
    bucketed_df = queries.exam_store_by_candidate(spark, medium_tables)
    sql = " UNION ALL ".join(
        f"SELECT '{name}', candidate_id, count(*) FROM {name} GROUP BY ALL"
        for name in storage.TABLE_NAMES
    )
    assert_same_rows(
        bucketed_df.drop("bucket_no"),
        collect_rows(run_duckdb_query(medium_tables, sql)),
    )

    assignments = set(collect_rows(bucketed_df.select("candidate_id", "bucket_no")))
    assert len(assignments) == len(dict(assignments))
    bucket_sizes = Counter(bucket for _, bucket in assignments)
    assert all(
        0.05 <= bucket_sizes[bucket] / len(assignments) <= 0.15 for bucket in range(10)
    )


def test_each_id_maps_to_one_hash_partition(spark, medium_tables):
    assignments = queries.candidate_partitions(spark, medium_tables).toArrow()
    sql = "SELECT candidate_id, count(*) AS n_attempts FROM exam_scores GROUP BY ALL"
    assert_same_table(
        assignments.drop_columns("partition_no"), run_duckdb_query(medium_tables, sql)
    )
    assert set(assignments["partition_no"].to_pylist()) == set(range(8))


def test_id_maps_to_same_partition_across_tables(spark, tmp_path):
    def assign_partitions(name, ids):
        (tmp_path / name).mkdir()
        tables = write_tables(
            tmp_path / name, exam_scores=[(n, 1.0, None) for n in ids]
        )
        return set(
            collect_rows(queries.candidate_partitions(spark, tables).drop("n_attempts"))
        )

    assert assign_partitions("some", range(199, 0, -7)) < assign_partitions(
        "all", range(200)
    )


def test_matched_verdicts_scan_input_twice_excluding_sampling(splitting, small_tables):
    plan = physical_plan(queries.exam_verdicts_matched(splitting, small_tables))
    assert plan.count("FileScan") == 2


def test_oversized_key_raises_error_suggesting_paged_query(splitting, tmp_path):
    scores = [(7, 1.0, None)] * 100 + [(8, 1.0, None)]
    tables = write_tables(tmp_path, candidates=[], exam_emails=[], exam_scores=scores)
    with pytest.raises(OversizedKeyError, match=r"\(7,\).*candidate_cogroup_pages"):
        register.cogroup_by_candidate(
            storage.read_base_tables(splitting, tables), max_row_bytes=1000
        )


def test_score_filter_is_pushed_down_and_aggregation_precedes_join(spark, small_tables):
    candidates, scores = (
        read_table(spark, small_tables, n) for n in ("candidates", "exam_scores")
    )
    plan = physical_plan(passing.get_passed_candidates(candidates, scores))
    assert plan.index("Join") < plan.index("partial_max")
    assert "GreaterThan(score,9.0)" in plan and "taken_at" not in plan


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_retake_probabilities_match_maximum_likelihood_logistic_fit(
    spark, tables, request
):
    tables = request.getfixturevalue(tables)
    sql = """
        SELECT scores[1], count(*), count(*) FILTER (list_max(scores[2:]) >= 9)
        FROM (SELECT list(score ORDER BY taken_at, score) AS scores
              FROM (SELECT DISTINCT * FROM exam_scores)
              WHERE score BETWEEN 0 AND 9.9e0 AND taken_at IS NOT NULL GROUP BY candidate_id)
        WHERE len(scores) > 1 AND scores[1] < 9 GROUP BY ALL"""
    predictions = queries.retake_pass_model(spark, tables)
    assert_same_rows(
        predictions.drop("pass_probability"),
        collect_rows(run_duckdb_query(tables, sql)),
    )

    x, n, passed, p = np.array(collect_rows(predictions)).T
    log_odds = np.log(p / (1 - p))
    assert np.allclose(log_odds, np.polyval(np.polyfit(x, log_odds, 1), x))
    assert np.allclose([(passed - n * p).sum(), (passed - n * p) @ x], 0, atol=1e-8)


def test_retake_model_returns_no_rows_for_empty_input(spark, empty_tables):
    assert queries.retake_pass_model(spark, empty_tables).isEmpty()


def test_reconciliation_includes_ids_with_only_blank_emails(spark, tmp_path):
    emails = [
        (1, None, None),
        (2, "  ", None),
        (2, None, None),
        (3, "a@x", None),
        (3, "", None),
    ]
    tables = write_tables(tmp_path, candidates=[], exam_scores=[], exam_emails=emails)
    expected = [
        (n, issue) for n in (1, 2, 3) for issue in ("not_registered", "no_score")
    ]
    expected += [(1, "no_email"), (2, "no_email")]
    assert_same_rows(queries.exam_reconciliation(spark, tables), expected)
