"""Check that approximate queries stay within their error bounds relative to exact results."""

import datetime
import math
from bisect import bisect_left, bisect_right

import pytest

from evenkeel.plans.diagnostics.queries import approx_hot_keys
from evenkeel.plans.exams.queries import (
    approx_passed_id_filter,
    approx_weekly_active_candidates,
)
from evenkeel.plans.laptops.queries import approx_model_price_quartiles
from evenkeel.plans.metrics.queries import approx_metric_percentiles, metrics_ascending
from evenkeel.plans.text.queries import approx_sender_vocabulary
from tests.compare import collect_rows, run_duckdb_query


@pytest.fixture(params=["large_tables", "awkward_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(tables, sql):
    return collect_rows(run_duckdb_query(tables, sql))


def assert_rank_within(sorted_values, estimate, quantile, relative_error):
    below = bisect_left(sorted_values, estimate)
    at_or_below = bisect_right(sorted_values, estimate)
    target_rank = quantile * len(sorted_values)
    tolerance = relative_error * len(sorted_values) + 1
    assert below < at_or_below
    assert below <= target_rank + tolerance and at_or_below >= target_rank - tolerance


def assert_count_within(estimate, exact_count):
    assert math.isclose(estimate, exact_count, abs_tol=max(2, 0.05 * exact_count))


def test_metric_percentiles(spark, tables):
    values = metrics_ascending(spark, tables).toArrow()["metric_value"].to_pylist()
    estimates = sorted(collect_rows(approx_metric_percentiles(spark, tables)))
    assert values == sorted(values)
    assert [pct for pct, _ in estimates] == (list(range(1, 100)) if values else [])
    assert estimates == sorted(estimates, key=lambda row: row[1])
    for pct, estimate in estimates:
        assert_rank_within(values, estimate, pct / 100, 0.001)


def test_model_price_quartiles(spark, tables):
    sql = """SELECT make, model, list(sale_price ORDER BY sale_price) FROM laptop_offers
                   WHERE make || model IS NOT NULL AND isfinite(sale_price) GROUP BY ALL"""
    prices = {
        (make, model): values for make, model, values in query_exact_rows(tables, sql)
    }
    estimates = collect_rows(approx_model_price_quartiles(spark, tables))
    assert sorted(row[:2] for row in estimates) == sorted(prices)
    for make, model, n_offers, *quartiles in estimates:
        assert n_offers == len(prices[make, model]) and quartiles == sorted(quartiles)
        for estimate, quantile in zip(quartiles, (0.25, 0.5, 0.75)):
            assert_rank_within(prices[make, model], estimate, quantile, 0.01)


def test_sender_vocabulary(spark, tables):
    words = {}
    for (line,) in query_exact_rows(tables, "SELECT line FROM text_lines"):
        sender, delimiter, body = line.partition("//")
        if delimiter and sender.strip(" "):
            words.setdefault(sender.strip(" "), []).extend(
                filter(None, body.split(" "))
            )
    estimates = collect_rows(approx_sender_vocabulary(spark, tables))
    assert sorted(row[:2] for row in estimates) == sorted(
        (s, len(w)) for s, w in words.items()
    )
    for sender, _, estimate in estimates:
        assert_count_within(estimate, len(set(words[sender])))
        assert (estimate == 0) == (not words[sender])


def test_weekly_active_candidates(spark, tables):
    sql = """SELECT taken_at::DATE, list(candidate_id) FROM exam_scores
                   WHERE taken_at IS NOT NULL GROUP BY ALL"""
    ids = dict(query_exact_rows(tables, sql))
    estimates = collect_rows(approx_weekly_active_candidates(spark, tables))
    assert sorted(row[:2] for row in estimates) == sorted(
        (day, len(ids[day])) for day in ids
    )
    for day, _, daily_estimate, weekly_estimate in estimates:
        weekly_ids = {
            n for lag in range(7) for n in ids.get(day - datetime.timedelta(lag), [])
        }
        assert_count_within(daily_estimate, len(set(ids[day])))
        assert_count_within(weekly_estimate, len(weekly_ids))


def test_hot_keys(spark, tables):
    hot_keys = collect_rows(approx_hot_keys(spark, tables))
    key_exprs = {
        "laptop_offers": "make || '|' || model",
        "exam_scores": "candidate_id::VARCHAR",
        "encounters": "person_id",
    }
    for table, key_expr in key_exprs.items():
        sql = f"SELECT {key_expr} AS k, count(*) FROM {table} WHERE k IS NOT NULL GROUP BY k"
        counts = dict(query_exact_rows(tables, sql))
        n_rows = sum(counts.values())
        estimates = {key: estimate for name, key, estimate in hot_keys if name == table}
        assert {key for key, count in counts.items() if count >= 0.005 * n_rows} <= set(
            estimates
        )
        for key, estimate in estimates.items():
            assert counts[key] >= 0.0025 * n_rows
            assert abs(estimate - counts[key]) <= 0.001 * n_rows + 1


def test_passed_id_filter(spark, tables):
    registered = set(query_exact_rows(tables, "SELECT candidate_id FROM candidates"))
    sql = "SELECT candidate_id FROM exam_scores WHERE isfinite(score) AND score > 9"
    passed = registered & set(query_exact_rows(tables, sql))
    matches = collect_rows(approx_passed_id_filter(spark, tables))
    assert len(matches) == len(set(matches))
    assert passed <= set(matches) <= registered
    assert len(matches) - len(passed) <= 0.02 * len(registered - passed) + 5
