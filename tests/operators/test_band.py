import math
import random
import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from evenkeel.operators import band_median, bloom
from evenkeel.operators.aggregates import merge_totals, totals_by_key, value_counts
from evenkeel.operators.band import (
    Band,
    band_aggregate,
    band_join,
    band_prefilter,
    band_self_join,
    explode_neighbours,
)
from evenkeel.operators.band_median import band_distribution
from evenkeel.operators.nearest import with_nearest_value
from evenkeel.operators.trailing import trailing_band_totals, trailing_totals
from evenkeel.sources.records import from_records
from evenkeel.workspace import materialize
from tests.compare import assert_same_rows, collect_rows
from tests.inspection import count_shuffles

EDGE_VALUES = [
    *(n / 100 for n in range(-22, 23)),
    *(math.nextafter(x, towards) for x in (0.0, 0.1, 0.2, 3.1) for towards in (-9, 9)),
    *(n / 10 for n in range(28, 39)),
    *(-1e-20, 1e15, 1e15 + 0.125, 1e300, -1e300, 1.7e308),
]


def create_keyed_df(session, values, value_column="x"):
    return from_records(
        session,
        [("k", value) for value in values],
        f"key string, {value_column} double",
    )


def pairs_within_tolerance(left, right, tolerance):
    return [(a, b) for a in left for b in right if abs(a - b) <= tolerance]


@pytest.mark.parametrize("tolerance", [0.1, 0.100000001])
def test_band_join_is_exact_at_cell_boundaries_and_float_extremes(session, tolerance):
    left = create_keyed_df(session, EDGE_VALUES, "a")
    right = create_keyed_df(session, EDGE_VALUES * 2, "b")
    pairs = band_join(left, right, ["key"], "a", "b", tolerance).drop("key")
    assert_same_rows(
        pairs, pairs_within_tolerance(EDGE_VALUES, EDGE_VALUES * 2, tolerance)
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    values=st.lists(
        st.sampled_from(EDGE_VALUES) | st.floats(-2, 2), min_size=20, max_size=80
    ),
    tolerance=st.sampled_from([1e-9, 0.1, 0.3, 5.0]),
)
def test_self_join_returns_each_matching_pair_once(spark, values, tolerance):
    df = from_records(spark, enumerate(values), "id int, x double")
    pairs = band_self_join(df, [], "x", "id", tolerance).select("left_id", "right_id")
    expected = [
        (i, j)
        for j, b in enumerate(values)
        for i, a in enumerate(values[:j])
        if abs(a - b) <= tolerance
    ]
    assert_same_rows(pairs, expected)


@pytest.mark.parametrize("depth", [0, 1, 2, 5, 12])
def test_blocks_cover_each_band_exactly_once_at_every_depth(spark, depth):
    rng = random.Random(depth)
    values = sorted({*EDGE_VALUES, *(rng.uniform(-0.4, 0.4) for _ in range(400))})
    band = Band(["key"], 0.1, depth)
    points = create_keyed_df(spark, values)
    summaries = points.selectExpr("*", "1L AS n", "sin(x) AS total")
    joined = band.join_blocks(
        points, "x", band.summarise_blocks(summaries, "x", merge_totals)
    )
    actual = {row.x: row.n for row in merge_totals(joined, ["x"]).collect()}
    assert actual == {a: len(pairs_within_tolerance([a], values, 0.1)) for a in values}


def test_block_join_avoids_quadratic_cost_on_continuous_values(splitting):
    n = 30_000
    points = splitting.range(n).selectExpr("'k' AS key", f"3 + id / {n} * 0.2D AS x")
    summaries = totals_by_key(points.selectExpr("*", "1D AS one"), ["key", "x"], "one")
    band = Band(["key"], 0.1).refined_for(summaries, "x")
    blocks = band.summarise_blocks(summaries, "x", merge_totals)
    joined_row_count = band.join_blocks(points, "x", blocks).count()
    pairs = (
        band_aggregate(points, summaries, ["key"], "x", 0.1, merge_totals)
        .groupBy()
        .sum("n")
    )
    assert pairs.first()[0] == pytest.approx(0.75 * n * n, rel=1e-3)
    assert joined_row_count < 100 * n


def test_band_medians_of_continuous_amounts_are_exact(session):
    rng = random.Random(6)
    rows = [
        (
            "k",
            rng.randrange(300, 340) / 100,
            rng.choice([0.5, rng.random(), rng.gauss(0, 9)]),
        )
        for _ in range(9000)
    ]
    rows += [("k", 5.0, -40.0), ("k", 5.0, 50.0), ("k", 6.0, 7.0)]
    points = [2.0, 5.0, 6.0, *(n / 100 for n in range(290, 350, 3))]
    df = materialize(
        from_records(session, rows, "key string, x double, amount double"), "rows"
    )

    def compute_expected_stats(point):
        amounts = [amount for _, x, amount in rows if abs(x - point) <= 0.1]
        aggregates = (min, statistics.median, statistics.fmean, max)
        return (
            "k",
            point,
            len(amounts),
            *(agg(amounts) if amounts else None for agg in aggregates),
        )

    actual = band_distribution(
        create_keyed_df(session, points), df, ["key"], "x", 0.1, "amount"
    )
    assert_same_rows(actual, map(compute_expected_stats, points))


def test_value_counts_only_processes_amounts_near_median(spark, monkeypatch):
    input_row_counts = []

    def value_counts_spy(df, columns):
        input_row_counts.append(df.count())
        return value_counts(df, columns)

    monkeypatch.setattr(band_median, "value_counts", value_counts_spy)
    n = 500_000
    rows = spark.range(n).selectExpr("'k' AS key", "3D AS x", "double(id) AS amount")
    actual = band_distribution(
        create_keyed_df(spark, [3.0]), rows, ["key"], "x", 0.1, "amount"
    )
    assert_same_rows(actual, [("k", 3.0, n, 0.0, (n - 1) / 2, (n - 1) / 2, n - 1.0)])
    assert 0 < sum(input_row_counts) < n / 20


def test_band_medians_of_edge_case_amounts_match_across_plans(
    spark, splitting, monkeypatch
):
    groups = [
        [-300.0, -100.5, -100.0, -99.5, -0.1, 7.0],
        [-5e-324, -0.0, 0.0, 5e-324, 1e-323],
        [-1e-9, -1.001e-9, 2.0, 2.001],
        [1.0, 1.001, 1e300, 1.001e300],
        [-math.inf, 4.0, 4.001, 4.002, math.inf, math.nan],
        [None, 6.0, 6.0, 6.001, 6.002],
        [None, None, 1.0],
        [-0.0],
    ]
    rows = [
        ("k", float(x), amount)
        for x, amounts in enumerate(groups)
        for amount in amounts
    ]

    def compute_distribution(session):
        points = create_keyed_df(session, map(float, range(len(groups))))
        df = from_records(session, rows, "key string, x double, amount double")
        return (
            band_distribution(points, df, ["key"], "x", 0.1, "amount")
            .toArrow()
            .sort_by("x")
        )

    # A saturated Bloom filter may add work, but must not change the result.
    monkeypatch.setattr(bloom, "_BROADCAST_WORDS", 1)
    range_plan_result = compute_distribution(splitting)
    assert_same_rows(range_plan_result, collect_rows(compute_distribution(spark)))
    assert math.copysign(1, range_plan_result["low"][-1].as_py()) == 1


def test_band_distribution_counts_duplicates_and_never_matches_null_keys(session):
    rows = [("k", 3.0, 2.0)] * 3 + [
        ("k", 3.05, 2.0),
        ("k", 3.05, 12.0),
        ("k", None, 1.0),
    ]
    rows += [(None, 3.0, 9.0), ("", 3.0, 0.0), ("", 3.0, -4.0), ("other", 3.0, 1.0)]
    points = [("k", 3.0), ("k", 4.0), ("k", None), (None, 3.0), ("", 3.0)]
    df = from_records(session, rows, "key string, x double, amount double")
    points_df = from_records(session, points, "key string, x double")
    matched = {
        ("k", 3.0): (5, 2.0, 2.0, 4.0, 12.0),
        ("", 3.0): (2, -4.0, -2.0, -2.0, 0.0),
    }
    unmatched = (0, None, None, None, None)

    def compute_distribution(points, rows):
        return band_distribution(points, rows, ["key"], "x", 0.1, "amount")

    assert_same_rows(
        compute_distribution(points_df, df),
        [p + matched.get(p, unmatched) for p in points],
    )
    assert_same_rows(
        compute_distribution(points_df, df.limit(0)), [p + unmatched for p in points]
    )
    assert_same_rows(compute_distribution(points_df.limit(0), df), [])


def test_band_prefilter_keeps_all_matches_and_shuffles_only_its_filter(splitting):
    centres = [0.0, 3.1, 1e15, 1e300]
    points = from_records(splitting, [(1, x) for x in centres], "key int, x double")
    records = [(key, x) for key in (1, 2) for x in EDGE_VALUES]
    df = from_records(splitting, records, "key bigint, x double")
    filtered_df = band_prefilter(df, points, ["key"], "x", 0.1)
    assert count_shuffles(filtered_df) == 1
    filtered_rows = set(collect_rows(filtered_df))
    assert {
        (1, x) for _, x in pairs_within_tolerance(centres, EDGE_VALUES, 0.1)
    } <= filtered_rows
    assert len(filtered_rows) < len(EDGE_VALUES)


def test_explode_neighbours_adds_offsets_without_rounding(spark):
    neighbours = explode_neighbours(create_keyed_df(spark, [3.2, 1e300]), "x", 0.1, "y")
    assert sorted(row.y for row in neighbours.collect()) == [
        3.2 - 0.1,
        3.2,
        3.2 + 0.1,
        1e300,
    ]


@pytest.mark.parametrize("tolerance", [0.0, -1.0, math.nan, math.inf])
def test_rejects_invalid_tolerance(tolerance):
    with pytest.raises(ValueError):
        Band([], tolerance)


def test_nearest_value_breaks_ties_by_lowest_value(session):
    reference_df = create_keyed_df(session, [1.0, 2.0, 2.001, 4.0])
    probes = create_keyed_df(session, [0.0, 1.0, 1.5, 2.9, 3.5, 9.0]).union(
        from_records(session, [("unknown", 1.0)], "key string, x double")
    )
    nearest = with_nearest_value(probes, reference_df, ["key"], "x", tie=0.01).select(
        "x", "nearest"
    )
    expected = [
        (0.0, 1.0),
        (1.0, 1.0),
        (1.5, 1.0),
        (2.9, 2.0),
        (3.5, 4.0),
        (9.0, 4.0),
        (1.0, None),
    ]
    assert_same_rows(nearest, expected)


def test_trailing_window_excludes_start_and_keeps_precision_near_large_values(session):
    events = [(-12, 1e30), (-10, 1e30), (-9, 0.25), (0, 0.5), (1, 1e30)]
    partial_totals = trailing_totals(
        from_records(session, [("k", 0), ("k", 50)], "key string, t bigint"),
        from_records(
            session, [("k", *e) for e in events], "key string, t bigint, amount double"
        ),
        ["key"],
        "t",
        "amount",
        length=10,
    )
    assert_same_rows(merge_totals(partial_totals, ["key"]), [("k", 2, 0.75)])


@pytest.mark.parametrize("length", [1, 7, 1000])
def test_trailing_totals_return_one_row_per_matched_probe_under_skew(session, length):
    rng = random.Random(length)

    def sample_key_and_time():
        return rng.choice(["hot", "hot", "a", "b"]), rng.choice(
            [14, rng.randrange(-40, 40)]
        )

    probes = [(i, *sample_key_and_time()) for i in range(200)]
    events = [(*sample_key_and_time(), float(rng.randrange(999))) for _ in range(3000)]
    actual = trailing_totals(
        from_records(session, probes, "id int, key string, t bigint"),
        from_records(session, events, "key string, t bigint, amount double"),
        ["key"],
        "t",
        "amount",
        length,
    )
    windows = {
        (i, key): [
            amount
            for event_key, u, amount in events
            if event_key == key and t - length < u <= t
        ]
        for i, key, t in probes
    }
    expected = [
        (*probe, len(amounts), sum(amounts))
        for probe, amounts in windows.items()
        if amounts
    ]
    assert_same_rows(actual, expected)


def test_trailing_band_totals_match_brute_force(session):
    rng = random.Random(1)

    def sample_value():
        return rng.choice([3.0, 3.0, 3.1, 3.2, rng.uniform(2.9, 3.3)])

    probes = [(i, sample_value(), rng.randrange(-50, 100)) for i in range(300)]
    events = [
        (sample_value(), rng.randrange(-50, 100), float(rng.randrange(99)))
        for _ in range(1500)
    ]
    partial_totals = trailing_band_totals(
        from_records(session, probes, "id int, x double, t bigint"),
        from_records(session, events, "x double, t bigint, amount double"),
        Band([], 0.1),
        value="x",
        time="t",
        amount="amount",
        length=30,
    )
    matches = {
        i: [amount for y, u, amount in events if abs(x - y) <= 0.1 and t - 30 < u <= t]
        for i, x, t in probes
    }
    expected = [
        (i, len(amounts), sum(amounts)) for i, amounts in matches.items() if amounts
    ]
    assert_same_rows(merge_totals(partial_totals, ["id"]), expected)
