"""Test operators that iterate to convergence against in-memory reference implementations."""

import random
import statistics

import numpy as np
import pytest

from evenkeel.operators.clipping import sigma_clip
from evenkeel.operators.components import connected_components
from evenkeel.operators.logistic import fit_logistic
from evenkeel.sources.records import from_records
from tests.compare import assert_same_rows


def test_connected_components_of_long_chains_stars_and_cycles(session):
    rng = random.Random(2)
    chain = rng.sample(range(-150, 150), 300)
    cycle = [2**63 - 1 - n for n in range(20)]
    edges = list(zip(chain, chain[1:])) + list(zip(cycle, cycle[1:] + cycle[:1]))
    edges += [(2000, n) for n in range(1000, 1100)] + [
        (5000, 5000),
        (7000, 7001),
        (7001, 7000),
    ]
    rng.shuffle(edges)

    components = [chain, cycle, [2000, *range(1000, 1100)], [7000, 7001]]
    expected = [
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    ]
    df = from_records(session, edges, "a bigint, b bigint")
    assert_same_rows(connected_components(df, "a", "b"), expected)


def reference_sigma_clip(values, sigmas):
    inliers = values
    while True:
        mean, threshold = (
            statistics.fmean(inliers),
            sigmas * statistics.pstdev(inliers) + 1e-6,
        )
        remaining = [x for x in inliers if abs(x - mean) <= threshold]
        if remaining == inliers:
            return len(inliers), len(values) - len(inliers), mean
        inliers = remaining


def test_sigma_clip_iterates_until_no_outliers_remain(session):
    rng = random.Random(4)
    samples = {
        "one at a time": [100.0] * 30 + [101.0] * 30 + [10.0**n for n in range(3, 10)],
        "few values": [100.0] * 50 + [200.0, 5000.0, 1e6],
        "both tails": [rng.gauss(1000, 50) for _ in range(400)] + [0.0, -500.0, 9000.0],
        "equal": [0.1] * 7,
        "alone": [5.0],
    }
    rows = [(key, x) for key, values in samples.items() for x in values]
    df = from_records(session, rows, "key string, x double")
    result = sigma_clip(df, ["key"], "x", 3.0, 1e-6)
    assert_same_rows(
        result,
        [(key, *reference_sigma_clip(values, 3)) for key, values in samples.items()],
    )


def fit_from_counts(spark, counts):
    return fit_logistic(
        from_records(spark, counts, "x double, n bigint, y bigint"), "x", "n", "y"
    )


@pytest.mark.parametrize(
    "counts",
    [
        [(1.0, 40, 2), (4.5, 30, 9), (8.9, 50, 41)],
        [(0.0, 10, 9), (8.0, 10, 1)],
        [(0.0, 10**9, 0), (5.0, 1, 1), (5.1, 1, 0), (5.2, 3, 3)],
        [(1.0, 500, 0), (8.7, 1000, 1), (8.8, 1000, 999), (8.9, 500, 500)],
    ],
    ids=["rising", "falling", "lopsided", "nearly separable"],
)
def test_fit_logistic_converges_to_zero_gradient(spark, counts):
    model = fit_from_counts(spark, counts)
    x, n, y = np.array(counts).T
    residuals = y - n * np.exp(-np.logaddexp(0, -model.intercept - model.slope * x))
    assert np.abs([residuals.sum(), residuals @ x]).max() < 1e-7


@pytest.mark.parametrize(
    "counts",
    [
        [],
        [(3.0, 9, 4)],
        [(1.0, 5, 0), (2.0, 5, 0)],
        [(1.0, 5, 5), (2.0, 5, 0)],
        [(1.0, 5, 0), (2.0, 5, 2), (3.0, 5, 5)],
    ],
    ids=["empty", "one value", "no success", "separable", "separable but for a tie"],
)
def test_fit_logistic_returns_none_without_class_overlap(spark, counts):
    assert fit_from_counts(spark, counts) is None
