"""Tests for top-k selection, argmax and cogroup."""

import math
import random
from collections import Counter

import pytest

from evenkeel.operators.aggregates import argmax_by_key
from evenkeel.operators.cogroup import cogroup, cogroup_lists, cogroup_pages
from evenkeel.operators.topk import (
    bottom_k,
    bottom_k_distinct,
    prefilter_bottom_k_per_key,
    bottom_k_per_key,
    bottom_k_per_partition,
)
from evenkeel.sources.records import from_records
from tests.compare import assert_same_rows, collect_rows
from tests.inspection import largest_partition_share, physical_plan, count_shuffles

METRICS = [("e", 4.0), ("b", 1.0), ("c", 2.0), ("a", 1.0), ("d", 3.0)]


def test_bottom_k_keeps_duplicate_values_unless_distinct(session):
    df = from_records(session, METRICS, "name string, value double")
    assert collect_rows(bottom_k(df, ["value"], 3)) == [
        (1, "a", 1.0),
        (2, "b", 1.0),
        (3, "c", 2.0),
    ]
    distinct = bottom_k_distinct(df, "value", 3)
    assert collect_rows(distinct) == [(1, "a", 1.0), (2, "c", 2.0), (3, "d", 3.0)]
    assert bottom_k_distinct(df, "value", 9).count() == 4
    with pytest.raises(ValueError):
        bottom_k(df, ["value"], 0)


def test_bottom_k_distinct_handles_descending_input(splitting):
    descending = splitting.range(100_000).selectExpr(
        "double((100000 - id) div 7) AS value"
    )
    assert collect_rows(bottom_k_distinct(descending, "value", 2)) == [
        (1, 0.0),
        (2, 1.0),
    ]


@pytest.mark.parametrize("value", ["100000 - id", "if(id < 90000, 7, id % 50)"])
def test_each_partition_emits_at_most_k_rows_for_any_input_order(spark, value):
    df = spark.range(0, 100_000, numPartitions=4).selectExpr(
        f"double({value}) AS value", "id"
    )
    candidates = bottom_k_per_partition(df, "value", 10, distinct=True)
    assert count_shuffles(candidates) == 0 and candidates.count() <= 4 * 10
    expected = df.groupBy("value").min("id").orderBy("value").limit(10)
    assert collect_rows(
        bottom_k_distinct(df, "value", 10).drop("place")
    ) == collect_rows(expected)


def test_bottom_k_distinct_follows_spark_sort_order(splitting):
    rows = [
        ("n", math.nan),
        ("x", None),
        ("b", -0.0),
        ("a", 0.0),
        ("c", 1.0),
        (None, 1.0),
    ] * 9
    actual = bottom_k_distinct(
        from_records(splitting, rows, "name string, x double"), "x", 5
    )
    assert_same_rows(actual, [(1, "a", 0.0), (2, None, 1.0), (3, "n", math.nan)])


def test_bottom_k_applies_limit_before_shuffle(spark):
    df = spark.range(1000).selectExpr("id % 3 AS key", "-id AS value")
    assert "TakeOrderedAndProject" in physical_plan(bottom_k(df, ["value"], 3))
    assert "3, Partial" in physical_plan(bottom_k_per_key(df, ["key"], ["value"], 3))


@pytest.mark.parametrize("k", [2, 1200])
def test_bottom_k_per_key(spark, k):
    df = spark.range(5000).selectExpr("id % 2 AS key", "id")
    expected = [(n % 2, n, n // 2 + 1) for n in range(2 * k)]
    assert_same_rows(bottom_k_per_key(df, ["key"], ["id"], k), expected)


def test_prefilter_prunes_most_rows_and_keeps_bottom_k(spark):
    session = spark.newSession()
    session.conf.set("spark.evenkeel.smallInputRows", "2500")
    df = session.range(50_000).selectExpr(
        "if(id % 500 = 0, id, id % 3) AS key", "pmod(xxhash64(id), 9999) AS value", "id"
    )
    candidates = prefilter_bottom_k_per_key(df, ["key"], "value", 3)
    assert candidates.count() < 1000
    expected = bottom_k_per_key(df, ["key"], ["value", "id"], 3)
    assert_same_rows(
        bottom_k_per_key(candidates, ["key"], ["value", "id"], 3),
        collect_rows(expected),
    )


def test_argmax_breaks_ties_independently_of_row_order(spark):
    rows = [
        ("a", 1, 2.0),
        ("c", 1, 2.0),
        (None, 1, 2.0),
        ("z", 1, 1.0),
        (None, None, 0.0),
    ]
    for seed in range(3):
        shuffled = random.Random(seed).sample(rows, len(rows))
        df = from_records(spark, shuffled, "name string, key int, value double")
        assert_same_rows(
            argmax_by_key(df, ["key"], "value"), [("c", 1, 2.0), (None, None, 0.0)]
        )


def test_cogroup_lists_keeps_duplicates_without_fan_out(session):
    sides = {
        "names": from_records(
            session, [(1, "b"), (1, "a"), (2, None)], "key int, v string"
        ),
        "scores": from_records(
            session, [(1, 5)] * 40 + [(1, 2), (None, 7)], "key int, v int"
        ),
        "flags": from_records(session, [], "key int, v boolean"),
    }
    expected = [
        (1, ["a", "b"], [2] + [5] * 40, [], 0),
        (2, [], [], [], 1),
        (None, [], [7], [], 0),
    ]
    assert_same_rows(cogroup_lists(sides, ["key"]), expected)


@pytest.mark.parametrize("page_size", [1, 7])
def test_cogroup_pages_respects_page_size_and_keeps_all_values(session, page_size):
    choice = random.Random(page_size).choice
    keys = [1] * 5 + [2, 3, None]
    names = [None, "", *"abcdé"]
    scores = [None, *range(40)]
    rows = {
        "names": [(choice(keys), choice(names)) for _ in range(60)],
        "scores": [(choice(keys), choice(scores)) for _ in range(200)],
    }
    sides = {
        "names": from_records(session, rows["names"], "key int, v string"),
        "scores": from_records(session, rows["scores"], "key int, v int"),
    }
    result = cogroup_pages(sides, ["key"], page_size).orderBy("page").collect()
    assert all(len(page.names) + len(page.scores) <= page_size for page in result)
    for key in set(keys):
        pages = [page for page in result if page.key == key]
        assert [page.page for page in pages] == list(range(1, len(pages) + 1))
        null_count = 0
        for side in sides:
            expected = Counter(value for row_key, value in rows[side] if row_key == key)
            null_count += expected.pop(None, 0)
            actual = [
                run for page in pages for run in zip(page[side], page[f"{side}_copies"])
            ]
            assert actual == sorted(expected.items())
        assert sum(page.n_missing for page in pages) == null_count


def test_cogroup_pages_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.evenkeel.smallInputRows", "0")
    session.conf.set("spark.evenkeel.hotKeyRows", "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sides = {"values": session.range(20_000).selectExpr("1 AS key", "id")}
    assert largest_partition_share(cogroup_pages(sides, ["key"], 50)) < 0.25
    with pytest.raises(ValueError, match="page_size"):
        cogroup_pages(sides, ["key"], 0)


def test_cogroup_of_three_dataframes_uses_one_shuffle(spark):
    dfs = [
        spark.range(9).selectExpr("id % 3 AS key", f"id AS {name}") for name in "abc"
    ]
    assert count_shuffles(cogroup(dfs, ["key"]).max()) == 1
