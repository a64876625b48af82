import math
import random
import statistics
from datetime import datetime, timedelta

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from evenkeel.operators.ordering import Running, WindowFrame, number_rows, running
from evenkeel.operators.quantiles import exact_percentiles, ranked_median, with_ranks
from evenkeel.operators.slices import Slices
from evenkeel.sources.records import from_records
from evenkeel.workspace import materialize
from tests.compare import assert_same_rows, assert_same_table, collect_rows
from tests.inspection import largest_partition_share

WINDOW_FRAMES = {
    WindowFrame.BEFORE: (Window.unboundedPreceding, -1),
    WindowFrame.THROUGH: (Window.unboundedPreceding, 0),
    WindowFrame.ONWARD: (0, Window.unboundedFollowing),
    WindowFrame.WHOLE: (Window.unboundedPreceding, Window.unboundedFollowing),
}


def create_edge_case_df(session):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", "hot", None, None, "", f"k{rng.randrange(20)}"]),
            rng.choice([None, math.nan, -math.inf, -0.0, 0.0, 1.5, rng.random()]),
            datetime(2026, 1, 1) + timedelta(microseconds=rng.randrange(1500)),
            row_id,
            rng.choice([None, rng.randrange(100)]),
        )
        for row_id in range(600)
    ]
    return from_records(
        session, rows, "key string, x double, at timestamp_ntz, id int, amount int"
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("order", [["x", "id"], ["at", "id"]])
def test_running_aggregates_match_builtin_window_functions(splitting, keys, order):
    df = create_edge_case_df(splitting)
    aggregates = {
        f"{func_name}_{window_frame.name}": Running(func_name, "amount", window_frame)
        for func_name in ("sum", "min", "max")
        for window_frame in WindowFrame
    }
    window = Window.partitionBy(*keys).orderBy(*order)
    expected = {
        name: getattr(F, agg.how)("amount").over(
            window.rowsBetween(*WINDOW_FRAMES[agg.span])
        )
        for name, agg in aggregates.items()
    }
    actual = running(df, keys, order, aggregates)
    assert_same_table(actual.toArrow(), df.withColumns(expected).toArrow())


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_number_rows_spreads_hot_keys_and_values_across_partitions(splitting, keys):
    df = splitting.range(20_000).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "key AS x", "id"
    )
    assert largest_partition_share(number_rows(df, keys, ["x", "id"])) < 0.2


def test_thousands_of_slices_are_contiguous_and_non_empty(spark):
    df = spark.range(60_000).selectExpr("id * 7919 % 60000 AS x")
    slices = Slices.fit(df, [], ["x"], 3000, samples_per_slice=10)
    slice_ids = [
        n for _, n in sorted(collect_rows(slices.assign(df).select("x", "_slice")))
    ]
    assert slice_ids == sorted(slice_ids)
    assert set(slice_ids) == set(range(3000))


def test_number_rows_tolerates_task_retries(splitting):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if (
                TaskContext.get().attemptNumber() == 0
                and TaskContext.get().partitionId() == 1
            ):
                raise OSError("a failure made up for the test")

    flaky_df = splitting.range(0, 200, numPartitions=4).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    assert_same_rows(
        number_rows(flaky_df, [], ["id"]), [(n, n + 1) for n in range(200)]
    )


def test_weighted_median(session):
    rng = random.Random(5)
    rows = [
        (key, float(x), rng.randint(1, 4))
        for key in range(12)
        for x in range(1 + key**2)
    ]
    df = from_records(session, rows, "key int, x double, n bigint")
    ranked = with_ranks(df, ["key"], ["x"], "n")
    expected = [
        (key, statistics.median(x for k, x, n in rows if k == key for _ in range(n)))
        for key in range(12)
    ]
    assert_same_rows(ranked.groupBy("key").agg(ranked_median("x")), expected)


@pytest.mark.parametrize("n", [1, 2, 100, 7001])
def test_exact_percentiles(session, n):
    rng = random.Random(n)
    values = [rng.choice([0.5, rng.random(), rng.random()]) for _ in range(n)]
    df = materialize(
        from_records(session, enumerate(values), "id bigint, x double"), "values"
    )
    expected = [
        (pct, sorted(values)[max(1, -(-pct * n // 100)) - 1]) for pct in range(101)
    ]
    assert sorted(collect_rows(exact_percentiles(df, "x", "id"))) == expected
