import math

from pyspark.sql.functions import count, expr

from evenkeel.operators.custom import Aggregator, aggregate_by_key, reduce_rows
from evenkeel.sources.records import from_records
from tests.compare import assert_same_rows, collect_rows


def weighted_sum():
    return Aggregator(
        "n bigint, total double",
        (0, 0.0),
        lambda state, x, weight: (state[0] + len(x), state[1] + float(x @ weight)),
        lambda a, b: (a[0] + b[0], a[1] + b[1]),
    )


def test_reduce_rows_is_independent_of_partitioning(session):
    for num_partitions in (1, 5, 40):
        df = session.range(0, 30, numPartitions=num_partitions).selectExpr(
            "id * 7 % 30 AS x"
        )
        smallest = reduce_rows(df, lambda rows: rows.nsmallest(3, "x"))
        assert_same_rows(smallest, [(0,), (1,), (2,)])


def test_reducer_is_not_called_on_empty_input(spark):
    assert reduce_rows(spark.range(0), lambda rows: 1 / 0).isEmpty()


def test_aggregate_by_key_matches_builtin_aggregate(session):
    df = session.range(0, 3000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, 0, id % 400) AS key",
        "id % 2 = 0 AS even",
        "id / 8 AS x",
        "id % 5 AS weight",
    )
    actual = aggregate_by_key(df, ["key", "even"], ["x", "weight"], weighted_sum())
    expected = df.groupBy("key", "even").agg(count("*"), expr("sum(x * weight)"))
    assert_same_rows(actual, collect_rows(expected))


def test_aggregate_by_key_groups_edge_case_keys_like_spark(spark):
    keys = [
        (None, None),
        (2**63 - 1, math.nan),
        (2**63 - 2, math.nan),
        (0, 0.0),
        (0, -0.0),
    ]
    df = from_records(spark, keys * 4, "a bigint, b double").selectExpr(
        "*", "1D AS x", "2 AS w"
    )
    actual = aggregate_by_key(df.repartition(3), ["a", "b"], ["x", "w"], weighted_sum())
    assert_same_rows(actual.drop("total"), collect_rows(df.groupBy("a", "b").count()))
