import pytest

from evenkeel.operators.joins import (
    estimate_hot_key_splits,
    lookup_join,
    repeat_rows,
    skew_join,
)
from tests.compare import assert_same_rows, assert_same_table
from tests.inspection import largest_partition_share, physical_plan, count_shuffles


def create_skewed_df(session, num_rows, value_column, hot=0):
    """Create ``num_rows`` rows, half with the key ``hot`` and a few with a null key."""
    key_expr = f"CASE WHEN id % 2 = 0 THEN {hot} WHEN id % 19 != 0 THEN id END AS key"
    return session.range(0, num_rows, numPartitions=16).selectExpr(
        key_expr, f"id AS {value_column}"
    )


@pytest.fixture(scope="module")
def fixed_partitions(spark):
    """Return a session with AQE and auto-broadcast disabled to preserve operator partitioning."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.evenkeel.smallInputRows", "125")
    session.conf.set("spark.evenkeel.hotKeyRows", "100")
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(session, how):
    df = create_skewed_df(session, 300, "a")
    lookup = session.range(200).selectExpr("id div 2 AS key", "id")
    expected = df.join(lookup, "key", how)
    assert_same_table(
        lookup_join(df, lookup, ["key"], how).toArrow(), expected.toArrow()
    )


def test_skew_join_matches_builtin_join_with_multiple_skewed_inputs(session):
    dfs = [
        create_skewed_df(session, 120, "a"),
        create_skewed_df(session, 90, "b"),
        create_skewed_df(session, 80, "c", hot=1),
    ]
    dfs[2] = dfs[2].union(session.range(3).selectExpr("0L", "id"))
    lookup = session.range(50).selectExpr("id AS key", "-id AS d")
    expected = dfs[0].join(dfs[1], "key").join(dfs[2], "key").join(lookup, "key")
    assert_same_table(skew_join(dfs, ["key"], [lookup]).toArrow(), expected.toArrow())


def test_only_hot_keys_are_split(fixed_partitions):
    df = create_skewed_df(fixed_partitions, 2000, "a").dropna()
    assert list(estimate_hot_key_splits(df, ["key"], 100).values()) == [8]


@pytest.mark.parametrize(
    "payload", ["id", "7L"], ids=["different rows", "identical rows"]
)
def test_hot_key_is_spread_across_partitions(fixed_partitions, payload):
    df = fixed_partitions.range(0, 20_000, numPartitions=64).selectExpr(
        "0L AS key", payload
    )
    lookup = fixed_partitions.range(5000).selectExpr("id AS key", "id AS looked_up")
    assert largest_partition_share(lookup_join(df, lookup, ["key"])) < 0.45
    assert largest_partition_share(skew_join([lookup, df], ["key"])) < 0.45


def test_lookup_is_broadcast_only_when_small(spark):
    def get_join_plan(lookup_size):
        lookup = spark.range(lookup_size).toDF("key")
        return physical_plan(
            lookup_join(create_skewed_df(spark, 5_000_000, "a"), lookup, ["key"])
        )

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "Broadcast" not in get_join_plan(5_000_000)


@pytest.mark.parametrize(("requested", "used"), [(11, 11), (5, 8)])
def test_co_partitioned_inputs_are_shuffled_once_for_join_and_group_by(
    spark, requested, used
):
    dfs = [create_skewed_df(spark, 50, name) for name in "abc"]
    joined = skew_join(dfs, ["key"], partitions=requested).groupBy("key").count()
    assert count_shuffles(joined) == 3
    assert joined.rdd.getNumPartitions() == used


def test_lookup_join_rejects_unsupported_join_type_and_mismatched_key_types(splitting):
    df = create_skewed_df(splitting, 300, "a")
    with pytest.raises(ValueError, match="join type"):
        lookup_join(df, df, ["key"], "full")
    with pytest.raises(ValueError, match="same types"):
        lookup_join(df, splitting.range(9).selectExpr("int(id) AS key"), ["key"])


def test_repeat_rows_spreads_copies_across_partitions(splitting):
    counts_df = splitting.range(3).selectExpr("id", "if(id = 0, 1003, id) AS n")
    repeated = repeat_rows(counts_df, "n")
    assert_same_rows(repeated, [(0,)] * 1003 + [(1,), (2,), (2,)])
    assert largest_partition_share(repeated) < 0.25
