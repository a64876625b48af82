"""Test that results stay correct when shuffle output is lost after some partitions are collected.

The input row order changes on every recomputation, as it does after a real shuffle. An operator
whose partitioning depended on that order would drop some rows and duplicate others.
"""

import numpy as np
import pytest
from pyspark.sql.functions import rand

from evenkeel.operators.band import band_self_join
from evenkeel.operators.joins import lookup_join, skew_join
from evenkeel.operators.ordering import number_rows

NUM_ROWS = 2000


@pytest.fixture(scope="module")
def rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.evenkeel.smallInputRows", "0")
    session.conf.set("spark.evenkeel.hotKeyRows", "20")

    def permute_rows(batches):
        for batch in batches:
            yield batch.take(np.random.default_rng().permutation(len(batch)))

    ordered = session.range(0, NUM_ROWS, numPartitions=4).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )
    return ordered.mapInArrow(permute_rows, ordered.schema)


def collect_with_executor_loss(df):
    sc, rdd = df.sparkSession.sparkContext, df.rdd
    partitions = list(range(rdd.getNumPartitions()))
    assert len(partitions) > 1
    rows_before_loss = sc.runJob(rdd, list, partitions[::2])
    spark_env = sc._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    return sorted(map(tuple, rows_before_loss + sc.runJob(rdd, list, partitions[1::2])))


def test_random_salt_gives_wrong_results_after_executor_loss(rows):
    salted = rows.withColumn("salt", rand(1)).repartition(8, "salt").select("id")
    assert collect_with_executor_loss(salted) != list(zip(range(NUM_ROWS)))


def test_salted_joins_tolerate_executor_loss(rows):
    keys = rows.sparkSession.range(NUM_ROWS).toDF("key")
    for joined in (lookup_join(rows, keys, ["key"]), skew_join([keys, rows], ["key"])):
        assert collect_with_executor_loss(joined.select("id")) == list(
            zip(range(NUM_ROWS))
        )


def test_skewed_band_join_tolerates_executor_loss(rows):
    skewed_df = rows.filter("id < 400").selectExpr("id", "double(key) AS x")
    pairs = band_self_join(skewed_df, [], "x", "id", 0.1).select("left_id", "right_id")
    expected = [(a, b) for a in range(0, 400, 2) for b in range(a + 2, 400, 2)]
    assert collect_with_executor_loss(pairs) == expected


def test_number_rows_tolerates_executor_loss(rows):
    numbered = number_rows(rows, ["key"], ["id"]).select("id", "place")
    assert collect_with_executor_loss(numbered) == [
        (n, 1 if n % 2 else n // 2 + 1) for n in range(NUM_ROWS)
    ]
