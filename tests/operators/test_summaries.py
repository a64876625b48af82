"""Test the Bloom filter and frequent-values sketch at sizes where results are approximate."""

from evenkeel.operators.bloom import BloomTable
from evenkeel.operators.sketches import frequent_values


def test_saved_bloom_filter_is_compact_and_has_no_false_negatives(session, tmp_path):
    n = 300_000
    members = session.range(n).selectExpr("xxhash64(id) AS key")
    BloomTable.build(members.union(members), "key", str(tmp_path))
    assert sum(file.stat().st_size for file in tmp_path.iterdir()) < 4 * n

    bloom_filter = BloomTable.load(session, str(tmp_path))
    assert bloom_filter.screen(members, "key").count() == n
    assert bloom_filter.screen(session.range(n).toDF("key"), "key").count() < 0.015 * n


def test_empty_bloom_filter_rejects_all_rows(spark, tmp_path):
    BloomTable.build(spark.range(0), "id", str(tmp_path))
    assert (
        BloomTable.load(spark, str(tmp_path)).screen(spark.range(100), "id").isEmpty()
    )


def test_frequent_values_finds_heavy_hitters_in_long_tailed_data(spark):
    n = 1_000_000
    values = spark.range(0, n, numPartitions=20).selectExpr(
        """CASE WHEN id % 3 = 0 THEN 'hot'
                WHEN id % 600 IN (1, 2, 4) THEN 'just frequent, spread out'
                WHEN id < 7560 THEN 'just frequent, all in one task'
                WHEN id % 402 = 5 THEN 'not frequent'
                ELSE string(id) END AS value"""
    )
    estimates = dict(frequent_values(values, "value", 0.005, 0.001).collect())
    exact = dict(
        values.groupBy("value").count().filter(f"count >= {0.005 * n}").collect()
    )
    assert len(exact) == 3
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[value] - count) <= 0.001 * n for value, count in exact.items()
    )
