import pytest

from evenkeel.sources.buckets import write_bucketed


@pytest.mark.parametrize(("file_bytes", "n_files"), [(1 << 30, 4), (4000, 12)])
def test_file_count_depends_on_target_file_size(spark, tmp_path, file_bytes, n_files):
    df = spark.range(0, 5000, numPartitions=30).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    bucketed_df = write_bucketed(df, f"{tmp_path}/store", "key", 4, file_bytes)
    assert len(bucketed_df.inputFiles()) == n_files and bucketed_df.count() == 5000
    hot_key_files = (
        bucketed_df.filter("key = 0").select("_metadata.file_name").distinct()
    )
    assert hot_key_files.count() == n_files // 4
