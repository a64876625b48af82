import pytest

from evenkeel.sources.tables import write_table


@pytest.mark.parametrize("name", ["table", "a table", "tàble"])
@pytest.mark.parametrize("spelling", ["{}", "{}/", "file://{}"])
def test_rejects_overwriting_input_table(spark, tmp_path, name, spelling):
    input_df = write_table(spark.range(5), f"{tmp_path}/{name}")
    with pytest.raises(ValueError, match="input of this job"):
        write_table(input_df.filter("id > 2"), spelling.format(tmp_path / name))
    assert input_df.count() == 5


def test_allows_overwriting_sibling_of_input_path(spark, tmp_path):
    input_df = write_table(spark.range(5), f"{tmp_path}/table-in")
    write_table(input_df, f"{tmp_path}/table")
    assert write_table(input_df.filter("id > 2"), f"{tmp_path}/table").count() == 2


def test_rejects_overwriting_input_partition_or_file(spark, tmp_path):
    spark.range(4).selectExpr("id", "1 AS day").write.parquet(
        f"{tmp_path}/t", partitionBy="day"
    )
    for source in ("t", "t/day=1/*.parquet"):
        with pytest.raises(ValueError, match="input of this job"):
            write_table(
                spark.read.parquet(f"{tmp_path}/{source}"), f"{tmp_path}/t/day=1"
            )
