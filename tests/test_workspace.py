from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import expr

from evenkeel import sizing, workspace
from evenkeel.sources.tables import read_table
from tests.compare import collect_rows


def session_without_shared_folder(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = workspace.materialize(
        spark.range(3).select(expr("uuid()").alias("id")), "ids"
    )
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert sorted(collect_rows(materialized_df)) == sorted(
        collect_rows(materialized_df.select("id"))
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session_without_shared_folder(master))


def test_local_session_sets_default_checkpoint_dir():
    session = session_without_shared_folder("local[2]")
    workspace.get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_materializes_only_large_computed_dataframes(spark, splitting):
    small_df, large_df = (
        session.range(99).filter("id > 5") for session in (spark, splitting)
    )
    assert workspace.materialize_if_needed(small_df, "rows") is small_df
    materialized_df = workspace.materialize_if_needed(large_df, "rows")
    assert (
        materialized_df.inputFiles()
        and workspace.materialize_if_needed(materialized_df, "rows") is materialized_df
    )


def test_size_estimates_use_input_files_and_assume_large_when_unknown(
    spark, small_tables
):
    offers_df = read_table(spark, small_tables, "laptop_offers")
    joined_df = offers_df.join(offers_df.select("make"), "make")
    assert sizing.is_small(joined_df) and not sizing.fits_broadcast(joined_df)
    assert not sizing.is_small(spark.createDataFrame(offers_df.rdd, offers_df.schema))


def test_materialize_and_cleanup_deletes_only_intermediate_tables(spark):
    def compute():
        intermediate_dfs.append(
            workspace.materialize(input_df.selectExpr("id + 1 AS id"), "step")
        )
        return intermediate_dfs[0]

    input_df = workspace.materialize(spark.range(2), "earlier")
    intermediate_dfs = []
    assert sorted(
        collect_rows(workspace.materialize_and_cleanup(spark, compute, "sum"))
    ) == [(1,), (2,)]
    assert not any(
        Path(urlparse(uri).path).exists() for uri in intermediate_dfs[0].inputFiles()
    )
    assert input_df.count() == 2


def test_default_settings_preserve_session_config_and_reset_on_exit(spark):
    session = spark.newSession()
    session.conf.set("chosen", "own")
    with workspace.default_settings(session, {"chosen": "default", "open": "default"}):
        with workspace.default_settings(session, {"open": "default"}):
            pass
        assert (session.conf.get("chosen"), session.conf.get("open")) == (
            "own",
            "default",
        )
    assert (session.conf.get("chosen"), session.conf.get("open", None)) == ("own", None)


def test_cleanup_scratch_preserves_other_process_directories(spark):
    (scratch_uri,) = workspace.materialize(
        spark.range(1).coalesce(1), "ids"
    ).inputFiles()
    other_process_dir = Path(
        workspace.get_shared_folder(spark), "evenkeel-of-another-process"
    )
    other_process_dir.mkdir()
    workspace.cleanup_scratch(spark)
    assert other_process_dir.exists() and not Path(urlparse(scratch_uri).path).exists()
