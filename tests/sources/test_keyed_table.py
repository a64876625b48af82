from dataclasses import replace
from unittest.mock import patch

import pytest

from evenkeel.sources.keyed_table import KeyedTable
from evenkeel.sources.records import from_records
from tests.compare import assert_same_rows
from tests.inspection import physical_plan

SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"], merge_every=3)


def test_new_table_is_empty(table):
    assert table.latest_version() == -1
    assert table.read().isEmpty()
    assert table.read().dtypes == [("key", "string"), ("value", "int")]


def test_upserts_and_deletes_match_reference_dict_across_compactions(spark, table):
    expected = {}
    for step in range(8):
        changes = [
            (f"k{step % 4}", step, False),
            (f"k{(step + 2) % 4}", None, step % 3 == 0),
        ]
        changes.append((None, step, False))
        table.upsert(from_records(spark, changes, f"{SCHEMA}, _deleted boolean"))
        for key, value, deleted in changes:
            expected[key] = value
            if deleted:
                del expected[key]
        assert_same_rows(table.read(), expected.items())
        assert len({path.split("/")[-3] for path in table.read().inputFiles()}) <= 3


def test_failed_upsert_is_atomic_and_retryable(spark, table):
    table.upsert(from_records(spark, [("a", 1)], SCHEMA))
    with pytest.raises(Exception, match="power cut"):
        table.upsert(
            spark.range(1).selectExpr("raise_error('power cut') AS key", "2 AS value")
        )
    assert_same_rows(table.read(), [("a", 1)])

    # Simulate a failure after the version's data files are written but before the commit.
    with patch.object(KeyedTable, "_commit", side_effect=OSError), pytest.raises(
        OSError
    ):
        table.upsert(from_records(spark, [("ghost", 9)], SCHEMA))
    assert_same_rows(table.read(), [("a", 1)])

    table.upsert(from_records(spark, [("b", 2)], SCHEMA))
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


def test_upsert_rejects_already_committed_version(spark, table):
    table.upsert(from_records(spark, [("a", 1)], SCHEMA), version=5)
    with pytest.raises(ValueError, match="version 5"):
        table.upsert(from_records(spark, [("a", 2)], SCHEMA), version=5)


def test_key_filter_is_pushed_down_to_every_version(spark, table):
    for value in (1, 2):
        table.upsert(from_records(spark, [("a", value), ("b", value)], SCHEMA))
    plan = physical_plan(table.read().filter("key = 'a'"))
    assert plan.count("EqualTo(key,a)") == plan.count("FileScan") > 0


def test_read_snapshot_is_isolated_from_later_upserts(spark, table):
    table.upsert(from_records(spark, [("a", 1)], SCHEMA))
    snapshot_df = table.read()
    table.upsert(from_records(spark, [("a", 2)], SCHEMA))
    assert_same_rows(snapshot_df, [("a", 1)])


def test_compacts_only_updated_partitions_and_expires_only_current_run_folders(
    spark, table, tmp_path
):
    previous_run = replace(
        table, partition_by="length(key)", merge_every=1, keep_versions=1
    )
    previous_run.upsert(from_records(spark, [("a", 0), ("bb", 0)], SCHEMA))
    previous_folders = previous_run.live_folders()
    current_run = replace(previous_run)
    for value in range(1, 5):
        current_run.upsert(from_records(spark, [("a", value)], SCHEMA))
    assert current_run.live_folders()[2] == previous_folders[2]
    assert_same_rows(current_run.read({1, 9}), [("a", 4)])
    assert all("_part=1" in path for path in current_run.read({1}).inputFiles())
    retained_versions = sorted(
        int(f.parent.name[:10]) for f in tmp_path.glob("table/*/_part=1")
    )
    assert retained_versions == [0, 3, 4, 4]
    with pytest.raises(ValueError, match="partitioned by length"):
        table.read()
