import itertools

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from evenkeel.catalog import duckdb_sql
from evenkeel.operators import quantiles
from evenkeel.operators.ordering import running
from evenkeel.plans.encounters import distances, jobs, queries
from evenkeel.sources.tables import read_table, with_file_position_hash
from tests.compare import assert_same_table, collect_rows, run_duckdb_query
from tests.inspection import largest_partition_share
from tests.tables import arrow_table, write_tables


def test_output_files_are_grouped_by_person_and_sorted_ascending(
    session, awkward_tables, tmp_path
):
    jobs.export_encounters(session, awkward_tables, f"{tmp_path}/csv")
    jobs.sort_encounters(session, f"{tmp_path}/csv", f"{tmp_path}/out")

    actual = pa.concat_tables(map(pq.read_table, sorted(tmp_path.glob("out/part-*"))))
    expected = run_duckdb_query(
        awkward_tables, duckdb_sql(queries.encounters_secondary_sort)
    )
    assert_same_table(actual, expected)
    for _, person_rows in itertools.groupby(
        collect_rows(actual), key=lambda row: row[0]
    ):
        row_numbers = [row_number for _, row_number, _, _ in person_rows]
        assert row_numbers == list(range(1, len(row_numbers) + 1))


def test_secondary_sort_spreads_duplicate_rows_across_partitions(splitting, tmp_path):
    tables = write_tables(tmp_path, encounters=[("person_0", 1.0, None)] * 8000)
    encounters = with_file_position_hash(
        read_table(splitting, tables, "encounters"), "row_id"
    )
    assert largest_partition_share(distances.secondary_sort(encounters)) < 0.2


@pytest.mark.parametrize(
    ("module", "query"),
    [
        (distances, queries.encounters_secondary_sort),
        (quantiles, queries.encounter_distance_profile),
    ],
)
def test_duplicates_in_highly_compressed_file_are_spread_across_partitions(
    spark, tmp_path, monkeypatch, module, query
):
    single_row = arrow_table("encounters", [("person_0", 1.0, None)])
    pq.write_table(single_row.take([0] * 2_000_000), tmp_path / "encounters.parquet")
    assert (tmp_path / "encounters.parquet").stat().st_size < 100_000
    partition_shares = []

    def running_spy(*args):
        partition_shares.append(largest_partition_share(ordered := running(*args)))
        return ordered.limit(0)

    monkeypatch.setattr(module, "running", running_spy)
    query(spark, str(tmp_path))
    assert partition_shares[0] < 1.5 / min(8, spark.sparkContext.defaultParallelism)
