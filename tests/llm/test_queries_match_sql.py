import duckdb
import pytest

from evenkeel.catalog import duckdb_sql
from evenkeel.llm import queries
from evenkeel.sources.tables import table_path
from tests.compare import assert_same_table


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_duplicate_groups,
        queries.near_duplicate_groups,
        queries.nearest_vectors,
        queries.archived_pages,
    ],
)
def test_query_matches_duckdb_reference_sql(spark, medium_tables, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(medium_tables, name)}'"
            )
        expected = connection.sql(duckdb_sql(query)).to_arrow_table()
    assert_same_table(query(spark, medium_tables).toArrow(), expected)
