"""Movie jobs on small files. The movies and the broken lines are made up for the tests."""

import json

import pytest

from evenkeel.catalog import duckdb_sql
from evenkeel.plans.movies import export, jobs, queries
from evenkeel.sources.json_lines import write_json
from evenkeel.sources.lines import accepted
from evenkeel.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows, run_duckdb_query
from tests.tables import read_part_lines, write_tables, write_text

MOVIES = [
    ("F", "Comedy", 6.6),
    ("B", "Comedy", 6.5),
    ("C", "Comedy", "unrated"),
    ("D", "Drama", 9.0),
    ("E", None, 7.0),
    ("A", "Comedy", 8),
]


@pytest.fixture
def movie_file(tmp_path):
    lines = [
        json.dumps(dict(zip(["Title", "Major_Genre", "IMDB_Rating"], m)))
        for m in MOVIES
    ]
    escaped = '{"Title": "G", "Major_Genre": "\\u0043omedy", "IMDB_Rating": 7}'
    return write_text(tmp_path / "movies.json", [*lines, escaped, '{"Title": "cut'])


def test_good_comedies_sorts_by_rating_desc_and_overwrites_output(
    spark, movie_file, tmp_path
):
    for _ in range(2):
        report = jobs.good_comedies(spark, movie_file, str(tmp_path / "out"))
    expected = [("A", 8.0, None), ("G", 7.0, None), ("F", 6.6, None)]
    assert collect_rows(report.rows) == expected
    written = [json.loads(line) for line in read_part_lines(tmp_path / "out")]
    assert written == [
        dict(zip(["Title", "Rating", "Release"], movie)) for movie in expected
    ]


def test_schema_drift_is_logged(spark, movie_file, tmp_path, caplog):
    jobs.good_comedies(spark, movie_file, str(tmp_path / "out"))
    assert "no line has the field Release_Date" in caplog.text
    assert "IMDB_Rating is not always a number" in caplog.text


def test_ingest_quarantines_malformed_lines_unchanged(session, movie_file, tmp_path):
    for _ in range(2):
        report = jobs.ingest_movies(session, movie_file, str(tmp_path / "out"))
    assert report.figures == {"lines": 8, "quarantined lines": 1}
    quarantine_df = session.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert_same_rows(quarantine_df.select("line"), [('{"Title": "cut',)])


def test_json_to_table_reports_row_and_field_counts(spark, movie_file, tmp_path):
    report = jobs.json_to_table(spark, movie_file, f"{tmp_path}/out")
    assert report.figures == {"rows": 7, "fields": 3}


def test_rank_movies_sorts_by_rating_desc(spark, movie_file, tmp_path):
    jobs.rank_movies(spark, movie_file, f"{tmp_path}/out")
    assert [
        json.loads(line)["title"] for line in read_part_lines(tmp_path / "out")
    ] == list("DAEGFBC")


def test_part_files_are_globally_sorted_in_filename_order(
    session, medium_tables, tmp_path
):
    movies = accepted(
        export.parse_movie_lines(read_table(session, medium_tables, "movie_lines"))
    )
    write_json(export.rank_by_rating(movies), str(tmp_path))
    ranks = [json.loads(line)["place"] for line in read_part_lines(tmp_path)]
    assert len(list(tmp_path.glob("part-*"))) > 1
    assert ranks == list(range(1, movies.count() + 1))


def test_unrated_movies_sort_last(spark, awkward_tables):
    expected = run_duckdb_query(awkward_tables, duckdb_sql(queries.movies_best_first))
    assert collect_rows(
        queries.movies_best_first(spark, awkward_tables)
    ) == collect_rows(expected)


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_schema_inference_preserves_all_fields_of_valid_lines(spark, tables, request):
    tables = request.getfixturevalue(tables)
    profile = collect_rows(
        run_duckdb_query(tables, duckdb_sql(queries.movie_field_profile))
    )
    non_null_counts = {name: 0 for name, *_ in sorted(profile)}
    for name, json_type, n_lines, _ in profile:
        non_null_counts[name] += n_lines * (json_type != "null")
    table = queries.movies_inferred_table(spark, tables).toArrow()
    assert [len(col) - col.null_count for col in table.columns] == list(
        non_null_counts.values()
    )


def test_numeric_titles_preserve_raw_json_text(spark, tmp_path):
    titles = [
        "1.50",
        "1e3",
        "12345678.5",
        "1e400",
        "-0",
        '{"a":[1.10,"2.0 \\" 3"],"b":-1E-2}',
    ]
    lines = [
        f'{{"Title": {title}, "Major_Genre": "Comedy", "IMDB_Rating": 7}}'
        for title in titles
    ]
    tables = write_tables(tmp_path, movie_lines=enumerate(lines))
    results = [
        queries.good_comedies(spark, tables),
        queries.movies_ingest(spark, tables),
        queries.movies_by_rating(spark, tables),
        queries.best_movies_per_genre(spark, tables),
        jobs.good_comedies(
            spark, write_text(tmp_path / "in", lines), f"{tmp_path}/out"
        ).rows,
    ]
    for result in results:
        assert_same_rows(result.select("title"), zip(titles))
