import pytest

from evenkeel import catalog
from evenkeel.cli import main
from tests.tables import write_text


@pytest.mark.parametrize("arguments", [[], ["in"], ["in", "out", "more"]])
def test_rejects_wrong_number_of_paths(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(["good-comedies", *arguments])
    assert exc_info.value.code != 0


@pytest.mark.parametrize("job", catalog.jobs())
def test_every_job_has_subcommand_with_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([job.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0
    assert "usage: evenkeel" in capsys.readouterr().out


def test_lists_all_queries_with_descriptions(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == catalog.queries().keys()


def test_job_prints_rows_and_summary_metrics(spark, tmp_path, capsys):
    # The last line is intentionally malformed.
    path = write_text(
        tmp_path / "metrics.txt", ["second 2", "third 3", "first 1", "broken"]
    )
    assert main(["best-metrics", path, "--count", "2"]) == 0
    stdout = capsys.readouterr().out
    assert (
        stdout.index("first")
        < stdout.index("second")
        < stdout.index("skipped lines: 1")
    )
    assert "third" not in stdout

    assert main(["best-metrics", path, "--strict"]) == 1
    assert "'broken'" in capsys.readouterr().err


def test_query_writes_parquet_output(spark, small_tables, tmp_path):
    assert (
        main(["query", "pass_mark_sweep", small_tables, "--output", str(tmp_path)]) == 0
    )
    assert spark.read.parquet(str(tmp_path)).count() == 100
    assert main(["query", "no_such_query", small_tables]) == 1
