"""Command-line interface. Each job is a subcommand whose arguments are the job's parameters."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from evenkeel import catalog
from evenkeel.plans.report import Report
from evenkeel.sources.tables import write_table
from evenkeel.workspace import cleanup_scratch


def query(spark: SparkSession, name: str, tables: str, output: str = "") -> Report:
    """Run a query on a table directory and show its first rows or write it as Parquet."""
    available_queries = catalog.queries()
    if name not in available_queries:
        raise ValueError(f"unknown query {name!r}; the command 'list' shows all")
    result_df = available_queries[name](spark, tables)
    if not output:
        return Report(result_df, rows_to_show=20)
    written_df = write_table(result_df, output)
    return Report(written_df, {"rows": written_df.count()})


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. The Spark master is set by ``spark-submit``."""
    jobs = {"query": query, **catalog.jobs()}
    return run_command(
        "evenkeel", "Skew-proof Spark jobs.", jobs, argv, catalog.queries()
    )


def run_command(
    program: str,
    description: str,
    jobs: Mapping[str, Callable[..., Report]],
    argv: Sequence[str] | None = None,
    queries: Mapping[str, catalog.Query] | None = None,
) -> int:
    """Run the job selected by ``argv``. Passing ``queries`` enables the ``list`` subcommand."""
    args = vars(
        _build_parser(program, description, jobs, bool(queries)).parse_args(argv)
    )
    job = args.pop("job")
    if job is None:
        for name, func in queries.items():
            print(f"{name}: {_get_docstring_summary(func)}")
        return 0

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("evenkeel").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"{program} {job.__name__}").getOrCreate()
    try:
        job(spark, **args).show()
    except (ValueError, AnalysisException) as error:
        print(f"{program}: {error}", file=sys.stderr)
        return 1
    finally:
        cleanup_scratch(spark)
    return 0


def _build_parser(
    program: str, description: str, jobs: Mapping[str, Callable], add_list_command: bool
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    if add_list_command:
        subparsers.add_parser("list", help="List the queries.").set_defaults(job=None)
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=_get_docstring_summary(job),
            description=inspect.getdoc(job),
        )
        subparser.set_defaults(job=job)
        for param in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, param)
    return parser


def _add_argument(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    flag = "--" + param.name.replace("_", "-")
    if param.default is param.empty:
        parser.add_argument(param.name, type=param.annotation)
    elif param.annotation is bool:
        parser.add_argument(flag, action="store_true")
    else:
        help_text = "default: %(default)s" if param.default else None
        parser.add_argument(
            flag, type=param.annotation, default=param.default, help=help_text
        )


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]
