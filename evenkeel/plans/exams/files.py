"""Read, parse and write exam text files with ``ID NAME``, ``ID EMAIL`` and ``ID SCORE`` lines."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from evenkeel.functions.columns import evaluate_once
from evenkeel.functions.numbers import finite_or_null, parse_double
from evenkeel.operators.cogroup import union_by_name
from evenkeel.sources.delimited import parse_delimited, write_delimited
from evenkeel.sources.lines import (
    accepted,
    count_malformed_lines,
    materialize_parsed,
    read_lines,
    get_malformed_lines,
)
from evenkeel.sources.tables import write_table

# File name within the exam directory and target value column for each file kind.
FILE_NAMES = {
    "ids": "examIds.txt",
    "emails": "examEmails.txt",
    "scores": "examScores.txt",
}
VALUE_COLUMNS = {"ids": "candidate_name", "emails": "email", "scores": "score"}
SCORE_FIELDS = {"candidate_id": "bigint", "score": "double"}


class ExamTables(NamedTuple):
    """Typed DataFrames for the three exam files."""

    candidates: DataFrame
    emails: DataFrame
    scores: DataFrame


def read_exam_lines(
    spark: SparkSession, folder: str, kinds: Iterable[str] = FILE_NAMES
) -> DataFrame:
    """Read raw lines from the files in ``folder``, tagging each with its ``file_kind``."""
    lines_by_kind = {
        kind: read_lines(spark, f"{folder}/{FILE_NAMES[kind]}") for kind in kinds
    }
    return union_by_name(
        [
            lines.selectExpr(f"'{k}' AS file_kind", "line")
            for k, lines in lines_by_kind.items()
        ]
    )


def read_exam_files(
    spark: SparkSession,
    folder: str,
    kinds: Iterable[str] = FILE_NAMES,
    strict: bool = False,
) -> tuple[ExamTables, int]:
    """Parse the files in ``folder`` and return the tables and the count of skipped lines."""
    parsed = materialize_parsed(parse_exam_lines(read_exam_lines(spark, folder, kinds)))
    return to_exam_tables(parsed), count_malformed_lines(parsed, strict)


def write_exam_files(exam_tables: ExamTables, folder: str) -> None:
    """Overwrite the three exam files in ``folder``."""
    for (kind, value_col), df in zip(VALUE_COLUMNS.items(), exam_tables):
        write_delimited(
            df.select("candidate_id", value_col), f"{folder}/{FILE_NAMES[kind]}"
        )


def parse_exam_lines(lines: DataFrame) -> DataFrame:
    """Parse each line's id and value by ``file_kind``, recording any error in ``problem``."""
    fields = parse_delimited(lines, {"candidate_id": "bigint", "value": "string"})
    score = when(expr("file_kind = 'scores'"), parse_double("value"))
    typed_df = evaluate_once(fields, score=score).withColumn(
        "score", finite_or_null("score")
    )
    return typed_df.selectExpr(
        "* EXCEPT (value, score, problem)",
        "if(file_kind = 'ids', value, NULL) AS candidate_name",
        "if(file_kind = 'emails', value, NULL) AS email",
        "score",
        """CASE WHEN (file_kind IN ('ids', 'emails', 'scores')) IS NOT TRUE THEN 'bad_kind'
                WHEN candidate_id IS NULL THEN 'bad_id'
                WHEN value IS NULL THEN 'no_value'
                WHEN file_kind = 'scores' AND score IS NULL THEN 'bad_score' END AS problem""",
    )


def to_exam_tables(parsed: DataFrame, *extra_columns: str) -> ExamTables:
    """Split the valid lines into the three typed tables."""
    valid_df = accepted(parsed)
    return ExamTables._make(
        valid_df.filter(f"file_kind = '{kind}'").select(
            *extra_columns, "candidate_id", value_col
        )
        for kind, value_col in VALUE_COLUMNS.items()
    )


def ingest(parsed: DataFrame, output: str) -> DataFrame:
    """Overwrite the ``candidates``, ``emails``, ``scores`` and ``quarantine`` tables in ``output``.

    Each line is written to exactly one table. Returns one row per line, read back from the tables.
    """
    tables = to_exam_tables(parsed, "line_id", "file_kind")._asdict()
    tables["quarantine"] = get_malformed_lines(parsed).select(
        "line_id", "file_kind", "line", "problem"
    )
    written_tables = [
        write_table(df, f"{output}/{name}") for name, df in tables.items()
    ]
    return union_by_name(written_tables).drop("line")
