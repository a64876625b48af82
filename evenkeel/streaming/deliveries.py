"""Streaming validation and ingestion of exam files."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.operators.cogroup import union_by_name
from evenkeel.plans.exams.files import FILE_NAMES, VALUE_COLUMNS, parse_exam_lines
from evenkeel.streaming.runtime import LiveTable, start_resumable, stream_lines


def stream_deliveries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream exam file lines from each subdirectory of ``landing_dir``, adding ``source_file``."""
    return union_by_name(
        [
            stream_lines(spark, f"{landing_dir}/*/{file_name}").selectExpr(
                "_metadata.file_path AS source_file", f"'{kind}' AS file_kind", "line"
            )
            for kind, file_name in FILE_NAMES.items()
        ]
    )


def load_lines(lines: DataFrame, folder: str, interval: str | None = None) -> LiveTable:
    """Append every line exactly once to a Parquet table partitioned by ``destination``.

    Valid lines are stored as typed values under their file kind. Malformed lines go to
    ``quarantine`` with their raw text and ``problem``. The query is stateless and has no shuffle.
    """
    typed_cols = ("candidate_id", *VALUE_COLUMNS.values())
    records = parse_exam_lines(lines).selectExpr(
        *(f"`{name}`" for name in lines.columns if name != "line"),
        *(f"if(problem IS NULL, {name}, NULL) AS {name}" for name in typed_cols),
        "problem",
        "if(problem IS NULL, NULL, line) AS line",
        "if(problem IS NULL, file_kind, 'quarantine') AS destination",
    )
    output_path = f"{folder}/table"
    writer = (
        records.writeStream.format("parquet")
        .partitionBy("destination")
        .option("path", output_path)
    )
    query = start_resumable(lines.sparkSession, writer, folder, interval)
    return LiveTable(
        query,
        lambda: lines.sparkSession.read.schema(records.schema).parquet(output_path),
    )
