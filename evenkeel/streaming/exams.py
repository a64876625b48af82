"""Streaming exam verdicts and score deduplication."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from evenkeel.functions.columns import sql_expressions
from evenkeel.operators.cogroup import cogroup
from evenkeel.plans.exams.rules import (
    ID_COLUMNS,
    get_emails_with_sort_key,
    filter_finite_scores,
    verdict,
)
from evenkeel.streaming.runtime import LiveTable, start_resumable, upsert_stream

_VERDICT_SCHEMA = "candidate_id bigint, email string, best_score double, verdict string"
_PAIR_SCHEMA = "candidate_id bigint, score double"


def track_verdicts(
    scores: DataFrame, emails: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain the verdict and latest email for each candidate with both a score and an email.

    A stream-stream join would keep every row in state. Aggregating the union of the streams needs
    only one small state row per candidate.
    """
    inputs = [
        filter_finite_scores(scores).select(*ID_COLUMNS, "score"),
        get_emails_with_sort_key(emails),
    ]
    aggregated_df = cogroup(inputs, ID_COLUMNS).agg(
        *sql_expressions("min(address).email AS email", "max(score) AS best_score")
    )
    complete_df = aggregated_df.filter("email IS NOT NULL AND best_score IS NOT NULL")
    verdicts_df = complete_df.withColumn("verdict", verdict("best_score"))
    return upsert_stream(verdicts_df, folder, _VERDICT_SCHEMA, ID_COLUMNS, interval)


def pass_on_new_scores(
    scores: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Deduplicate (candidate ID, score) pairs and append each to Parquet exactly once."""

    # Streaming deduplication shuffles all copies of a pair to one task, so deduplicate locally first.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    # Adding zero normalizes -0.0 to 0.0; the state store would treat them as different keys.
    pairs_df = filter_finite_scores(scores).selectExpr(
        *ID_COLUMNS, "score + 0D AS score"
    )
    distinct_df = pairs_df.mapInArrow(
        deduplicate_batches, _PAIR_SCHEMA
    ).dropDuplicates()
    output_path = f"{folder}/table"
    writer = distinct_df.writeStream.format("parquet").option("path", output_path)
    query = start_resumable(scores.sparkSession, writer, folder, interval)
    return LiveTable(
        query,
        lambda: scores.sparkSession.read.schema(_PAIR_SCHEMA).parquet(output_path),
    )
