"""Build packed training sequences from a table of raw documents."""

import sys

from pyspark.sql import DataFrame, SparkSession

from evenkeel.cli import run_command
from evenkeel.llm import stages
from evenkeel.plans.report import Report
from evenkeel.sources.tables import write_table

STAGES = [
    ("language_id", stages.keep_identified_languages),
    ("exact_dedup", stages.drop_exact_copies),
    ("near_duplicates", stages.drop_near_copies),
    ("source_mixing", stages.mix_sources),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter, deduplicate, mix and pack the ``documents`` table in ``sf_dir``."""
    return stages.run_stages(spark, STAGES, sf_dir)


def prepare(spark: SparkSession, tables: str, output: str) -> Report:
    """Run the pipeline and write each document chunk's position in its training sequence."""
    chunks_df = write_table(run(spark, tables), output)
    totals_df = chunks_df.selectExpr(
        "count(DISTINCT sequence_id) AS sequences", "sum(length) AS tokens"
    )
    return Report(chunks_df, totals_df.first().asDict())


if __name__ == "__main__":
    sys.exit(run_command("corpus_pipeline.py", __doc__, {"prepare": prepare}))
