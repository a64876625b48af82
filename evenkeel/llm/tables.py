"""Corpus tables, each stored as a ``NAME.parquet`` file or directory in the tables directory.

==============  ======================================================
``documents``   ``doc_id``, ``text``, ``lang``, ``source``, and others
``labels``      ``doc_id`` and ``toxic``, for a subset of documents
``embeddings``  ``vec_id`` and ``embedding``
``pages``       ``page_id``, ``url`` and ``html``
==============  ======================================================
"""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.sources.tables import table_path


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all columns present in its Parquet files."""
    return spark.read.parquet(table_path(tables_dir, name))
