"""Exact deduplication against a persistent index of text digests.

The index is a table of ``(digest, keep_id)``, bucketed and sorted by digest. New documents are
aggregated to one row per digest, a sort-merge anti-join drops the digests already indexed, and
the rest are appended. The index is never shuffled or rewritten, and text is never shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    min_by,
    percentile_approx,
    regexp_replace,
    sha2,
    unhex,
)

from evenkeel.llm.documents import doc_id, id_sort_key, row_key
from evenkeel.llm.files import create_output_folder
from evenkeel.operators.joins import lookup_join
from evenkeel.sizing import shuffle_partitions
from evenkeel.sources.buckets import append_bucketed, read_bucketed
from evenkeel.sources.tables import with_row_ids
from evenkeel.workspace import resolve_hadoop_path, materialize

_SCHEMA = "digest binary, keep_id bigint"
# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_digest() -> Column:
    """Return the SHA-256 of ``text`` after collapsing each run of ASCII whitespace to one space.

    Null is treated as an empty string.
    """
    normalised = regexp_replace(
        coalesce("text", lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
    )
    return unhex(sha2(normalised, 256))


@dataclass(frozen=True)
class DigestIndex:
    """Persistent index of all text digests seen so far. Concurrent writers are not supported."""

    spark: SparkSession
    table_path: str
    buckets: int

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, buckets: int | None = None
    ) -> "DigestIndex":
        """Open the index at ``path``, creating it if it does not exist.

        ``buckets`` applies only to a new index and defaults to the number of shuffle partitions.
        """
        file_system, pattern = resolve_hadoop_path(spark, f"{path}/buckets-*")
        existing_dirs = [
            status.getPath().getName()
            for status in file_system.globStatus(pattern) or ()
        ]
        dir_name = (
            existing_dirs[0]
            if existing_dirs
            else f"buckets-{buckets or shuffle_partitions(spark):d}"
        )
        file_system.mkdirs(resolve_hadoop_path(spark, f"{path}/{dir_name}")[1])
        return cls(spark, f"{path}/{dir_name}", int(dir_name.removeprefix("buckets-")))

    def entries(self) -> DataFrame:
        """Read the index, which has one ``(digest, keep_id)`` row per distinct text."""
        return read_bucketed(
            self.spark, self.table_path, _SCHEMA, "digest", self.buckets
        )

    def unseen(self, digests_df: DataFrame) -> DataFrame:
        """Return the rows that are not yet indexed. ``digests_df`` must be unique on ``digest``."""
        return self._merged_with(digests_df, "left_anti")

    def deduplicate(self, documents: DataFrame, steps: int = 1) -> DataFrame:
        """Add a batch of documents to the index and flag which ones to keep.

        Each output row has ``doc_id``, ``keep_id``, ``group_size`` within the batch, ``kept``,
        ``text_sha256`` and ``row_key``. The canonical document for a text is the one with the
        smallest ID (nulls last) in the first batch that contained it. Only one copy of a duplicate
        row is kept. Null text is treated as an empty string.

        The batch is appended in ``steps`` ascending ID ranges to reduce the size of each shuffle.
        This is idempotent: a rerun, even after a failure, adds no duplicate entries and returns
        the same decisions.
        """
        keyed_df = documents.select(doc_id(), row_key(), text_digest().alias("digest"))
        batch_df = with_row_ids(keyed_df, "row")
        for predicate in _id_range_predicates(batch_df, steps):
            min_ids_df = (
                batch_df.filter(predicate)
                .groupBy("digest")
                .agg(F.min("doc_id").alias("keep_id"))
            )
            # Materialize first, or Spark joins before aggregating and hot digests skew the join.
            new_digests_df = self.unseen(materialize(min_ids_df, "delivered-digests"))
            append_bucketed(new_digests_df, self.table_path, "digest", self.buckets)

        groups_df = batch_df.groupBy("digest").agg(
            count("*").alias("group_size"),
            min_by("row", id_sort_key()).alias("first_row"),
        )
        indexed_df = materialize(self._merged_with(groups_df, "inner"), "digest-groups")
        return lookup_join(batch_df, indexed_df, ["digest"]).selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "row = first_row AND doc_id <=> keep_id AS kept",
            "lower(hex(digest)) AS text_sha256",
            "row_key",
        )

    def compacted(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Write a compacted copy, with one file per bucket, to the empty directory ``path``.

        Each batch adds a file to every bucket, and a growing index needs more buckets to maintain
        join parallelism. ``buckets`` defaults to the current bucket count. The original index is
        left unchanged, and the caller is responsible for removing it.
        """
        create_output_folder(self.spark, path)
        new_index = DigestIndex.open(self.spark, path, buckets or self.buckets)
        # Read as plain Parquet: with bucket metadata, Spark would skip the shuffle but still
        # read file by file.
        entries_df = self.spark.read.schema(_SCHEMA).parquet(self.table_path)
        append_bucketed(entries_df, new_index.table_path, "digest", new_index.buckets)
        return new_index

    def _merged_with(self, digests_df: DataFrame, how: str) -> DataFrame:
        partitioned_df = digests_df.repartition(self.buckets, "digest")
        return partitioned_df.join(self.entries().hint("merge"), "digest", how)


def _id_range_predicates(df: DataFrame, n_ranges: int) -> list[Column]:
    """Build predicates that split all rows into ascending ID ranges of roughly equal size."""
    if n_ranges < 1:
        raise ValueError(f"there must be at least one step, got {n_ranges}")
    sort_key = id_sort_key()
    fractions = [i / n_ranges for i in range(1, n_ranges)]
    quantiles = (
        df.agg(percentile_approx(sort_key, fractions, 100)).first()[0]
        if fractions
        else None
    )
    bounds = sorted(set(quantiles or ()))
    lower_predicates = [lit(True), *(sort_key > bound for bound in bounds)]
    upper_predicates = [*(sort_key <= bound for bound in bounds), lit(True)]
    return [lower & upper for lower, upper in zip(lower_predicates, upper_predicates)]
