"""Shared columns for corpus operators, and document filters that minimise shuffling of text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from evenkeel.operators.topk import bottom_k_per_key
from evenkeel.workspace import materialize

# Size of the broadcast Bloom filter in 64-bit words, fixed regardless of data size.
_FILTER_WORDS = 1 << 20
_FILTER_BITS_PER_KEY = 3


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return col("doc_id").cast("bigint").alias("doc_id")


def id_sort_key() -> Column:
    """Return a non-null sort key that orders documents by ID with nulls last."""
    return coalesce("doc_id", lit((1 << 63) - 1))


def sanitize_text(col_name: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col_name, lit(""))).alias(col_name)


def row_key() -> Column:
    """Build the key for joining results to documents, even with null or non-unique IDs."""
    return struct(doc_id(), xxhash64("text").alias("text_hash")).alias("row_key")


def lookup_by_row_key(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Join each row of ``keys_df`` to one matching row of ``df`` on ``row_key``."""
    candidates_df = _screened(df, keys_df).filter("may_match").drop("may_match")
    return _deduplicate_by_row_key(candidates_df).join(keys_df, "row_key")


def filter_by_decisions(documents: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Filter ``documents`` using ``decisions_df``, which has a ``row_key`` and ``kept`` per row.

    All columns are preserved. At most one row is kept for each combination of ID and text.
    Only text that might be dropped is shuffled.
    """
    key_summary_df = decisions_df.groupBy("row_key").agg(
        bool_or("kept").alias("one_stays"), count("*").alias("copies")
    )
    affected_keys_df = materialize(
        key_summary_df.filter("NOT one_stays OR copies > 1"), "contested-documents"
    )
    flagged_df = _screened(
        documents.select(struct("*").alias("document"), row_key()), affected_keys_df
    )
    retained_df = _deduplicate_by_row_key(flagged_df.filter("may_match")).join(
        affected_keys_df.filter("NOT one_stays"), "row_key", "left_anti"
    )
    return (
        flagged_df.filter("NOT may_match").unionByName(retained_df).select("document.*")
    )


def _deduplicate_by_row_key(df: DataFrame) -> DataFrame:
    content_hash = xxhash64(struct("*").cast("string"))
    return bottom_k_per_key(df, ["row_key"], [content_hash], 1).drop("place")


def _screened(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Add a Bloom filter flag, ``may_match``, which is false only for keys not in ``keys_df``.

    The filter saturates beyond a few tens of millions of keys, and every row then reaches the join.
    """
    word_index = pmod(xxhash64("row_key"), lit(_FILTER_WORDS)).alias("filter_word")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64(row_key), {58 - 6 * i}) & 63))"
            for i in range(_FILTER_BITS_PER_KEY)
        )
    )
    bloom_filter_df = keys_df.groupBy(word_index).agg(bit_or(mask).alias("filter_bits"))
    probed_df = df.select("*", word_index).join(
        broadcast(bloom_filter_df), "filter_word", "left"
    )
    may_match = col("filter_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.select(*df.columns, may_match.alias("may_match"))
