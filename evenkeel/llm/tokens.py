"""Tokenize whole documents using a tokenizer file from the ``tokenizers`` library."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode, sequence
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from evenkeel.llm.arrays import (
    to_binary_array,
    split_batches_by_bytes,
    releasing_memory,
)
from evenkeel.llm.documents import doc_id, sanitize_text
from evenkeel.llm.word_cache import WordCache

_TEXT_BYTES_PER_BATCH = 1 << 20


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def id_bytes(tokenizer_path: str, end_id: int) -> int:
    """Return the number of bytes (2 or 4) needed to store a token id for this tokenizer."""
    max_id = max(end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values())
    return 2 if max_id < 1 << 16 else 4


def tokenize(
    df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    id_width: int = 4,
    parse_special_tokens: bool = True,
) -> DataFrame:
    """Replace ``text`` with its token ``ids``, their count ``n_tokens``, and ``tokens_before``.

    ``ids`` is a binary column of unsigned little-endian integers, ``id_width`` bytes each,
    terminated by ``end_id``. Null or empty text produces only ``end_id``. Row order and other
    columns are preserved, and ``tokens_before`` is the total token count of preceding rows in the
    partition. If ``parse_special_tokens`` is false, special token strings are encoded as ordinary
    text.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    added_fields = StructType.fromDDL(
        "ids binary, n_tokens bigint, tokens_before bigint"
    )
    sanitized = df.drop(*added_fields.names).withColumn("text", sanitize_text())
    schema = StructType([*sanitized.drop("text").schema, *added_fields])

    @releasing_memory
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = not parse_special_tokens
        cache = WordCache(tokenizer, np.dtype(f"<u{id_width}"))
        total_tokens = 0
        for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
            ids, offsets = cache.encode(batch["text"])
            starts = offsets + np.arange(len(offsets))
            terminated_ids = to_binary_array(
                np.insert(ids, offsets[1:], end_id), starts
            )
            columns = [terminated_ids, np.diff(starts), total_tokens + starts[:-1]]
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *columns], schema.names
            )
            total_tokens += starts[-1]

    return sanitized.mapInArrow(encode, schema)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into ``max_length``-token pieces.

    The last piece may be shorter. The columns are ``doc_id``, ``piece``, ``start``, ``length`` and
    ``ids`` (four bytes per id). Every input row produces at least one piece, including duplicate
    rows and rows with no text.
    """
    encoded = tokenize(documents.select(doc_id(), "text"), tokenizer_path, end_id)
    starts = sequence(lit(0), col("n_tokens") - 1, lit(max_length))
    return encoded.select("*", posexplode(starts).alias("piece", "start")).selectExpr(
        "doc_id",
        "piece",
        "start",
        f"least(n_tokens - start, {max_length:d}) AS length",
        f"substring(ids, int(4 * start + 1), {4 * max_length:d}) AS ids",
    )
