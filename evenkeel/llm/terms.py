"""Term extraction for TF-IDF: lowercased words, plus prefix stems of longer words."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from evenkeel.llm.arrays import (
    to_binary_array,
    split_batches_by_bytes,
    get_bytes_and_offsets,
    lengths_to_offsets,
)

_STEM_LENGTHS = (4, 5, 6, 7)
_STEM_MARKER = "*"
_TEXT_BYTES_PER_BATCH = 2 << 20
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


def term_counts(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, ...]:
    """Return the vocabulary and sorted (text index, term index, count) triples as three arrays.

    If ``vocabulary`` is omitted, it is built from all terms in the texts. A stem is a word prefix
    followed by ``*``, which lets unseen forms of the word match.
    """
    words, text_indices = _tokenize(texts)
    encoded = words.dictionary_encode()
    unique_words = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    terms = pa.concat_arrays(
        [unique_words, *(_extract_stems(unique_words, n) for n in _STEM_LENGTHS)]
    )
    if vocabulary is None:
        vocabulary = terms.drop_null().unique()
    vocab_indices = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    term_ids_by_word = vocab_indices.reshape(1 + len(_STEM_LENGTHS), len(unique_words))
    matches = np.flatnonzero((term_ids_by_word >= 0).any(axis=0)[word_ids])
    term_ids = term_ids_by_word[:, word_ids[matches]]
    pairs, counts = np.unique(
        (text_indices[matches] << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    return vocabulary, pairs >> 32, pairs & 0xFFFFFFFF, counts


def document_frequencies(df: DataFrame, group_col: str) -> DataFrame:
    """Return partial document frequencies ``n`` by ``term`` and small-integer ``group_col``."""

    def count_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
            vocabulary, text_indices, term_ids, _ = term_counts(batch["text"])
            groups = batch[group_col].to_numpy().astype(np.int64)[text_indices]
            pairs, counts = np.unique(groups << 32 | term_ids, return_counts=True)
            terms = vocabulary.take(pairs & 0xFFFFFFFF)
            yield pa.record_batch({group_col: pairs >> 32, "term": terms, "n": counts})

    return df.select(group_col, "text").mapInArrow(
        count_docs, f"{group_col} bigint, term string, n bigint"
    )


def with_term_counts(df: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Replace ``text`` with ``terms`` (indices into ``vocabulary``) and their ``counts``."""
    added_fields = StructType.fromDDL("terms array<bigint>, counts array<bigint>")
    schema = StructType([*df.drop("text").schema, *added_fields])

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab_array = pa.array(vocabulary, pa.string())
        for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
            _, text_indices, *columns = term_counts(batch["text"], vocab_array)
            offsets = np.searchsorted(text_indices, np.arange(len(batch) + 1)).astype(
                np.int32
            )
            list_arrays = [
                pa.ListArray.from_arrays(offsets, column) for column in columns
            ]
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *list_arrays], schema.names
            )

    return df.mapInArrow(count_terms, schema)


def _extract_stems(words: pa.Array, length: int) -> pa.Array:
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), _STEM_MARKER, ""
    )
    return pc.if_else(pc.greater(pc.utf8_length(words), length), stems, None)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on whitespace and punctuation, returning lowercased words and their text indices."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()))
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(lowercased, "  ", "")
    )
    in_word = _IS_WORD_BYTE.take(data)
    # In UTF-8, Latin-1 symbols start with byte C2 and general punctuation starts with E2 80.
    c2_starts = np.flatnonzero(data == 0xC2)
    e2_starts = np.flatnonzero(data == 0xE2)
    in_word[c2_starts[:, None] + np.arange(2)] = False
    in_word[e2_starts[data[e2_starts + 1] == 0x80, None] + np.arange(3)] = False
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    words = to_binary_array(data[in_word], lengths_to_offsets(ends - starts)).view(
        pa.string()
    )
    return words, np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
