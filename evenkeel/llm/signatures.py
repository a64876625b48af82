"""Build the frequency sketch, signatures and shingle arrays used by the Jaccard join."""

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from evenkeel.llm.arrays import split_batches_by_bytes, releasing_memory, iter_rows
from evenkeel.llm.shingles import bitmap, shingle_sets

OVERLAP_PER_EXTRA_TOKEN = 25

_TEXT_BYTES_PER_BATCH = 1 << 19
_SKETCH_PARTS = 16
# Extra hash bits kept in prefix tokens, beyond those needed to index every shingle in the corpus.
_SPARE_TOKEN_BITS = 6


def build_frequency_sketch(texts: DataFrame, width: int, bits: int) -> np.ndarray:
    """Count the shingles of all texts in ``2 ** bits`` buckets, keyed by their top hash bits."""

    def to_record_batch(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
        counts = [part.tobytes() for part in parts.values()]
        return pa.record_batch(
            {"part": pa.array(parts.keys(), pa.int32()), "counts": counts}
        )

    @releasing_memory
    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.int64)
        for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
            shingles = np.concatenate([*shingle_sets(batch["text"], width)])
            np.add.at(counts, (shingles >> np.uint64(64 - bits)).view(np.int64), 1)
        if counts.any():
            yield to_record_batch(dict(enumerate(np.split(counts, _SKETCH_PARTS))))

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = defaultdict(int)
        for row in iter_rows(batches):
            parts[row["part"]] += np.frombuffer(row["counts"], np.int64)
        if parts:
            yield to_record_batch(parts)

    schema = "part int, counts binary"
    partial = texts.select("text").mapInArrow(count_shingles, schema)
    merged = partial.repartitionById(_SKETCH_PARTS, "part").mapInArrow(
        merge_counts, schema
    )
    sketch = np.zeros((_SKETCH_PARTS, (1 << bits) // _SKETCH_PARTS), np.int64)
    for part, counts in merged.collect():
        sketch[part] = np.frombuffer(counts, np.int64)
    return sketch.ravel()


def compute_signatures(
    texts: DataFrame, width: int, percent: int, sketch: np.ndarray
) -> DataFrame:
    """Compute the shingle set ``size``, ``fingerprint``, ``bitmap`` and ``prefix`` per ``row_key``.

    The prefix holds the set's rarest shingles. Its length is the maximum number that a similar set
    can be missing, plus one, plus one per ``OVERLAP_PER_EXTRA_TOKEN`` shingles of required overlap.
    Prefix filtering is correct under any consistent global ordering, so the sketch can be
    approximate and the hashes can be truncated.
    """
    low_bits = np.uint64(64 - (len(sketch) - 1).bit_length())
    token_mask = (1 << min(63, int(sketch.sum()).bit_length() + _SPARE_TOKEN_BITS)) - 1
    ranks = np.argsort(np.argsort(sketch, kind="stable"))
    # Each mask replaces a hash's bucket bits with the bucket's rank, so rare shingles sort first.
    xor_masks = texts.sparkSession.sparkContext.broadcast(
        np.uint32(ranks ^ np.arange(len(ranks)))
    )

    def compute_prefix(shingles: np.ndarray) -> np.ndarray:
        buckets = (shingles >> low_bits).view(np.int64)
        by_frequency = np.sort(
            shingles ^ (xor_masks.value[buckets].astype(np.uint64) << low_bits)
        )
        max_missing = len(shingles) * (100 - percent) // 100
        n_extra_tokens = len(shingles) * percent // (100 * OVERLAP_PER_EXTRA_TOKEN)
        return (
            by_frequency[: max_missing + 1 + n_extra_tokens].view(np.int64) & token_mask
        )

    @releasing_memory
    def build_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
            sets = list(shingle_sets(batch["text"], width))
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "size": [len(shingles) for shingles in sets],
                    "fingerprint": [
                        hashlib.sha256(shingles).digest()[:16] for shingles in sets
                    ],
                    "bitmap": [bitmap(shingles) for shingles in sets],
                    "prefix": pa.array(map(compute_prefix, sets), pa.list_(pa.int64())),
                }
            )

    added_ddl = "size bigint, fingerprint binary, bitmap binary, prefix array<bigint>"
    return texts.mapInArrow(
        build_signatures, f"{texts.select('row_key').schema.toDDL()}, {added_ddl}"
    )


def build_shingle_arrays(texts: DataFrame, width: int) -> DataFrame:
    """Return each ``node`` with its sorted shingle hashes in a binary ``shingles`` column."""

    @releasing_memory
    def encode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
            arrays = [
                shingles.tobytes() for shingles in shingle_sets(batch["text"], width)
            ]
            yield pa.record_batch({"node": batch["node"], "shingles": arrays})

    return texts.select("node", "text").mapInArrow(
        encode_shingles, "node bigint, shingles binary"
    )
