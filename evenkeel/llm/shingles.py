"""Hashed word shingle sets and bitmap signatures that give an upper bound on their overlap."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from evenkeel.llm.arrays import (
    get_bytes_and_offsets,
    pack_leading_bytes,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BITS_PER_SHINGLE = 2


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``width`` words produces a single shingle, and a text with no words produces none.
    """
    word_hashes, word_counts = _hash_words(texts)
    # Zero-pad each text so that short texts still fill one shingle.
    offsets = lengths_to_offsets(word_counts + width - 1)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = word_hashes
    combined = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        combined *= _HASH_MULTIPLIER
        combined += padded[shift : shift + len(combined)]
    hashes = mix64(combined)
    for start, count in zip(offsets.tolist(), word_counts.tolist()):
        sorted_hashes = np.sort(
            hashes[start : start + max(count - width + 1, min(count, 1))]
        )
        is_first = np.ones(len(sorted_hashes), bool)
        np.not_equal(sorted_hashes[1:], sorted_hashes[:-1], out=is_first[1:])
        yield sorted_hashes[is_first]


def bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap signature of power-of-two width in which each shingle toggles one bit.

    The Hamming distance between equal-width signatures is at most the size of the sets' symmetric
    difference (Sandes et al., "Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise
    Operations", 2020).
    """
    n_bits = max(64, 1 << (_BITS_PER_SHINGLE * len(shingles) - 1).bit_length())
    toggle_counts = np.bincount(
        shingles.view(np.int64) & (n_bits - 1), minlength=n_bits
    )
    return np.packbits(toggle_counts.astype(np.uint8) & 1).tobytes()


def fold_bitmaps(bitmaps: Sequence[bytes]) -> np.ndarray:
    """XOR-fold the bitmaps to the smallest width and return them as rows of 64-bit words."""
    min_bytes = min(map(len, bitmaps))

    def xor_fold(signature: bytes) -> bytes:
        if len(signature) == min_bytes:
            return signature
        chunks = np.frombuffer(signature, np.uint64).reshape(-1, min_bytes // 8)
        return np.bitwise_xor.reduce(chunks).tobytes()

    return np.frombuffer(b"".join(map(xor_fold, bitmaps)), np.uint64).reshape(
        len(bitmaps), -1
    )


def overlap(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two ascending arrays of distinct values."""
    return np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word in 8-byte chunks and return the hashes and the word count per text."""
    padding = pa.scalar(" " * 8, texts.type)
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.fill_null("")), padding, padding
    )
    data, offsets = get_bytes_and_offsets(padded)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = pack_leading_bytes(data, positions, remaining_bytes)
        return mix64(chunks + remaining_bytes.astype(np.uint64) * _HASH_MULTIPLIER)

    hashes = hash_chunks(starts, ends - starts)
    if len(long_idx := np.flatnonzero(ends - starts > 8)):
        n_tail = (ends[long_idx] - starts[long_idx] - 1) // 8
        positions = np.repeat(starts[long_idx], n_tail) + 8 * concat_ranges(
            np.ones_like(long_idx), n_tail
        )
        tail_hashes = hash_chunks(
            positions, np.repeat(ends[long_idx], n_tail) - positions
        )
        hashes[long_idx] = mix64(
            hashes[long_idx]
            + np.add.reduceat(tail_hashes, lengths_to_offsets(n_tail)[:-1])
        )
    return hashes, np.diff(np.searchsorted(starts, offsets))
