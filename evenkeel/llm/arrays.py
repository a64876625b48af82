"""Helpers for processing Arrow batches with NumPy inside a Spark task."""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

_CONVERSION_BATCH_ROWS = 256
_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

_PartitionFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def releasing_memory(task: _PartitionFunction) -> _PartitionFunction:
    """Wrap a partition function to release unused memory to the OS when it finishes.

    Spark reuses Python workers, which would otherwise retain their peak memory in later stages.
    """

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        if platform.libc_ver()[0] == "glibc":
            ctypes.CDLL(None).malloc_trim(0)

    return wrapper


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_bytes`` in a string column, or just one row."""
    for batch in batches:
        _, offsets = get_bytes_and_offsets(batch[column])
        start = 0
        while start < len(batch):
            cutoff = (
                np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1
            )
            stop = max(int(cutoff), start + 1)
            yield batch[start:stop]
            start = stop


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries, converting each batch in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), _CONVERSION_BATCH_ROWS):
            yield from batch.slice(start, _CONVERSION_BATCH_ROWS).to_pylist()


def iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[list[dict]]:
    """Group consecutive rows of a sorted partition by ``keys``. Each group must fit in memory."""
    return (list(rows) for _, rows in groupby(iter_rows(batches), itemgetter(*keys)))


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the array's contiguous bytes and the offsets of its values."""
    binary_array = strings.cast(pa.large_binary())
    if not len(binary_array):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = binary_array.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_leading_bytes(
    data: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Pack up to eight bytes from each start offset into a uint64.

    ``data`` must have at least eight bytes available from every start offset.
    """
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return windows[starts] & _BYTE_MASKS.take(counts, mode="clip")


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``values`` between consecutive ``offsets``."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finaliser, which is bijective."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed
