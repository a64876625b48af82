"""Plan sequence packing from a length histogram, at a cost independent of the number of pieces.

A pattern is up to three lengths that fill a sequence. Non-negative least squares (NNLS) finds how
often to repeat each pattern to match the histogram (Krell et al., "Efficient Sequence Packing
without Cross-contamination", 2021). Repeat counts are rounded down and capped by the available
pieces, and the remaining pieces are packed with best-fit decreasing.
"""

from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np

# Longer sequences use coarser length bins, which limits the number of patterns to about 350,000.
_MAX_STEPS = 2048
_ROUNDS = 40
_ITERATIONS_PER_ROUND = 150


class PlacementRun(NamedTuple):
    """Consecutive equal-length pieces assigned to consecutive sequences, ``per_sequence`` each."""

    length: int
    first_rank: int
    n_pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def plan_packing(histogram: np.ndarray) -> list[PlacementRun]:
    """Plan placements for ``histogram[n]`` pieces of length ``n``. Capacity is the last index."""
    capacity = len(histogram) - 1
    bin_width = -(-capacity // _MAX_STEPS)
    n_bins = capacity // bin_width
    bin_by_length = np.minimum(-(-np.arange(capacity + 1) // bin_width), n_bins)
    patterns, repeats = fit_patterns(np.bincount(bin_by_length, histogram, n_bins + 1))
    lengths_by_bin = [
        np.flatnonzero(bin_by_length == size)[::-1].tolist()
        for size in range(n_bins + 1)
    ]

    state = _PackingState(histogram)
    for index in np.argsort(-repeats, kind="stable"):
        state.repeat(
            [lengths_by_bin[size] for size in patterns[index] if size],
            int(repeats[index]),
        )
    for length in range(capacity, 0, -1):
        state.fit_rest(length)
    return state.runs


def enumerate_patterns(capacity: int) -> np.ndarray:
    """Return all non-increasing length triples summing to ``capacity``. Zero is an empty slot."""
    first, second = np.meshgrid(
        *[np.arange(capacity + 1, dtype=np.int16)] * 2, indexing="ij"
    )
    third = capacity - first - second
    is_pattern = (first >= second) & (second >= third) & (third >= 0)
    return np.column_stack([first[is_pattern], second[is_pattern], third[is_pattern]])


def fit_patterns(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns and positive repeat counts of a least-squares fit to ``histogram``.

    Residuals are weighted by length, since short pieces are easy to place afterwards. The active
    set stays small: each round adds the steepest-descent pattern for every length, solves again,
    and drops patterns whose repeat count has reached zero.
    """
    capacity = len(histogram) - 1
    weights = np.arange(capacity + 1) / capacity
    is_present = histogram > 0
    is_present[0] = True
    patterns = enumerate_patterns(capacity).astype(np.intp)
    patterns = patterns[is_present[patterns].all(axis=1)]
    repeats = np.zeros(len(patterns))
    for _ in range(_ROUNDS):
        active = np.flatnonzero(repeats)
        residual = weights * (
            histogram
            - _count_pieces_by_length(patterns[active], repeats[active], capacity)
        )
        gains = (
            residual[patterns[:, 0]]
            + residual[patterns[:, 1]]
            + residual[patterns[:, 2]]
        )
        if gains.max(initial=0) < 0.01:
            break
        for lengths in patterns.T:
            max_gains = np.zeros(capacity + 1)
            np.maximum.at(max_gains, lengths, gains)
            steepest = np.flatnonzero((gains == max_gains[lengths]) & (gains > 0))
            first_indices = np.unique(lengths[steepest], return_index=True)[1]
            active = np.union1d(active, steepest[first_indices])
        repeats[active] = _solve_nnls(
            patterns[active], repeats[active], histogram, weights
        )
    return patterns[repeats > 0], repeats[repeats > 0]


def _count_pieces_by_length(
    patterns: np.ndarray, repeats: np.ndarray, capacity: int
) -> np.ndarray:
    return np.bincount(patterns.ravel(), np.repeat(repeats, 3), capacity + 1)


def _solve_nnls(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Solve NNLS by accelerated projected gradient descent, with a safe step size per pattern."""
    capacity = len(histogram) - 1
    first, second, third = np.ascontiguousarray(patterns.T)
    curvature = (
        weights * _count_pieces_by_length(patterns, np.ones(len(patterns)), capacity)
    )[patterns].sum(axis=1)
    lookahead = repeats
    for iteration in range(_ITERATIONS_PER_ROUND):
        residual = weights * (
            histogram - _count_pieces_by_length(patterns, lookahead, capacity)
        )
        updated = np.maximum(
            lookahead
            + (residual[first] + residual[second] + residual[third]) / curvature,
            0,
        )
        lookahead = updated + iteration / (iteration + 3) * (updated - repeats)
        repeats = updated
    return repeats


class _PackingState:
    """Tracks a partial packing as id ranges of sequences with the same layout."""

    def __init__(self, histogram: np.ndarray) -> None:
        self.runs: list[PlacementRun] = []
        self._capacity = len(histogram) - 1
        self._totals = histogram.tolist()
        self._left = histogram.tolist()
        self._n_sequences = 0
        # (free tokens, first sequence id, sequence count) tuples, sorted ascending.
        self._open: list[tuple[int, int, int]] = []

    def repeat(self, slots: list[list[int]], repeats: int) -> None:
        """Fill up to ``repeats`` new sequences with one piece per slot, until pieces run out.

        Each slot lists the lengths it accepts.
        """
        while repeats:
            lengths = [
                max(slot, key=lambda length: self._left[length]) for slot in slots
            ]
            count = min(repeats, *(self._left[n] // lengths.count(n) for n in lengths))
            if not count:
                return
            first_id = self._start(count)
            free_tokens = self._capacity
            for length in lengths:
                free_tokens = self._place(length, 1, first_id, count, free_tokens)
            self._reopen(free_tokens, first_id, count)
            repeats -= count

    def fit_rest(self, length: int) -> None:
        """Place each remaining piece of ``length`` in the fullest sequence with room (best fit)."""
        while remaining := self._left[length]:
            index = bisect_left(self._open, (length,))
            is_new = index == len(self._open)
            free_tokens, first_id, available = (
                (self._capacity, 0, remaining) if is_new else self._open.pop(index)
            )
            per_sequence = min(free_tokens // length, remaining)
            count = min(available, remaining // per_sequence)
            if is_new:
                first_id = self._start(count)
            else:
                self._reopen(free_tokens, first_id + count, available - count)
            self._reopen(
                self._place(length, per_sequence, first_id, count, free_tokens),
                first_id,
                count,
            )

    def _start(self, count: int) -> int:
        self._n_sequences += count
        return self._n_sequences - count

    def _place(
        self,
        length: int,
        per_sequence: int,
        first_id: int,
        count: int,
        free_tokens: int,
    ) -> int:
        rank = self._totals[length] - self._left[length]
        self.runs.append(
            PlacementRun(
                length,
                rank,
                per_sequence * count,
                per_sequence,
                first_id,
                self._capacity - free_tokens,
            )
        )
        self._left[length] -= per_sequence * count
        return free_tokens - per_sequence * length

    def _reopen(self, free_tokens: int, first_id: int, count: int) -> None:
        if free_tokens and count:
            insort(self._open, (free_tokens, first_id, count))
