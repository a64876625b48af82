"""Compare shingle sets in bounded-size tiles, using a bitmap filter and then exact verification.

A cell contains the sets of one block and size band, plus sets replicated from the next larger band
(``is_guest``). A cell too large for one tile is split into slices, with one or two slices per tile.
"""

import math
from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.functions.columns import sql_double
from evenkeel.llm.arrays import iter_groups, releasing_memory
from evenkeel.llm.shingles import fold_bitmaps, overlap
from evenkeel.operators.joins import lookup_join
from evenkeel.sizing import shuffle_partitions
from evenkeel.workspace import materialize

_CELL_KEYS = ["block", "band"]
_TILE_KEYS = [*_CELL_KEYS, "down", "across"]
# A set's tile assignment. Sets with the same label are already known to be connected. In a
# two-slice tile, ``is_across`` identifies the slice that a set belongs to.
_ASSIGNMENT_COLUMNS = [*_TILE_KEYS, "node", "label", "is_guest", "is_across"]

# Approximate maximum number of sets per tile, regardless of how small they are.
_SETS_PER_TILE = 512
_SETS_PER_ANCHOR = 32
_ROWS_PER_BATCH = 10_000


def assign_cells(members: DataFrame, percent: int, tile_shingles: int) -> DataFrame:
    """Assign each block's sets to cells, dropping cells with no pairs to compare.

    Bands are wide enough that sets two bands apart cannot meet the similarity threshold. Adds each
    row's ``weight`` (its fraction of a tile's capacity) and the number of ``slices`` in its cell.
    """
    band_width = sql_double(math.log(max(100 / percent, 1.1)) * (1 + 1e-9))
    banded = members.selectExpr(
        "*", "explode(array(false, true)) AS is_guest"
    ).selectExpr(
        "*",
        f"int(floor(ln(size) / {band_width})) - int(is_guest) AS band",
        f"least(size / {tile_shingles:d} + 1 / {_SETS_PER_TILE}, 0.5D) AS weight",
    )
    cells = banded.groupBy(*_CELL_KEYS).agg(
        expr("int(ceil(sum(weight))) AS slices"),
        expr("count(*) > 1 AND NOT bool_and(is_guest) AS has_pairs"),
    )
    cells_with_pairs = materialize(
        cells.where("has_pairs").drop("has_pairs"), "jaccard-cells"
    )
    return materialize(
        lookup_join(banded, cells_with_pairs, _CELL_KEYS), "jaccard-cell-members"
    )


def build_slice_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per slice, replicating a few anchor sets to connect each cell's slices."""
    is_anchor = f"pmod(xxhash64(1, node), slices * {_SETS_PER_ANCHOR}L) = 0"
    own_slice = "array(int(pmod(xxhash64(node), slices)))"
    assignments = members.selectExpr(
        "*", f"explode(if({is_anchor}, sequence(0, slices - 1), {own_slice})) AS down"
    )
    return assignments.selectExpr(
        "*", "down AS across", "node AS label", "false AS is_across"
    )


def build_cross_slice_tiles(members: DataFrame) -> DataFrame:
    """Build tiles covering all pairs in a cell, except pairs within its dominant ``label``.

    The dominant label gets dedicated slices that are not paired with each other. This keeps the
    work linear for a cell with one large near-duplicate cluster and a few unrelated sets.
    """
    label_weights = members.groupBy(*_CELL_KEYS, "label").agg(
        F.sum("weight").alias("weight")
    )
    layouts = label_weights.groupBy(*_CELL_KEYS).agg(
        expr("max_by(label, weight) AS main_label"),
        expr("int(ceil(max(weight))) AS main_slices"),
        expr("greatest(int(ceil(sum(weight) - max(weight))), 1) AS other_slices"),
        expr("count(*) AS labels"),
    )
    multi_label_cells = materialize(layouts.where("labels > 1"), "jaccard-mixed-cells")
    sliced = lookup_join(members, multi_label_cells, _CELL_KEYS).selectExpr(
        "*",
        """int(if(label = main_label, other_slices + pmod(xxhash64(node), main_slices),
            pmod(xxhash64(node), other_slices))) AS own""",
        "other_slices + if(label = main_label, 0, main_slices) AS partners",
    )
    return sliced.selectExpr(
        "*", "explode(sequence(0, partners - 1)) AS partner"
    ).selectExpr(
        "*",
        "least(own, partner) AS down",
        "greatest(own, partner) AS across",
        "own > partner AS is_across",
    )


def screen(tiles: DataFrame, percent: int) -> DataFrame:
    """Return the tile assignments of sets with a candidate match that passes the bitmap filter."""
    assignments = tiles.select(*_ASSIGNMENT_COLUMNS, "size", "bitmap")

    def filter_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for rows in iter_groups(batches, _TILE_KEYS):
            tile, has_candidate = _Tile(rows, percent), np.zeros(len(rows), bool)
            for index in tile.hosts():
                if len(candidates := tile.possible_partners(index)):
                    has_candidate[index] = has_candidate[candidates] = True
            yield from (rows[index] for index in np.flatnonzero(has_candidate))

    return _map_tiles(assignments, filter_candidates, assignments.schema)


def verify_candidate_pairs(
    assignments: DataFrame, shingles: DataFrame, percent: int, spanning: bool
) -> DataFrame:
    """Compare sorted ``shingles`` within each tile and return ``(node, partner, overlap)`` edges.

    If ``spanning`` is true, skip pairs that are already connected within the tile.
    """
    with_shingles = lookup_join(assignments, shingles.hint("merge"), ["node"])

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for rows in iter_groups(batches, _TILE_KEYS):
            for left, right, overlap_size in _Tile(rows, percent).links(spanning):
                node, partner = sorted((rows[left]["node"], rows[right]["node"]))
                yield {"node": node, "partner": partner, "overlap": overlap_size}

    schema = StructType.fromDDL("node bigint, partner bigint, overlap bigint")
    return _map_tiles(with_shingles, find_edges, schema)


def _map_tiles(
    assignments: DataFrame, compare: Callable, schema: StructType
) -> DataFrame:
    """Repartition by tile, sort each tile's sets by ascending size, and apply ``compare``."""
    arrow_schema = to_arrow_schema(schema)

    @releasing_memory
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(compare(batches), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    by_tile = assignments.repartition(
        shuffle_partitions(assignments.sparkSession), *_TILE_KEYS
    )
    return by_tile.sortWithinPartitions(*_TILE_KEYS, "size", "node").mapInArrow(
        map_batches, schema
    )


class _Tile:
    """One tile's shingle sets, sorted by ascending size. Each set is compared with later sets."""

    def __init__(self, rows: list[dict], percent: int) -> None:
        self._rows, self._percent = rows, percent
        self._sizes, self._labels, self._sides = (
            np.array([row[name] for row in rows])
            for name in ("size", "label", "is_across")
        )
        self._bitmaps = fold_bitmaps([row["bitmap"] for row in rows])
        self._reach = np.searchsorted(
            self._sizes * percent, self._sizes * 100, side="right"
        )
        self._has_two_slices = rows[0]["down"] != rows[0]["across"]

    def hosts(self) -> Iterator[int]:
        """Yield probe set indices. Pairs of ``is_guest`` sets are compared in their own cell."""
        for index, window_end in enumerate(self._reach.tolist()):
            if window_end > index + 1 and not self._rows[index]["is_guest"]:
                yield index

    def possible_partners(self, index: int) -> np.ndarray:
        """Return indices of later sets with other labels that pass the size and bitmap filters."""
        window = slice(index + 1, self._reach[index])
        is_eligible = self._labels[window] != self._labels[index]
        if self._has_two_slices:
            is_eligible &= self._sides[window] != self._sides[index]
        candidates = np.flatnonzero(is_eligible) + window.start
        hamming = np.bitwise_count(
            self._bitmaps.take(candidates, axis=0) ^ self._bitmaps[index]
        )
        total_size = self._sizes[candidates] + self._sizes[index]
        max_overlap = (total_size - hamming.sum(axis=1, dtype=np.int64)) // 2
        return candidates[self._is_enough(max_overlap, total_size)]

    def links(self, spanning: bool) -> Iterator[tuple[int, int, int]]:
        """Yield the indices and exact overlap of pairs that meet the similarity threshold."""
        sets = [np.frombuffer(row["shingles"], "<u8") for row in self._rows]
        labels = self._labels
        for left in self.hosts():
            for right in self.possible_partners(left).tolist():
                if labels[left] == labels[right]:
                    continue
                overlap_size = overlap(sets[left], sets[right])
                if self._is_enough(overlap_size, len(sets[left]) + len(sets[right])):
                    yield left, right, overlap_size
                    if spanning:
                        labels[labels == labels[right]] = labels[left]

    def _is_enough(
        self, overlap_size: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        return 100 * overlap_size >= self._percent * (total_size - overlap_size)
