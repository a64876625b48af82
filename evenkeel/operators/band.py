"""Band joins: rows match when their keys are equal and their values are within a tolerance.

Spark would generate and filter every pair of rows with equal keys. Instead, values are binned into
cells that become part of the join key, so only nearby values are compared. The final predicate is
always ``abs(left - right) <= tolerance`` on the original doubles, which must be finite.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from evenkeel.functions.columns import sql_double
from evenkeel.operators.bloom import bloom_filter_by_keys
from evenkeel.operators.joins import skew_join
from evenkeel.sizing import is_small_cross_join, fits_broadcast, shuffle_partitions
from evenkeel.workspace import materialize, materialize_if_needed

BLOCK_COLUMNS = ("_level", "_cell", "_value")

# A cell with more distinct values than this is split into 2**_BITS_PER_LEVEL finer cells.
_MAX_VALUES_PER_CELL = 64
_BITS_PER_LEVEL = 4
_MAX_DEPTH = 12
# The level of the blocks that hold one distinct value each.
_SINGLE_VALUE_LEVEL = -1
# Cell indices are clamped to this magnitude so that cell arithmetic cannot overflow 64 bits.
_MAX_CELL_INDEX = 4e18

MergeFunction = Callable[[DataFrame, Sequence[str]], DataFrame]


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_col: str,
    right_col: str,
    tolerance: float,
) -> DataFrame:
    """Join rows with equal ``keys`` whose values differ by at most ``tolerance``."""
    band = Band(keys, tolerance)
    probes = left.selectExpr("*", f"explode({band.cells_in_reach(left_col)}) AS _cell")
    binned = right.selectExpr("*", f"{band.cell(f'`{right_col}`')} AS _cell")
    # Put the cell first because sorting is fastest when the leading column has high cardinality.
    pairs = skew_join([probes, binned], ["_cell", *keys])
    return pairs.filter(band.within(left_col, right_col)).drop("_cell")


def band_self_join(
    df: DataFrame, keys: Sequence[str], value_col: str, id_col: str, tolerance: float
) -> DataFrame:
    """Each pair of different rows with equal ``keys`` and close values, once.

    Columns other than the keys come twice, prefixed ``left_`` and ``right_``, and the left row has
    the smaller ``row_id``. Rows reach only upwards, and a pair meets in its higher value's cell.
    """
    band = Band(keys, tolerance)
    binned = df.selectExpr(
        "*", f"posexplode({band.cells_upwards(value_col)}) AS (_steps, _cell)"
    )
    non_key_cols = [name for name in binned.columns if name not in (*keys, "_cell")]
    left, right = (
        binned.withColumnsRenamed({name: f"{side}_{name}" for name in non_key_cols})
        for side in ("left", "right")
    )
    pairs = skew_join([left, right], ["_cell", *keys]).filter(
        f"`left_{id_col}` < `right_{id_col}` AND least(left__steps, right__steps) = 0 "
        f"AND {band.within(f'left_{value_col}', f'right_{value_col}')}"
    )
    return pairs.drop("_cell", "left__steps", "right__steps")


def band_aggregate(
    points: DataFrame,
    summaries: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tolerance: float,
    merge: MergeFunction,
) -> DataFrame:
    """For each of the distinct ``points``, merge the ``summaries`` that fall within its band.

    Both DataFrames have ``keys`` and ``value_col``, and ``summaries`` must be pre-aggregated by
    those columns. ``merge(df, group_cols)`` re-aggregates summaries, returning ``group_cols`` and
    the aggregate columns. Points with no matching summaries are omitted.

    The cost scales with the number of distinct values rather than the number of matching pairs,
    even for continuous values; see :class:`Band`.
    """
    band = Band(keys, tolerance)
    if not is_small_cross_join(points, summaries):
        summaries = materialize_if_needed(summaries, "band-summaries")
    # Check again: once materialized, the size estimate reflects the summaries, not their source.
    is_large = not is_small_cross_join(points, summaries)
    if is_large:
        band = band.refined_for(summaries, value_col)
    blocks = band.summarise_blocks(summaries, value_col, merge)
    merged = merge(band.join_blocks(points, value_col, blocks), [*keys, value_col])
    return materialize(merged, "band-aggregates") if is_large else merged


def band_prefilter(
    df: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tolerance: float,
) -> DataFrame:
    """Keep rows within any point's band, plus some false positives, without shuffling ``df``."""
    band = Band(keys, tolerance)
    candidate_cells = points.selectExpr(
        *keys, f"explode({band.cells_in_reach(value_col)}) AS _cell"
    )
    binned = df.selectExpr("*", f"{band.cell(f'`{value_col}`')} AS _cell")
    return bloom_filter_by_keys(binned, candidate_cells, ["_cell", *keys]).drop("_cell")


def explode_neighbours(
    df: DataFrame, value_col: str, step: float, output_col: str
) -> DataFrame:
    """Explode each row into three, with ``output_col`` set to its value and value +/- ``step``.

    Uses plain double arithmetic. A value too large for the step to change it appears only once.
    """
    quoted_col = f"`{value_col}`"
    offset = sql_double(step)
    neighbours = f"array_distinct(array({quoted_col}, {quoted_col} - {offset}, {quoted_col} + {offset}))"
    return df.selectExpr("*", f"explode({neighbours}) AS `{output_col}`")


@dataclass(frozen=True)
class Band:
    """Bins values into hierarchical blocks, so that any band is a union of a few disjoint blocks.

    At depth 0, a cell is as wide as a band and each distinct value is a block, which suits values
    on a grid. Each additional level splits a cell into 16. The interior of a band is then covered
    by the coarsest whole cells that fit, and only its two boundaries are matched value by value.
    """

    keys: Sequence[str]
    tolerance: float
    depth: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.tolerance < math.inf:
            raise ValueError(
                f"the tolerance must be positive and finite, got {self.tolerance}"
            )

    def refined_for(self, df: DataFrame, value_col: str) -> "Band":
        """Return this band at the minimum depth with few distinct values of ``df`` per cell."""
        values = df.select(*self.keys, value_col).distinct()
        band = self
        while band.depth < _MAX_DEPTH:
            cells = values.selectExpr(
                *self.keys, f"{band.cell(f'`{value_col}`')} AS _cell"
            )
            max_cardinality = (
                cells.groupBy(*cells.columns)
                .count()
                .selectExpr("max(count)")
                .first()[0]
            )
            if max_cardinality is None or max_cardinality <= _MAX_VALUES_PER_CELL:
                break
            extra_levels = math.ceil(
                math.log2(max_cardinality / _MAX_VALUES_PER_CELL) / _BITS_PER_LEVEL
            )
            band = replace(band, depth=min(_MAX_DEPTH, band.depth + extra_levels))
        return band

    def into_blocks(self, df: DataFrame, value_col: str) -> DataFrame:
        """Replace ``value_col`` with ``BLOCK_COLUMNS``, one row per block containing the value."""
        cell = self.cell(f"`{value_col}`")
        blocks = [_block_struct_sql(_SINGLE_VALUE_LEVEL, cell, f"`{value_col}`")] + [
            _block_struct_sql(
                level, f"shiftright({cell}, {level * _BITS_PER_LEVEL})", "0D"
            )
            for level in range(self.depth)
        ]
        return df.selectExpr("*", f"inline(array({', '.join(blocks)}))").drop(value_col)

    def summarise_blocks(
        self, summaries: DataFrame, value_col: str, merge: MergeFunction
    ) -> DataFrame:
        """Roll up per-value summaries into per-block summaries."""
        blocks = self.into_blocks(summaries, value_col)
        return merge(blocks, [*self.keys, *BLOCK_COLUMNS]) if self.depth else blocks

    def join_blocks(
        self, df: DataFrame, value_col: str, blocks: DataFrame
    ) -> DataFrame:
        """Join each row to the rows of the blocks that cover its band."""
        probes = self._with_covering_cells(df, value_col)
        join_keys = ["_cell", "_level", *self.keys]
        if fits_broadcast(blocks):
            joined = probes.join(broadcast(blocks), join_keys)
        else:
            # Spark's size estimate ignores the explode fan-out, so it might broadcast the probes.
            joined = skew_join(
                [probes, blocks.hint("merge") if self.depth else blocks], join_keys
            )
        return joined.filter(
            f"_level != {_SINGLE_VALUE_LEVEL} OR {self.within(value_col, '_value')}"
        )

    def within(self, left_col: str, right_col: str) -> str:
        """Return a SQL predicate testing that two columns differ by at most the tolerance."""
        return f"abs(`{left_col}` - `{right_col}`) <= {sql_double(self.tolerance)}"

    def cell(self, value_expr: str) -> str:
        """Return SQL for a value's finest-level cell index, which is non-decreasing in the value."""
        width = 2 * self.tolerance / 2 ** (self.depth * _BITS_PER_LEVEL)
        scaled = f"({value_expr}) / {sql_double(width)}"
        return (
            f"floor(greatest(least({scaled}, {_MAX_CELL_INDEX}), -{_MAX_CELL_INDEX}))"
        )

    def cells_in_reach(self, value_col: str) -> str:
        """Return SQL for the array of finest-level cells that may contain a match for a column."""
        return "sequence({}, {})".format(*self._ends(value_col, self._reach))

    def cells_upwards(self, value_col: str) -> str:
        """Return SQL for the subset of :meth:`cells_in_reach` at or above the value's own cell."""
        return f"sequence({self.cell(f'`{value_col}`')}, {self._ends(value_col, self._reach)[1]})"

    @property
    def _reach(self) -> float:
        """The tolerance, padded for floating-point error in the predicate's subtraction."""
        return self.tolerance * (1 + 2**-50)

    def _ends(self, value_col: str, distance: float) -> tuple[str, str]:
        offset = sql_double(distance)
        return self.cell(f"`{value_col}` - {offset}"), self.cell(
            f"`{value_col}` + {offset}"
        )

    def _with_covering_cells(self, df: DataFrame, value_col: str) -> DataFrame:
        """Explode each row into the ``(_level, _cell)`` pairs that cover its band exactly once."""
        if not self.depth:
            cells = f"explode({self.cells_in_reach(value_col)}) AS _cell"
            return df.selectExpr("*", f"{_SINGLE_VALUE_LEVEL} AS _level", cells)

        # Repartition first: AQE sizes tasks by their input, and these rows are about to fan out.
        repartitioned = df.repartition(
            shuffle_partitions(df.sparkSession), *self.keys, value_col
        )
        bounds = (
            *self._ends(value_col, self.tolerance),
            *self._ends(value_col, self._reach),
        )
        names = ("_low", "_high", "_outer_low", "_outer_high")
        with_bounds = repartitioned.selectExpr(
            "*", *(f"{bound} AS {name}" for bound, name in zip(bounds, names))
        )
        with_levels = with_bounds.selectExpr(
            "*", f"explode(sequence({_SINGLE_VALUE_LEVEL}, {self.depth - 1})) AS _level"
        )
        # At each level, take the cells strictly between the bounds that no coarser level covers.
        bits = _BITS_PER_LEVEL
        interior = with_levels.selectExpr(
            "*",
            f"shiftright(_low, _level * {bits}) + 1 AS _first",
            f"shiftright(_high, _level * {bits}) - 1 AS _last",
            f"shiftleft(shiftright(_first - 1, {bits}) + 1, {bits}) AS _first_coarser",
            f"shiftleft(shiftright(_last + 1, {bits}), {bits}) - 1 AS _last_coarser",
        )
        cell_ranges = interior.selectExpr(
            "*",
            f"""explode(CASE
                WHEN _level = {_SINGLE_VALUE_LEVEL}
                THEN array(array(_outer_low, _low), array(greatest(_high, _low + 1), _outer_high))
                WHEN _level < {self.depth - 1} AND _first_coarser <= _last_coarser
                THEN array(array(_first, _first_coarser - 1), array(_last_coarser + 1, _last))
                ELSE array(array(_first, _last)) END) AS _run""",
        )
        return cell_ranges.filter("_run[0] <= _run[1]").selectExpr(
            *df.columns, "_level", "explode(sequence(_run[0], _run[1])) AS _cell"
        )


def _block_struct_sql(level: int, cell_expr: str, value_expr: str) -> str:
    return f"struct({level} AS _level, {cell_expr} AS _cell, {value_expr} AS _value)"
