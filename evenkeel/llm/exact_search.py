"""Exact top-k inner product search using distributed histogram selection.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks forms a tile of
bounded size in which all scores are computed. Tiles emit only histograms. The merged histograms
identify the bin containing each query's k-th score, and each pass subdivides that bin until it is
a single value. A final pass keeps the scores at or above this threshold. The score matrix is never
materialized, and nothing that scales with the input is broadcast or collected.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from evenkeel.functions.columns import sql_double
from evenkeel.operators.topk import bottom_k_per_key
from evenkeel.sources.tables import with_row_ids
from evenkeel.workspace import materialize

# Scores are clamped to this magnitude so that the difference of any two fits in 64 bits.
MAX_SCORE = (1 << 62) - 1
_EXACT_DOUBLE_LIMIT = 2.0**52
_QUERIES_PER_BATCH = 128

_ScoreBatches = Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]


def top_k_inner_products(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    scale: float = 256,
    queries_per_tile: int = 2048,
    candidates_per_tile: int = 8192,
    bits_per_pass: int = 10,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` must have ``vec_id`` and ``embedding`` columns; ``is_query`` selects the query rows.
    Each component ``x`` is quantized to ``floor(scale * x)``. A query's candidates are all rows
    with a different id; if there are fewer than ``k``, all are returned. Ties go to the smaller id.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate
    rows are kept, both as queries and as candidates. Shorter vectors are zero-padded, and scores
    are clamped to ``[-MAX_SCORE, MAX_SCORE]``.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    scaled = vectors.select(
        col("vec_id").cast("bigint").alias("vec_id"),
        expr(f"transform(embedding, x -> double(x) * {sql_double(scale)})").alias(
            "vector"
        ),
        is_query.alias("is_query"),
    )
    valid = scaled.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf'))"
    )
    rows = with_row_ids(valid, "row")
    n_rows, n_queries, max_squared_norm = rows.selectExpr(
        "count(*)",
        "count_if(is_query)",
        "coalesce(max(aggregate(vector, 0D, (total, x) -> total + pow(abs(x) + 1, 2))), 0D)",
    ).first()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    tiles = _TileGrid(
        rows.select("row", "vec_id", "vector"),
        query_blocks=max(1, math.ceil(n_queries / queries_per_tile)),
        candidate_blocks=max(parallelism, math.ceil(n_rows / candidates_per_tile)),
    )

    # No inner product exceeds the largest squared norm.
    bound = int(min(max_squared_norm * (1 + 1e-9) + 1, MAX_SCORE))
    queries = rows.filter("is_query").selectExpr(
        "row AS query", "vec_id AS query_id", "vector"
    )
    score_ranges = queries.selectExpr("*", f"{-bound}L AS low", f"{k:d}L AS wanted")
    for shift in reversed(range(0, (2 * bound).bit_length(), bits_per_pass)):
        histograms = tiles.apply(
            score_ranges,
            _make_histogram_builder(shift, 1 << bits_per_pass),
            _HISTOGRAM_COLUMNS,
        )
        score_ranges = queries.join(
            materialize(_find_kth_score_bins(histograms), "score-brackets"), "query"
        )
    top_candidates = tiles.apply(
        score_ranges, _select_top_candidates, _TOP_CANDIDATE_COLUMNS
    )
    ranked = bottom_k_per_key(top_candidates, ["query"], [desc("score"), "vec_id"], k)
    return ranked.selectExpr("query_id", "place AS rank", "vec_id", "score")


_HISTOGRAM_COLUMNS = ("query", "wanted", "low", "n")
_TOP_CANDIDATE_COLUMNS = ("query", "query_id", "vec_id", "score")


@dataclass(frozen=True)
class _TileGrid:
    """A blocked cross join with one tile per (query block, candidate block) pair."""

    candidates: DataFrame
    query_blocks: int
    candidate_blocks: int

    def apply(
        self,
        queries: DataFrame,
        reducer: Callable[[_ScoreBatches], Iterator],
        columns: tuple[str, ...],
    ) -> DataFrame:
        """Score each tile in batches and return the integer columns produced by ``reducer``."""

        def group_by_tile(
            df: DataFrame,
            key: str,
            block_col: str,
            n_blocks: int,
            replica_col: str,
            n_replicas: int,
        ):
            replicated = df.selectExpr(
                "*",
                f"int(pmod(xxhash64({key}), {n_blocks})) AS {block_col}",
                f"explode(sequence(0, {n_replicas - 1})) AS {replica_col}",
            )
            # Both sides derive from the same table, so re-alias to avoid ambiguous columns.
            return replicated.toDF(*replicated.columns).groupBy("down", "across")

        def process_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            chunks = [
                [np.empty(0, np.int64)] * len(columns),
                *reducer(_iter_score_batches(query_block, candidate_block)),
            ]
            return pa.table(
                [np.concatenate(column) for column in zip(*chunks)], names=columns
            )

        grid_rows = self.query_blocks
        grid_cols = self.candidate_blocks
        grid = group_by_tile(
            queries, "query", "down", grid_rows, "across", grid_cols
        ).cogroup(
            group_by_tile(
                self.candidates, "row", "across", grid_cols, "down", grid_rows
            )
        )
        return grid.applyInArrow(
            process_tile, ", ".join(f"{name} bigint" for name in columns)
        )


def _find_kth_score_bins(histograms: DataFrame) -> DataFrame:
    """Find the bin containing each query's k-th score and the number of results needed from it."""
    bins = histograms.groupBy("query", "wanted", "low").agg(F.sum("n").alias("n"))
    n_above = F.sum("n").over(Window.partitionBy("query").orderBy(desc("low"))) - col(
        "n"
    )
    top_bins = bins.withColumn("wanted", col("wanted") - n_above).filter("wanted > 0")
    return top_bins.groupBy("query").agg(
        F.min("low").alias("low"), F.min("wanted").alias("wanted")
    )


def _make_histogram_builder(
    shift: int, n_bins: int
) -> Callable[[_ScoreBatches], Iterator]:
    """Return a reducer that builds a histogram over each query's current score range.

    Bins that the tile's local counts already rule out of the top k are pruned.
    """

    def build_histograms(strips: _ScoreBatches) -> Iterator[tuple[np.ndarray, ...]]:
        for queries, _, scores in strips:
            query, n_needed, low = (
                queries[name].to_numpy() for name in ("query", "wanted", "low")
            )
            # Underflow and overflow bins collect the out-of-range scores.
            bins = np.clip((scores - low[:, None]) >> shift, -1, n_bins) + 1
            bins += np.arange(len(query))[:, None] * (n_bins + 2)
            counts = np.bincount(bins.ravel(), minlength=len(query) * (n_bins + 2))
            counts = counts.reshape(len(query), -1)[:, 1:-1]
            n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
            row, bin_index = np.nonzero((counts > 0) & (n_above < n_needed[:, None]))
            yield query[row], n_needed[row], low[row] + (bin_index << shift), counts[
                row, bin_index
            ]

    return build_histograms


def _select_top_candidates(strips: _ScoreBatches) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the candidates above each query's k-th score, plus ties up to the number needed."""
    for queries, candidate_ids, scores in strips:
        kth_score, n_needed = (
            queries[name].to_numpy()[:, None] for name in ("low", "wanted")
        )
        is_tied = scores == kth_score
        row, column = np.nonzero(
            (scores > kth_score) | (is_tied & (is_tied.cumsum(axis=1) <= n_needed))
        )
        query, query_id = (
            queries[name].to_numpy()[row] for name in ("query", "query_id")
        )
        yield query, query_id, candidate_ids[column], scores[row, column]


def _iter_score_batches(queries: pa.Table, candidates: pa.Table) -> _ScoreBatches:
    """Yield each batch of queries with the ascending candidate ids and their score matrix."""
    candidates = candidates.sort_by("vec_id")
    candidate_ids = candidates["vec_id"].to_numpy()
    candidate_matrix = _to_matrix(candidates["vector"])
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch = queries.slice(start, _QUERIES_PER_BATCH)
        scores = _inner_products(_to_matrix(batch["vector"]), candidate_matrix)
        scores[batch["query_id"].to_numpy()[:, None] == candidate_ids] = -MAX_SCORE - 1
        yield batch, candidate_ids, scores


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.floor(
        lists.flatten().to_numpy()
    )
    return matrix


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products of integer vectors, using Python ints if doubles could round."""
    n_dims = min(left.shape[1], right.shape[1])
    left, right = left[:, :n_dims], right[:, :n_dims]
    with np.errstate(over="ignore", invalid="ignore"):
        scores = (left @ right.T).astype(np.int64)
        upper_bounds = np.outer(
            np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
        )
    for row, column in zip(*np.nonzero(upper_bounds >= _EXACT_DOUBLE_LIMIT)):
        exact_score = sum(int(a) * int(b) for a, b in zip(left[row], right[column]))
        scores[row, column] = max(-MAX_SCORE, min(exact_score, MAX_SCORE))
    return scores
