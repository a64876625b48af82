"""Pack document pieces into as few training sequences as possible.

Only the length histogram is collected to the driver, and only the resulting plan is broadcast; the
sequence capacity bounds the size of both. Each piece is matched to the plan by its rank among
pieces of the same length.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    sort_array,
    struct,
    when,
    xxhash64,
)

from evenkeel.llm.patterns import PlacementRun, plan_packing
from evenkeel.operators.ordering import Running, running_aggregates_by_slice
from evenkeel.sources.tables import with_row_ids


def pack(
    pieces: DataFrame, capacity: int, hash_columns: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Each ``length`` must be between 1 and ``capacity``. Existing ``sequence_id`` and ``offset``
    columns are replaced; all others are preserved. Pieces of equal length are ordered by a hash of
    ``hash_columns``, which shuffles the corpus order and is independent of partitioning.
    Duplicate rows are treated as separate pieces, and empty input gives an empty result.
    """
    payload = pieces.drop("sequence_id", "offset")
    length = col("length").cast("bigint").alias("length")
    keyed = payload.select(
        struct("*").alias("piece"), length, xxhash64(*hash_columns).alias("lot")
    )
    indexed = with_row_ids(keyed, "row")
    runs = plan_packing(_length_histogram(indexed, capacity))
    columns = np.array(runs, np.int64).reshape(-1, len(PlacementRun._fields)).T
    plan = indexed.sparkSession.createDataFrame(
        pa.table(dict(zip(PlacementRun._fields, columns)))
    )
    ranked = running_aggregates_by_slice(
        indexed, ["length"], ["lot", "row"], {"place": Running.count()}
    )
    joined = ranked.join(broadcast(plan), "length").selectExpr(
        "*", "place - 1 - first_rank AS nth"
    )
    return joined.filter("nth >= 0 AND nth < n_pieces").selectExpr(
        "piece.*",
        "first_sequence + nth DIV per_sequence AS sequence_id",
        "first_offset + nth % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the binary ``ids`` of packed pieces into one row per sequence.

    ``doc_ids`` and ``lengths`` list the pieces in order, so a trainer can build attention masks.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
            "aggregate(parts.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )


def _length_histogram(df: DataFrame, capacity: int) -> np.ndarray:
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in df.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {capacity}"
        )
    return histogram
