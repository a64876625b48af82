"""Extension points for user-defined reductions and keyed aggregations written in Python.

Rows reach Python in Arrow batches, no full partition or group is held in memory, and only reduced
rows are shuffled. User functions are pickled for the executors: use local functions, or make their
module importable there.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.sizing import hot_key_rows, task_count

_MERGE_FAN_IN = 32
_BATCHES_PER_CHUNK = 32
_OUTPUT_BATCH_ROWS = 10_000


def reduce_rows(
    df: DataFrame, reducer: Callable[[pd.DataFrame], pd.DataFrame]
) -> DataFrame:
    """Tree-reduce a DataFrame to a few rows with the same schema.

    ``reducer`` takes a set of rows and returns the few to retain. It is applied to each batch
    together with the accumulated result, and then to the partial results of several tasks, in a
    tree. Its result must therefore not depend on row order or partitioning.
    """

    def reduce_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = None
        for batch in batches:
            acc = reducer(
                batch if acc is None else pd.concat([acc, batch], ignore_index=True)
            )
        if acc is not None:
            yield acc

    schema = df.schema
    reduced = df.mapInPandas(reduce_partition, schema)
    n_tasks = task_count(df)
    while True:
        n_tasks = max(1, n_tasks // _MERGE_FAN_IN)
        reduced = reduced.repartition(n_tasks).mapInPandas(reduce_partition, schema)
        if n_tasks == 1:
            return reduced


@dataclass(frozen=True)
class Aggregator:
    """A mergeable aggregate whose state is a tuple with the fields of ``schema``.

    ``add(state, *columns)`` takes one NumPy array per value column, holding a batch of rows for one
    key. ``merge(state, state)`` must be associative and commutative. Both must return a new state
    without mutating their arguments.
    """

    schema: str
    start: tuple
    add: Callable[..., tuple]
    merge: Callable[[tuple, tuple], tuple]


def aggregate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    aggregator: Aggregator,
) -> DataFrame:
    """Apply ``aggregator`` to ``value_cols`` and return one row per key with the final state.

    Each task aggregates map-side first, so a hot key shuffles one state per task. A task that
    accumulates too many keys flushes their states early to bound memory usage.
    """
    keys, n_keys = list(keys), len(keys)
    schema = StructType(
        [*df.select(*keys).schema, *StructType.fromDDL(aggregator.schema)]
    )
    arrow_schema = to_arrow_schema(schema)
    max_states = hot_key_rows(df.sparkSession)
    initial_state = aggregator.start
    add = aggregator.add
    merge = aggregator.merge

    def to_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(rows, _OUTPUT_BATCH_ROWS):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    def compute_partial_states(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        states = {}
        for chunk in batched(batches, _BATCHES_PER_CHUNK):
            by_key = pa.Table.from_batches(chunk).group_by(keys, use_threads=False)
            groups = by_key.aggregate([(name, "list") for name in value_cols])
            value_lists = [
                groups[f"{name}_list"].combine_chunks() for name in value_cols
            ]
            columns = [
                column.values.to_numpy(zero_copy_only=False) for column in value_lists
            ]
            offsets = value_lists[0].offsets.to_pylist()
            for i, key in enumerate(zip(*(groups[name].to_pylist() for name in keys))):
                group_values = (
                    column[offsets[i] : offsets[i + 1]] for column in columns
                )
                states[key] = add(states.get(key, initial_state), *group_values)
            if len(states) > max_states:
                yield from (key + state for key, state in states.items())
                states = {}
        yield from (key + state for key, state in states.items())

    def merge_partial_states(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        def normalize_key(row: tuple) -> list:
            return ["NaN" if part != part else part for part in row[:n_keys]]

        def merge_rows(a: tuple, b: tuple) -> tuple:
            return a[:n_keys] + merge(a[n_keys:], b[n_keys:])

        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        return (reduce(merge_rows, group) for _, group in groupby(rows, normalize_key))

    partial_states = df.select(*keys, *value_cols).mapInArrow(
        lambda batches: to_batches(compute_partial_states(batches)), schema
    )
    shuffled = partial_states.repartition(*keys).sortWithinPartitions(*keys)
    return shuffled.mapInArrow(
        lambda batches: to_batches(merge_partial_states(batches)), schema
    )
