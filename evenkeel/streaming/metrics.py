"""Top-k smallest readings over a stream of metric lines."""

from pyspark.sql import DataFrame

from evenkeel.plans.metrics import readings
from evenkeel.sources.keyed_table import KeyedTable
from evenkeel.sources.lines import accepted
from evenkeel.streaming.runtime import LiveTable, upsert_stream

_SCHEMA = "place int, metric_name string, metric_value double"


def track_best(
    lines: DataFrame,
    folder: str,
    interval: str | None = None,
    k: int = readings.DEFAULT_K,
) -> LiveTable:
    """Upsert the ``k`` smallest readings after each batch. The output table is the only state."""

    def merge_top_k(table: KeyedTable, batch_df: DataFrame, version: int) -> None:
        combined_df = batch_df.unionByName(table.read().drop("place"))
        table.upsert(readings.best(combined_df, k), version)

    valid_df = accepted(readings.parse_metric_lines(lines)).select(*readings.FIELDS)
    return upsert_stream(valid_df, folder, _SCHEMA, ["place"], interval, merge_top_k)
