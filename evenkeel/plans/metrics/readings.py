"""Parse metric lines, and select, sort and compare their readings."""

import pandas as pd
from pyspark.sql import DataFrame

from evenkeel.operators.band import band_self_join
from evenkeel.operators.custom import reduce_rows
from evenkeel.operators.ordering import number_rows
from evenkeel.operators.quantiles import exact_percentiles
from evenkeel.operators.sketches import estimated_quantiles
from evenkeel.operators.topk import bottom_k, bottom_k_distinct, bottom_k_per_key
from evenkeel.sources.delimited import parse_delimited, write_delimited
from evenkeel.workspace import materialize_if_needed

FIELDS = {"metric_name": "string", "metric_value": "double"}
# Default number of readings returned by bottom-k queries.
DEFAULT_K = 10
# Includes an epsilon so values exactly 0.1 apart still match despite floating-point rounding.
SIMILARITY_TOLERANCE = 0.100000001
_ORDER_COLUMNS = ["metric_value", "metric_name", "line_id"]


def parse_metric_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into ``metric_name`` and ``metric_value``, with any error in ``problem``."""
    return parse_delimited(lines, FIELDS)


def best(readings: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return the ``k`` smallest readings, keeping duplicate values and breaking ties by name."""
    return bottom_k(readings.select(*FIELDS), ["metric_value"], k)


def best_distinct(readings: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return the ``k`` smallest distinct values, each with the metric name that sorts first."""
    return bottom_k_distinct(readings.select(*FIELDS), "metric_value", k)


def bottom_k_per_name(readings: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return the ``k`` smallest readings per metric name, breaking ties by lowest ``line_id``."""
    ranked = bottom_k_per_key(readings, ["metric_name"], ["metric_value", "line_id"], k)
    return ranked.select("metric_name", "place", "line_id", "metric_value")


def bottom_k_names(readings: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return the ``k`` distinct metric names with the lowest minimum values.

    Grouping by name would shuffle every name. Keeping ``k`` rows per task minimises the shuffle.
    """

    def select_bottom_k(pdf: pd.DataFrame) -> pd.DataFrame:
        min_by_name = pdf.groupby("metric_name", sort=False, as_index=False)[
            "metric_value"
        ].min()
        candidates = min_by_name.nsmallest(k, "metric_value", keep="all")
        return candidates.sort_values(["metric_value", "metric_name"]).head(k)

    return reduce_rows(readings.select(*FIELDS), select_bottom_k)


def ascending(readings: DataFrame) -> DataFrame:
    """Sort the readings by value, name and line ID."""
    return readings.orderBy(*_ORDER_COLUMNS)


def rank_readings(readings: DataFrame) -> DataFrame:
    """Sort the readings as in :func:`ascending` and add their global rank as ``place``."""
    ranked = number_rows(
        materialize_if_needed(readings, "readings"), [], _ORDER_COLUMNS
    )
    # Sort explicitly: Spark optimises away the ranking sort if the caller does not select `place`.
    return ranked.select("line_id", "place", *FIELDS).sortWithinPartitions(
        *_ORDER_COLUMNS
    )


def write_metric_file(
    readings: DataFrame, path: str, line_breaks: str = "\r\n"
) -> None:
    """Overwrite the metric files at ``path``; reading them in filename order preserves row order."""
    write_delimited(readings.select(*FIELDS), path, line_breaks=line_breaks)


def compute_percentiles(readings: DataFrame) -> DataFrame:
    """Compute the exact percentiles 0 to 100 of all values."""
    values = materialize_if_needed(
        readings.select("metric_value", "line_id"), "metric-values"
    )
    return exact_percentiles(values, "metric_value", "line_id")


def estimate_percentiles(readings: DataFrame) -> DataFrame:
    """Estimate percentiles 1 to 99 of all values with a single-pass quantile sketch."""
    estimates = estimated_quantiles(
        readings, "metric_value", [pct / 100 for pct in range(1, 100)]
    )
    return estimates.selectExpr("posexplode(quantiles)").selectExpr(
        "pos + 1 AS pct", "col AS metric_value"
    )


def find_similar_pairs(
    readings: DataFrame, tolerance: float = SIMILARITY_TOLERANCE
) -> DataFrame:
    """Find unique pairs of different lines with the same name and values within ``tolerance``."""
    df = materialize_if_needed(
        readings.withColumnRenamed("metric_value", "value"), "readings"
    )
    pairs = band_self_join(df, ["metric_name"], "value", "line_id", tolerance)
    return pairs.select(
        "left_line_id", "right_line_id", "metric_name", "left_value", "right_value"
    )
