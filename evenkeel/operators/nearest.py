"""Nearest-value lookups that use sorting instead of a pairwise join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from evenkeel.functions.columns import sql_double
from evenkeel.operators.cogroup import union_by_name
from evenkeel.operators.ordering import Running, WindowFrame, running
from evenkeel.workspace import materialize_if_needed


def with_adjacent_values(
    probes: DataFrame, reference: DataFrame, keys: Sequence[str], probe: str, value: str
) -> DataFrame:
    """Add ``below`` and ``above``, the key's closest reference values on either side of ``probe``.

    An exact match is returned in both columns. A column is null if that side has no value.
    """
    probe_rows = probes.selectExpr("*", f"`{probe}` AS _at", "1 AS _turn")
    # Sort each reference value both before and after an equal probe, so both windows include it.
    reference_rows = reference.selectExpr(
        *keys,
        f"`{value}` AS _at",
        f"`{value}` AS _known",
        "explode(array(0, 2)) AS _turn",
    )
    combined = materialize_if_needed(
        union_by_name([probe_rows, reference_rows]), "number-line"
    )
    measures = {
        "below": Running("max", "_known"),
        "above": Running("min", "_known", WindowFrame.ONWARD),
    }
    with_neighbours = running(combined, keys, ["_at", "_turn"], measures).filter(
        "_turn = 1"
    )
    return with_neighbours.select(*probes.columns, *measures)


def with_nearest_value(
    probes: DataFrame,
    reference: DataFrame,
    keys: Sequence[str],
    value: str,
    tie: float = 0.0,
) -> DataFrame:
    """Add the minimum ``distance`` to a reference value of the same key, and the ``nearest`` value.

    Values within ``tie`` of the minimum distance count as tied, and the lowest is chosen. Both
    columns are null for a key with no reference values.
    """
    value_sql = f"`{value}`"
    with_distance = with_adjacent_values(
        probes, reference, keys, value, value
    ).selectExpr(
        *probes.columns,
        f"least({value_sql} - below, above - {value_sql}) AS distance",
        f"""if({value_sql} - below <= distance + {sql_double(tie)},
               least(below, {value_sql} - distance - {sql_double(tie)}), above) AS _lowest_tied""",
    )
    resolved = with_adjacent_values(
        with_distance, reference, keys, "_lowest_tied", value
    )
    return resolved.selectExpr(*probes.columns, "distance", "above AS nearest")
