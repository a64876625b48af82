"""Look up rows by index in a table such as a catalog or a word list."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, expr, get, posexplode, struct

from evenkeel.functions.columns import nested_literal, sql_expressions
from evenkeel.operators.joins import lookup_join
from evenkeel.operators.ordering import number_rows
from evenkeel.workspace import materialize

MAX_INLINE_ROWS = 20_000


@dataclass(frozen=True)
class Choices:
    """A sorted, zero-indexed lookup table of string columns, excluding rows that contain nulls.

    Small tables are inlined in the query plan as a literal to avoid a shuffle. Larger tables
    are joined.
    """

    table: DataFrame
    size: int
    inline_rows: list[Row] | None

    @classmethod
    def of(cls, table: DataFrame, max_inline_rows: int = MAX_INLINE_ROWS) -> "Choices":
        """Build a lookup from ``table``, inlining it if it has at most ``max_inline_rows`` rows."""
        table = table.dropna()
        head = table.take(max_inline_rows + 1)
        if not head:
            raise ValueError("there is nothing to choose from")
        if len(head) <= max_inline_rows:
            return cls(table, len(head), sorted(head))
        return cls(table, table.count(), None)

    def pick(self, df: DataFrame, positions: Mapping[str, Column]) -> DataFrame:
        """Add a struct column for each name in ``positions``, holding the row at that index.

        ``df`` must not contain duplicate rows.
        """
        if self.inline_rows is not None:
            row_type = self.table.schema.simpleString()
            rows_literal = nested_literal(
                [row.asDict() for row in self.inline_rows], f"array<{row_type}>"
            )
            lookup_columns = {
                name: get("_rows", index.cast("int"))
                for name, index in positions.items()
            }
            return (
                df.withColumn("_rows", rows_literal)
                .withColumns(lookup_columns)
                .drop("_rows")
            )

        fields = self.table.columns
        indexed = number_rows(self.table, [], fields, "_number").select(
            expr("_number - 1 AS _position"), struct(*fields).alias("_row")
        )
        slots = posexplode(array(*positions.values())).alias("_slot", "_position")
        exploded = df.select("*", slots)
        joined = lookup_join(exploded, materialize(indexed, "choices"), ["_position"])
        pivot_exprs = (
            f"max(if(_slot = {i}, _row, NULL)) AS {name}"
            for i, name in enumerate(positions)
        )
        return joined.groupBy(*df.columns).agg(*sql_expressions(*pivot_exprs))
