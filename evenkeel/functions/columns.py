"""General helpers for building column expressions."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal, sent to the JVM as one JSON string instead of element by element."""
    return from_json(lit(json.dumps(value)), data_type)


def sql_double(value: float) -> str:
    """Format ``value`` as an exact SQL double. Spark would parse a bare ``0.1`` as a decimal."""
    return f"double('{float(value)!r}')"


def sql_expressions(*exprs: str) -> list[Column]:
    """Parse SQL expressions into columns, as ``selectExpr`` does, for use in ``agg``."""
    return [F.expr(expr) for expr in exprs]


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring that each is evaluated only once per row.

    Predicate pushdown inlines a projected expression everywhere the filter references it, so
    an input line would be reparsed for each condition. Filters are not pushed below a
    generator, so this adds one that yields exactly one row per input row.
    """
    column_names = ", ".join(columns)
    computed_df = df.withColumns(columns)
    return computed_df.selectExpr(
        f"* EXCEPT ({column_names})", f"inline(array(struct({column_names})))"
    )
