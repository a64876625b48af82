"""Diagnostic queries over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from evenkeel.operators.cogroup import union_by_name
from evenkeel.operators.sketches import frequent_values
from evenkeel.sources.tables import read_table

# Each large table's key as a string, which is null if any key column is null.
_KEY_EXPRESSIONS = {
    "laptop_offers": "concat(make, '|', model)",
    "exam_scores": "string(candidate_id)",
    "encounters": "person_id",
}
_HOT_KEY_FRACTION = 0.005
_COUNT_ERROR = 0.001


def approx_hot_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Return the keys with at least 0.5% of a large table's rows, with approximate row counts."""
    reports = []
    for table_name, key_sql in _KEY_EXPRESSIONS.items():
        keys = read_table(spark, tables, table_name).selectExpr(
            f"{key_sql} AS key_text"
        )
        hot_keys = frequent_values(keys, "key_text", _HOT_KEY_FRACTION, _COUNT_ERROR)
        reports.append(hot_keys.selectExpr(f"'{table_name}' AS table_name", "*"))
    return union_by_name(reports)
