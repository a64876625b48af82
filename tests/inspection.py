"""Helpers for inspecting a DataFrame's physical plan and partition skew."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, before adaptive query execution rewrites it."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df: DataFrame) -> int:
    """Count the shuffle exchanges in the physical plan."""
    plan = physical_plan(df)
    return plan.count("Exchange ") - plan.count("BroadcastExchange ")


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition. Evaluates every column."""
    table = df.withColumn("partition", spark_partition_id()).toArrow()
    counts = table["partition"].value_counts().field("counts").to_pylist()
    return max(counts) / sum(counts)
