"""Price distributions and trends over time.

The iterative fits pre-aggregate the offers once. Each iteration then aggregates that summary in
Spark and collects only its parameters to the driver: one value per tier or per calendar week.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_date

from evenkeel.functions.columns import nested_literal, sql_expressions, sql_double
from evenkeel.functions.times import week_start
from evenkeel.operators.aggregates import merge_totals, value_counts
from evenkeel.operators.cogroup import cogroup
from evenkeel.plans.laptops.matching import (
    CONFIGURATION_KEYS,
    filter_valid_configurations,
    priced,
)
from evenkeel.sources.records import from_records, number_range
from evenkeel.workspace import cached_for_iteration, materialize

INITIAL_CENTROIDS = (500.0, 1000.0, 1500.0, 2000.0)
_OVERFLOW_SCALE_FACTOR = 2.0**256


def cluster_price_tiers(
    offers: DataFrame,
    initial_centroids: Sequence[float] = INITIAL_CENTROIDS,
    max_iterations: int = 20,
) -> DataFrame:
    """Cluster positive prices into tiers with k-means.

    Ties go to the lower tier, and an empty tier keeps its previous centroid.
    """
    summary = [
        (tier, 0, centroid, None, None)
        for tier, centroid in enumerate(initial_centroids, start=1)
    ]
    counts = value_counts(priced(offers).filter("sale_price > 0"), ["sale_price"])
    with cached_for_iteration(counts) as prices:
        for _ in range(max_iterations):
            previous_centroids = [row[2] for row in summary]
            stats_by_tier = {
                row.tier: row
                for row in _assign_to_tiers(prices, previous_centroids).collect()
            }
            summary = [
                stats_by_tier.get(tier, (tier, 0, centroid, None, None))
                for tier, centroid in enumerate(previous_centroids, start=1)
            ]
            if previous_centroids == [row[2] for row in summary]:
                break
    schema = (
        "tier int, n_offers bigint, centre double, min_price double, max_price double"
    )
    return from_records(offers.sparkSession, summary, schema)


def _assign_to_tiers(prices: DataFrame, centroids: Sequence[float]) -> DataFrame:
    distances = "array({})".format(
        ", ".join(f"abs(sale_price - {sql_double(c)})" for c in centroids)
    )
    nearest_tier = expr(f"array_position({distances}, array_min({distances})) AS tier")
    return prices.groupBy(nearest_tier).agg(
        *sql_expressions(
            "sum(n)",
            "sum(sale_price * n) / sum(n)",
            "min(sale_price)",
            "max(sale_price)",
        )
    )


def compute_weekly_price_index(offers: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute a weekly price index adjusted for the configuration mix.

    Prices are modelled as a level per configuration times a factor per week, fitted to the
    observed totals by iterative proportional fitting. The earliest week is normalised to 1.
    """
    valid_offers = priced(filter_valid_configurations(offers)).filter(
        "sale_price > 0 AND listed_at IS NOT NULL"
    )
    weekly_offers = valid_offers.withColumn("week", unix_date(week_start("listed_at")))
    cells = _aggregate_scaled_totals(weekly_offers)
    weekly_totals = sorted(merge_totals(cells, ["week"]).collect())

    factors = {week: 1.0 for week, _, _ in weekly_totals}
    with cached_for_iteration(_aggregate_by_listing_pattern(cells)) as patterns:
        for _ in range(iterations if weekly_totals else 0):
            level_sums = dict(_sum_levels_by_week(patterns, factors).collect())
            factors = {
                week: total / level_sums[week] for week, _, total in weekly_totals
            }
    records = [
        (week, n, factors[week] / factors[weekly_totals[0].week])
        for week, n, _ in weekly_totals
    ]
    index_df = from_records(
        offers.sparkSession, records, "week int, n_offers bigint, price_index double"
    )
    return index_df.selectExpr(
        "date_from_unix_date(week) AS week_start", "n_offers", "price_index"
    )


def _aggregate_scaled_totals(weekly_offers: DataFrame) -> DataFrame:
    """Compute ``n`` and ``total`` per configuration and week, scaling totals that could overflow.

    The index is scale-invariant. Computing both the scaled and unscaled sums avoids an extra scan
    for the maximum price.
    """
    sums = weekly_offers.groupBy(*CONFIGURATION_KEYS, "week").agg(
        *sql_expressions("count(*) AS n", "sum(sale_price) AS total"),
        F.sum(col("sale_price") / _OVERFLOW_SCALE_FACTOR).alias("large_total"),
    )
    cells = materialize(sums, "cells")
    is_overflow_safe = cells.filter(
        col("large_total") > _OVERFLOW_SCALE_FACTOR
    ).isEmpty()
    return cells if is_overflow_safe else cells.withColumn("total", col("large_total"))


def _aggregate_by_listing_pattern(cells: DataFrame) -> DataFrame:
    """Sum ``turnover`` across configurations with the same ``pattern`` of weekly offer counts.

    These configurations scale identically, so the long tail of rare ones collapses to a few rows.
    A pattern has at most one entry per calendar week.
    """
    per_configuration = cells.groupBy(*CONFIGURATION_KEYS).agg(
        *sql_expressions(
            "sort_array(collect_list(struct(week, n))) AS pattern",
            "sum(total) AS total",
        )
    )
    return per_configuration.groupBy("pattern").agg(expr("sum(total) AS turnover"))


def _sum_levels_by_week(patterns: DataFrame, factors: dict[int, float]) -> DataFrame:
    """Sum the price levels implied by ``factors`` over each week's offers."""
    first_week = min(factors)
    dense_factors = [
        factors.get(week, 0.0) for week in range(first_week, max(factors) + 1, 7)
    ]
    weight_expr = f"aggregate(pattern, 0D, (s, p) -> s + p.n * factors[int((p.week - {first_week}) div 7)])"
    levels = patterns.withColumn(
        "factors", nested_literal(dense_factors, "array<double>")
    ).selectExpr("pattern", f"turnover / {weight_expr} AS level")
    per_week = levels.selectExpr("level", "inline(pattern)").groupBy("week")
    return per_week.agg(expr("sum(n * level)"))


def daily_counts(offers: DataFrame) -> DataFrame:
    """Count offers per day from the first listing to the last, filling gaps with zero."""
    days = offers.filter("listed_at IS NOT NULL").selectExpr(
        "unix_date(date(listed_at)) AS day"
    )
    counts = materialize(value_counts(days, ["day"]), "daily-counts")
    first_day, last_day = counts.selectExpr(
        "coalesce(min(day), 1)", "coalesce(max(day), 0)"
    ).first()
    date_spine = number_range(offers.sparkSession, first_day, last_day, "day")
    filled = cogroup([date_spine, counts], ["day"]).agg(
        expr("coalesce(sum(n), 0) AS n_offers")
    )
    return filled.selectExpr("date_from_unix_date(int(day)) AS listing_day", "n_offers")
