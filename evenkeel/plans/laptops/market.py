"""Per-model and market-wide statistics on laptop offers."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from evenkeel.functions.columns import sql_expressions
from evenkeel.operators.clipping import sigma_clip
from evenkeel.operators.cogroup import cogroup
from evenkeel.operators.custom import Aggregator, aggregate_by_key, reduce_rows
from evenkeel.operators.joins import lookup_join
from evenkeel.plans.laptops.matching import MODEL_KEYS, filter_known_models, priced
from evenkeel.sources.records import from_records
from evenkeel.workspace import materialize

# Speeds outside this range are data entry errors, such as a value in MHz.
PLAUSIBLE_SPEED_FILTER = "proc_speed > 0 AND proc_speed < 10"


def filter_plausible_offers(offers: DataFrame) -> DataFrame:
    """Keep offers with a positive price and a plausible speed in GHz."""
    return priced(offers).where(f"sale_price > 0 AND {PLAUSIBLE_SPEED_FILTER}")


def summarise_by_catalog(catalog: DataFrame, offers: DataFrame) -> DataFrame:
    """Roll up offer counts and mean prices by catalog model, make, and listed/unlisted status.

    Models, makes and the two overall rows are included even if they have no offers.
    """
    inputs = [
        filter_known_models(catalog).selectExpr(*MODEL_KEYS, "true AS listed"),
        priced(offers).select(*MODEL_KEYS, "sale_price"),
    ]
    per_model = cogroup(inputs, MODEL_KEYS).agg(
        *sql_expressions(
            "any(listed) AS listed",
            "count(sale_price) AS n",
            "sum(sale_price) AS total",
        )
    )
    rollup_rows = per_model.selectExpr(
        "*",
        "explode(if(listed, array('model', 'make', 'listed'), array('unlisted'))) AS level",
    ).selectExpr(
        "level AS summary_level",
        "if(level IN ('model', 'make'), make, NULL) AS make",
        "if(level = 'model', model, NULL) AS model",
        "n",
        "total",
    )
    overall_rows = from_records(
        offers.sparkSession, [["listed"], ["unlisted"]], "summary_level string"
    )
    return cogroup([rollup_rows, overall_rows], ["summary_level", *MODEL_KEYS]).agg(
        expr("coalesce(sum(n), 0) AS n_offers"),
        expr("try_divide(sum(total), sum(n)) AS avg_price"),
    )


def find_pareto_optimal_offers(offers: DataFrame) -> DataFrame:
    """Return the offers on the Pareto frontier of higher speed and lower price, including ties."""

    def filter_non_dominated(points: pd.DataFrame) -> pd.DataFrame:
        sorted_points = points.sort_values(
            ["proc_speed", "sale_price"], ascending=[False, True]
        )
        previous_min_price = (
            sorted_points["sale_price"].cummin().shift(fill_value=math.inf)
        )
        return sorted_points[sorted_points["sale_price"] < previous_min_price]

    valid_offers = filter_plausible_offers(offers).select(
        "offer_id", "proc_speed", "sale_price"
    )
    min_prices = valid_offers.groupBy("proc_speed").agg(
        expr("min(sale_price) AS sale_price")
    )
    frontier = materialize(
        reduce_rows(min_prices, filter_non_dominated), "price-frontier"
    )
    # Any number of offers can share a frontier point, so recover them afterwards with a semi join.
    optimal_offers = lookup_join(
        valid_offers, frontier, ["proc_speed", "sale_price"], "left_semi"
    )
    return optimal_offers.select(*valid_offers.columns)


def aggregate_lowest_prices(offers: DataFrame) -> DataFrame:
    """Return each model's offer count, total, lowest price with its count, and second-lowest price."""

    def merge_states(a: tuple, b: tuple) -> tuple:
        (n_a, total_a, min_a, n_at_min_a, second_a), (
            n_b,
            total_b,
            min_b,
            n_at_min_b,
            second_b,
        ) = (a, b)
        min_price = min(min_a, min_b)
        n_at_min = n_at_min_a * (min_a == min_price) + n_at_min_b * (min_b == min_price)
        second_lowest = min(
            second_a if min_a == min_price else min_a,
            second_b if min_b == min_price else min_b,
        )
        return n_a + n_b, total_a + total_b, min_price, n_at_min, second_lowest

    def add_batch(state: tuple, prices: np.ndarray) -> tuple:
        min_price = prices.min()
        higher_prices = prices[prices > min_price]
        n_at_min = len(prices) - len(higher_prices)
        second_lowest = higher_prices.min(initial=math.inf)
        return merge_states(
            state,
            (
                len(prices),
                float(prices.sum()),
                float(min_price),
                n_at_min,
                float(second_lowest),
            ),
        )

    aggregator = Aggregator(
        "n_offers bigint, total_price double, lowest_price double, n_at_lowest bigint, "
        "second_lowest_price double",
        (0, 0.0, math.inf, 0, math.inf),
        add_batch,
        merge_states,
    )
    aggregated = aggregate_by_key(
        priced(filter_known_models(offers)), MODEL_KEYS, ["sale_price"], aggregator
    )
    return aggregated.replace(math.inf, None, "second_lowest_price")


def estimate_price_quartiles(offers: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate price quartiles per model in one pass, with relative rank error up to ``rank_error``."""
    quartiles_sql = f"percentile_approx(sale_price, array(0.25, 0.5, 0.75), {round(1 / rank_error)})"
    per_model = priced(filter_known_models(offers)).groupBy(*MODEL_KEYS)
    return per_model.agg(
        *sql_expressions("count(*) AS n_offers", f"{quartiles_sql} AS q")
    ).selectExpr(*MODEL_KEYS, "n_offers", "q[0] AS p25", "q[1] AS p50", "q[2] AS p75")


def compute_sigma_clipped_means(
    offers: DataFrame, sigmas: float = 3.0, epsilon: float = 1e-6
) -> DataFrame:
    """Return each model's mean price after sigma clipping removes outliers such as typos."""
    clipped = sigma_clip(
        priced(filter_known_models(offers)), MODEL_KEYS, "sale_price", sigmas, epsilon
    )
    return clipped.withColumnRenamed("mean", "avg_price")


def fit_price_speed_regression(offers: DataFrame) -> DataFrame:
    """Fit price on speed by least squares per model; return fitted prices at min and max speed."""
    regression_stats = (
        filter_plausible_offers(filter_known_models(offers))
        .groupBy(*MODEL_KEYS)
        .agg(
            *sql_expressions(
                "count(*) AS n_offers",
                "min(proc_speed) AS low_speed",
                "max(proc_speed) AS high_speed",
                "avg(proc_speed) AS mean_speed",
                "avg(sale_price) AS mean_price",
                """if(min(proc_speed) = max(proc_speed), 0,
                      coalesce(regr_slope(sale_price, proc_speed), 0)) AS slope""",
            )
        )
    )
    return regression_stats.selectExpr(
        "* EXCEPT (mean_speed, mean_price, slope)",
        "mean_price + slope * (low_speed - mean_speed) AS price_at_low",
        "mean_price + slope * (high_speed - mean_speed) AS price_at_high",
    )


def compute_instalments(
    offers: DataFrame, months: int = 12, budget: float = 1000.0
) -> DataFrame:
    """Split each positive price into equal monthly cents plus a remainder; compare it to ``budget``."""
    cents_sql = "try_cast(sale_price * 100 + 0.5 AS bigint)"
    budget_delta = col("sale_price") - budget
    valid_offers = priced(offers).where("sale_price > 0")
    return valid_offers.select(
        "offer_id",
        expr(f"{cents_sql} div {months:d} AS monthly_cents"),
        expr(f"{cents_sql} % {months:d} AS remaining_cents"),
        F.abs(budget_delta).alias("budget_distance"),
        (greatest(budget_delta, lit(0.0)) / budget).alias("share_over_budget"),
    )
