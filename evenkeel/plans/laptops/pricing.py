"""Price in-stock laptops from similar offers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zeroifnull

from evenkeel.functions.columns import sql_expressions, sql_double
from evenkeel.functions.times import MICROS_PER_HOUR, epoch_micros
from evenkeel.operators.aggregates import merge_totals, totals_by_key
from evenkeel.operators.band import Band, band_aggregate
from evenkeel.operators.band_median import band_distribution
from evenkeel.operators.joins import lookup_join
from evenkeel.operators.nearest import with_nearest_value
from evenkeel.operators.topk import prefilter_bottom_k_per_key, bottom_k_per_key
from evenkeel.operators.trailing import trailing_band_totals
from evenkeel.plans.laptops.matching import (
    CONFIGURATION_KEYS,
    MODEL_KEYS,
    SPEED_STEP,
    SPEED_TOLERANCE,
    filter_valid_configurations,
    offer_totals,
    priced,
    explode_adjacent_speeds,
    filter_registered_laptops,
    similar_totals,
    stock_counts,
    stocked_configurations,
)
from evenkeel.sources.tables import with_row_ids
from evenkeel.workspace import materialize, materialize_if_needed

# Distances that differ by at most this much are treated as a tie in the nearest-speed lookup.
_DISTANCE_TIE_TOLERANCE = 1e-9
# A price must be more than this far below a threshold, so summation order cannot affect results.
_PRICE_TOLERANCE = 1e-6
_BITS_PER_MAGNITUDE = 16


def average_similar_prices(
    laptops: DataFrame, offers: DataFrame, tolerance: float = SPEED_TOLERANCE
) -> DataFrame:
    """Return ``avg_price`` of similar offers per registration; see :func:`compute_pooled_prices`."""
    return compute_pooled_prices(laptops, offer_totals(offers), tolerance).drop(
        "n_pairs"
    )


def compute_pooled_prices(
    laptops: DataFrame, totals: DataFrame, tolerance: float = SPEED_TOLERANCE
) -> DataFrame:
    """Compute ``n_pairs`` and ``avg_price`` per registration from per-configuration offer totals.

    Matches are pooled across laptops that share a registration, and unmatched registrations are
    omitted. ``n_pairs`` is a decimal, since it may exceed 64 bits.
    """
    stock = filter_registered_laptops(laptops).select(
        "registration", *CONFIGURATION_KEYS
    )
    matched_totals = similar_totals(stocked_configurations(stock), totals, tolerance)
    per_registration = lookup_join(stock, matched_totals, CONFIGURATION_KEYS).groupBy(
        "registration"
    )
    return per_registration.agg(
        expr("sum(CAST(n AS decimal(38))) AS n_pairs"),
        expr("sum(total) / sum(double(n)) AS avg_price"),
    )


def reconcile_prices(laptops: DataFrame, offers: DataFrame) -> DataFrame:
    """Find registrations that lose matches when the speed tolerance has no floating-point epsilon.

    Each row has the price with and without the epsilon, and the ``missed_share`` of its matches.
    The price without the epsilon is null if every match is missed.
    """
    stock = filter_registered_laptops(laptops).select(
        "registration", *CONFIGURATION_KEYS
    )
    stock_configs = materialize_if_needed(
        stocked_configurations(stock), "stocked-configurations"
    )
    totals = materialize_if_needed(offer_totals(offers), "offer-totals")
    strict_totals = similar_totals(
        stock_configs, totals, SPEED_STEP
    ).withColumnsRenamed({"n": "n_found", "total": "total_found"})
    joined_totals = similar_totals(stock_configs, totals).join(
        strict_totals, CONFIGURATION_KEYS, "left"
    )
    matched = lookup_join(
        stock,
        materialize_if_needed(joined_totals, "similar-totals"),
        CONFIGURATION_KEYS,
    )
    comparison = matched.groupBy("registration").agg(
        *sql_expressions(
            "sum(total) / sum(double(n)) AS avg_price",
            "sum(total_found) / sum(double(n_found)) AS avg_price_as_coded",
            "sum(double(n - coalesce(n_found, 0))) / sum(double(n)) AS missed_share",
        )
    )
    return comparison.filter("missed_share > 0")


def average_prices_by_speed(laptops: DataFrame, offers: DataFrame) -> DataFrame:
    """Average offer prices per speed, weighted by same-model laptops at equal or adjacent speeds.

    Adjacent speeds are joined as exact doubles, so 3.0 matches 3.1 but 3.2 does not match 3.3.
    """
    speed_weights = explode_adjacent_speeds(stock_counts(laptops)).selectExpr(
        *MODEL_KEYS, "reached_speed AS proc_speed", "double(n_laptops) AS weight"
    )
    matched = speed_weights.join(offer_totals(offers), CONFIGURATION_KEYS)
    weighted_mean = expr("sum(weight * total) / sum(weight * n) AS avg_price")
    return matched.groupBy("proc_speed").agg(weighted_mean)


def build_price_guide(laptops: DataFrame, offers: DataFrame) -> DataFrame:
    """Compute the min, median, mean and max price of similar offers per stocked configuration."""
    stock_configs = stocked_configurations(laptops)
    valid_offers = priced(filter_valid_configurations(offers))
    guide = band_distribution(
        stock_configs,
        valid_offers,
        MODEL_KEYS,
        "proc_speed",
        SPEED_TOLERANCE,
        "sale_price",
    )
    stat_cols = ("n_offers", "min_price", "median_price", "avg_price", "max_price")
    return guide.toDF(*CONFIGURATION_KEYS, *stat_cols)


def find_cheapest_offers(
    laptops: DataFrame, offers: DataFrame, k: int = 3
) -> DataFrame:
    """Return the ``k`` cheapest similar offers with a positive price for each registration."""
    order_cols = ["sale_price", "offer_id"]

    def select_cheapest(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return bottom_k_per_key(
            df.select(*group_cols, *order_cols), group_cols, order_cols, k
        ).drop("place")

    stock = filter_registered_laptops(laptops).select(
        "registration", *CONFIGURATION_KEYS
    )
    valid_offers = priced(filter_valid_configurations(offers)).filter("sale_price > 0")
    candidates = select_cheapest(
        prefilter_bottom_k_per_key(valid_offers, CONFIGURATION_KEYS, "sale_price", k),
        CONFIGURATION_KEYS,
    )
    similar_offers = band_aggregate(
        stocked_configurations(stock),
        candidates,
        MODEL_KEYS,
        "proc_speed",
        SPEED_TOLERANCE,
        select_cheapest,
    )
    matched = (
        lookup_join(stock, similar_offers, CONFIGURATION_KEYS)
        .select("registration", *order_cols)
        .distinct()
    )
    ranked = bottom_k_per_key(matched, ["registration"], order_cols, k)
    return ranked.select("registration", "place", "offer_id", "sale_price")


def compute_fallback_prices(laptops: DataFrame, offers: DataFrame) -> DataFrame:
    """Price laptops with no similar offer using the mean at their model's nearest offered speed."""
    stock = filter_registered_laptops(laptops).select(
        "registration", *CONFIGURATION_KEYS
    )
    stock_configs = materialize_if_needed(
        stocked_configurations(stock), "stocked-configurations"
    )
    filtered_totals = offer_totals(offers).join(
        stock_configs.select(*MODEL_KEYS).distinct(), MODEL_KEYS, "left_semi"
    )
    totals = materialize(filtered_totals, "offer-totals")
    nearest = with_nearest_value(
        stock_configs, totals, MODEL_KEYS, "proc_speed", _DISTANCE_TIE_TOLERANCE
    )
    unmatched = nearest.filter(
        f"(distance <= {sql_double(SPEED_TOLERANCE)}) IS NOT TRUE"
    )
    prices = totals.selectExpr(
        *MODEL_KEYS, "proc_speed AS nearest", "total / n AS fallback_price"
    )
    fallbacks = lookup_join(
        materialize_if_needed(unmatched, "unpriced"),
        prices,
        [*MODEL_KEYS, "nearest"],
        "left",
    )
    result = lookup_join(stock, fallbacks, CONFIGURATION_KEYS).selectExpr(
        "registration",
        *CONFIGURATION_KEYS,
        "nearest AS nearest_speed",
        "fallback_price",
    )
    return result.distinct()


def average_recent_prices(
    laptops: DataFrame, offers: DataFrame, lookback_hours: int = 720
) -> DataFrame:
    """Count and average similar offers in a trailing window up to each laptop's ``stocked_at``."""
    columns = ["registration", *CONFIGURATION_KEYS, "stocked_at"]
    stock = (
        filter_registered_laptops(laptops)
        .filter("stocked_at IS NOT NULL")
        .select(*columns)
        .distinct()
    )
    stock = with_row_ids(stock, "row_id")
    valid_offers = priced(filter_valid_configurations(offers)).filter(
        "listed_at IS NOT NULL"
    )
    partial_totals = trailing_band_totals(
        stock.select(
            "row_id", *CONFIGURATION_KEYS, epoch_micros("stocked_at").alias("time")
        ),
        valid_offers.withColumn("time", epoch_micros("listed_at")).drop("listed_at"),
        Band(MODEL_KEYS, SPEED_TOLERANCE),
        value="proc_speed",
        time="time",
        amount="sale_price",
        length=lookback_hours * MICROS_PER_HOUR,
    )
    return stock.join(
        merge_totals(partial_totals, ["row_id"]), "row_id", "left"
    ).selectExpr(*columns, "coalesce(n, 0) AS n_offers", "total / n AS avg_price")


def find_underpriced_offers(
    offers: DataFrame, price_ratio: float = 0.75, min_peers: int = 10
) -> DataFrame:
    """Find offers below ``price_ratio`` times the mean of at least ``min_peers`` similar offers.

    Subtracting a very large price from a total would cause catastrophic cancellation. Prices are
    therefore summed in magnitude buckets, and each offer is subtracted only from its own bucket.
    """
    magnitude_expr = (
        f"int(floor(log2(abs(sale_price) + 1) / {_BITS_PER_MAGNITUDE})) AS magnitude"
    )
    bucketed = priced(filter_valid_configurations(offers)).selectExpr(
        "* EXCEPT (listed_at)", magnitude_expr
    )
    keys = [*CONFIGURATION_KEYS, "magnitude"]
    totals = materialize_if_needed(
        totals_by_key(bucketed, keys, "sale_price"), "offer-totals"
    )

    def merge_by_magnitude(
        partial_totals: DataFrame, group_cols: Sequence[str]
    ) -> DataFrame:
        return merge_totals(partial_totals, [*group_cols, "magnitude"])

    offer_configs = totals.select(*CONFIGURATION_KEYS).distinct()
    band_totals = band_aggregate(
        offer_configs,
        totals,
        MODEL_KEYS,
        "proc_speed",
        SPEED_TOLERANCE,
        merge_by_magnitude,
    )
    window = Window.partitionBy(*CONFIGURATION_KEYS)
    preceding = window.orderBy("magnitude").rowsBetween(Window.unboundedPreceding, -1)
    following = window.orderBy("magnitude").rowsBetween(1, Window.unboundedFollowing)
    other_buckets_total = zeroifnull(F.sum("total").over(preceding)) + zeroifnull(
        F.sum("total").over(following)
    )
    peer_totals = band_totals.withColumns(
        {"n_peers": F.sum("n").over(window) - 1, "others": other_buckets_total}
    )
    comparison = lookup_join(
        bucketed, peer_totals.filter(f"n_peers >= {min_peers:d}"), keys
    ).selectExpr(
        "offer_id",
        "sale_price",
        "n_peers",
        "try_divide(others + (total - sale_price), n_peers) AS peer_avg_price",
    )
    return comparison.filter(
        price_ratio * col("peer_avg_price") - col("sale_price") > _PRICE_TOLERANCE
    )
