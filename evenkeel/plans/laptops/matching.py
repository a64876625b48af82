"""Match laptops to similar offers: the same make and model, and a speed within 0.1 GHz.

The data is skewed: half of the laptops and many of the offers share one model. To avoid a row-level
join, both sides are first aggregated by configuration, a distinct (make, model, speed) combination.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide

from evenkeel.functions.columns import sql_expressions
from evenkeel.functions.numbers import is_finite
from evenkeel.operators.aggregates import (
    merge_totals,
    downcast_counts,
    totals_by_key,
    value_counts,
)
from evenkeel.operators.band import band_aggregate, band_join, explode_neighbours
from evenkeel.operators.cogroup import cogroup
from evenkeel.workspace import materialize_if_needed

MODEL_KEYS = ["make", "model"]
CONFIGURATION_KEYS = [*MODEL_KEYS, "proc_speed"]

SPEED_STEP = 0.1
# In double precision, 3.1 - 3.0 slightly exceeds 0.1. The epsilon lets all adjacent steps match.
SPEED_TOLERANCE = 0.100000001


def filter_known_models(df: DataFrame) -> DataFrame:
    """Keep laptops or offers with a non-null make and model."""
    return df.filter("make IS NOT NULL AND model IS NOT NULL")


def filter_valid_configurations(df: DataFrame) -> DataFrame:
    """Keep laptops or offers with a make, a model and a finite speed."""
    return filter_known_models(df).filter(is_finite("proc_speed"))


def filter_registered_laptops(laptops: DataFrame) -> DataFrame:
    """Keep laptops with a valid configuration and a non-null registration."""
    return filter_valid_configurations(laptops).filter("registration IS NOT NULL")


def priced(offers: DataFrame) -> DataFrame:
    """Keep offers with a finite price, including zero."""
    return offers.filter(is_finite("sale_price"))


def stock_counts(laptops: DataFrame) -> DataFrame:
    """Count the laptops in stock per configuration as ``n_laptops``."""
    return value_counts(
        filter_valid_configurations(laptops), CONFIGURATION_KEYS, "n_laptops"
    )


def stocked_configurations(laptops: DataFrame) -> DataFrame:
    """Return the distinct configurations in stock."""
    return filter_valid_configurations(laptops).select(*CONFIGURATION_KEYS).distinct()


def offer_totals(offers: DataFrame) -> DataFrame:
    """Return the offer count ``n`` and ``total`` price per configuration."""
    return totals_by_key(
        priced(filter_valid_configurations(offers)), CONFIGURATION_KEYS, "sale_price"
    )


def similar_totals(
    configurations: DataFrame, totals: DataFrame, tolerance: float = SPEED_TOLERANCE
) -> DataFrame:
    """Aggregate :func:`offer_totals` over all offers similar to each given configuration."""
    return band_aggregate(
        configurations, totals, MODEL_KEYS, "proc_speed", tolerance, merge_totals
    )


def match_similar_configurations(
    laptops: DataFrame, offers: DataFrame, tolerance: float = SPEED_TOLERANCE
) -> DataFrame:
    """Band-join similar laptop and offer configurations, returning pair counts and mean prices.

    ``n_pairs`` is a decimal if any of its values exceeds 64 bits.
    """
    laptop_counts = stock_counts(laptops).withColumnRenamed(
        "proc_speed", "laptop_speed"
    )
    offer_stats = offer_totals(offers).withColumnRenamed("proc_speed", "offer_speed")
    laptop_counts = materialize_if_needed(laptop_counts, "stock-counts")
    offer_stats = materialize_if_needed(offer_stats, "offer-totals")
    pairs = band_join(
        laptop_counts, offer_stats, MODEL_KEYS, "laptop_speed", "offer_speed", tolerance
    )
    pair_stats = pairs.selectExpr(
        *MODEL_KEYS,
        "laptop_speed",
        "offer_speed",
        "CAST(n_laptops AS decimal(19)) * n AS n_pairs",
        "total / n AS avg_price",
    )
    return downcast_counts(pair_stats, "n_pairs")


def explode_adjacent_speeds(laptops: DataFrame) -> DataFrame:
    """Explode each laptop or configuration into rows at its speed and 0.1 GHz above and below."""
    return explode_neighbours(
        filter_valid_configurations(laptops), "proc_speed", SPEED_STEP, "reached_speed"
    )


def count_pairs_per_model(laptops: DataFrame, offers: DataFrame) -> DataFrame:
    """Return each model's row count on each side, join cardinality, and share of all joined pairs.

    ``n_pairs`` is a decimal if any of its values exceeds 64 bits.
    """
    inputs = [
        filter_known_models(laptops).selectExpr(*MODEL_KEYS, "1 AS laptop"),
        filter_known_models(offers).selectExpr(*MODEL_KEYS, "1 AS offer"),
    ]
    counts = cogroup(inputs, MODEL_KEYS).agg(
        *sql_expressions("count(laptop) AS n_laptops", "count(offer) AS n_offers")
    )
    counts = materialize_if_needed(counts, "model-counts")
    pair_count = expr("double(n_laptops) * n_offers")
    pair_stats = counts.withColumns(
        {
            "n_pairs": expr("CAST(n_laptops AS decimal(19)) * n_offers"),
            "pair_share": try_divide(
                pair_count, counts.agg(F.sum(pair_count)).scalar()
            ),
        }
    )
    return downcast_counts(pair_stats, "n_pairs")


def compute_join_cardinality(laptops: DataFrame, offers: DataFrame) -> DataFrame:
    """Return one row with both input counts and the pair counts before and after the speed filter.

    Counting by configuration costs no more than sampling would, so the counts are exact. A
    pair count is a decimal if it exceeds 64 bits.
    """
    laptop_counts = materialize_if_needed(stock_counts(laptops), "stock-counts")
    offer_stats = materialize_if_needed(offer_totals(offers), "offer-totals")
    similar_offer_stats = similar_totals(laptop_counts.drop("n_laptops"), offer_stats)
    joined = laptop_counts.join(similar_offer_stats, CONFIGURATION_KEYS, "left")
    inputs = [
        joined.selectExpr(
            *MODEL_KEYS, "n_laptops", "CAST(n AS decimal(19)) * n_laptops AS n_similar"
        ),
        offer_stats.selectExpr(*MODEL_KEYS, "n AS n_offers"),
    ]
    per_model = cogroup(inputs, MODEL_KEYS).agg(
        *sql_expressions(
            "sum(n_laptops) AS stock",
            "sum(n_offers) AS offers",
            "sum(n_similar) AS near",
        )
    )
    cardinalities = per_model.selectExpr(
        "coalesce(sum(stock), 0) AS n_laptops",
        "coalesce(sum(offers), 0) AS n_offers",
        "coalesce(sum(CAST(stock AS decimal(19)) * offers), 0) AS model_pairs",
        "coalesce(sum(near), 0) AS similar_pairs",
    )
    return downcast_counts(cardinalities, "model_pairs", "similar_pairs")
