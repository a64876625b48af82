"""Laptop queries over a directory of tables.

The entry points in ``jobs`` take paths to the laptops and offers and report summary metrics.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession

from evenkeel.operators.aggregates import argmax_by_key, totals_by_key
from evenkeel.plans.laptops import market, matching, price_model, pricing, trends
from evenkeel.sources.csv_files import read_csv, write_csv
from evenkeel.sources.tables import read_table
from evenkeel.workspace import new_scratch_path

_HOLDOUT_START_DATE = datetime.date(2026, 3, 23)


def _read_laptops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "laptops")


def _read_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "laptop_offers")


def similar_laptop_avg_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price each laptop at the mean of same-model offers with a speed within 0.1."""
    return pricing.average_similar_prices(
        _read_laptops(spark, tables_dir), _read_offers(spark, tables_dir)
    )


def similar_laptop_avg_price_as_coded(
    spark: SparkSession, tables_dir: str
) -> DataFrame:
    """Price each laptop with no epsilon in the speed tolerance, to reconcile legacy results."""
    laptops = _read_laptops(spark, tables_dir)
    offers = _read_offers(spark, tables_dir)
    return pricing.average_similar_prices(
        laptops, offers, tolerance=matching.SPEED_STEP
    )


def similar_price_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find laptops that lose matching offers when the speed tolerance has no epsilon."""
    return pricing.reconcile_prices(
        _read_laptops(spark, tables_dir), _read_offers(spark, tables_dir)
    )


def avg_price_by_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average offer prices per speed, weighted by the laptop count at that speed or +/- 0.1."""
    return pricing.average_prices_by_speed(
        _read_laptops(spark, tables_dir), _read_offers(spark, tables_dir)
    )


def configuration_price_guide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the min, median, mean and max price of similar offers per stocked configuration."""
    return pricing.build_price_guide(
        _read_laptops(spark, tables_dir), _read_offers(spark, tables_dir)
    )


def cheapest_similar_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the three cheapest similar offers for each laptop."""
    return pricing.find_cheapest_offers(
        _read_laptops(spark, tables_dir), _read_offers(spark, tables_dir)
    )


def unpriced_laptops_nearest_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price laptops with no similar offer by falling back to the nearest offered speed."""
    return pricing.compute_fallback_prices(
        _read_laptops(spark, tables_dir), _read_offers(spark, tables_dir)
    )


def recent_similar_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price each laptop as of its stocking time, using similar offers from the prior 30 days."""
    return pricing.average_recent_prices(
        _read_laptops(spark, tables_dir), _read_offers(spark, tables_dir)
    )


def underpriced_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find offers priced below 75% of the mean price of similar offers."""
    return pricing.find_underpriced_offers(_read_offers(spark, tables_dir))


def reached_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explode each laptop into its three lookup speeds: its own and 0.1 above and below."""
    return matching.explode_adjacent_speeds(_read_laptops(spark, tables_dir)).drop(
        "stocked_at"
    )


def identical_configuration_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return configurations that are both stocked and offered, with row counts for each side."""
    counts = matching.stock_counts(_read_laptops(spark, tables_dir))
    matched = counts.join(
        matching.offer_totals(_read_offers(spark, tables_dir)),
        matching.CONFIGURATION_KEYS,
    )
    return matched.selectExpr(
        "* EXCEPT (n, total)", "n AS n_offers", "total / n AS avg_price"
    )


def similar_offer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the count and mean price of similar offers per stocked configuration."""
    stock_configs = matching.stocked_configurations(_read_laptops(spark, tables_dir))
    totals = matching.similar_totals(
        stock_configs, matching.offer_totals(_read_offers(spark, tables_dir))
    )
    return totals.selectExpr(
        *matching.CONFIGURATION_KEYS, "n AS n_offers", "total / n AS avg_price"
    )


def similar_configuration_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match stocked configurations to similar offered configurations."""
    return matching.match_similar_configurations(
        _read_laptops(spark, tables_dir), _read_offers(spark, tables_dir)
    )


def similar_configuration_pairs_as_coded(
    spark: SparkSession, tables_dir: str
) -> DataFrame:
    """Match similar configurations with no epsilon in the speed tolerance."""
    laptops = _read_laptops(spark, tables_dir)
    offers = _read_offers(spark, tables_dir)
    return matching.match_similar_configurations(
        laptops, offers, tolerance=matching.SPEED_STEP
    )


def model_join_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the laptop-offer pairs each model would produce in a plain equi-join."""
    return matching.count_pairs_per_model(
        _read_laptops(spark, tables_dir), _read_offers(spark, tables_dir)
    )


def approx_similar_pair_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the cardinality of the laptop-offer join before and after the speed filter."""
    return matching.compute_join_cardinality(
        _read_laptops(spark, tables_dir), _read_offers(spark, tables_dir)
    )


def model_avg_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the offer count and mean price per model."""
    offers = matching.priced(
        matching.filter_known_models(_read_offers(spark, tables_dir))
    )
    totals = totals_by_key(offers, matching.MODEL_KEYS, "sale_price")
    return totals.selectExpr(
        *matching.MODEL_KEYS, "n AS n_offers", "total / n AS avg_price"
    )


def export_price_list_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the mean price of each model as CSV with a header and read it back."""
    prices = model_avg_prices(spark, tables_dir)
    path = new_scratch_path(spark, "price-list")
    write_csv(prices, path)
    return read_csv(spark, path, prices.schema.toDDL())


def dearest_offer_per_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the most expensive offer per model, breaking ties by highest offer ID."""
    offers = matching.priced(
        matching.filter_known_models(_read_offers(spark, tables_dir))
    )
    return argmax_by_key(offers.drop("proc_speed"), matching.MODEL_KEYS, "sale_price")


def catalog_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up offer counts and mean prices by catalog model, make and catalog membership."""
    catalog = read_table(spark, tables_dir, "laptop_models")
    return market.summarise_by_catalog(catalog, _read_offers(spark, tables_dir))


def best_value_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the offers on the Pareto frontier of speed and price."""
    return market.find_pareto_optimal_offers(_read_offers(spark, tables_dir))


def model_price_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each model's price total and two lowest prices with a custom mergeable aggregate."""
    return market.aggregate_lowest_prices(_read_offers(spark, tables_dir))


def approx_model_price_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the price quartiles of each model."""
    return market.estimate_price_quartiles(_read_offers(spark, tables_dir))


def clipped_model_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean price per model, excluding outliers by sigma clipping."""
    return market.compute_sigma_clipped_means(_read_offers(spark, tables_dir))


def price_speed_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a regression of price on speed for each model."""
    return market.fit_price_speed_regression(_read_offers(spark, tables_dir))


def offer_instalments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split each offer's price into twelve instalments and compare it with a budget of 1,000."""
    return market.compute_instalments(_read_offers(spark, tables_dir))


def price_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster prices into four tiers with k-means."""
    return trends.cluster_price_tiers(_read_offers(spark, tables_dir))


def weekly_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a weekly price index adjusted for the configuration mix."""
    return trends.compute_weekly_price_index(_read_offers(spark, tables_dir))


def daily_offer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the offers listed per calendar day, filling gaps with zero."""
    return trends.daily_counts(_read_offers(spark, tables_dir))


def offer_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on offers listed before 23 March 2026 and predict prices from that date on."""
    path = new_scratch_path(spark, "price-model")
    return price_model.backtest(
        _read_offers(spark, tables_dir), _HOLDOUT_START_DATE, path
    ).predictions
