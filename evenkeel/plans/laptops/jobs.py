"""Pricing jobs on Parquet tables of laptops and offers."""

import datetime

from pyspark.sql import SparkSession

from evenkeel.plans.laptops import price_model, pricing
from evenkeel.plans.laptops.matching import SPEED_TOLERANCE
from evenkeel.plans.report import Report
from evenkeel.sources.tables import read_parquet, write_table


def price_laptops(
    spark: SparkSession,
    laptops_path: str,
    offers_path: str,
    output_path: str,
    tolerance: float = SPEED_TOLERANCE,
) -> Report:
    """Write the mean price of similar offers for each laptop."""
    laptops = read_parquet(spark, laptops_path, "laptops")
    prices = pricing.average_similar_prices(
        laptops, read_parquet(spark, offers_path, "laptop_offers"), tolerance
    )
    output_df = write_table(prices, output_path)
    return Report(output_df, {"priced registrations": output_df.count()})


def price_speeds(
    spark: SparkSession, laptops_path: str, offers_path: str, output_path: str
) -> Report:
    """Write the mean offer price per speed, weighted by the number of laptops near that speed."""
    laptops = read_parquet(spark, laptops_path, "laptops")
    prices = pricing.average_prices_by_speed(
        laptops, read_parquet(spark, offers_path, "laptop_offers")
    )
    output_df = write_table(prices, output_path)
    return Report(output_df, {"speeds": output_df.count()})


def train_price_model(
    spark: SparkSession, offers_path: str, holdout_start: str, output_path: str
) -> Report:
    """Train and save a price model on offers before ``holdout_start``; evaluate it on later ones."""
    cutoff_date = datetime.date.fromisoformat(holdout_start)
    result = price_model.backtest(
        read_parquet(spark, offers_path, "laptop_offers"), cutoff_date, output_path
    )
    metrics = {
        "mean absolute error": result.model_error,
        "baseline error": result.baseline_error,
    }
    return Report(result.predictions, metrics)
