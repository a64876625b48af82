"""Laptop prices over a stream of offers."""

from pyspark.sql import DataFrame

from evenkeel.operators.aggregates import downcast_counts
from evenkeel.plans.laptops.matching import CONFIGURATION_KEYS, offer_totals
from evenkeel.plans.laptops.pricing import compute_pooled_prices
from evenkeel.streaming.runtime import LiveTable, upsert_stream

_TOTALS_SCHEMA = "make string, model string, proc_speed double, n bigint, total double"


def track_prices(
    laptops: DataFrame, offers: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Track the average price of similar ``offers`` for each row of the static ``laptops`` table.

    The data is skewed: one offer for the hot model changes the price of half of all laptops. The
    stream therefore stores totals per offered configuration, and prices are computed on read.
    """
    totals = upsert_stream(
        offer_totals(offers), folder, _TOTALS_SCHEMA, CONFIGURATION_KEYS, interval
    )

    def read_prices() -> DataFrame:
        return downcast_counts(compute_pooled_prices(laptops, totals.read()), "n_pairs")

    return LiveTable(totals.query, read_prices)
