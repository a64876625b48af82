"""Predict an offer's price from its laptop model, processor speed and listing date.

Log price is modelled as a linear function of speed per laptop model, plus a per-configuration
offset and a weekly trend shared by all models. Offers are weighted equally, and the log transform
limits the influence of outliers. Offsets are regularised, so a configuration with few offers stays
close to its model's fit, while a high-volume one gets its own price without biasing that fit. A
model with few offers is shrunk towards the pooled slope and the market-wide regression. Unseen
models are priced by the market-wide regression alone.

Training scans the offers once, aggregating them into one cell per configuration and week.
"""

import datetime
import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    trim,
    zeroifnull,
)

from evenkeel.functions.columns import sql_expressions
from evenkeel.functions.strings import ascii_lower
from evenkeel.operators.joins import lookup_join
from evenkeel.plans.laptops.market import (
    PLAUSIBLE_SPEED_FILTER,
    filter_plausible_offers,
)
from evenkeel.plans.laptops.matching import MODEL_KEYS, filter_known_models
from evenkeel.sources.records import from_records
from evenkeel.sources.tables import write_table
from evenkeel.workspace import materialize

log = logging.getLogger(__name__)

# Fallback prediction when the training set is empty.
DEFAULT_PRICE = 1000.0

# Ridge penalty on offsets: a configuration with this many offers has its offset shrunk by half.
_OFFSET_PENALTY = 10
# Between-week log price variance at which a configuration gets half weight in the trend fit.
_NOISY_MODEL_VARIANCE = 0.02
# Sum of squared speed deviations at which a model's slope and the pooled slope get equal weight.
_SLOPE_PRIOR_WEIGHT = 1.0
# Keeps a shared coefficient near zero when its feature has almost no variance in the training set.
_RIDGE_PENALTY = 1e-3

_FEATURES = (
    "proc_speed AS speed",
    "floor(datediff(date(listed_at), '2026-01-05') / 7) AS week",
)
_VARIABLES = ("speed", "week", "y")
_WITHIN_CONFIGURATION_VARIABLES = ("week", "y")
_VARIABLE_PAIRS = list(combinations_with_replacement(_VARIABLES, 2))
_NORMALISED_KEYS = ["plain_make", "plain_model"]
_COEFFICIENTS_SCHEMA = (
    "plain_make string, plain_model string, trust double, level double, slope double"
)
_OFFSETS_SCHEMA = "plain_make string, plain_model string, speed double, offset double"


class MarketParams(NamedTuple):
    """Log-scale parameters shared by all laptop models. Defaults apply without training data."""

    level: float = math.log(DEFAULT_PRICE)
    slope: float = 0.0
    weekly_trend: float = 0.0
    usual_model_slope: float = 0.0
    half_trust_weight: float = 1.0
    lowest: float = math.log(DEFAULT_PRICE)
    highest: float = math.log(DEFAULT_PRICE)


_MARKET_PARAMS_SCHEMA = ", ".join(f"{name} double" for name in MarketParams._fields)


@dataclass(frozen=True)
class PriceModel:
    """Fitted per-model coefficients (``lines``), configuration offsets and market parameters."""

    lines: DataFrame
    offsets: DataFrame
    market: MarketParams

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceModel":
        """Load the model that :func:`train` saved at ``path``."""
        market = (
            spark.read.schema(_MARKET_PARAMS_SCHEMA).parquet(f"{path}/market").first()
        )
        coefficients = spark.read.schema(_COEFFICIENTS_SCHEMA).parquet(f"{path}/lines")
        offsets = spark.read.schema(_OFFSETS_SCHEMA).parquet(f"{path}/offsets")
        return cls(coefficients, offsets, MarketParams(*market))

    def predict(self, offers: DataFrame) -> DataFrame:
        """Add ``predicted_price``, clipped to the range of the training prices."""
        market = self.market
        log_price = _predict_log_price(market) + zeroifnull("offset")
        clipped = greatest(lit(market.lowest), least(lit(market.highest), log_price))

        features = _with_normalised_keys(offers).selectExpr("*", *_FEATURES)
        with_coefficients = lookup_join(features, self.lines, _NORMALISED_KEYS, "left")
        with_offsets = lookup_join(
            with_coefficients, self.offsets, [*_NORMALISED_KEYS, "speed"], "left"
        )
        return with_offsets.select(
            *offers.columns, exp(clipped).alias("predicted_price")
        )


@dataclass(frozen=True)
class BacktestResult:
    """Holdout predictions, with mean absolute errors over the offers that have a price."""

    predictions: DataFrame
    model_error: float | None
    baseline_error: float | None


def training_cells(offers: DataFrame) -> DataFrame:
    """Aggregate priced offers by configuration and week: ``n``, ``total``, mean log price ``y``."""
    valid_offers = filter_plausible_offers(filter_known_models(offers)).filter(
        "listed_at IS NOT NULL"
    )
    return valid_offers.groupBy(*MODEL_KEYS, *sql_expressions(*_FEATURES)).agg(
        *sql_expressions(
            "count(*) AS n", "sum(sale_price) AS total", "avg(ln(sale_price)) AS y"
        )
    )


def train(cells: DataFrame, path: str) -> PriceModel:
    """Fit a model to :func:`training_cells` and save it, overwriting any model at ``path``."""
    config_moments = materialize(
        _moments_per_configuration(cells), "configuration-moments"
    )
    model_moments = materialize(_moments_per_model(config_moments), "model-moments")
    market = _fit_market_params(model_moments)

    detrended_speed_y = col("speed_y") - market.weekly_trend * col("speed_week")
    prior_term = _SLOPE_PRIOR_WEIGHT * market.usual_model_slope
    slope = (detrended_speed_y + prior_term) / (
        col("speed_speed") + _SLOPE_PRIOR_WEIGHT
    )
    coefficients = model_moments.select(
        *_NORMALISED_KEYS,
        (col("weight") / (col("weight") + market.half_trust_weight)).alias("trust"),
        (col("y") - slope * col("speed") - market.weekly_trend * col("week")).alias(
            "level"
        ),
        slope.alias("slope"),
    )
    joined = lookup_join(
        config_moments, write_table(coefficients, f"{path}/lines"), _NORMALISED_KEYS
    )
    offset = (col("y") - _predict_log_price(market)) * expr(
        f"weight / (weight + {_OFFSET_PENALTY})"
    )
    write_table(
        joined.select(*_NORMALISED_KEYS, "speed", offset.alias("offset")),
        f"{path}/offsets",
    )
    write_table(
        from_records(cells.sparkSession, [market], _MARKET_PARAMS_SCHEMA),
        f"{path}/market",
    )
    return PriceModel.load(cells.sparkSession, path)


def backtest(
    offers: DataFrame, holdout_start_date: datetime.date, path: str
) -> BacktestResult:
    """Train on offers before ``holdout_start_date``, save to ``path``, and predict the rest.

    The baseline predicts the mean training price of the exact make and model, falling back to the
    global mean.
    """
    train_filter = f"listed_at < TIMESTAMP_NTZ '{holdout_start_date.isoformat()}'"
    cells = materialize(training_cells(offers.filter(train_filter)), "training-cells")
    holdout = filter_known_models(offers).filter(
        f"NOT {train_filter} AND {PLAUSIBLE_SPEED_FILTER}"
    )
    predictions = train(cells, path).predict(holdout)

    mean_price = expr("sum(total) / sum(n) AS mean_price")
    model_means = materialize(cells.groupBy(*MODEL_KEYS).agg(mean_price), "mean-prices")
    baseline = coalesce("mean_price", cells.agg(mean_price).scalar())
    errors = lookup_join(
        filter_plausible_offers(predictions), model_means, MODEL_KEYS, "left"
    ).agg(
        expr("avg(abs(sale_price - predicted_price))"),
        avg(F.abs(col("sale_price") - baseline)),
    )
    result = BacktestResult(
        predictions.select("offer_id", "predicted_price"), *errors.first()
    )
    log.info(
        "mean absolute error %s, baseline %s", result.model_error, result.baseline_error
    )
    return result


def _with_normalised_keys(df: DataFrame) -> DataFrame:
    """Add trimmed, lowercased make and model keys so that such variants share coefficients."""
    return df.withColumns(
        {f"plain_{name}": ascii_lower(trim(name)) for name in MODEL_KEYS}
    )


def _predict_log_price(market: MarketParams) -> Column:
    """Predict log price by blending the per-model and market-wide fits, weighted by ``trust``."""
    market_prediction = market.level + market.slope * col("speed")
    model_adjustment = col("trust") * (
        expr("level + slope * speed") - market_prediction
    )
    return (
        market_prediction
        + zeroifnull(model_adjustment)
        + market.weekly_trend * col("week")
    )


def _moments_per_configuration(cells: DataFrame) -> DataFrame:
    return (
        _with_normalised_keys(cells)
        .groupBy(*_NORMALISED_KEYS, "speed")
        .agg(
            *sql_expressions(
                "count(*) AS n_cells", "min(y) AS lowest", "max(y) AS highest"
            ),
            *sql_expressions(
                *_weighted_moments("double(n)", _WITHIN_CONFIGURATION_VARIABLES)
            ),
        )
    )


def _moments_per_model(config_moments: DataFrame) -> DataFrame:
    """Compute each model's regression moments after removing the optimal configuration offsets.

    An offset absorbs ``n / (n + penalty)`` of its configuration's residual. The remainder
    contributes to the model's fit, and within-configuration variation informs the weekly trend.
    """
    weighted = config_moments.selectExpr(
        "*", f"weight / (1 + weight / {_OFFSET_PENALTY}) AS pull"
    )
    within_cols = [
        f"{a}_{b}"
        for a, b in combinations_with_replacement(_WITHIN_CONFIGURATION_VARIABLES, 2)
    ]
    trend_weight = 1 / (1 + col("y_y") / col("n_cells") / _NOISY_MODEL_VARIANCE)
    moments = weighted.groupBy(*_NORMALISED_KEYS).agg(
        *sql_expressions(
            "sum(n_cells) AS n_cells",
            "min(lowest) AS lowest",
            "max(highest) AS highest",
        ),
        *sql_expressions(*_weighted_moments("pull")),
        *(
            F.sum(trend_weight * col(name)).alias(f"within_{name}")
            for name in within_cols
        ),
    )
    totals = moments.withColumns(
        {name: col(name) + col(f"within_{name}") for name in within_cols}
    )
    return totals.drop(*(f"within_{name}" for name in within_cols))


def _weighted_moments(w: str, variables: Sequence[str] = _VARIABLES) -> list[str]:
    """Build SQL for the total weight, weighted means and pairwise centred cross-product sums."""
    means = (f"sum({w} * {a}) / sum({w}) AS {a}" for a in variables)
    cross_products = (
        f"sum({w} * {a} * {b}) - sum({w} * {a}) * sum({w} * {b}) / sum({w}) AS {a}_{b}"
        for a, b in combinations_with_replacement(variables, 2)
    )
    return [f"sum({w}) AS weight", *means, *cross_products]


def _fit_market_params(moments: DataFrame) -> MarketParams:
    """Fit the market parameters by least squares on within-model and total variation."""
    pooled = moments.selectExpr(
        "sum(n_cells - 1) AS degrees_of_freedom",
        "min(lowest) AS lowest",
        "max(highest) AS highest",
        *(f"sum({a}_{b}) AS within_{a}_{b}" for a, b in _VARIABLE_PAIRS),
        *_weighted_moments("weight"),
    ).first()
    if pooled.weight is None:
        return MarketParams()

    def build_scatter_matrix(prefix: str) -> np.ndarray:
        names = (
            [f"{prefix}{min(a, b)}_{max(a, b)}" for a in _VARIABLES] for b in _VARIABLES
        )
        return np.array([[pooled[name] for name in row] for row in names])

    def sum_squared_errors(scatter: np.ndarray, slope: float, trend: float) -> float:
        residual_coefficients = np.array([-slope, -trend, 1])
        return max(0.0, float(residual_coefficients @ scatter @ residual_coefficients))

    within = build_scatter_matrix("within_")
    overall = within + build_scatter_matrix("")
    pooled_slope, trend = np.linalg.solve(
        within[:2, :2] + _RIDGE_PENALTY * np.eye(2), within[:2, 2]
    )
    slope = (overall[0, 2] - trend * overall[0, 1]) / (overall[0, 0] + _RIDGE_PENALTY)
    noise_variance = sum_squared_errors(within, pooled_slope, trend) / max(
        pooled.degrees_of_freedom, 1
    )
    model_variance = sum_squared_errors(overall, slope, trend) / pooled.weight
    return MarketParams(
        level=float(pooled.y - slope * pooled.speed - trend * pooled.week),
        slope=float(slope),
        weekly_trend=float(trend),
        usual_model_slope=float(pooled_slope),
        half_trust_weight=noise_variance / max(model_variance, 1e-9),
        lowest=pooled.lowest,
        highest=pooled.highest,
    )
