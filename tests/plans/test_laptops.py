import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import desc

from evenkeel.operators.aggregates import downcast_counts
from evenkeel.plans.laptops import jobs, price_model, pricing, queries
from evenkeel.plans.laptops.market import filter_plausible_offers
from evenkeel.sources.records import from_records
from evenkeel.sources.tables import read_table, table_path
from tests.compare import assert_same_rows, collect_rows, run_duckdb_query
from tests.tables import write_tables

HOLDOUT_START = date(2026, 3, 23)
USABLE_OFFERS = """SELECT *, isfinite(sale_price) AND sale_price > 0 AS is_priced FROM laptop_offers
                   WHERE make || model IS NOT NULL AND proc_speed > 0 AND proc_speed < 10"""


@pytest.fixture
def paths(tmp_path):
    laptops = [("r1", "A", "X", 3.0), ("r2", "A", "X", 3.2), ("r3", "B", "Y", 3.5)]
    prices = {3.0: 1000.0, 3.1: 1200.0, 3.2: 1400.0, 3.3: 1900.0}
    data_dir = write_tables(
        tmp_path,
        laptops=[(*laptop, None) for laptop in laptops],
        laptop_offers=[
            (n, "A", "X", *offer, None) for n, offer in enumerate(prices.items())
        ],
    )
    return (
        table_path(data_dir, "laptops"),
        table_path(data_dir, "laptop_offers"),
        f"{data_dir}/out",
    )


def test_default_tolerance_matches_speeds_one_tenth_apart(spark, paths):
    report = jobs.price_laptops(spark, *paths)
    assert_same_rows(report.rows, [("r1", 1100.0), ("r2", 1500.0)])
    assert report.figures == {"priced registrations": 2}


def test_tolerance_without_epsilon_misses_most_adjacent_speeds(spark, paths):
    report = jobs.price_laptops(spark, *paths, tolerance=0.1)
    assert_same_rows(report.rows, [("r1", 1000.0), ("r2", 1650.0)])


def test_prices_by_speed_require_exact_speed_match(spark, paths):
    report = jobs.price_speeds(spark, *paths)
    assert_same_rows(report.rows, [(3.0, 1000.0), (3.1, 1200.0), (3.2, 1400.0)])
    assert report.figures == {"speeds": 3}


def test_pair_count_exceeding_bigint_is_reported_as_decimal(spark, caplog):
    config_schema = "make string, model string, proc_speed double"
    laptops = from_records(
        spark, [("r", "A", "X", 3.0)] * 4, f"registration string, {config_schema}"
    )
    totals = [("A", "X", 3.0, 2**62, 700.0 * 2**62)]
    offer_totals = from_records(
        spark, totals, f"{config_schema}, n bigint, total double"
    )
    prices = downcast_counts(
        pricing.compute_pooled_prices(laptops, offer_totals), "n_pairs"
    )
    assert_same_rows(prices, [("r", Decimal(2**64), 700.0)])
    assert f"n_pairs reaches {2**64}" in caplog.text


@pytest.mark.parametrize(
    ("tables", "share_of_baseline"),
    [("small_tables", 1.0), ("medium_tables", 0.85), ("large_tables", 0.85)],
)
def test_predictions_beat_mean_price_baseline(
    spark, tables, share_of_baseline, request, tmp_path
):
    tables = request.getfixturevalue(tables)
    holdout_sql = f"""
        WITH offers AS ({USABLE_OFFERS}),
        training AS (SELECT * FROM offers WHERE is_priced AND listed_at < '{HOLDOUT_START}')
        SELECT offer_id, sale_price, coalesce(mean, (SELECT avg(sale_price) FROM training))
        FROM offers
        LEFT JOIN (SELECT make, model, avg(sale_price) AS mean FROM training GROUP BY ALL)
            USING (make, model)
        WHERE is_priced AND listed_at >= '{HOLDOUT_START}'"""
    holdout = collect_rows(run_duckdb_query(tables, holdout_sql))
    offers_path = table_path(tables, "laptop_offers")
    report = jobs.train_price_model(
        spark, offers_path, HOLDOUT_START.isoformat(), str(tmp_path)
    )

    predicted = dict(collect_rows(report.rows))
    model_mae = sum(
        abs(price - predicted[offer_id]) for offer_id, price, _ in holdout
    ) / len(holdout)
    baseline_mae = sum(abs(price - mean) for _, price, mean in holdout) / len(holdout)
    assert model_mae <= share_of_baseline * baseline_mae
    assert list(report.figures.values()) == pytest.approx([model_mae, baseline_mae])


@pytest.mark.parametrize("tables", ["awkward_tables", "empty_tables"])
def test_every_holdout_offer_has_positive_finite_prediction(session, tables, request):
    tables = request.getfixturevalue(tables)
    sql = f"SELECT offer_id FROM ({USABLE_OFFERS}) WHERE listed_at >= '{HOLDOUT_START}'"
    predictions = queries.offer_price_model(session, tables).toArrow()
    assert_same_rows(
        predictions.select(["offer_id"]), collect_rows(run_duckdb_query(tables, sql))
    )
    assert all(0 < price < math.inf for _, price in collect_rows(predictions))


def mean_absolute_error(offers, backtest):
    joined = filter_plausible_offers(offers).join(backtest.predictions, "offer_id")
    return joined.selectExpr("avg(abs(sale_price - predicted_price))").first()[0]


CYCLIC_DAY_SQL = "TIMESTAMP_NTZ '2026-01-05' + make_dt_interval(int(id % 91))"
SKEW_SCENARIOS = {
    "all weeks": ("3.4D", "300D", CYCLIC_DAY_SQL),
    "training only": ("3.4D", "300D", "TIMESTAMP_NTZ '2026-03-01'"),
    "top speed in the last training week": (
        "4.4D",
        "300D",
        "TIMESTAMP_NTZ '2026-03-22'",
    ),
    "price ignores speed": (
        "double((24 + id % 20) / 10)",
        "900D + pmod(hash(id), 200)",
        CYCLIC_DAY_SQL,
    ),
}


@pytest.mark.parametrize("flood", SKEW_SCENARIOS)
def test_price_model_is_robust_to_hot_key_skew(spark, medium_tables, tmp_path, flood):
    offers = read_table(spark, medium_tables, "laptop_offers")
    make, model, _ = (
        offers.groupBy("make", "model").count().orderBy(desc("count")).first()
    )
    hot_offers = spark.range(15_000).selectExpr(
        "-id", f"'{make}'", f"'{model}'", *SKEW_SCENARIOS[flood]
    )
    skewed = price_model.backtest(
        offers.union(hot_offers), HOLDOUT_START, str(tmp_path)
    )
    assert skewed.model_error <= 0.85 * skewed.baseline_error
    if flood == "training only":
        # Duplicates count in training, so only the hot configuration should take the injected price.
        others = offers.filter(
            f"NOT (make = '{make}' AND model = '{model}' AND proc_speed = 3.4D)"
        )
        control = price_model.backtest(offers, HOLDOUT_START, f"{tmp_path}/usual")
        assert mean_absolute_error(others, skewed) < 1.1 * mean_absolute_error(
            others, control
        )


@pytest.mark.parametrize("sample", range(4))
def test_price_model_is_no_worse_than_baseline_on_small_sample(
    spark, medium_tables, tmp_path, sample
):
    offers = read_table(spark, medium_tables, "laptop_offers")
    sample_df = offers.filter(f"pmod(xxhash64(offer_id), 100) = {sample}")
    result = price_model.backtest(sample_df, HOLDOUT_START, str(tmp_path))
    assert result.model_error <= result.baseline_error


def test_peer_mean_retains_precision_with_extreme_outliers(session, tmp_path):
    prices = [-1e20, *[1000.0] * 12]
    offers = [(n, "A", "X", 3.0, price, None) for n, price in enumerate(prices)]
    offers += [
        (20 + n, "B", "X", 3.0, price, None) for n, price in enumerate([-1e40, *prices])
    ]
    result = queries.underpriced_offers(
        session, write_tables(tmp_path, laptop_offers=offers)
    )
    assert_same_rows(result, [(0, -1e20, 12, 1000.0), (20, -1e40, 13, -1e20 / 13)])


def test_price_index_handles_totals_that_overflow_double(spark, tmp_path):
    listings = [(1e308, 5), (1e308, 6), (5e307, 12), (5e307, 13)]
    offers = [
        (day, "A", "X", 3.0, price, datetime(2026, 1, day)) for price, day in listings
    ]
    offers += [
        (20 + day, "B", "X", 3.0, 800.0, datetime(2026, 1, day)) for day in (5, 12)
    ]
    index = queries.weekly_price_index(
        spark, write_tables(tmp_path, laptop_offers=offers)
    )
    assert_same_rows(index, [(date(2026, 1, 5), 3, 1.0), (date(2026, 1, 12), 3, 0.5)])


def test_predicts_default_price_without_training_data(spark, tmp_path):
    tables = write_tables(
        tmp_path, laptop_offers=[(1, "A", "X", 3.0, None, datetime(2026, 4, 1))]
    )
    assert_same_rows(
        queries.offer_price_model(spark, tables), [(1, price_model.DEFAULT_PRICE)]
    )


def test_saved_model_reproduces_predictions_without_holdout_leakage(
    spark, small_tables, tmp_path
):
    offers = read_table(spark, small_tables, "laptop_offers")
    expected = collect_rows(
        price_model.backtest(offers, HOLDOUT_START, f"{tmp_path}/a").predictions
    )

    train_df = offers.filter(f"listed_at < '{HOLDOUT_START}'")
    price_model.backtest(train_df, HOLDOUT_START, f"{tmp_path}/b")
    holdout_df = offers.filter(
        offers.offer_id.isin([offer_id for offer_id, _ in expected])
    ).drop("sale_price")
    predicted = price_model.PriceModel.load(spark, f"{tmp_path}/b").predict(holdout_df)
    assert_same_rows(predicted.select("offer_id", "predicted_price"), expected)
