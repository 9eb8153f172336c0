"""Evaluate the models on held-out order lines."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tallystar.operators.star import Flat
from tallystar.plans.models import queries, sql
from tallystar.plans.models.forecast import forecast_revenue
from tallystar.plans.models.loss_risk import publish_loss_risk
from tallystar.sources.tables import read_mart
from tests.duck import assert_matches, fetch
from tests.made_up import make_df, line, write_data_folder


def test_loss_risk_beats_baseline_without_label_leakage(spark, store, sample_dir):
    scores = sorted(queries.loss_risk_model(spark, sample_dir).collect())
    outcomes = sorted(fetch(sample_dir, sql.OUTCOMES_AND_BASELINE))
    assert [row[:2] for row in scores] == [row[:2] for row in outcomes]
    is_loss, baseline = np.array([row[1:] for row in outcomes], dtype=float).T
    probability = np.array([row.loss_probability for row in scores])
    assert np.mean((probability - is_loss) ** 2) < 0.8 * np.mean(
        (baseline - is_loss) ** 2
    )

    mart = read_mart(spark, sample_dir)
    relabeled_df = mart.fact.withColumn(
        "profit", expr("IF(order_date_key >= 20140101, -1, profit)")
    )
    published = publish_loss_risk(replace(mart, fact=relabeled_df), store)
    assert [
        row.loss_probability for row in sorted(published.read("scores").collect())
    ] == pytest.approx(probability)
    expected_metrics = (
        len(scores),
        np.mean((probability - 1) ** 2),
        np.mean((baseline - 1) ** 2),
    )
    assert tuple(published.read("errors").first()) == pytest.approx(expected_metrics)


def test_loss_risk_scores_lines_without_sales_or_dimensions(spark, awkward_dir):
    scores = sorted(queries.loss_risk_model(spark, awkward_dir).collect())
    assert [row[:2] for row in scores] == sorted(
        row[:2] for row in fetch(awkward_dir, sql.OUTCOMES_AND_BASELINE)
    )
    assert all(0 <= row.loss_probability <= 1 for row in scores)


def test_forecast_is_finite_and_actuals_match_reference_sql(spark, data_dir):
    forecast_df = queries.revenue_forecast(spark, data_dir)
    assert_matches(
        forecast_df.where("abs(forecast) < 1e30").drop("forecast"),
        data_dir,
        sql.ACTUAL_AND_PRIOR_REVENUE,
    )


def test_forecast_beats_prior_year_baseline(spark, sample_dir):
    rows = queries.revenue_forecast(spark, sample_dir).collect()
    revenue, prior_revenue, forecast = np.array(
        [row[2:] for row in rows], dtype=float
    ).T
    assert np.abs(forecast - revenue).sum() < np.abs(prior_revenue - revenue).sum()


def test_forecast_extrapolates_trend_and_seasonality_without_lookahead(spark):
    market_sizes = {"West": 1, "East": 3}
    rows = [
        line(
            0,
            market=market,
            order_date=f"{year}-{month:02d}-01",
            sales=size * month * level,
        )
        for market, size in market_sizes.items()
        for year, level in ((2011, 100), (2012, 150), (2013, 225), (2014, 1))
        for month in range(1, 13)
    ]
    forecast = forecast_revenue(
        Flat(make_df(spark, [*rows, line(0, market="Newcomer")]))
    ).collect()
    expected = {
        (market, month): size * month * 337.5
        for market, size in market_sizes.items()
        for month in range(1, 13)
    }
    assert {
        (row.market, row.month_start.month): row.forecast for row in forecast
    } == pytest.approx(expected)


def test_forecast_fits_steep_trends_and_seasonality_per_market(spark):
    def compute_sales(market: str, year: int, month: int) -> float:
        return (
            100 * 3 ** (year - 2011) * month
            if market == "Rising"
            else 8000 * 0.5 ** (year - 2011) * (13 - month)
        )

    market_months = [
        (market, month) for market in ("Rising", "Falling") for month in range(1, 13)
    ]
    rows = [
        line(
            0,
            market=market,
            order_date=f"{year}-{month:02d}-01",
            sales=compute_sales(market, year, month),
        )
        for market, month in market_months
        for year in (2011, 2012, 2013)
    ]
    forecast = forecast_revenue(Flat(make_df(spark, rows))).collect()
    expected = {
        (market, month): compute_sales(market, 2014, month)
        for market, month in market_months
    }
    assert {
        (row.market, row.month_start.month): row.forecast for row in forecast
    } == pytest.approx(expected)


def test_forecast_is_robust_to_sales_and_date_outliers(spark):
    rows = [
        line(0, order_date=f"{year}-{month:02d}-01")
        for year in (2011, 2012, 2013)
        for month in range(1, 13)
    ]
    rows += [
        line(0, order_date="2013-05-05", sales=1_000_000),
        line(0, order_date="0001-01-01"),
    ]
    forecast = forecast_revenue(Flat(make_df(spark, rows))).collect()
    assert [row.forecast for row in forecast] == pytest.approx([100] * 12, rel=0.25)


def test_clustering_converges_with_low_within_cluster_variance(spark, sample_dir):
    customers_df = queries.customer_clusters(spark, sample_dir)
    assert_matches(customers_df.drop("cluster"), sample_dir, sql.CUSTOMER_PROFILES)
    rows = customers_df.collect()
    features = np.array(
        [(np.log(row.order_count), row.avg_discount, row.loss_share) for row in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    clusters = np.array([row.cluster for row in rows])
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [features[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == clusters) >= 0.99
    assert ((features - centroids[clusters]) ** 2).sum() <= 0.4 * (features**2).sum()


def test_identical_customers_are_assigned_to_same_cluster(spark, tmp_path):
    input_dir = write_data_folder(
        tmp_path, mart_fact=[line(n, customer_id=f"C{n}") for n in range(8)]
    )
    assert [
        row.cluster for row in queries.customer_clusters(spark, input_dir).collect()
    ] == [0] * 8


@pytest.mark.parametrize(
    "query",
    [queries.loss_risk_model, queries.revenue_forecast, queries.customer_clusters],
)
def test_empty_mart_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
