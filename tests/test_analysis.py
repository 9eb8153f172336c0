"""Test the trend, customer, product and loss analyses and the approximate aggregations."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from tallystar.plans.analysis import losses, queries, sql
from tests.duck import assert_matches, fetch
from tests.made_up import make_df, line

REFERENCE_SQL = {
    queries.window_top_per_group: sql.BEST_SELLERS,
    queries.window_period_change: sql.MONTHLY_CHANGE,
    queries.window_running_total: sql.RUNNING_TOTALS,
    queries.customer_order_gaps: sql.ORDER_GAPS,
    queries.customer_cohorts: sql.COHORTS,
    queries.product_revenue_concentration: sql.REVENUE_CONCENTRATION,
    queries.products_bought_together: sql.PRODUCT_PAIRS,
    queries.product_identity_groups: sql.PRODUCT_IDENTITIES,
    queries.loss_drivers: sql.GROUP_VS_OVERALL_MEANS,
    queries.discount_ceilings: sql.DISCOUNT_CEILINGS,
    queries.loss_drilldown: sql.LOSS_DRILL_DOWN,
    queries.revenue_growth_bridge: sql.GROWTH_BRIDGE,
    queries.margin_outliers: sql.MARGIN_OUTLIERS,
    queries.margin_driver_regression: sql.MARGIN_REGRESSION,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches(query(spark, data_dir), data_dir, REFERENCE_SQL[query])


def test_approx_order_counts_are_within_tolerance(spark, data_dir):
    estimates = {
        row[:3]: row[3:]
        for row in queries.approx_order_counts(spark, data_dir).collect()
    }
    assert estimates == {
        row[:3]: pytest.approx(row[3:], rel=0.03)
        for row in fetch(data_dir, sql.EXACT_ORDER_COUNTS)
    }


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    orders = fetch(data_dir, sql.ORDER_VALUES)
    quantiles = queries.approx_order_value_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in quantiles) == sorted(
        {(s, pct) for s, _ in orders for pct in (25, 50, 75, 90, 99)}
    )
    for segment, pct, order_count, value in quantiles:
        values = sorted(
            revenue for order_segment, revenue in orders if order_segment == segment
        )
        assert order_count == len(values) and value in values
        assert bisect_left(values, value) <= (pct + 0.1) / 100 * order_count + 1
        assert bisect_right(values, value) >= (pct - 0.1) / 100 * order_count - 1


def test_regression_recovers_coefficients_and_returns_null_for_degenerate_groups(spark):
    def make_group(
        name, size=12, discount=lambda n: n % 4, freight=lambda n: n % 3, profit=None
    ):
        profit_fn = profit or (lambda n: 40 - 9 * discount(n) - 2 * freight(n))
        # Tripling a line's amounts preserves its ratios, although they would round differently as doubles.
        scales = [Decimal("0.3") if n % 2 else Decimal("0.1") for n in range(size)]
        return [
            line(n, sub_category=name, discount=discount(n) / 10)
            | {
                "sales": 100 * s,
                "shipping_cost": freight(n) * s,
                "profit": profit_fn(n) * s,
            }
            for n, s in enumerate(scales)
        ]

    rows = (
        make_group("exact")
        + make_group("few", size=9)
        + make_group("steady margin", profit=lambda n: 7)
    )
    rows += make_group("steady freight", freight=lambda n: 7) + make_group(
        "collinear", freight=lambda n: n % 4
    )
    fits = {
        row[0]: row[2:]
        for row in losses.fit_margin_regression(
            make_df(spark, rows), "sub_category"
        ).collect()
    }
    assert fits.pop("exact") == pytest.approx((0.4, -0.9, -2, 1))
    assert fits.pop("steady margin") == pytest.approx((0.07, 0, 0, None))
    assert fits == dict.fromkeys(["few", "steady freight", "collinear"], (None,) * 4)


def test_drill_down_breaks_ties_by_attribute_then_numeric_value(spark):
    rows = [
        line(n, discount=discount, profit=-5, market=None)
        for n, discount in enumerate(["-0.1", "-0.2"])
    ]
    rows += [line(2, discount=None, profit=-5), line(3, sub_category="Gains")]
    steps_df = losses.drill_down(
        make_df(spark, rows), "sub_category", ["discount", "market"]
    )
    assert steps_df.collect() == [("Desks", 1, "discount", "-0.2000", 1, -5)]
