"""Test measures, slicers and dashboard pages."""

import pytest

from tallystar.plans.dashboard import queries, sql
from tallystar.plans.dashboard.measures import (
    Slicers,
    evaluate_measures,
    year_over_year,
)
from tallystar.plans.dashboard.pages import (
    EXECUTIVE_TILES,
    read_executive_page,
    refresh_executive_page,
)
from tallystar.sources.tables import read_mart
from tests.duck import assert_matches, fetch
from tests.made_up import line, write_data_folder

REFERENCE_SQL = {
    queries.refresh_executive_dashboard: sql.EXECUTIVE_PAGE,
    queries.dashboard_kpis: sql.OVERALL_KPIS,
    queries.dashboard_monthly: sql.MONTHLY_METRICS,
    queries.dashboard_market_sales: sql.MARKET_REVENUE,
    queries.dashboard_category_sales: sql.CATEGORY_REVENUE,
    queries.dashboard_subcategory_profit: sql.SUBCATEGORY_PROFIT,
    queries.dashboard_slicers: sql.SLICER_CUBE,
    queries.dashboard_ship_date_role: sql.KPIS_BY_SHIP_MONTH,
    queries.measure_total_sales: sql.QUARTERLY_REVENUE,
    queries.measure_total_profit: sql.REGIONAL_PROFIT,
    queries.measure_margin: sql.YEARLY_CATEGORY_MARGIN,
    queries.measure_order_count: sql.WEEKDAY_ORDERS,
    queries.measure_order_value: sql.SHIPPING_ORDER_VALUE,
    queries.measure_prior_year_sales: sql.PRIOR_YEAR_SALES,
    queries.measure_yoy_growth: sql.YEARLY_GROWTH,
    queries.daily_shipping_backlog: sql.SHIPPING_BACKLOG,
    queries.report_product_profitability: sql.PRODUCT_PAGE,
    queries.report_geography_customers: sql.GEOGRAPHY_PAGE,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches(query(spark, data_dir), data_dir, REFERENCE_SQL[query])


def test_default_slicers_keep_all_rows_and_refresh_overwrites_page(
    spark, store, awkward_dir
):
    mart = read_mart(spark, awkward_dir)
    page_df = read_executive_page(refresh_executive_page(mart, store))
    ((revenue,),) = fetch(awkward_dir, "SELECT sum(sales) FROM mart_fact")
    assert dict(page_df.groupBy("tile").sum("revenue").collect()) == dict.fromkeys(
        EXECUTIVE_TILES, revenue
    )

    refresh_executive_page(mart, store, Slicers(regions=["Nowhere"]))
    assert read_executive_page(store.current()).collect() == [
        ("kpi", "all", None, None, None, 0, None, False)
    ]


def test_prior_year_ignores_year_slicer_and_is_null_when_missing(spark, tmp_path):
    sales = {20110601: 8, 20120601: 10, 20140601: 30}
    facts = [
        line(key, sales=amount) | {"order_date_key": key}
        for key, amount in sales.items()
    ]
    mart = read_mart(spark, write_data_folder(tmp_path, mart_fact=facts))
    growth_df = year_over_year(mart, [], slicers=Slicers(years=[2012, 2014]))
    assert sorted(growth_df.collect()) == [(2012, 10, 8, 25.0), (2014, 30, None, None)]


def test_errors_identify_unknown_measures_and_slicers(spark, empty_dir):
    with pytest.raises(ValueError, match="turnover"):
        evaluate_measures(read_mart(spark, empty_dir), ["turnover"])
    with pytest.raises(ValueError, match="colour"):
        read_mart(spark, empty_dir).sliced("colour", ["red"])
