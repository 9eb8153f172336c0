"""Test the business queries against the raw table and the star schema."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr, when, xxhash64

from tallystar.operators.star import Flat
from tallystar.plans.questions import answers, queries, sql
from tallystar.plans.questions.report import compare_answers, publish_answers
from tallystar.sources.tables import read_mart, read_order_lines
from tests.duck import assert_matches
from tests.made_up import make_df, line, write_data_folder
from tests.scans import with_scan_count
from tests.settings import LARGE_DATA_SETTINGS, configured

REFERENCE_SQL = {
    queries.flat_top_lines: sql.FLAT_TOP_LINES,
    queries.flat_top_orders: sql.FLAT_TOP_ORDERS,
    queries.flat_order_count: sql.FLAT_ORDER_COUNT,
    queries.flat_discounted_losses: sql.FLAT_DISCOUNTED_LOSSES,
    queries.flat_category_margin: sql.FLAT_CATEGORY_MARGIN,
    queries.flat_losing_subcategories: sql.FLAT_LOSING_SUBCATEGORIES,
    queries.flat_segment_order_value: sql.FLAT_SEGMENT_ORDER_VALUE,
    queries.flat_top_countries: sql.FLAT_TOP_COUNTRIES,
    queries.flat_yearly_revenue: sql.FLAT_YEARLY_REVENUE,
    queries.flat_monthly_revenue: sql.FLAT_MONTHLY_REVENUE,
    queries.flat_shipping_lag: sql.FLAT_SHIPPING_LAG,
    queries.star_top_lines: sql.STAR_TOP_LINES,
    queries.star_top_orders: sql.STAR_TOP_ORDERS,
    queries.star_order_count: sql.STAR_ORDER_COUNT,
    queries.star_discounted_losses: sql.STAR_DISCOUNTED_LOSSES,
    queries.star_category_margin: sql.STAR_CATEGORY_MARGIN,
    queries.star_losing_subcategories: sql.STAR_LOSING_SUBCATEGORIES,
    queries.star_segment_order_value: sql.STAR_SEGMENT_ORDER_VALUE,
    queries.star_top_countries: sql.STAR_TOP_COUNTRIES,
    queries.star_yearly_revenue: sql.STAR_YEARLY_REVENUE,
    queries.star_monthly_revenue: sql.STAR_MONTHLY_REVENUE,
    queries.star_shipping_lag: sql.STAR_SHIPPING_LAG,
    queries.publish_flat_report: sql.FLAT_CONTROL_TOTALS,
    queries.publish_star_report: sql.STAR_CONTROL_TOTALS,
    queries.star_flat_parity: sql.ANSWER_DIFFERENCES,
}

SORTED_BY = {
    "top_lines": ["sales", "order_id", "customer_name", "product_name"],
    "top_orders": ["revenue", "order_id", "customer_name"],
    "discounted_losses": ["profit"],
    "category_margin": ["profit"],
    "losing_subcategories": ["profit"],
    "segment_order_value": ["avg_order_value"],
    "top_countries": ["revenue", "country"],
    "yearly_revenue": ["year"],
    "monthly_revenue": ["month_start"],
    "shipping_lag": ["avg_days"],
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    question = query.__name__.partition("_")[2]
    assert_matches(
        query(spark, data_dir), data_dir, REFERENCE_SQL[query], SORTED_BY.get(question)
    )


def collect_as_strings(df) -> list[str]:
    return [" ".join(map(str, row)) for row in df.collect()]


def test_answers_match_manually_calculated_results(spark):
    columns = "order_id segment order_date ship_date ship_mode category sub_category sales discount profit".split()
    table = """
        A Retail 2013-12-31 2014-01-02 Road Furniture Desks  100      0.5 -10
        A Retail 2013-12-31 2014-01-05 Road Furniture Desks  80       0.6 -30
        B Retail 2014-01-01 2014-01-01 Air  Devices   Phones 150.0050 0    45
        C Trade  2014-12-31 2015-01-04 Road Devices   Phones 50       0.7   0
        D Trade  2015-01-01 2015-01-02 Air  Furniture Chairs 20       0.1   5"""
    rows = [
        line(n, **dict(zip(columns, text.split())))
        for n, text in enumerate(table.strip().splitlines())
    ]
    source = Flat(make_df(spark, rows))
    assert collect_as_strings(answers.top_lines(source, 1)) == ["B Ana Desk 150.0050"]
    assert collect_as_strings(answers.top_orders(source, 1)) == ["A Ana 180.00 2"]
    assert collect_as_strings(answers.order_count(source)) == ["4"]
    assert collect_as_strings(answers.discounted_losses(source)) == [
        "A Desk Desks 0.6000 80.0000 -30.0000"
    ]
    assert collect_as_strings(answers.category_margin(source)) == [
        "Devices 200.01 45.00 22.50",
        "Furniture 200.00 -35.00 -17.50",
    ]
    assert collect_as_strings(answers.losing_subcategories(source)) == [
        "Desks -40.00 0.5500"
    ]
    assert collect_as_strings(answers.segment_order_value(source)) == [
        "Retail 2 165.0025",
        "Trade 2 35.0000",
    ]
    assert collect_as_strings(answers.yearly_revenue(source)) == [
        "2013 180.00 -40.00",
        "2014 200.01 45.00",
        "2015 20.00 5.00",
    ]
    assert collect_as_strings(answers.monthly_revenue(source)) == [
        "2014-01-01 150.01",
        "2014-12-01 50.00",
    ]
    assert collect_as_strings(answers.shipping_lag(source)) == [
        "Air 0.50 2",
        "Road 3.67 3",
    ]


def test_top_countries_requires_more_than_100_orders(spark):
    rows = [
        line(n, order_id=f"O{n}", country=f"With {orders}")
        for orders in (100, 101)
        for n in range(orders)
    ]
    assert collect_as_strings(answers.top_countries(Flat(make_df(spark, rows)))) == [
        "With 101 101 10100.00"
    ]


def test_loss_rounded_to_zero_is_reported_and_zero_sales_give_null_margin(spark):
    source = Flat(make_df(spark, [line(1, profit="-0.004", sales=0)]))
    assert collect_as_strings(answers.losing_subcategories(source)) == [
        "Desks 0.00 0.1000"
    ]
    assert collect_as_strings(answers.category_margin(source)) == [
        "Furniture 0.00 0.00 None"
    ]


def test_top_lines_skips_all_higher_ranked_orphan_rows(spark, tmp_path, as_if_large):
    facts = [line(n, sales=n) | {"product_key": 1 if n < 5 else 2} for n in range(200)]
    data_dir = write_data_folder(
        tmp_path, mart_fact=facts, mart_customer=facts[:1], mart_product=facts[:1]
    )
    assert [
        row.sales for row in answers.top_lines(read_mart(spark, data_dir), 3).collect()
    ] == [4, 3, 2]


def test_rerun_replaces_report(spark, store):
    for sales in (1, 2):
        publish_answers(Flat(make_df(spark, [line(1, sales=sales)])), store)
    assert store.current().tables.keys() == answers.QUESTIONS.keys()
    assert store.read("monthly_revenue").collect() == [(date(2014, 3, 1), Decimal(2))]


def get_query_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    flat_plan = get_query_plan(queries.flat_monthly_revenue(spark, sample_dir))
    assert "GreaterThanOrEqual(order_date,2014-01-01)" in flat_plan
    assert "ReadSchema: struct<order_date:date,sales:decimal(12,4)>" in flat_plan
    assert "GreaterThanOrEqual(order_date_key,20140101)" in get_query_plan(
        queries.star_monthly_revenue(spark, sample_dir)
    )


def test_star_queries_push_down_filters_and_join_only_required_dimensions(
    spark, sample_dir, as_if_large
):
    plan = get_query_plan(queries.star_discounted_losses(spark, sample_dir))
    assert (
        "GreaterThan(discount,0.5000)" in plan
        and "mart_product" in plan
        and "mart_customer" not in plan
    )
    assert "Join" not in get_query_plan(queries.star_order_count(spark, sample_dir))
    assert "GreaterThanOrEqual(sales," in get_query_plan(
        queries.star_top_lines(spark, sample_dir)
    )


def test_top_lines_including_null_sales_match_with_and_without_broadcast(
    spark, sample_dir
):
    mart = read_mart(spark, sample_dir)
    star = replace(
        mart,
        fact=mart.fact.withColumn(
            "sales", expr("IF(pmod(hash(row_id), 3000) = 0, NULL, sales)")
        ),
    )
    broadcast_result = answers.top_lines(star).collect()
    with configured(spark, LARGE_DATA_SETTINGS):
        assert answers.top_lines(star).collect() == broadcast_result
    assert {row.sales is None for row in broadcast_result} == {True, False}


def test_prepared_star_detects_hot_keys_in_one_scan_and_salts_them(
    spark, sample_dir, as_if_large
):
    mart = read_mart(spark, sample_dir)
    hot_key, key_hash = mart.fact.select("product_key", xxhash64("product_key")).first()
    skewed_key_col = when(col("row_id") % 3 == 0, hot_key).otherwise(col("product_key"))
    fact_df, get_scan_count = with_scan_count(
        mart.fact.withColumn("product_key", skewed_key_col)
    )
    star = replace(mart, fact=fact_df).prepared()
    reports = [
        star.in_years("order_date", [2014]).lines("row_id", name)
        for name in ("category", "segment", "country")
    ]
    assert get_scan_count() == 1 and key_hash in star.hot_keys["product_key"]
    assert "_salt" in reports[0]._jdf.queryExecution().optimizedPlan().toString()
    unsalted_df = (
        replace(star, hot_keys={"product_key": []})
        .in_years("order_date", [2014])
        .lines("row_id", "category")
    )
    assert sorted(reports[0].collect()) == sorted(unsalted_df.collect())


def test_compare_answers_aggregates_lines_once_and_skips_sorting(spark, awkward_dir):
    lines_df, get_scan_count = with_scan_count(read_order_lines(spark, awkward_dir))
    compare_answers({"all": lines_df}, read_mart(spark, awkward_dir)).collect()
    aggregation_scans = 1
    line_and_order_query_scans = 6
    assert get_scan_count() == aggregation_scans + line_and_order_query_scans


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("on", ["flat", "star"])
def test_preaggregation_preserves_answers_with_nulls_duplicates_and_orphans(
    spark, request, folder, on
):
    folder = request.getfixturevalue(folder)
    source = (
        read_mart(spark, folder)
        if on == "star"
        else Flat(read_order_lines(spark, folder))
    )
    summaries = answers.source_per_question(source)
    for name, question in answers.QUESTIONS.items():
        if question.summed_by:
            actual_df = question.answer(summaries[name])
            expected_df = question.answer(source)
            assert (
                actual_df.dtypes == expected_df.dtypes
                and actual_df.collect() == expected_df.collect()
            )
