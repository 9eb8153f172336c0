"""Entry points that run the analyses on the raw table and mart in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.plans.analysis import (
    customers,
    estimates,
    losses,
    outliers,
    products,
    trends,
)
from tallystar.sources.store import Store
from tallystar.sources.tables import read_mart, read_order_lines


def window_top_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each year and category."""
    return products.best_sellers(read_order_lines(spark, data_dir))


def window_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month revenue change for each country."""
    return trends.monthly_change(read_order_lines(spark, data_dir), "country")


def window_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's running revenue and profit at line level."""
    return customers.running_totals(read_mart(spark, data_dir).fact)


def customer_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's orders and compute the days between consecutive orders."""
    return customers.compute_order_gaps(read_order_lines(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue for customer cohorts defined by first-order quarter."""
    return customers.build_cohorts(read_order_lines(spark, data_dir))


def product_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and add the cumulative revenue share."""
    return products.revenue_concentration(read_mart(spark, data_dir).fact)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product pairs that co-occur in at least three orders."""
    return products.find_product_pairs(read_order_lines(spark, data_dir))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the product ids that refer to the same product."""
    return products.resolve_product_identities(read_order_lines(spark, data_dir))


def loss_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sub-category's mean discount and shipping cost with the overall means."""
    return losses.compare_to_overall(read_order_lines(spark, data_dir), "sub_category")


def discount_ceilings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sub-category's profit-maximizing discount cap and the revenue it would have forgone."""
    return losses.find_discount_ceilings(
        read_order_lines(spark, data_dir), "sub_category"
    )


def loss_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill down into each sub-category's losses, one attribute at a time."""
    return losses.drill_down(read_order_lines(spark, data_dir), "sub_category")


def margin_driver_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress line margin on discount and the freight-to-sales ratio for each sub-category."""
    return losses.fit_margin_regression(
        read_order_lines(spark, data_dir), "sub_category"
    )


def approx_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly summaries, then estimate distinct orders and customers from the stored sketches."""
    summaries = estimates.order_summaries(read_order_lines(spark, data_dir))
    stored = Store.scratch(spark, "summaries").publish({"order_summaries": summaries})
    return estimates.estimate_distinct_counts(stored.read("order_summaries"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate order value percentiles for each segment."""
    return estimates.order_value_quantiles(read_order_lines(spark, data_dir))


def revenue_growth_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each sub-category's year-over-year revenue change into gained and lost products, volume and price."""
    return trends.growth_bridge(read_mart(spark, data_dir))


def margin_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products, customers and countries whose margin is an outlier within their peer group."""
    return outliers.find_margin_outliers(read_mart(spark, data_dir))
