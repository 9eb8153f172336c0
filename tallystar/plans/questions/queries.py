"""Entry points that run the business queries against the raw table and the mart in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators.star import Flat
from tallystar.plans.questions import answers, report
from tallystar.plans.warehouse.build import publish_star
from tallystar.plans.warehouse.screening import screen_lines
from tallystar.retail import RETAIL
from tallystar.runtime import stage
from tallystar.sources.store import Store
from tallystar.sources.tables import read_mart, read_order_lines


def flat_top_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the raw table for the top ten order lines by sales."""
    return answers.top_lines(Flat(read_order_lines(spark, data_dir)))


def flat_top_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the raw table for the top ten orders by revenue."""
    return answers.top_orders(Flat(read_order_lines(spark, data_dir)))


def flat_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the raw table for the exact count of distinct orders."""
    return answers.order_count(Flat(read_order_lines(spark, data_dir)))


def flat_discounted_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the raw table for lines sold at a loss with a discount above 50%."""
    return answers.discounted_losses(Flat(read_order_lines(spark, data_dir)))


def flat_category_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the raw table for revenue, profit and margin by category."""
    return answers.category_margin(Flat(read_order_lines(spark, data_dir)))


def flat_losing_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the raw table for loss-making sub-categories and their average discount."""
    return answers.losing_subcategories(Flat(read_order_lines(spark, data_dir)))


def flat_segment_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the raw table for average order value by customer segment."""
    return answers.segment_order_value(Flat(read_order_lines(spark, data_dir)))


def flat_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the raw table for the top five countries by revenue among those with over 100 orders."""
    return answers.top_countries(Flat(read_order_lines(spark, data_dir)))


def flat_yearly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the raw table for revenue and profit by order year."""
    return answers.yearly_revenue(Flat(read_order_lines(spark, data_dir)))


def flat_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the raw table for monthly revenue in 2014."""
    return answers.monthly_revenue(Flat(read_order_lines(spark, data_dir)))


def flat_shipping_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the raw table for average days from order to shipment by ship mode."""
    return answers.shipping_lag(Flat(read_order_lines(spark, data_dir)))


def star_top_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the star schema for the top ten order lines by sales."""
    return answers.top_lines(read_mart(spark, data_dir))


def star_top_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the star schema for the top ten orders by revenue."""
    return answers.top_orders(read_mart(spark, data_dir))


def star_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the star schema for the exact count of distinct orders."""
    return answers.order_count(read_mart(spark, data_dir))


def star_discounted_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the star schema for lines sold at a loss with a discount above 50%."""
    return answers.discounted_losses(read_mart(spark, data_dir))


def star_category_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the star schema for revenue, profit and margin by category."""
    return answers.category_margin(read_mart(spark, data_dir))


def star_losing_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the star schema for loss-making sub-categories and their average discount."""
    return answers.losing_subcategories(read_mart(spark, data_dir))


def star_segment_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the star schema for average order value by customer segment."""
    return answers.segment_order_value(read_mart(spark, data_dir))


def star_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the star schema for the top five countries by revenue among those with over 100 orders."""
    return answers.top_countries(read_mart(spark, data_dir))


def star_yearly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the star schema for revenue and profit by order year."""
    return answers.yearly_revenue(read_mart(spark, data_dir))


def star_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the star schema for monthly revenue in 2014."""
    return answers.monthly_revenue(read_mart(spark, data_dir))


def star_shipping_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the star schema for average days from order to shipment by ship mode."""
    return answers.shipping_lag(read_mart(spark, data_dir))


def publish_flat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all eleven query results from the raw table and return their control totals."""
    source = Flat(read_order_lines(spark, data_dir))
    return report.control_totals(
        report.publish_answers(source, Store.scratch(spark, "flat-answers"))
    )


def publish_star_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all eleven query results from the star schema and return their control totals."""
    source = read_mart(spark, data_dir)
    return report.control_totals(
        report.publish_answers(source, Store.scratch(spark, "star-answers"))
    )


def star_flat_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a star schema and reconcile its query results against those from the loadable lines and all raw lines."""
    screening = screen_lines(read_order_lines(spark, data_dir), RETAIL)
    star = publish_star(screening, Store.scratch(spark, "star"))
    return report.compare_answers(
        {"loadable": stage(screening.loadable), "all": screening.lines}, star
    )
