"""Entry points that evaluate measures and dashboard pages on the mart in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallystar.plans.dashboard import pages
from tallystar.plans.dashboard.measures import (
    KPI_MEASURES,
    Slicers,
    evaluate_measures,
    year_over_year,
)
from tallystar.sources.store import Store
from tallystar.sources.tables import read_mart

# Default slicer selection for the executive page.
EXECUTIVE_SLICERS = Slicers(
    years=(2014,),
    regions=("Heartland", "North Coast"),
    segments=("Household", "Enterprise"),
)


def refresh_executive_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the executive page tables and read them back."""
    store = Store.scratch(spark, "executive-page")
    return pages.read_executive_page(
        pages.refresh_executive_page(
            read_mart(spark, data_dir), store, EXECUTIVE_SLICERS
        )
    )


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five KPIs with no slicers applied."""
    return evaluate_measures(read_mart(spark, data_dir), KPI_MEASURES)


def dashboard_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and profit by month with no slicers applied."""
    return evaluate_measures(
        read_mart(spark, data_dir), ["revenue", "profit"], ["year_month"]
    )


def dashboard_market_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by market with no slicers applied."""
    return evaluate_measures(read_mart(spark, data_dir), ["revenue"], ["market"])


def dashboard_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by category with no slicers applied."""
    return evaluate_measures(read_mart(spark, data_dir), ["revenue"], ["category"])


def dashboard_subcategory_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit by sub-category with no slicers applied, flagging losses."""
    return evaluate_measures(
        read_mart(spark, data_dir), ["profit"], ["sub_category"]
    ).withColumn("is_loss", col("profit") < 0)


def dashboard_slicers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for every combination of the year, region and segment slicers, including no selection."""
    return pages.build_slicer_cube(read_mart(spark, data_dir))


def dashboard_ship_date_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for lines shipped in 2014, by ship month and ship mode."""
    group_cols = ["year_month", "ship_mode"]
    slicers = Slicers(years=(2014,))
    return evaluate_measures(
        read_mart(spark, data_dir),
        KPI_MEASURES,
        group_cols,
        slicers,
        date_role="ship_date",
    )


def measure_total_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by year and quarter."""
    return evaluate_measures(
        read_mart(spark, data_dir), ["revenue"], ["year", "quarter"]
    )


def measure_total_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit by market and region."""
    return evaluate_measures(
        read_mart(spark, data_dir), ["profit"], ["market", "region"]
    )


def measure_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return margin by year and category."""
    return evaluate_measures(
        read_mart(spark, data_dir), ["margin_pct"], ["year", "category"]
    )


def measure_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders by day of the week."""
    return evaluate_measures(
        read_mart(spark, data_dir), ["order_count"], ["iso_weekday", "day_name"]
    )


def measure_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average order value by ship mode and order priority."""
    return evaluate_measures(
        read_mart(spark, data_dir), ["avg_order_value"], ["ship_mode", "order_priority"]
    )


def measure_prior_year_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Household revenue in each month of 2014 with the same month of 2013, by region."""
    slicers = Slicers(years=(2014,), segments=("Household",))
    return year_over_year(
        read_mart(spark, data_dir), ["region"], "month_start", slicers
    )


def measure_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year revenue growth for every country and year with sales."""
    return year_over_year(read_mart(spark, data_dir), ["country"])


def daily_shipping_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines ordered, lines shipped and the end-of-day backlog by day and ship mode."""
    return pages.shipping_backlog(read_mart(spark, data_dir))


def report_product_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table for the product page."""
    return pages.product_page(read_mart(spark, data_dir))


def report_geography_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table for the geography and customer page."""
    return pages.geography_page(read_mart(spark, data_dir))
