"""Customer history analyses. Lines can be heavily skewed by customer, so no single task holds a full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, trunc

from tallystar.functions.dates import months_apart
from tallystar.functions.money import TOTAL_TYPE, total
from tallystar.operators.ordering import add_window_columns


def running_totals(fact: DataFrame) -> DataFrame:
    """Number each customer's fact rows chronologically and add running revenue and profit through the current row."""
    key_cols = ["row_id", "customer_id", "order_date_key"]
    totals = {"running_revenue": "sales", "running_profit": "profit"}
    history = add_window_columns(
        fact.select(*key_cols, *totals.values()),
        ["customer_id"],
        ["order_date_key", "row_id"],
        number="line_number",
        totals=totals,
    )
    return history.select(
        *key_cols, "line_number", *(col(name).cast(TOTAL_TYPE) for name in totals)
    )


def compute_order_gaps(lines: DataFrame) -> DataFrame:
    """Number each customer's orders by their earliest date and compute the days since the previous order."""
    orders = (
        lines.dropna(subset=["customer_id", "order_id", "order_date"])
        .groupBy("customer_id", "order_id")
        .agg(F.min("order_date").alias("order_date"), total("sales").alias("revenue"))
    )
    numbered = add_window_columns(
        orders,
        ["customer_id"],
        ["order_date", "order_id"],
        number="order_number",
        previous={"before": "order_date"},
    )
    return numbered.withColumn(
        "days_since_previous", datediff("order_date", "before")
    ).drop("before")


def build_cohorts(lines: DataFrame) -> DataFrame:
    """Compute quarterly active customers, retention and revenue for cohorts defined by first-order quarter.

    Lines are first aggregated to one row per customer and quarter, so the number of quarters bounds both windows.
    """
    customer_quarters = (
        lines.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", trunc("order_date", "quarter").alias("quarter_start"))
        .agg(F.sum("sales").alias("revenue"))
        .withColumn(
            "cohort_start",
            F.min("quarter_start").over(Window.partitionBy("customer_id")),
        )
    )
    quarters_since = (months_apart(col("quarter_start"), col("cohort_start")) / 3).cast(
        "int"
    )
    # Every customer is active in the cohort's first quarter, so the maximum count is the cohort size.
    retention = col("customer_count") / F.max("customer_count").over(
        Window.partitionBy("cohort_start")
    )
    return (
        customer_quarters.groupBy(
            "cohort_start", quarters_since.alias("quarters_since")
        )
        .agg(count("*").alias("customer_count"), total("revenue").alias("revenue"))
        .select(
            "cohort_start",
            "quarters_since",
            "customer_count",
            retention.alias("retention"),
            "revenue",
        )
    )
