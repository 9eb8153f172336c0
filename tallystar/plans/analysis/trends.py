"""Month-over-month and year-over-year revenue trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lag, lit, when, zeroifnull

from tallystar.functions.dates import is_day_key, month_start, date_key_to_year
from tallystar.functions.money import TOTAL_TYPE, percent, rounded_ratio, total
from tallystar.operators.calendar import fill_periods
from tallystar.operators.star import Star
from tallystar.retail import PRODUCT
from tallystar.runtime import stage


def monthly_change(lines: DataFrame, group_col: str) -> DataFrame:
    """Compute the month-over-month revenue change per group. Months without sales count as zero."""
    monthly = (
        lines.dropna(subset=[group_col, "order_date", "sales"])
        .groupBy(group_col, month_start(col("order_date")).alias("month_start"))
        .agg(total("sales").alias("revenue"))
    )
    return (
        fill_periods(monthly, [group_col], "month_start", "month")
        .withColumn(
            "previous_revenue",
            lag("revenue").over(Window.partitionBy(group_col).orderBy("month_start")),
        )
        .withColumn(
            "revenue_change",
            (col("revenue") - col("previous_revenue")).cast(TOTAL_TYPE),
        )
        .withColumn(
            "change_pct", percent(col("revenue_change"), col("previous_revenue"))
        )
    )


def growth_bridge(star: Star) -> DataFrame:
    """Decompose each sub-category's year-over-year revenue change into gained, lost, volume and price components.

    Products sold in only one of the two years are gained or lost. For the others, the volume effect is the change in
    units at the prior price, and the price effect is the remainder. Unknown products fall under a null sub-category.
    """
    dated = star.fact.where(is_day_key("order_date_key")).withColumn(
        "year", date_key_to_year(col("order_date_key"))
    )
    yearly_aggs = total("sales").alias("sales"), F.sum("quantity").alias("units")
    yearly = stage(dated.groupBy("product_key", "year").agg(*yearly_aggs))
    years = {year for (year,) in yearly.select("year").distinct().collect()}

    # Emit each product-year twice: once for its own year and once as the next year's baseline.
    exploded = yearly.join(star.read(PRODUCT), "product_key", "left").withColumn(
        "age", explode(lit([0, 1]))
    )
    exploded = exploded.withColumn("year", (col("year") + col("age")).cast("int"))
    pivot_aggs = [
        F.sum(when(col("age") == year_offset, col(name)).otherwise(0)).alias(
            prefix + name
        )
        for year_offset, prefix in enumerate(["", "prior_"])
        for name in ("sales", "units")
    ]
    comparable = exploded.where(
        col("year").isin([year for year in years if year - 1 in years])
    )
    products = comparable.groupBy("sub_category", "product_id", "year").agg(*pivot_aggs)

    sales = col("sales")
    prior_sales = col("prior_sales")
    is_retained = expr("units > 0 AND prior_units > 0")
    volume_effect = rounded_ratio(
        prior_sales * expr("units - prior_units"), col("prior_units"), 4
    )
    components = {
        "prior_revenue": prior_sales,
        "gained_revenue": when(~is_retained, sales),
        "lost_revenue": when(~is_retained, prior_sales),
        "volume_effect": when(is_retained, volume_effect),
        "price_effect": when(is_retained, sales - prior_sales - volume_effect),
        "revenue": sales,
    }
    totals = [
        total(zeroifnull(amount)).alias(name) for name, amount in components.items()
    ]
    return products.groupBy("sub_category", "year").agg(*totals)
