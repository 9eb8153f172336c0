"""Sketch-based estimates of metrics that would otherwise require rescanning every order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    year,
)

from tallystar.functions.dates import month_start
from tallystar.functions.money import total
from tallystar.operators.profiling import build_distinct_sketches

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def order_summaries(lines: DataFrame) -> DataFrame:
    """Compute the line count and size-bounded HyperLogLog sketches of orders and customers per month and market."""
    lines_with_month = lines.dropna(subset=["order_date", "market"]).withColumn(
        "month_start", month_start(col("order_date"))
    )
    sketch_cols = {"orders": "order_id", "customers": "customer_id"}
    return build_distinct_sketches(
        lines_with_month, ["month_start", "market"], {"line_count": "*"}, sketch_cols
    )


def estimate_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers over a cube of year and market, using only the summaries."""

    def estimate_cardinality(sketch_col: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch_col))

    return (
        summaries.withColumn("year", year("month_start"))
        .cube("year", "market")
        .agg(
            F.sum("line_count").alias("line_count"),
            estimate_cardinality("orders").alias("order_count"),
            estimate_cardinality("customers").alias("customer_count"),
        )
    )


def order_value_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Approximate order value percentiles per segment by merging sketches, which avoids sorting a whole segment."""
    orders = lines.dropna(subset=["segment", "order_id", "sales"]).groupBy(
        "segment", "order_id"
    )
    quantiles = percentile_approx(
        "value", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        orders.agg(total("sales").alias("value"))
        .groupBy("segment")
        .agg(
            count("*").alias("order_count"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("quantiles"),
        )
        .select(
            "segment", "order_count", explode("quantiles").alias("pct", "order_value")
        )
        .select("segment", "pct", "order_count", "order_value")
    )
