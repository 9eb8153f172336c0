"""Forecast next year's monthly revenue per market as level times growth times seasonality.

Each market has its own growth rate and seasonality. Both are shrunk towards the pooled estimates according to the
noise in the market's history, so small markets borrow strength from large ones while stable markets barely change.
Estimates are medians in log space, so they are robust to outliers such as bulk orders or bad dates without clipping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    exp,
    explode,
    expr,
    greatest,
    lead,
    lit,
    log,
    make_date,
    median,
    percentile,
    percentile_approx,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from tallystar.functions.money import TOTAL_TYPE, total
from tallystar.operators.star import LineSource
from tallystar.runtime import stage

# For normal noise: the interquartile range in standard deviations, and the variance ratio of the median to the mean.
_QUARTILE_SPAN, _MEDIAN_VARIANCE = 1.349, 1.571
_VARIANCE_EPSILON = 1e-9


def forecast_revenue(
    source: LineSource, year: int = 2014, by: str = "market"
) -> DataFrame:
    """Return actual, prior-year and ``forecast`` revenue for each month of ``year``, per group with earlier lines.

    The forecast uses only lines ordered before ``year``. It falls back to prior-year revenue if null or not finite.
    """
    monthly = stage(
        source.subtotals([by, "order_date"], sales=col("sales"))
        .dropna()
        .groupBy(
            col(by).alias("group"), year - F.year("order_date"), F.month("order_date")
        )
        .agg(total("sales"))
        .toDF("group", "age", "month", "revenue")
    )
    prior_years = monthly.where("age > 0")
    months = (
        prior_years.select("group")
        .distinct()
        .withColumn("month", explode(sequence(lit(1), lit(12))))
    )
    actual = monthly.groupBy("group", "month").agg(
        total(when(col("age") == 0, col("revenue"))).alias("revenue"),
        total(when(col("age") == 1, col("revenue"))).alias("prior_revenue"),
    )
    joined = _predict(months, _build_history(prior_years.where("revenue > 0"))).join(
        actual, ["group", "month"], "left"
    )
    return joined.select(
        col("group").alias(by),
        make_date(lit(year), "month", lit(1)).alias("month_start"),
        *(
            zeroifnull(name).cast(TOTAL_TYPE).alias(name)
            for name in ("revenue", "prior_revenue")
        ),
        expr(
            "IF(forecast < double('inf'), forecast, double(zeroifnull(prior_revenue))) AS forecast"
        ),
    )


def _build_history(prior_years: DataFrame) -> DataFrame:
    """Return each month's ``log_revenue`` and its lag in years and months, counting only periods with sales."""
    periods = sorted(
        (age, -month)
        for age, month in prior_years.select("age", "month").distinct().collect()
    )
    years = lit(sorted({age for age, _ in periods})).cast("array<int>")
    months = lit([12 * age + month_offset for age, month_offset in periods]).cast(
        "array<int>"
    )
    return prior_years.select(
        "group",
        "month",
        log("revenue").alias("log_revenue"),
        array_position(years, col("age")).alias("years_back"),
        array_position(months, expr("12 * age - month")).alias("months_back"),
    )


def _estimate_trends(history: DataFrame) -> DataFrame:
    """Estimate each group's annual log ``growth`` and ``noise`` (the variance of monthly log revenue).

    The between-group variance of growth rates follows DerSimonian and Laird, "Meta-Analysis in Clinical Trials".
    """
    window = Window.partitionBy("group", "month").orderBy("years_back")
    slopes = [
        (col("log_revenue") - lead("log_revenue", gap).over(window))
        / (lead("years_back", gap).over(window) - col("years_back"))
        for gap in (1, 2)
    ]
    slopes_df = history.select("group", array(*slopes).alias("steps")).select(
        "group", explode("steps").alias("step")
    )
    variance = (
        (percentile("step", 0.75) - percentile("step", 0.25)) / _QUARTILE_SPAN
    ) ** 2
    aggregates = (
        median("step").alias("rate"),
        variance.alias("scatter"),
        count("step").alias("steps"),
    )
    stats = stage(slopes_df.groupBy("group").agg(*aggregates))

    # Add two pseudo-observations at the median variance, or a group with a single slope would appear noise-free.
    prior_var = stats.agg(zeroifnull(percentile_approx("scatter", 0.5))).first()[0]
    stats = stats.withColumn(
        "noise",
        (zeroifnull("scatter") * col("steps") + 2 * prior_var) / (col("steps") + 2),
    )
    weight = col("steps") / (_MEDIAN_VARIANCE * col("noise") + _VARIANCE_EPSILON)
    rate = zeroifnull("rate")
    mean = try_divide(F.sum(weight * rate), F.sum(weight))
    excess = F.sum(weight * rate**2) - mean * F.sum(weight * rate) - (count("rate") - 1)
    between_var_expr = greatest(
        try_divide(excess, F.sum(weight) - try_divide(F.sum(weight**2), F.sum(weight))),
        lit(0),
    )
    pooled_rate, between_var = stats.agg(zeroifnull(mean), between_var_expr).first()
    reliability = between_var * weight / (between_var * weight + 1)
    return stats.select(
        "group",
        (pooled_rate + reliability * (rate - pooled_rate)).alias("growth"),
        "noise",
    )


def _predict(months: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the ``forecast`` for each ``(group, month)``. Each window partition holds at most one group's months."""
    window = Window.partitionBy("group")
    projected = history.join(_estimate_trends(history), "group").withColumn(
        "grown", expr("log_revenue + growth * years_back")
    )
    projected = stage(projected.withColumn("usual", median("grown").over(window)))
    lift = log(try_divide(F.sum(exp("grown")), F.sum(exp("usual"))))
    yearly_lift = projected.groupBy("month", "years_back").agg(lift.alias("lift"))
    pooled_lift = dict(yearly_lift.groupBy("month").agg(median("lift")).collect())
    seasonality = lit([pooled_lift.get(month) or 0.0 for month in range(1, 13)])[
        col("month") - 1
    ]

    adjusted = projected.withColumn("adjusted", col("grown") - seasonality)
    # Scale the level by the share of months with sales, assuming intermittent demand stays intermittent.
    level = median("adjusted") + log(count("*") / F.max("months_back"))
    levels = adjusted.groupBy("group").agg(level.alias("level"))
    residuals = adjusted.withColumn(
        "residue", col("adjusted") - median("adjusted").over(window)
    )
    sampling_var = _MEDIAN_VARIANCE * F.max("noise") / count("*")
    group_effects = residuals.groupBy("group", "month").agg(
        median("residue").alias("residue"), sampling_var.alias("chance")
    )
    reliability = greatest(
        1 - try_divide("chance", median(col("residue") ** 2).over(window)), lit(0)
    )
    group_effects = group_effects.select(
        "group", "month", (reliability * col("residue")).alias("own_season")
    )

    joined = months.join(levels, "group", "left").join(
        group_effects, ["group", "month"], "left"
    )
    return joined.select(
        "group",
        "month",
        exp(col("level") + seasonality + zeroifnull("own_season")).alias("forecast"),
    )
