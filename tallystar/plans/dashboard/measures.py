"""Named measures, evaluated on the star schema at any grain and with any slicer filters.

Ratios and distinct counts are non-additive, so they are recomputed at every level. Fact rows with no matching
dimension row are included with a null attribute, unless a slicer filters on that attribute.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zeroifnull

from tallystar.functions.dates import CALENDAR_ATTRIBUTES
from tallystar.functions.money import TOTAL_TYPE, percent, ratio, total
from tallystar.operators.levels import Levels, level_columns, aggregate_by_level
from tallystar.operators.star import Star

# Measure name -> source fact column (sums, distinct counts) or (function, numerator, denominator) for ratios.
SUMS = {"revenue": "sales", "profit": "profit"}
DISTINCT_COUNTS = {"order_count": "order_id", "customer_count": "customer_id"}
RATIOS = {
    "margin_pct": (percent, "profit", "revenue"),
    "avg_order_value": (ratio, "revenue", "order_count"),
}

KPI_MEASURES = ("revenue", "profit", "margin_pct", "order_count", "avg_order_value")

DateRole = Literal["order_date", "ship_date"]


@dataclass(frozen=True)
class Slicers:
    """Dashboard filter values. ``None`` disables a slicer; an active slicer always excludes nulls."""

    years: Collection[int] | None = None
    regions: Collection[str] | None = None
    segments: Collection[str] | None = None

    def apply(self, star: Star, date_role: DateRole = "order_date") -> Star:
        if self.years is not None:
            star = star.in_years(date_role, self.years)
        for attribute, values in (("region", self.regions), ("segment", self.segments)):
            if values is not None:
                star = star.sliced(attribute, values)
        return star


def evaluate_measures(
    star: Star,
    measures: Sequence[str],
    group_cols: Sequence[str] = (),
    slicers: Slicers = Slicers(),
    date_role: DateRole = "order_date",
) -> DataFrame:
    """Evaluate measures grouped by dimension or calendar attributes. Without ``group_cols``, return exactly one row.

    ``date_role`` selects the date used for the calendar attributes and the year slicer.
    """
    result = evaluate_levels(
        star, measures, {"all": group_cols}, slicers, date_role
    ).drop("level")
    return result if group_cols else ensure_total_row(result)


def ensure_total_row(grand_total: DataFrame) -> DataFrame:
    """Return one grand total row. If the input is empty, counts are 0 and other measures are null."""
    total_df = grand_total.agg(
        *(F.max(name).alias(name) for name in grand_total.columns)
    )
    return total_df.withColumns(
        {name: zeroifnull(name) for name in total_df.columns if name in DISTINCT_COUNTS}
    )


def evaluate_levels(
    star: Star,
    measures: Sequence[str],
    levels: Levels,
    slicers: Slicers = Slicers(),
    date_role: DateRole = "order_date",
) -> DataFrame:
    """Evaluate measures at several named aggregation levels at once, identified by the ``level`` column."""
    if unknown := set(measures) - {*SUMS, *DISTINCT_COUNTS, *RATIOS}:
        raise ValueError(f"Unknown measures: {', '.join(sorted(unknown))}")
    base_measures = {
        base
        for name in measures
        for base in (RATIOS[name][1:] if name in RATIOS else [name])
    }
    sums = {name: col(column) for name, column in SUMS.items() if name in base_measures}
    distinct = {
        name: column
        for name, column in DISTINCT_COUNTS.items()
        if name in base_measures
    }

    group_cols = level_columns(levels)
    calendar = {
        name: CALENDAR_ATTRIBUTES[name](col(date_role))
        for name in group_cols
        if name in CALENDAR_ATTRIBUTES
    }
    columns = dict.fromkeys(
        date_role if name in calendar else name
        for name in (*group_cols, *distinct.values())
    )
    df = (
        slicers.apply(star.with_unmatched(), date_role)
        .subtotals(list(columns), **sums)
        .withColumns(calendar)
    )
    return aggregate_by_level(df, levels, list(sums), distinct).select(
        "level", *group_cols, *map(_cast_measure, measures)
    )


def year_over_year(
    star: Star,
    group_cols: Sequence[str],
    period: Literal["year", "month_start"] = "year",
    slicers: Slicers = Slicers(),
) -> DataFrame:
    """Return ``revenue``, ``prior_revenue`` for the same period a year earlier, and the growth rate ``yoy_pct``.

    The year slicer does not filter out prior-year revenue: a selected year includes every period with either value.
    Without a year slicer, only periods with sales are returned. If the prior year has no sales, the comparison never
    falls back to an earlier year.
    """
    years = slicers.years
    scan_years = (
        None if years is None else sorted({*years, *(year - 1 for year in years)})
    )
    revenue = evaluate_measures(
        star, ["revenue"], [*group_cols, period], replace(slicers, years=scan_years)
    ).dropna(subset=[period])

    # Emit each value twice: as revenue for its own period and as prior revenue for the same period a year later.
    next_year, year = (
        ("year + 1", col(period))
        if period == "year"
        else (f"add_months({period}, 12)", F.year(period))
    )
    stack_expr = f"stack(2, {period}, revenue, NULL, {next_year}, NULL, revenue) AS ({period}, revenue, prior_revenue)"
    yoy_df = revenue.select(*group_cols, expr(stack_expr)).groupBy(*group_cols, period)
    yoy_df = yoy_df.agg(
        total("revenue").alias("revenue"), total("prior_revenue").alias("prior_revenue")
    )
    filtered = (
        yoy_df.dropna(subset=["revenue"])
        if years is None
        else yoy_df.where(year.isin(list(years)))
    )
    return filtered.withColumn(
        "yoy_pct", percent(col("revenue") - col("prior_revenue"), col("prior_revenue"))
    )


def _cast_measure(name: str) -> Column:
    if name in RATIOS:
        divide, numerator, denominator = RATIOS[name]
        return divide(col(numerator), col(denominator)).alias(name)
    return col(name).cast(TOTAL_TYPE) if name in SUMS else col(name)
