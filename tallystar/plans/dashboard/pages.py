"""Tables backing the dashboard pages. They are built from the star schema only, never the raw table."""

from __future__ import annotations

from itertools import compress, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substring

from tallystar.functions.money import TOTAL_TYPE
from tallystar.operators.calendar import fill_periods
from tallystar.operators.frames import union_with_label
from tallystar.operators.levels import level_columns
from tallystar.operators.star import Star
from tallystar.plans.dashboard.measures import (
    KPI_MEASURES,
    Slicers,
    ensure_total_row,
    evaluate_levels,
)
from tallystar.runtime import checkpoint
from tallystar.sources.store import Snapshot, Store

# Executive page tile -> the attribute that labels its rows.
EXECUTIVE_TILES = {
    "kpi": (),
    "month": ("year_month",),
    "market": ("market",),
    "category": ("category",),
    "sub_category": ("sub_category",),
}

SLICED_ATTRIBUTES = ("year", "region", "segment")


def refresh_executive_page(
    star: Star, store: Store, slicers: Slicers = Slicers()
) -> Snapshot:
    """Overwrite each tile's table from a single scan of the fact table. ``is_loss`` flags rows to display in red."""
    label = coalesce(*level_columns(EXECUTIVE_TILES))
    kpis = evaluate_levels(star, KPI_MEASURES, EXECUTIVE_TILES, slicers)
    kpis = checkpoint(kpis.select("level", label.alias("label"), *KPI_MEASURES))
    tiles = {
        tile: kpis.where(col("level") == tile).drop("level") for tile in EXECUTIVE_TILES
    }
    tiles["kpi"] = ensure_total_row(tiles["kpi"]).withColumn("label", lit("all"))
    is_loss = (col("profit") < 0).eqNullSafe(True)
    return store.publish(
        {tile: df.withColumn("is_loss", is_loss) for tile, df in tiles.items()}
    )


def read_executive_page(snapshot: Snapshot) -> DataFrame:
    """Union all tiles of a published page into one DataFrame."""
    return union_with_label(
        {tile: snapshot.read(tile) for tile in EXECUTIVE_TILES}, "tile"
    )


def build_slicer_cube(star: Star) -> DataFrame:
    """Build a KPI cube over the slicer attributes. The ``by_`` flags mark the attributes each row is grouped by."""
    grouping_sets = {
        "".join(map(str, flags)): list(compress(SLICED_ATTRIBUTES, flags))
        for flags in product((0, 1), repeat=len(SLICED_ATTRIBUTES))
    }
    flag_cols = [
        (substring("level", i, 1) == "1").alias(f"by_{name}")
        for i, name in enumerate(SLICED_ATTRIBUTES, 1)
    ]
    return evaluate_levels(star, KPI_MEASURES, grouping_sets).select(
        *flag_cols, *SLICED_ATTRIBUTES, *KPI_MEASURES
    )


def product_page(star: Star, slicers: Slicers = Slicers()) -> DataFrame:
    """Roll up revenue, profit and margin by category, sub-category and product, with a grand total."""
    levels = {
        "total": [],
        "category": ["category"],
        "sub_category": ["category", "sub_category"],
        "product": ["category", "sub_category", "product_id", "product_name"],
    }
    return evaluate_levels(star, ["revenue", "profit", "margin_pct"], levels, slicers)


def geography_page(star: Star, slicers: Slicers = Slicers()) -> DataFrame:
    """Roll up revenue, orders and customers by market, country and segment. A customer can count in several groups."""
    levels = {
        "total": [],
        "market": ["market"],
        "country": ["market", "country"],
        "segment": ["market", "country", "segment"],
    }
    return evaluate_levels(
        star,
        ["revenue", "order_count", "customer_count", "avg_order_value"],
        levels,
        slicers,
    )


def shipping_backlog(star: Star) -> DataFrame:
    """Compute lines ordered, lines shipped and the end-of-day backlog per ship mode and day.

    A line opens on its order date and closes on its ship date, so the backlog is a running sum. This avoids exploding
    each line into one row per open day. Lines with a ship date before their order date are excluded.
    """
    valid_star = star.where(col("ship_date_key") >= col("order_date_key"))
    lines = valid_star.lines("ship_mode", "order_date", "ship_date", "sales")
    events = "stack(2, order_date, 1, 0, sales, ship_date, 0, 1, -sales) AS (calendar_date, ordered, shipped, opened)"
    daily = (
        lines.selectExpr("ship_mode", events)
        .groupBy("ship_mode", "calendar_date")
        .agg(*(F.sum(name).alias(name) for name in ("ordered", "shipped", "opened")))
    )
    running_window = Window.partitionBy("ship_mode").orderBy("calendar_date")
    return fill_periods(daily, ["ship_mode"], "calendar_date", "day").select(
        "ship_mode",
        "calendar_date",
        col("ordered").alias("lines_ordered"),
        col("shipped").alias("lines_shipped"),
        F.sum(col("ordered") - col("shipped")).over(running_window).alias("open_lines"),
        F.sum("opened").over(running_window).cast(TOTAL_TYPE).alias("open_revenue"),
    )
