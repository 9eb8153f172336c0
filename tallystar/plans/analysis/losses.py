"""Root cause analysis of losses: break an anomalous metric down into its drivers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    col,
    count,
    covar_pop,
    desc,
    get,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from tallystar.functions.money import TOTAL_TYPE, ratio, total
from tallystar.operators.frames import union_all
from tallystar.retail import MONEY
from tallystar.runtime import checkpoint

DRILL_ATTRIBUTES = (
    "country",
    "discount",
    "market",
    "order_priority",
    "segment",
    "ship_mode",
)

# A fit is reported only with at least MIN_LINES_TO_FIT lines and squared predictor correlation below MAX_COLLINEARITY.
MIN_LINES_TO_FIT = 10
MAX_COLLINEARITY = 0.9999


def compare_to_overall(
    lines: DataFrame,
    group_col: str,
    driver_cols: Sequence[str] = ("discount", "shipping_cost"),
) -> DataFrame:
    """Return each group's profit and mean of each potential loss driver, alongside the means over all lines."""
    partial_aggs = [
        struct(F.sum(name).alias("sum"), count(name).alias("count")).alias(name)
        for name in driver_cols
    ]
    group_stats = checkpoint(
        lines.groupBy(group_col).agg(total("profit").alias("profit"), *partial_aggs)
    )
    overall_means = [
        ratio(F.sum(f"{name}.sum"), F.sum(f"{name}.count")).alias(f"overall_avg_{name}")
        for name in driver_cols
    ]
    return group_stats.withColumn(
        "overall", group_stats.agg(struct(*overall_means)).scalar()
    ).select(
        group_col,
        "profit",
        (col("profit") < 0).eqNullSafe(True).alias("is_loss"),
        *(
            ratio(col(f"{name}.sum"), col(f"{name}.count")).alias(f"avg_{name}")
            for name in driver_cols
        ),
        "overall.*",
    )


def find_discount_ceilings(lines: DataFrame, group_col: str) -> DataFrame:
    """Find the discount cap that maximizes each group's profit, assuming lines above the cap would not have been sold.

    ``best_ceiling`` is the highest such discount. ``profit_gain`` is the added profit, and ``lines_above`` and
    ``revenue_above`` are the lines and revenue forgone. Window partitions hold one row per discount level.
    """
    levels = lines.dropna(subset=[group_col, "discount", "sales", "profit"]).groupBy(
        group_col, "discount"
    )
    levels = levels.agg(
        count("*").alias("lines"),
        total("sales").alias("sales"),
        total("profit").alias("profit"),
    )
    above_cap_window = (
        Window.partitionBy(group_col)
        .orderBy(desc("discount"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cap_impact = struct(
        (-zeroifnull(F.sum("profit").over(above_cap_window)))
        .cast(TOTAL_TYPE)
        .alias("profit_gain"),
        col("discount").alias("best_ceiling"),
        zeroifnull(F.sum("lines").over(above_cap_window)).alias("lines_above"),
        zeroifnull(F.sum("sales").over(above_cap_window))
        .cast(TOTAL_TYPE)
        .alias("revenue_above"),
    )
    groups = levels.withColumn("effect", cap_impact).groupBy(group_col)
    return groups.agg(
        total("profit").alias("profit"), F.max("effect").alias("best")
    ).select(group_col, "profit", "best.*")


def drill_down(
    lines: DataFrame, group_col: str, attributes: Sequence[str] = DRILL_ATTRIBUTES
) -> DataFrame:
    """Drill into each group, filtering at each ``step`` to the attribute value with the largest remaining loss.

    A path ends when no unused attribute has a value with a loss. Ties are broken by attribute order, then by the
    smaller value. The lines are read once and aggregated per combination of values, and each step covers all groups.
    """
    members = array(*(col(name).cast("string") for name in attributes))
    cells = lines.dropna(subset=[group_col, "profit"]).groupBy(group_col, *attributes)
    cells = cells.agg(count("*").alias("line_count"), total("profit").alias("profit"))
    cells = checkpoint(
        cells.select(group_col, members.alias("members"), "line_count", "profit")
    )
    numeric_positions = [
        i
        for i, name in enumerate(attributes)
        if isinstance(lines.schema[name].dataType, NumericType)
    ]

    steps = []
    remaining = cells.withColumn(
        "path", array_repeat(lit(None).cast("string"), len(attributes))
    )
    for step in range(1, len(attributes) + 1):
        largest_loss = checkpoint(
            _find_largest_loss_member(remaining, group_col, numeric_positions)
        )
        attribute = get(lit(list(attributes)), "position").alias("attribute")
        steps.append(
            largest_loss.select(
                group_col,
                lit(step).alias("step"),
                attribute,
                "member",
                "line_count",
                "profit",
            )
        )
        paths = largest_loss.selectExpr(
            group_col,
            "transform(path, (chosen, i) -> IF(i = position, member, chosen)) AS path",
        )
        matches_path = "forall(zip_with(path, members, (chosen, own) -> chosen IS NULL OR chosen <=> own), fits -> fits)"
        remaining = cells.join(paths, group_col).where(matches_path)
    return union_all(steps)


def _find_largest_loss_member(
    cells: DataFrame, group_col: str, numeric_positions: list[int]
) -> DataFrame:
    """Return each group's unused attribute (``position``) and value (``member``) with the largest loss, if any."""
    candidates = (
        cells.select("*", posexplode("members").alias("position", "member"))
        .where("member IS NOT NULL AND path[position] IS NULL")
        .groupBy(group_col, "path", "position", "member")
        .agg(F.sum("line_count").alias("line_count"), total("profit").alias("profit"))
        .where("profit < 0")
    )
    numeric_value = when(
        col("position").isin(numeric_positions), col("member").cast("double")
    )
    sort_key = struct(
        "profit", "position", numeric_value.alias("number"), "member", "line_count"
    )
    return (
        candidates.groupBy(group_col, "path")
        .agg(F.min(sort_key).alias("worst"))
        .select(group_col, "path", "worst.*")
    )


def fit_margin_regression(lines: DataFrame, group_col: str) -> DataFrame:
    """Fit a least-squares regression of line margin on discount and the freight-to-sales ratio for each group.

    The normal equations need only means and covariances, so one aggregation fits every group regardless of size.
    """

    def divide_by_sales(name: str) -> Column:
        # Scale to whole numbers to avoid rounding before the division. Equal ratios then produce identical doubles,
        # so constant columns are detected.
        return ratio(col(name) * 10**MONEY.scale, col("sales") * 10**MONEY.scale)

    valid_lines = lines.where("sales > 0").dropna(
        subset=[group_col, "profit", "discount", "shipping_cost"]
    )
    observations = valid_lines.select(
        group_col,
        divide_by_sales("profit").alias("m"),
        col("discount").cast("double").alias("d"),
        divide_by_sales("shipping_cost").alias("f"),
    )
    var_d, var_f, cov_df, cov_dm, cov_fm, var_m = (
        covar_pop(*pair) for pair in ("dd", "ff", "df", "dm", "fm", "mm")
    )
    varies = {name: F.min(name) < F.max(name) for name in "mdf"}
    can_fit = (
        (count("*") >= MIN_LINES_TO_FIT)
        & varies["d"]
        & varies["f"]
        & (cov_df * cov_df < var_d * var_f * MAX_COLLINEARITY)
    )

    determinant = when(can_fit, var_d * var_f - cov_df * cov_df)
    discount_effect = try_divide(cov_dm * var_f - cov_fm * cov_df, determinant)
    freight_effect = try_divide(cov_fm * var_d - cov_dm * cov_df, determinant)
    return observations.groupBy(group_col).agg(
        count("*").alias("line_count"),
        (avg("m") - discount_effect * avg("d") - freight_effect * avg("f")).alias(
            "intercept"
        ),
        discount_effect.alias("discount_effect"),
        freight_effect.alias("freight_effect"),
        when(
            varies["m"],
            try_divide(discount_effect * cov_dm + freight_effect * cov_fm, var_m),
        ).alias("r_squared"),
    )
