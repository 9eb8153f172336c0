"""Detect margin outliers within peer groups, as starting points for root cause analysis of losses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallystar.functions.money import TOTAL_TYPE, rounded_ratio, total
from tallystar.operators.frames import union_with_label
from tallystar.operators.joins import lookup_join
from tallystar.operators.ordering import median_per_group
from tallystar.operators.star import LineSource
from tallystar.runtime import stage

# Maps each dimension to its (peer group column, member column).
PEER_GROUPS = {
    "product": ("sub_category", "product_id"),
    "customer": ("segment", "customer_id"),
    "location": ("market", "country"),
}
_PEER_GROUP_KEYS = ["dimension", "peer_group"]


def find_margin_outliers(source: LineSource, mad_threshold: int = 5) -> DataFrame:
    """Return the dimension members whose margin is more than ``mad_threshold`` MADs from their peer group's median.

    The median absolute deviation (MAD), reported as ``spread``, is robust to the outliers themselves. Members without
    positive revenue have no margin, and a group with a MAD of zero has no outliers.
    """

    def aggregate_members(group_col: str, member_col: str) -> DataFrame:
        subtotals = source.subtotals(
            [group_col, member_col], sales=col("sales"), profit=col("profit")
        )
        totals = subtotals.groupBy(group_col, member_col).agg(
            total("sales"), total("profit")
        )
        return totals.toDF("peer_group", "member", "revenue", "profit").where(
            "revenue > 0"
        )

    members = union_with_label(
        {
            dimension: aggregate_members(*columns)
            for dimension, columns in PEER_GROUPS.items()
        },
        "dimension",
    )
    margins = stage(
        members.withColumn(
            "margin_pct", rounded_ratio(100 * col("profit"), col("revenue"), 2)
        )
    )
    medians = stage(
        median_per_group(margins, _PEER_GROUP_KEYS, "margin_pct").toDF(
            *_PEER_GROUP_KEYS, "peer_count", "median_pct"
        )
    )
    deviations = lookup_join(margins, medians, _PEER_GROUP_KEYS, "inner").withColumn(
        "distance", expr("abs(margin_pct - median_pct)")
    )
    group_mads = stage(
        median_per_group(deviations, _PEER_GROUP_KEYS, "distance").select(
            *_PEER_GROUP_KEYS, col("median").alias("spread")
        )
    )
    with_mad = lookup_join(
        deviations, group_mads.where("spread > 0"), _PEER_GROUP_KEYS, "inner"
    )
    outliers = with_mad.where(col("distance") > mad_threshold * col("spread"))
    return outliers.select(
        *margins.columns,
        "peer_count",
        *(col(name).cast(TOTAL_TYPE) for name in ("median_pct", "spread")),
    )
