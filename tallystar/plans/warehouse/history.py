"""Slowly changing dimension (SCD Type 2) history: attribute changes become versions, not natural key conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tallystar.operators.frames import union_all
from tallystar.operators.ordering import add_window_columns
from tallystar.plans.warehouse.feed import RECENCY_COLUMNS
from tallystar.schema import Table


def build_scd2_history(members: DataFrame, feed: DataFrame, table: Table) -> DataFrame:
    """Return one row per key and ``version_no``, valid from ``valid_from`` up to ``valid_to``.

    Each key's history is its published row (null ``valid_from``) followed by its feed messages. A new version starts
    whenever the attributes change, even if they revert to earlier values. Cancellations and messages with a null in
    any of the dimension's columns are ignored.
    """
    key = table.primary_key
    messages = (
        feed.where("NOT is_cancelled")
        .select(*table.columns, *RECENCY_COLUMNS)
        .dropna()
        .distinct()
    )
    states = union_all([messages, members], fill_missing=True).withColumn(
        "state", struct(*table.attributes)
    )
    # The published row has a null changed_at, which sorts first.
    changes = add_window_columns(
        states, [key], RECENCY_COLUMNS, previous={"before": "state"}
    ).where("NOT (state <=> before)")
    versions = add_window_columns(
        changes.drop("state", "before"),
        [key],
        RECENCY_COLUMNS,
        number="version_no",
        following={"valid_to": "changed_at"},
    )
    return versions.select(
        key,
        col("version_no").cast("int"),
        *table.attributes,
        col("changed_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )
