"""Change feed monitoring: daily load checks and alerts for orders with conflicting messages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallystar.functions.nulls import any_null
from tallystar.plans.quality.diagnostics import ORDER_ATTRIBUTES
from tallystar.retail import RETAIL
from tallystar.runtime import stage
from tallystar.sources.store import Draft, Store
from tallystar.streaming.runner import (
    create_missing_tables,
    deduplicate_stream,
    publish_batches,
    table_like,
)

DAILY_CHECKS = "daily_checks"
ORDER_ALERTS = "order_alerts"


def check_feed_daily(
    feed: DataFrame,
    store: Store,
    late_after: timedelta = timedelta(hours=1),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain metrics per change date: volume, redeliveries, late messages, missing dates and order date range."""
    deliveries = feed.select(
        "message_id", "changed_at", "received_at", "is_cancelled", *RETAIL.date_keys
    )
    messages = deduplicate_stream(deliveries, ["message_id"])
    # Union raw deliveries with deduplicated messages so that one aggregation can count both.
    tagged_df = deliveries.withColumn("is_message", lit(False)).union(
        messages.withColumn("is_message", lit(True))
    )
    is_message = col("is_message")
    is_order_line = is_message & ~col("is_cancelled")
    daily_metrics = tagged_df.groupBy(
        col("changed_at").cast("date").alias("change_day")
    ).agg(
        count_if(~is_message).alias("deliveries"),
        count_if(is_message).alias("messages"),
        count_if(is_message & col("is_cancelled")).alias("cancellations"),
        count_if(
            is_message & (col("received_at") - col("changed_at") > late_after)
        ).alias("late_messages"),
        count_if(is_order_line & any_null(RETAIL.date_keys)).alias("missing_dates"),
        F.min(when(is_order_line, col("order_date"))).alias("first_date"),
        F.max(when(is_order_line, col("order_date"))).alias("last_date"),
    )
    create_missing_tables(store, [table_like(DAILY_CHECKS, daily_metrics)])
    return publish_batches(
        daily_metrics,
        store,
        lambda batch, draft: draft.write(DAILY_CHECKS, batch),
        "complete",
        every,
    )


def alert_on_order_conflicts(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain one alert per order whose messages have ever conflicted on date, customer or ship mode.

    State rows stay fixed in size: there is one per distinct attribute value of an order, plus three counters per order.
    Each batch upserts only new or changed alerts.
    """
    lines = feed.where("NOT is_cancelled AND order_id IS NOT NULL")
    attrs_df = lines.select(
        "order_id",
        *(col(c).cast("string").alias(name) for name, c in ORDER_ATTRIBUTES.items()),
    )
    distinct_values = deduplicate_stream(
        attrs_df.unpivot(["order_id"], None, "attribute", "value").dropna()
    )
    counts = [
        count_if(col("attribute") == name).alias(name) for name in ORDER_ATTRIBUTES
    ]
    alerts = (
        distinct_values.groupBy("order_id")
        .agg(*counts)
        .where(greatest(*ORDER_ATTRIBUTES) > 1)
    )

    def apply_batch(batch: DataFrame, draft: Draft) -> None:
        updated_alerts = stage(batch)
        if not updated_alerts.isEmpty():
            draft.patch(ORDER_ALERTS, "order_id", updated_alerts)

    create_missing_tables(store, [table_like(ORDER_ALERTS, alerts)])
    return publish_batches(alerts, store, apply_batch, "update", every)
