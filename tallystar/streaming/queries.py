"""Entry points that run a streaming job over all available input in a data folder and return the result."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.retail import LINE_FEED
from tallystar.runtime import stage
from tallystar.sources.csv_files import EXPORT_LINES
from tallystar.sources.store import Store
from tallystar.sources.tables import (
    read_with_declared_schema,
    read_mart,
    stream_with_declared_schema,
    table_path,
)
from tallystar.streaming import csv_load, lookup, monitors, revenue


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_with_declared_schema(
        spark, table_path(data_dir, LINE_FEED.name), LINE_FEED
    )


def stream_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported files as a stream and return the ledger."""
    store = Store.scratch(spark, "raw")
    # A CSV file's lines may span several Parquet files, so they can arrive in a different batch from its header.
    headers = stage(
        read_with_declared_schema(spark, data_dir, EXPORT_LINES).where("line_no = 1")
    )
    lines = stream_with_declared_schema(
        spark, table_path(data_dir, EXPORT_LINES.name), EXPORT_LINES
    )
    csv_load.load_line_stream(lines, headers, store).awaitTermination()
    return csv_load.aggregate_ledger_by_file(store)


def stream_fact_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the feed to the mart's dimensions and return the keys of resolved and unresolved messages."""
    store = Store.scratch(spark, "lookups")
    lookup.resolve_dimension_keys(
        _read_feed_stream(spark, data_dir), read_mart(spark, data_dir), store
    ).awaitTermination()
    snapshot = store.current()
    messages = snapshot.read(lookup.RESOLVED.name).union(
        snapshot.read(lookup.UNRESOLVED.name)
    )
    return messages.select(
        "message_id", "row_id", *lookup.KEYS, "customer_known", "resolved"
    )


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed to the mart's monthly revenue and profit."""
    store = Store.scratch(spark, "monthly-revenue")
    revenue.maintain_monthly_revenue(
        _read_feed_stream(spark, data_dir), read_mart(spark, data_dir), store
    ).awaitTermination()
    return store.read(revenue.MONTHLY_REVENUE)


def stream_load_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load checks on the feed."""
    store = Store.scratch(spark, "feed-checks")
    monitors.check_feed_daily(
        _read_feed_stream(spark, data_dir), store
    ).awaitTermination()
    return store.read(monitors.DAILY_CHECKS)


def stream_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each order with conflicting messages."""
    store = Store.scratch(spark, "order-alerts")
    monitors.alert_on_order_conflicts(
        _read_feed_stream(spark, data_dir), store
    ).awaitTermination()
    return store.read(monitors.ORDER_ALERTS)
