"""Exactly-once streaming writes to a store.

Each batch's tables are published atomically with its batch id. After a restart, Spark replays the last batch: if that
id is already published the replay is a no-op, and otherwise the first attempt was never visible to readers.

These jobs set no watermark, because late messages must not be dropped. Their state therefore grows with the feed, and
is kept on disk in RocksDB unless the session configures its own state store provider.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from tallystar.runtime import temporary_stages
from tallystar.schema import Field, Table
from tallystar.sources.files import Files
from tallystar.sources.store import Draft, Store

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A key's rows in one batch are partially deduplicated across up to this many tasks before the final pass.
NUM_SALT_BUCKETS = 64


def table_like(name: str, df: DataFrame) -> Table:
    """Build a table definition from the schema of ``df``."""
    return Table(name, tuple(Field(field.name, field.dataType) for field in df.schema))


def create_missing_tables(store: Store, tables: Iterable[Table]) -> None:
    """Publish empty tables for those that do not exist, so that readers need not wait for the first batch."""
    draft = store.revise()
    missing = [table for table in tables if table.name not in draft.tables]
    for table in missing:
        draft.create(table)
    if missing:
        draft.publish()


def publish_batches(
    stream: DataFrame,
    store: Store,
    apply_batch: Callable[[DataFrame, Draft], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a query that applies each micro-batch to a draft of the store and publishes it.

    The query stops after processing all available data, unless ``every`` sets a trigger interval such as
    ``"1 minute"``. The checkpoint is kept inside the store so that both are moved or deleted together.
    """
    checkpoint = f"{store.root}/_checkpoint"
    if "batch_id" in store.current().notes and not Files(store.spark, checkpoint).names(
        "offsets"
    ):
        raise FileNotFoundError(
            f"{checkpoint} is gone; without it, new batches would be taken for replays and skipped"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        draft = store.revise()
        if batch_id <= draft.notes.get("batch_id", -1):
            # Stateful operators commit only when their output is consumed.
            batch.write.format("noop").mode("append").save()
            return
        with temporary_stages():
            apply_batch(batch, draft)
        draft.tidy()
        draft.publish(batch_id=batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _temporary_conf_defaults(stream.sparkSession, STATE_SETTINGS):
        return writer.start(checkpointLocation=checkpoint)


def deduplicate_stream(
    stream: DataFrame, key_cols: list[str] | None = None
) -> DataFrame:
    """Deduplicate a stream, however late duplicates arrive. Pass ``key_cols`` to keep keys, not full rows, in state.

    Streaming deduplication shuffles all rows for a key to one task, and Spark does not allow chained aggregations
    without a watermark. A salted pass therefore runs first, so that a hot key cannot overload that task.
    """
    key_cols = key_cols or stream.columns
    salted_df = stream.withColumn("_salt", spark_partition_id() % NUM_SALT_BUCKETS)
    return (
        salted_df.dropDuplicates([*key_cols, "_salt"])
        .drop("_salt")
        .dropDuplicates(key_cols)
    )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings that are unset in the session, so that a query can copy them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
