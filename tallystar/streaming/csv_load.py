"""Exactly-once streaming ingestion of CSV files, with a ledger of load results per file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType

from tallystar.functions.money import TOTAL_TYPE, total
from tallystar.plans.ingest.headers import CsvFormat
from tallystar.plans.ingest.load import REJECTED_LINES, append_lines
from tallystar.retail import ORDER_LINES
from tallystar.schema import Field, Table, text
from tallystar.sources.csv_files import (
    find_hidden_files,
    is_header,
    number_lines,
    stream_csv_folder,
    union_headers,
    union_hidden_files,
)
from tallystar.sources.store import Draft, Store
from tallystar.streaming.runner import create_missing_tables, publish_batches

LEDGER = Table(
    "file_ledger",
    (
        text("file_name"),
        Field("loaded_lines", LongType()),
        Field("rejected_lines", LongType()),
        Field("revenue", TOTAL_TYPE),
        Field("first_date", DateType()),
        Field("last_date", DateType()),
    ),
)
_TABLES = (ORDER_LINES, REJECTED_LINES, LEDGER)


def watch_csv_folder(
    folder: str,
    store: Store,
    every: str | None = None,
    csv_format: CsvFormat = CsvFormat(),
    encoding: str = "UTF-8",
) -> StreamingQuery:
    """Load CSV files from a folder and its subfolders as they arrive.

    Hidden files, which Spark cannot read, are reported once each: at query start or in the next batch after arrival.
    """

    def find_unreported_files(draft: Draft) -> DataFrame:
        return find_hidden_files(store.spark, folder).join(
            draft.read(LEDGER.name), "file_name", "left_anti"
        )

    def apply_batch(batch: DataFrame, draft: Draft) -> None:
        _load_batch(
            draft,
            union_hidden_files(number_lines(batch), find_unreported_files(draft)),
            csv_format,
        )

    create_missing_tables(store, _TABLES)
    draft = store.revise()
    if not find_unreported_files(draft).isEmpty():
        _load_batch(draft, find_unreported_files(draft), csv_format)
        draft.publish()
    return publish_batches(
        stream_csv_folder(store.spark, folder, encoding),
        store,
        apply_batch,
        every=every,
    )


def load_line_stream(
    lines: DataFrame,
    headers: DataFrame,
    store: Store,
    every: str | None = None,
    csv_format: CsvFormat = CsvFormat(),
) -> StreamingQuery:
    """Load a stream of already numbered lines. ``headers`` are passed separately so that a file can span batches."""

    def apply_batch(batch: DataFrame, draft: Draft) -> None:
        written_df = append_lines(
            draft, union_headers(headers, batch), ORDER_LINES, csv_format
        )
        draft.append(LEDGER.name, _build_ledger_entries(batch, written_df))

    create_missing_tables(store, _TABLES)
    return publish_batches(lines, store, apply_batch, every=every)


def aggregate_ledger_by_file(store: Store) -> DataFrame:
    """Aggregate the ledger across batches to one row per file."""
    counts = [F.sum(name).alias(name) for name in ("loaded_lines", "rejected_lines")]
    date_range = F.min("first_date").alias("first_date"), F.max("last_date").alias(
        "last_date"
    )
    return (
        store.read(LEDGER.name)
        .groupBy("file_name")
        .agg(*counts, total("revenue").alias("revenue"), *date_range)
    )


def _load_batch(draft: Draft, lines: DataFrame, csv_format: CsvFormat) -> None:
    draft.append(
        LEDGER.name,
        _build_ledger_entries(
            lines, append_lines(draft, lines, ORDER_LINES, csv_format)
        ),
    )


def _build_ledger_entries(lines: DataFrame, written_df: DataFrame) -> DataFrame:
    is_loaded = col("reason").isNull()
    file_stats = written_df.groupBy("file_name").agg(
        count_if(is_loaded).alias("loaded_lines"),
        count_if(~is_loaded).alias("rejected_lines"),
        total(when(is_loaded, col("sales"))).alias("revenue"),
        F.min(when(is_loaded, col("order_date"))).alias("first_date"),
        F.max(when(is_loaded, col("order_date"))).alias("last_date"),
    )
    files = lines.where(is_header(lines)).select("file_name")
    return files.join(file_stats, "file_name", "full").fillna(
        0, ["loaded_lines", "rejected_lines"]
    )
