"""Test that streaming queries produce correct results regardless of batching, arrival order and restarts."""

import os
import random
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallystar.plans.ingest import sql as ingest_sql
from tallystar.plans.ingest.load import REJECTED_LINES
from tallystar.plans.sql import IS_COMPLETE
from tallystar.plans.warehouse.feed import QUARANTINED_MESSAGES
from tallystar.retail import LINE_FEED, ORDER_LINES
from tallystar.sources import store as stores
from tallystar.sources.csv_files import EXPORT_LINES
from tallystar.sources.store import Draft
from tallystar.sources.tables import read_mart, stream_with_declared_schema
from tallystar.streaming import csv_load, lookup, monitors, queries, revenue, sql
from tests.duck import assert_matches
from tests.made_up import (
    HEADER,
    generate_edge_case_tables,
    csv_line,
    make_df,
    message,
    make_numbered_lines,
    write_csv_files,
    write_data_folder,
    write_table,
)
from tests.settings import configured

REFERENCE_SQL = {
    queries.stream_csv_load: sql.FILE_LEDGER,
    queries.stream_fact_lookup: sql.MESSAGE_KEYS,
    queries.stream_monthly_revenue: sql.CURRENT_MONTHS,
    queries.stream_load_checks: sql.DAILY_CHECKS,
    queries.stream_order_conflicts: sql.ORDER_ALERTS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches(query(spark, sample_dir), sample_dir, REFERENCE_SQL[query])


@pytest.fixture
def run_with_stops(spark, monkeypatch):
    """Run three batches, injecting failures just before publishing the first and just after publishing the second."""
    publish = Draft.publish

    def make_failing_publish(batch_id: int, after_publishing: bool):
        def publish_or_fail(draft, **metadata):
            if metadata.get("batch_id") != batch_id:
                return publish(draft, **metadata)
            if after_publishing:
                publish(draft, **metadata)
            raise RuntimeError("forced stop")

        return publish_or_fail

    def run(write_batch, start_query):
        with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
            for batch_id in (0, 1):
                write_batch(batch_id)
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="forced stop"
                ):
                    patch.setattr(
                        Draft,
                        "publish",
                        make_failing_publish(batch_id, after_publishing=batch_id == 1),
                    )
                    start_query().awaitTermination()
            write_batch(2)
            start_query().awaitTermination()

    return run


@pytest.fixture
def feed_with_stops(spark, tmp_path, run_with_stops):
    """Run a job on the edge-case feed, shuffled so that duplicates and stale updates arrive in later batches."""
    messages = generate_edge_case_tables()["line_feed"]
    feed_dir = tmp_path / "feed"
    random.Random(6).shuffle(messages)
    return lambda job: run_with_stops(
        lambda batch_id: write_table(
            feed_dir / f"{batch_id}.parquet", messages[batch_id::3], LINE_FEED
        ),
        lambda: job(stream_with_declared_schema(spark, str(feed_dir), LINE_FEED)),
    )


def test_csv_files_are_loaded_exactly_once(spark, store, tmp_path, run_with_stops):
    rows = [
        row
        for row in generate_edge_case_tables()["export_lines"]
        if row["file_name"] != "no_header.csv"
    ]
    names = sorted({row["file_name"] for row in rows})
    landing_dir = tmp_path / "landing"
    run_with_stops(
        lambda batch_id: write_csv_files(
            landing_dir, [row for row in rows if row["file_name"] in names[batch_id::3]]
        ),
        lambda: csv_load.watch_csv_folder(str(landing_dir), store),
    )
    data_dir = write_data_folder(tmp_path / "data", export_lines=rows)
    assert_matches(store.read(csv_load.LEDGER.name), data_dir, sql.FILE_LEDGER)
    assert_matches(store.read(ORDER_LINES.name), data_dir, ingest_sql.LOADED_LINES)
    assert_matches(store.read(REJECTED_LINES.name), data_dir, ingest_sql.REJECTED_LINES)


def test_late_file_with_old_modification_time_is_loaded(spark, store, tmp_path):
    for name, mtime in (("new.csv", time.time()), ("old.csv", 86400)):
        landing_dir = write_csv_files(
            tmp_path / "landing", make_numbered_lines({name: [HEADER, csv_line(1)]})
        )
        os.utime(Path(landing_dir, name), (mtime, mtime))
        csv_load.watch_csv_folder(landing_dir, store).awaitTermination()
    assert store.read(ORDER_LINES.name).count() == 2


def test_restart_fails_when_store_checkpoint_is_missing(spark, store, tmp_path):
    store.revise().publish(batch_id=3)
    with pytest.raises(FileNotFoundError, match="_checkpoint"):
        csv_load.watch_csv_folder(str(tmp_path), store)


def test_each_message_is_written_once_as_resolved_or_unresolved(
    spark, store, awkward_dir, feed_with_stops
):
    feed_with_stops(
        lambda feed: lookup.resolve_dimension_keys(
            feed, read_mart(spark, awkward_dir), store
        )
    )
    for table, resolved in ((lookup.RESOLVED, True), (lookup.UNRESOLVED, False)):
        keys_df = store.read(table.name).select(
            "message_id", "row_id", *lookup.KEYS, "customer_known", "resolved"
        )
        assert not keys_df.isEmpty()
        assert_matches(
            keys_df,
            awkward_dir,
            f"SELECT * FROM ({sql.MESSAGE_KEYS}) WHERE resolved = {resolved}",
        )


def test_monthly_revenue_reflects_latest_state_of_each_line(
    spark, store, awkward_dir, feed_with_stops
):
    feed_with_stops(
        lambda feed: revenue.maintain_monthly_revenue(
            feed, read_mart(spark, awkward_dir), store
        )
    )
    assert_matches(store.read(revenue.MONTHLY_REVENUE), awkward_dir, sql.CURRENT_MONTHS)
    incomplete_sql = f"SELECT DISTINCT * FROM line_feed WHERE NOT is_cancelled AND NOT ({IS_COMPLETE})"
    assert_matches(store.read(QUARANTINED_MESSAGES.name), awkward_dir, incomplete_sql)


def test_daily_checks_count_late_duplicates_as_deliveries_only(
    store, awkward_dir, feed_with_stops
):
    feed_with_stops(lambda feed: monitors.check_feed_daily(feed, store))
    assert_matches(store.read(monitors.DAILY_CHECKS), awkward_dir, sql.DAILY_CHECKS)
    assert (
        "RocksDBStateStoreProvider"
        in Path(store.root, "_checkpoint", "offsets", "0").read_text()
    )


def test_alerts_are_raised_and_updated_across_batches(
    store, awkward_dir, feed_with_stops, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_FOLDERS", 2)
    feed_with_stops(lambda feed: monitors.alert_on_order_conflicts(feed, store))
    assert_matches(store.read(monitors.ORDER_ALERTS), awkward_dir, sql.ORDER_ALERTS)


def test_incremental_revenue_batch_reads_and_updates_only_affected_rows(
    spark, store, sample_dir, tmp_path
):
    mart = read_mart(spark, sample_dir)
    feed_dir = tmp_path / "feed"
    for batch_id, row in enumerate(mart.lines("row_id", "order_date").take(2)):
        write_table(
            feed_dir / f"{batch_id}.parquet",
            [message(batch_id, row.row_id, is_cancelled=True)],
            LINE_FEED,
        )
        with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
            query = revenue.maintain_monthly_revenue(
                stream_with_declared_schema(spark, str(feed_dir), LINE_FEED),
                mart,
                store,
            )
        query.awaitTermination()
    progress = query.lastProgress
    assert (
        progress.numInputRows <= 2
        and sum(state.numRowsUpdated for state in progress.stateOperators) == 1
    )
    remaining_count = (
        store.read(revenue.MONTHLY_REVENUE).groupBy().sum("line_count").first()[0]
    )
    assert remaining_count == mart.lines("order_date").count() - 2


def test_file_can_span_batches_and_folder_count_stays_bounded(
    spark, store, tmp_path, awkward_dir, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_FOLDERS", 2)
    rows = generate_edge_case_tables()["export_lines"]
    input_dir = tmp_path / "lines"
    for batch_id in range(4):
        write_table(input_dir / f"{batch_id}.parquet", rows[batch_id::4], EXPORT_LINES)
    lines_df = stream_with_declared_schema(
        spark, str(input_dir), EXPORT_LINES, files_per_batch=1
    )
    csv_load.load_line_stream(
        lines_df, make_df(spark, rows, EXPORT_LINES).where("line_no = 1"), store
    ).awaitTermination()
    assert_matches(
        csv_load.aggregate_ledger_by_file(store), awkward_dir, sql.FILE_LEDGER
    )
    assert_matches(store.read(ORDER_LINES.name), awkward_dir, ingest_sql.LOADED_LINES)
    assert all(
        len(store.current().folders(name)) <= 2 for name in store.current().tables
    )
