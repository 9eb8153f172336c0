"""Incrementally merge a change feed into a published star schema.

Each message is either a cancellation or a full row image. Only the latest message per line is applied, so duplicate and
late-arriving messages are safe. Applied messages are tracked per line, so this also holds across merges.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, struct

from tallystar.functions.nulls import any_null
from tallystar.operators.calendar import build_calendar
from tallystar.operators.constraints import enforce, key_checks
from tallystar.operators.dimensions import (
    lookup_members,
    build_new_members,
    build_fact_rows,
)
from tallystar.operators.frames import latest_per_key
from tallystar.operators.star import Star
from tallystar.plans.warehouse.build import laid_out, open_star
from tallystar.retail import FACT, LINE_FEED, ORDER_LINES, RETAIL
from tallystar.runtime import run_concurrently, stage, temporary_stages
from tallystar.schema import Table
from tallystar.sources.store import Draft, Store

# Messages for the same line are ordered by these columns.
RECENCY_COLUMNS = ("changed_at", "message_id")

APPLIED_MESSAGES = Table("applied_messages", LINE_FEED.pick("row_id", *RECENCY_COLUMNS))
QUARANTINED_MESSAGES = Table("quarantined_messages", LINE_FEED.fields)


def is_incomplete() -> Column:
    """Return a predicate matching upserts with a null order line column. Cancellations need only the row id."""
    return ~col("is_cancelled") & any_null(ORDER_LINES.columns)


def quarantine_incomplete(draft: Draft, feed: DataFrame) -> None:
    """Append incomplete messages to the draft's quarantine table, skipping those already quarantined."""
    quarantined_ids = draft.read(QUARANTINED_MESSAGES.name).select("message_id")
    incomplete = feed.where(is_incomplete()).distinct()
    draft.append(
        QUARANTINED_MESSAGES.name,
        incomplete.join(quarantined_ids, "message_id", "left_anti"),
    )


def filter_newer_messages(messages: DataFrame, applied: DataFrame) -> DataFrame:
    """Keep the messages that are newer than any already applied to the same line. Expects one message per line."""
    applied_versions = applied.select(
        col("row_id").alias("_row_id"), struct(*RECENCY_COLUMNS).alias("_recency")
    )
    is_superseded = (col("row_id") == col("_row_id")) & (
        struct(*RECENCY_COLUMNS) <= col("_recency")
    )
    return messages.join(applied_versions, is_superseded, "left_anti")


@temporary_stages()
def merge_feed(feed: DataFrame, store: Store) -> Star:
    """Apply the feed's upserts and deletes, and publish the fact table and dimensions in one snapshot.

    Dimensions are insert-only, so existing customers keep their name and segment. No fact files are rewritten: changes
    are stored as merge-on-read patches until ``build.compact_fact`` runs.
    """
    draft = store.revise()
    star = open_star(store.current(), RETAIL)
    for table in (APPLIED_MESSAGES, QUARANTINED_MESSAGES):
        if table.name not in draft.tables:
            draft.create(table)

    latest = latest_per_key(feed.where(~is_incomplete()), "row_id", RECENCY_COLUMNS)
    changes = stage(filter_newer_messages(latest, draft.read(APPLIED_MESSAGES.name)))
    upserts = changes.where("NOT is_cancelled")
    dimensions = (
        (*RETAIL.dimensions, RETAIL.calendar)
        if star.has_calendar
        else RETAIL.dimensions
    )
    run_concurrently(
        store.spark,
        [
            *(
                partial(_append_dimension_members, draft, star, upserts, table)
                for table in dimensions
            ),
            partial(draft.append, APPLIED_MESSAGES.name, changes),
            partial(quarantine_incomplete, draft, feed),
        ],
    )
    key_lookups = {
        table: lookup_members(upserts, draft.read(table.name), table)
        for table in RETAIL.surrogate
    }
    incoming = stage(build_fact_rows(upserts, key_lookups, RETAIL))
    # A patch supersedes existing rows with the same key, so only the incoming fact rows need a uniqueness check.
    changed_tables = {table: draft.read(table.name) for table in dimensions} | {
        FACT: incoming
    }
    enforce(
        check for table, df in changed_tables.items() for check in key_checks(df, table)
    )
    draft.patch(
        FACT.name,
        FACT.primary_key,
        laid_out(incoming, RETAIL),
        removed=changes.where("is_cancelled"),
    )
    draft.tidy()
    return open_star(draft.publish(), RETAIL)


def extend_dimension(
    feed: DataFrame, star: Star, table: Table, store: Store
) -> DataFrame:
    """Add new attribute combinations from the feed's upserts to a surrogate key dimension and publish it.

    Extends the dimension in ``store`` if it exists, otherwise the one in ``star``. Returns the published table, with
    ``is_new`` flagging the members added by this run.
    """
    draft = store.revise()
    members = (
        draft.read(table.name).drop("is_new")
        if table.name in draft.tables
        else star.read(table)
    )
    new_members = build_new_members(
        feed.where("NOT is_cancelled"), members, star.fact, table
    )
    extended = members.withColumn("is_new", lit(False)).unionByName(
        new_members.withColumn("is_new", lit(True))
    )
    draft.write(table.name, extended)
    return draft.publish().read(table.name)


def _append_dimension_members(
    draft: Draft, star: Star, lines: DataFrame, table: Table
) -> None:
    members = star.read(table)
    if table == RETAIL.calendar:
        dates = lines.select(explode(array(*RETAIL.date_keys)).alias("day")).union(
            members.select("calendar_date")
        )
        draft.write(table.name, build_calendar(dates, ["day"]))
    elif table in RETAIL.natural:
        latest = latest_per_key(
            lines.select(*table.columns, *RECENCY_COLUMNS),
            table.primary_key,
            RECENCY_COLUMNS,
        )
        draft.append(table.name, latest.join(members, table.primary_key, "left_anti"))
    else:
        draft.append(table.name, build_new_members(lines, members, star.fact, table))
