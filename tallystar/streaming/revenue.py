"""Monthly revenue and profit, updated incrementally as lines are added, corrected, moved between months or cancelled.

Streaming state holds each line's contribution and is seeded from the fact table in the first batch. Later batches load
state only for the affected lines, retract their previous contributions and add the new ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    lit,
    struct,
    unix_date,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import DateType, LongType

from tallystar.functions.dates import month_start
from tallystar.functions.money import TOTAL_TYPE, total
from tallystar.operators.star import Star
from tallystar.plans.warehouse.feed import QUARANTINED_MESSAGES, is_incomplete
from tallystar.runtime import run_concurrently, distribute_package, stage
from tallystar.schema import Field, Table
from tallystar.sources.store import Draft, Store
from tallystar.sources.tables import stream_with_declared_schema
from tallystar.streaming.runner import deduplicate_stream, publish_batches

MONTHLY_REVENUE = "monthly_revenue"
# Lines are bucketed into state entries by id range, which caps each entry at this many lines.
LINES_PER_STATE_ENTRY = 1024

# State stores months as days since the Unix epoch and monetary amounts as integer multiples of this unit.
_MONEY_UNIT = Decimal("0.0001")
_INITIAL_MESSAGE_ID = -(2**63)
_IDENTITY = ["row_id", "changed", "message_id"]
_AMOUNTS = ["line_count", "revenue", "profit"]
_INITIAL_LINES = Table(
    "opening_lines",
    tuple(Field(name, LongType()) for name in (*_IDENTITY, "month", *_AMOUNTS)),
)
_MONEY_FIELDS = (Field("revenue", TOTAL_TYPE), Field("profit", TOTAL_TYPE))
_MONTHLY_REVENUE_TABLE = Table(
    MONTHLY_REVENUE,
    (Field("month_start", DateType()), Field("line_count", LongType()), *_MONEY_FIELDS),
)


def maintain_monthly_revenue(
    feed: DataFrame, star: Star, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``monthly_revenue`` by applying the feed on top of the fact table. Incomplete messages are quarantined.

    ``star`` provides the initial state. It is read on the query's first run only, not when the query resumes.
    """
    draft = store.revise()
    if _INITIAL_LINES.name not in draft.tables:
        min_version = lit(_INITIAL_MESSAGE_ID)
        draft.write(
            _INITIAL_LINES.name,
            _to_state_rows(
                star.lines("row_id", "order_date", "sales", "profit"),
                min_version,
                min_version,
            ),
        )
        draft.create(_MONTHLY_REVENUE_TABLE)
        draft.create(QUARANTINED_MESSAGES)
        draft.publish()
    initial_lines = stream_with_declared_schema(
        store.spark,
        *draft.folders(_INITIAL_LINES.name),
        _INITIAL_LINES,
        files_per_batch=None,
    )

    distribute_package(store.spark)
    messages = feed.where(~is_incomplete()).withColumn(
        "order_date", expr("IF(is_cancelled, NULL, order_date)")
    )
    changed_micros = expr(
        "CAST(changed_at - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS DECIMAL(24, 6)) * 1000000"
    )
    # Drop superseded messages before the shuffle, so a frequently updated line cannot cause skew.
    updates = _to_state_rows(messages, changed_micros, col("message_id")).mapInPandas(
        _deduplicate_chunks, _INITIAL_LINES.schema
    )
    buckets = (
        initial_lines.union(updates)
        .withColumn("entry", expr(f"row_id div {LINES_PER_STATE_ENTRY}"))
        .groupBy("entry")
    )
    deltas = buckets.applyInPandasWithState(
        _update_state_entry,
        _INITIAL_LINES.schema[len(_IDENTITY) :],
        "lines binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    incomplete_df = deduplicate_stream(
        feed.where(is_incomplete()), ["message_id"]
    ).select(struct("*").alias("message"))
    combined_df = deltas.unionByName(incomplete_df, allowMissingColumns=True)
    return publish_batches(combined_df, store, _apply_batch, every=every)


def _to_state_rows(
    lines: DataFrame, changed_micros: Column, message_id: Column
) -> DataFrame:
    """Convert lines to the state schema. Lines without an order date, such as cancellations, contribute zero."""
    month = unix_date(month_start(col("order_date")))
    value_cols = [
        month,
        lit(1),
        *(col(name) * int(1 / _MONEY_UNIT) for name in ("sales", "profit")),
    ]
    contributions = [
        zeroifnull(when(month.isNotNull(), column)) for column in value_cols
    ]
    return _INITIAL_LINES.conform(
        lines.select("row_id", changed_micros, message_id, *contributions).toDF(
            *_INITIAL_LINES.columns
        )
    )


def _get_latest_versions(lines: np.ndarray) -> np.ndarray:
    """Return the latest version of each line."""
    lines = lines[np.lexsort(lines[:, : len(_IDENTITY)].T[::-1])]
    return lines[np.append(lines[1:, 0] != lines[:-1, 0], True)[: len(lines)]]


def _deduplicate_chunks(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for chunk in chunks:
        yield pd.DataFrame(
            _get_latest_versions(chunk.to_numpy()), columns=chunk.columns
        )


def _update_state_entry(
    _: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Upsert lines into one state entry and yield the resulting deltas per month."""
    num_columns = len(_INITIAL_LINES.columns)
    previous_lines = current_lines = np.frombuffer(
        state.get[0] if state.exists else b"", "<i8"
    ).reshape(-1, num_columns)
    for chunk in chunks:
        current_lines = _get_latest_versions(
            np.vstack([current_lines, chunk.to_numpy()[:, :num_columns]])
        )
    state.update((current_lines.astype("<i8").tobytes(),))

    contributions = np.vstack([current_lines, previous_lines])[:, len(_IDENTITY) :]
    contributions[len(current_lines) :, 1:] *= -1
    months, month_indices = np.unique(contributions[:, 0], return_inverse=True)
    deltas = np.zeros((len(months), len(_AMOUNTS)), np.int64)
    np.add.at(deltas, month_indices, contributions[:, 1:])
    yield pd.DataFrame(
        np.column_stack([months, deltas])[deltas.any(axis=1)],
        columns=["month", *_AMOUNTS],
    )


def _apply_batch(batch: DataFrame, draft: Draft) -> None:
    staged_df = stage(batch)
    month = date_from_unix_date(col("month").cast("int"))
    money_cols = [
        (col(field.name) * _MONEY_UNIT).cast(field.type) for field in _MONEY_FIELDS
    ]
    monthly_df = draft.read(MONTHLY_REVENUE).union(
        staged_df.where("message IS NULL").select(month, "line_count", *money_cols)
    )
    sums = F.sum("line_count").alias("line_count"), *(
        total(field.name).alias(field.name) for field in _MONEY_FIELDS
    )
    run_concurrently(
        batch.sparkSession,
        [
            partial(
                draft.write,
                MONTHLY_REVENUE,
                monthly_df.groupBy("month_start").agg(*sums).where("line_count > 0"),
            ),
            partial(
                draft.append,
                QUARANTINED_MESSAGES.name,
                staged_df.where("message IS NOT NULL").select("message.*"),
            ),
        ],
    )
