"""Dimension key lookups for streaming order lines. Unmatched lines are quarantined, never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from tallystar.functions.nulls import any_null
from tallystar.operators.dimensions import lookup_members
from tallystar.operators.joins import Lookup, apply_lookups
from tallystar.operators.sieve import prune_lookup_table
from tallystar.operators.star import Star
from tallystar.retail import CUSTOMER, FACT, LINE_FEED, RETAIL
from tallystar.runtime import stage
from tallystar.schema import Field, Table
from tallystar.sources.store import Draft, Store
from tallystar.streaming.runner import (
    create_missing_tables,
    deduplicate_stream,
    publish_batches,
)

KEYS = [table.primary_key for table in RETAIL.surrogate]

# Both tables store the full message, so unresolved ones can be reprocessed once late dimension rows arrive.
_FIELDS = (
    *LINE_FEED.fields,
    *FACT.pick(*KEYS),
    Field("customer_known", BooleanType()),
    Field("resolved", BooleanType()),
)
RESOLVED = Table("resolved_messages", _FIELDS)
UNRESOLVED = Table("unresolved_messages", _FIELDS)


def resolve_dimension_keys(
    feed: DataFrame, star: Star, store: Store, every: str | None = None
) -> StreamingQuery:
    """Look up dimension keys and append each non-cancellation message once to the resolved or unresolved table.

    Large dimensions are first pruned to the members that the batch references, to avoid shuffling them in full.
    """

    def apply_batch(batch: DataFrame, draft: Draft) -> None:
        lines = stage(batch)
        customers = prune_lookup_table(
            lines, star.read(CUSTOMER).select("customer_id"), ["customer_id"]
        )
        lookups = [
            Lookup(lookup_members(lines, star.read(table), table), table.attributes)
            for table in RETAIL.surrogate
        ]
        lookups.append(
            Lookup(customers.withColumn("customer_known", lit(True)), ["customer_id"])
        )
        enriched_df = apply_lookups(lines, lookups).fillna(False, ["customer_known"])
        enriched_df = enriched_df.withColumn(
            "resolved", col("customer_known") & ~any_null(KEYS)
        )
        destination = when(col("resolved"), RESOLVED.name).otherwise(UNRESOLVED.name)
        draft.append_routed(enriched_df, destination, [RESOLVED.name, UNRESOLVED.name])

    create_missing_tables(store, [RESOLVED, UNRESOLVED])
    messages = deduplicate_stream(feed.where("NOT is_cancelled"), ["message_id"])
    return publish_batches(messages, store, apply_batch, every=every)
