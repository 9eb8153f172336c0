"""Bloom filter joins that match wide rows against a key set while avoiding a shuffle of most non-matching rows.

The keys are hashed into a size-bounded Bloom filter that is sent to every task. Rows rejected by the filter cannot
match and skip the shuffle; only the remaining candidates go through an exact join. A saturated filter just sends more
rows to the join, so its size never affects the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from tallystar.operators.joins import Lookup, lookup_join, apply_lookups
from tallystar.runtime import (
    can_broadcast,
    materialize_if_large,
    run_concurrently,
    stage,
)

BITS_PER_KEY = 32
MAX_WORDS = 2**21

_WORD_BITS = 64
_BITS_SET_PER_KEY = 3


def may_be_listed(keys: DataFrame) -> Column:
    """Build a Bloom filter predicate that is true for every key in ``keys``, with possible false positives.

    The filtered DataFrame must have the columns of ``keys``, with the same types. ``keys`` is read twice, and the
    bitmap is at most 16 MB.
    """
    num_words = min(1 + keys.count() * BITS_PER_KEY // _WORD_BITS, MAX_WORDS)
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(key_hash, lit(num_words)).cast("int")
    mask = lit(0).cast("long")
    for probe in range(1, _BITS_SET_PER_KEY + 1):
        bit_index = (
            shiftrightunsigned(key_hash, _WORD_BITS - 6 * probe)
            .bitwiseAND(_WORD_BITS - 1)
            .cast("int")
        )
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    zero_words = keys.sparkSession.range(num_words).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    words = (
        zero_words.union(keys.select(word_index, mask))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
    )
    bitmap = stage(
        words.agg(
            sort_array(collect_list(struct("word", "bits")))["bits"].alias("bitmap")
        )
    )
    return get(bitmap.scalar(), word_index).bitwiseAND(mask) == mask


def semi_join(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key is in the distinct ``keys``, avoiding a shuffle of the matching rows as well.

    A pass over the key columns finds the Bloom filter's few false positives, which an anti-join then removes.
    """
    keys = _align_key_types(rows, keys, on)
    if can_broadcast(keys):
        return lookup_join(rows, keys, on, "left_semi").to(rows.schema)
    candidates = rows.dropna(subset=list(on)).where(may_be_listed(keys))
    return anti_join(
        candidates,
        candidates.select(*on).distinct().join(keys, list(on), "left_anti"),
        on,
    )


def anti_join(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key is not in the distinct ``keys``. A large key set requires a second scan."""
    keys = _align_key_types(rows, keys, on)
    if can_broadcast(keys):
        return lookup_join(rows, keys, on, "left_anti").to(rows.schema)
    is_candidate = may_be_listed(keys)
    return rows.where(~is_candidate).unionByName(
        lookup_join(rows.where(is_candidate), keys, on, "left_anti")
    )


def prune_lookup_table(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Prune ``table`` with a Bloom filter on the join keys of a small set of ``rows``, unless it can be broadcast."""
    return (
        table
        if can_broadcast(table)
        else stage(table.where(may_be_listed(rows.select(*on))))
    )


def add_membership_flags(
    rows: DataFrame, key_sets: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a boolean membership column for each named key set.

    Each key set must be a staged DataFrame of distinct keys whose types match those in ``rows``.
    """
    lookups = [
        Lookup(keys.withColumn(name, lit(True)), keys.columns)
        for name, keys in key_sets.items()
    ]
    if all(can_broadcast(lookup.table) for lookup in lookups):
        flagged = apply_lookups(rows, lookups)
    else:
        is_candidate = reduce(
            or_,
            run_concurrently(
                rows.sparkSession,
                [partial(may_be_listed, df) for df in key_sets.values()],
            ),
        )
        candidates = stage(apply_lookups(stage(rows.where(is_candidate)), lookups))
        flagged = rows.where(~is_candidate).unionByName(
            candidates, allowMissingColumns=True
        )
    return flagged.select(
        *rows.columns, *(col(name).isNotNull().alias(name) for name in key_sets)
    )


def _align_key_types(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Cast the join keys to their types in ``rows``, because equal values of different types hash differently."""
    return materialize_if_large(
        keys.select(*(col(name).try_cast(rows.schema[name].dataType) for name in on))
    )
