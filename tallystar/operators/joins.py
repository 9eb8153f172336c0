"""Skew-aware lookup joins against tables of any size.

A table within the broadcast threshold is joined directly: Spark broadcasts it and the input is not shuffled. A larger
table requires a shuffle. In that case, one scan of the join keys detects hot keys, their input rows are salted, and
only the lookup rows for those keys are replicated across the salts.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallystar.operators.frames import column, make_unique_column_name
from tallystar.runtime import can_broadcast, get_shuffle_partitions

# Limits on the number of salted keys and salts per key. Milder skew is left to adaptive query execution.
MAX_HOT_KEYS = 1000
MAX_SALTS = 2000


class Lookup(NamedTuple):
    """A lookup table and its join keys, which must have the same names and types on both sides.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. With ``null_safe``, null matches null. With
    ``replaces``, the join keys are dropped after the join. ``hot_keys`` is the result of ``find_hot_keys`` for the
    input rows or a superset of them; if omitted, the input is scanned for hot keys.
    """

    table: DataFrame
    on: Sequence[str]
    how: str = "left"
    null_safe: bool = False
    replaces: bool = False
    hot_keys: Sequence[int] | None = None


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has one or a few rows per key."""
    return apply_lookups(rows, [Lookup(table, on, how)])


def apply_lookups(rows: DataFrame, lookups: Iterable[Lookup]) -> DataFrame:
    """Join ``rows`` to each lookup table in order. All join keys must already exist in ``rows``.

    Filter and project ``rows`` first: the salt reads every column, and later filters are not pushed down past it.
    """
    joined, steps = rows, list(lookups)
    for step, hot_keys in zip(steps, find_hot_keys(rows, steps), strict=True):
        joined = (
            _salted(joined, step, hot_keys) if hot_keys else _join_lookup(joined, step)
        )
        if step.replaces:
            joined = joined.drop(*step.on)
    return joined


def find_hot_keys(rows: DataFrame, lookups: Sequence[Lookup]) -> list[list[int]]:
    """Return the hashes of the keys to salt for each lookup, in at most one scan. Broadcast joins need no salting."""
    known_keys = [
        [] if can_broadcast(step.table) else step.hot_keys for step in lookups
    ]
    detected_keys = _detect_hot_keys(
        rows,
        {
            index: step.on
            for index, step in enumerate(lookups)
            if known_keys[index] is None
        },
    )
    return [
        list(detected_keys.get(index, keys)) for index, keys in enumerate(known_keys)
    ]


def hot_keys_from_counts(counts: DataFrame, step: Lookup, count_col: str) -> list[int]:
    """Return hot key hashes for one lookup, like ``find_hot_keys``, from precomputed counts with one row per key."""
    if can_broadcast(step.table):
        return []
    max_keys = min(2 * get_shuffle_partitions(counts.sparkSession), MAX_HOT_KEYS)
    hot_counts = counts.where(
        col(count_col) * max_keys >= counts.agg(F.sum(count_col)).scalar()
    )
    return [
        row.key for row in hot_counts.select(xxhash64(*step.on).alias("key")).collect()
    ]


def _join_lookup(rows: DataFrame, step: Lookup) -> DataFrame:
    if not step.null_safe:
        return rows.join(step.table, list(step.on), step.how)
    key_aliases = {name: f"_table_{name}" for name in step.on}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(
        step.table.withColumnsRenamed(key_aliases), conditions, step.how
    ).drop(*key_aliases.values())


def _detect_hot_keys(
    rows: DataFrame, join_keys: Mapping[int, Sequence[str]]
) -> dict[int, list[int]]:
    """For each join, return the hashes of keys that would fill at least half a shuffle partition.

    The threshold bounds the result size. One scan counts every row for all joins, shuffling only hashes and counts.
    """
    if not join_keys:
        return {}
    max_keys = min(2 * get_shuffle_partitions(rows.sparkSession), MAX_HOT_KEYS) * len(
        join_keys
    )
    keys = [
        struct(lit(index).alias("number"), xxhash64(*on).alias("key"))
        for index, on in join_keys.items()
    ]
    counts = rows.select(inline(array(*keys))).groupBy("number", "key").count()
    hot_counts = counts.where(
        col("count") * max_keys >= counts.agg(F.sum("count")).scalar()
    ).collect()
    return {
        index: [row.key for row in hot_counts if row.number == index]
        for index in join_keys
    }


def _salted(rows: DataFrame, step: Lookup, hot_keys: list[int]) -> DataFrame:
    num_salts = min(4 * get_shuffle_partitions(rows.sparkSession), MAX_SALTS)
    is_hot = xxhash64(*step.on).isin(hot_keys)
    hashable_cols = [
        column(name)
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    # The partition ID separates duplicate rows. Unlike a random salt, it is deterministic across task retries.
    salt = when(
        is_hot, pmod(F.hash(*hashable_cols, spark_partition_id()), lit(num_salts))
    ).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    salt_col = make_unique_column_name("_salt", rows, step.table)
    salted_lookup = step._replace(
        table=step.table.withColumn(salt_col, all_salts), on=[*step.on, salt_col]
    )
    return _join_lookup(rows.withColumn(salt_col, salt), salted_lookup).drop(salt_col)
