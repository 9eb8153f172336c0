"""Check functional dependencies between columns and measure their violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    inline,
    lit,
    log,
    posexplode,
    struct,
    when,
)

from tallystar.functions.nulls import hash_or_null
from tallystar.operators import codes
from tallystar.operators.frames import create_local_df
from tallystar.runtime import get_shuffle_partitions, spread, stage

# Approximate maximum number of value pairs counted per task. The task count scales with the table size.
COMBINATIONS_PER_TASK = 2_000_000

_KEY = ["column", "key"]


def count_conflicts(
    df: DataFrame, key: str, count_cols: Mapping[str, str]
) -> DataFrame:
    """Return distinct value counts for keys that have multiple values of any attribute.

    ``count_cols`` maps output columns to attributes. Null attribute values are ignored, and null keys form one group.
    """
    versions = df.select(key, *count_cols.values()).distinct()
    per_key = versions.groupBy(key).agg(
        *(count_distinct(column).alias(name) for name, column in count_cols.items())
    )
    return per_key.where(" OR ".join(f"`{name}` > 1" for name in count_cols))


def find_conflicting_keys(
    df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return only the keys ``count_conflicts`` reports. Comparing min and max takes one shuffle, one row per key."""
    has_conflict = expr(
        " OR ".join(f"min(`{name}`) != max(`{name}`)" for name in attributes)
    )
    return (
        df.groupBy(key)
        .agg(has_conflict.alias("_differs"))
        .where("_differs")
        .select(key)
    )


def find_keys_with_multiple_values(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return keys with more than one distinct combination of ``columns``, treating null as a regular value."""
    return find_conflicting_keys(
        df.select(key, struct(*columns).alias("_combination")), key, ["_combination"]
    )


def estimate_disagreement(
    df: DataFrame, determinants: Sequence[str], dependents: Sequence[str]
) -> DataFrame:
    """Estimate the probability that two rows with the same ``determinant`` have different ``dependent`` values.

    Within a key, each value is hashed to a point in a unit interval. Equal values map to the same point and distinct
    ones are uniform with variance 1/12, so one variance per key replaces per-value counts. Keys are weighted by the
    log of their row count so that a hot key cannot dominate. The result is null if no key has two rows.
    """
    columns = list(dict.fromkeys([*determinants, *dependents]))
    hashes = spread(df.select(*columns)).select(
        *(hash_or_null(name).alias(name) for name in columns)
    )
    variances = [
        expr(
            f"var_samp(hash(_key, `{c}`) / IF(`{c}` IS NULL, NULL, {2**32}D)) AS `{c}`"
        )
        for c in dependents
    ]
    estimates = [
        expr(
            f"12 * sum(_weight * `{c}`) / sum(IF(`{c}` IS NULL, NULL, _weight)) AS `{c}`"
        )
        for c in dependents
    ]
    return (
        hashes.select("*", posexplode(array(*determinants)).alias("_number", "_key"))
        .where("_key IS NOT NULL")
        .groupBy("_number", "_key")
        .agg(log(count("*")).alias("_weight"), *variances)
        .groupBy(get(lit(list(determinants)), "_number").alias("_determinant"))
        .agg(*estimates)
        .unpivot(["_determinant"], None, "dependent", "disagreement")
        .withColumnRenamed("_determinant", "determinant")
    )


def measure_dependencies(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Check multiple ``(determinant, dependent)`` pairs at once, each on the rows where both columns are non-null.

    Returns per pair: ``row_count``; ``key_count``, the determinant's cardinality; ``violating_keys``, the keys with
    multiple dependent values; ``rows_to_fix``, the rows that differ from their key's most frequent value; and ``holds``.
    """
    names = sorted({name for pair in pairs for name in pair})
    values = df.select(
        *(
            col(name).cast("string").cast("binary").alias(f"_{n}")
            for n, name in enumerate(names)
        )
    )
    index_pairs = [
        (names.index(determinant), names.index(dependent))
        for determinant, dependent in pairs
    ]
    per_key = _count_agreement_per_key(values, index_pairs)
    metrics = {
        "row_count": F.sum("rows"),
        "key_count": count("*"),
        "violating_keys": count_if(col("agreeing") < col("rows")),
        "rows_to_fix": F.sum(col("rows") - col("agreeing")),
    }
    per_pair = per_key.groupBy("pair").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    pair_rows = [(a * len(names) + b, names[a], names[b]) for a, b in index_pairs]
    return (
        create_local_df(
            df.sparkSession, pair_rows, "pair int, determinant string, dependent string"
        )
        .join(per_pair, "pair", "left")
        .fillna(0, list(metrics))
        .select(
            "determinant",
            "dependent",
            *metrics,
            (col("violating_keys") == 0).alias("holds"),
        )
    )


def _count_agreement_per_key(
    values: DataFrame, pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Count all ``rows`` and those with the most frequent dependent value (``agreeing``) per ``pair`` and key.

    The pair ID for column indexes ``a`` and ``b`` is ``a * num_cols + b``. A key whose counts are in one partition is
    fully aggregated there. For other keys, each task shuffles only its partial sum and maximum count.
    """
    num_cols = len(values.columns)
    column = col("column")
    partner = col("partner")
    forward = (column * num_cols + partner).alias("pair"), col("key")
    reverse = when(column != partner, partner * num_cols + column).alias("pair"), col(
        "value"
    ).alias("key")
    is_requested = col("pair").isin([a * num_cols + b for a, b in pairs])
    metrics = F.sum("count").alias("rows"), F.max("count").alias("agreeing")

    regular_counts, hot_counts = _count_value_pairs(values, pairs)
    local_stats = (
        regular_counts.groupBy(*_KEY, "partner")
        .agg(*metrics)
        .select(*forward, "rows", "agreeing")
    )
    bidirectional = hot_counts.select(
        inline(array(struct(*forward), struct(*reverse))), "count"
    )
    shuffled_stats = (
        regular_counts.select(*reverse, "count")
        .union(bidirectional)
        .groupBy("pair", "key")
        .agg(*metrics)
    )
    return local_stats.union(shuffled_stats).where(is_requested)


def _count_value_pairs(
    values: DataFrame, pairs: Sequence[tuple[int, int]]
) -> tuple[DataFrame, DataFrame]:
    """Count rows per ``(column, key, partner, value)``, returning separate DataFrames for regular and hot keys.

    The partner is the lower-cardinality column of a pair. Each row is shuffled once per column with only its partners'
    codes, and exploded after the shuffle. Hot keys would skew that shuffle, so they are exploded and aggregated
    map-side instead, where aggregation also reduces them the most.
    """
    cells = values.select(
        posexplode(array(*values.columns)).alias("column", "value")
    ).dropna()
    value_counts = stage(cells.groupBy("column", "value").count())
    row_count = values.count()
    distinct_counts = dict(value_counts.groupBy("column").count().collect())
    cardinalities = [
        distinct_counts.get(index, 0) for index in range(len(values.columns))
    ]
    unique_pairs = {
        tuple(sorted(pair, key=lambda index: (-cardinalities[index], index)))
        for pair in pairs
    }
    partners = [
        sorted(b for a, b in unique_pairs if a == index)
        for index in range(len(cardinalities))
    ]
    num_tasks = max(
        get_shuffle_partitions(values.sparkSession),
        row_count * len(unique_pairs) // COMBINATIONS_PER_TASK,
    )

    hash_ranges = codes.compute_hash_ranges(cardinalities)
    # A hot key would fill over half a partition, so each column has at most 2 * num_tasks of them.
    flags = {
        "crowded": col("count") * 2 * num_tasks > row_count,
        "collides": codes.collides(hash_ranges),
    }
    flagged_values = stage(value_counts.withColumns(flags).where("crowded OR collides"))
    fields = codes.build_bit_layout(hash_ranges, flagged_values.where("collides"))
    column, words = col("column"), col("words")
    value_code = array(*(field.code(col("value")) for field in fields))[column]
    hot_keys = broadcast(
        flagged_values.where("crowded").select(column, value_code.alias("key"))
    )

    encoded = (
        values.withColumns(
            {
                name: field.code(col(name))
                for name, field in zip(values.columns, fields, strict=True)
            }
        )
        .select(codes.pack_codes(fields, values.columns).alias("words"))
        .withColumn("column", explode(lit(sorted({a for a, _ in unique_pairs}))))
        .withColumn("key", codes.unpack_code(fields, words, column))
        .withColumn("words", codes.mask_codes(fields, words, partners, column))
        .where(col("key") != codes.NULL_CODE)
    )

    def count_pairs(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("partner", explode(lit(partners)[column]))
        exploded = exploded.select(
            *_KEY,
            "partner",
            codes.unpack_code(fields, words, col("partner")).alias("value"),
        )
        return (
            exploded.where(col("value") != codes.NULL_CODE)
            .groupBy(exploded.columns)
            .count()
        )

    regular_rows = encoded.join(hot_keys, _KEY, "left_anti").repartition(
        num_tasks, *_KEY
    )
    return count_pairs(regular_rows), count_pairs(
        encoded.join(hot_keys, _KEY, "left_semi")
    )
