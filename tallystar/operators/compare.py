"""Compare tables as multisets of rows: order is ignored, duplicates count, and equality is null-safe."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallystar.operators.constraints import find_unique_violations
from tallystar.operators.frames import union_with_label, union_all
from tallystar.operators.joins import lookup_join
from tallystar.runtime import materialize_if_large


def count_row_occurrences(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count occurrences of each distinct row, with one count column per table. Tables must have the same columns."""
    rows = union_with_label(tables, "_table")
    counts = [count_if(col("_table") == name).alias(name) for name in tables]
    return (
        rows.groupBy(*rows.columns[1:])
        .agg(struct(*counts).alias("_copies"))
        .select("_copies.*")
    )


def count_multiset_differences(
    baselines: Mapping[str, DataFrame], other: DataFrame
) -> DataFrame:
    """Compare ``other`` with each baseline table.

    Returns one row per ``baseline`` with the total counts ``baseline_rows`` and ``other_rows``, and the unmatched
    counts ``baseline_only`` and ``other_only``.
    """
    counts = count_row_occurrences({**baselines, "_other": other})
    other_count = col("_other")

    def build_summary(name: str) -> Column:
        baseline_count = col(f"`{name}`")
        metrics = {
            "baseline_rows": baseline_count,
            "other_rows": other_count,
            "baseline_only": baseline_count - least(baseline_count, other_count),
            "other_only": other_count - least(baseline_count, other_count),
        }
        sums = [
            zeroifnull(F.sum(metric)).alias(label) for label, metric in metrics.items()
        ]
        return struct(lit(name).alias("baseline"), *sums)

    return counts.select(inline(array(*map(build_summary, baselines))))


def build_table_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report each table's size and, in ``duplicate_of``, the first other table with the same columns, types and rows.

    Only tables with the same schema and row count can be duplicates. Each such group is compared row by row in a single
    shuffle.
    """
    row_counts = {name: tables[name].count() for name in sorted(tables)}
    groups = defaultdict(dict)
    for name, row_count in row_counts.items():
        groups[frozenset(tables[name].dtypes), row_count][name] = tables[name]

    def build_summary(name: str, group: Iterable[str]) -> Column:
        count = col(f"`{name}`")
        duplicates = [
            when(count_if(count != col(f"`{other}`")) == 0, other)
            for other in group
            if other != name
        ]
        return struct(
            lit(name).alias("table_name"),
            lit(len(tables[name].columns)).alias("column_count"),
            lit(row_counts[name]).cast("bigint").alias("row_count"),
            (row_counts[name] - zeroifnull(F.sum(when(count > 1, count - 1)))).alias(
                "distinct_rows"
            ),
            coalesce(*duplicates, lit(None).cast("string")).alias("duplicate_of"),
        )

    def summarize_group(group: Mapping[str, DataFrame]) -> DataFrame:
        candidates = (
            group
            if len(group) > 1
            else {name: _find_duplicate_candidates(df) for name, df in group.items()}
        )
        return count_row_occurrences(candidates).select(
            inline(array(*(build_summary(name, group) for name in group)))
        )

    return union_all(map(summarize_group, groups.values())).orderBy("table_name")


def _find_duplicate_candidates(df: DataFrame) -> DataFrame:
    """Return rows that share a hash with another row. The rest must be unique, so only their hashes are shuffled."""
    hashed = df.withColumn("_hash", xxhash64("*"))
    return lookup_join(
        hashed,
        materialize_if_large(find_unique_violations(hashed, ["_hash"])),
        ["_hash"],
        "left_semi",
    ).drop("_hash")
