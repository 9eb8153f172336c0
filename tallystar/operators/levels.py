"""Compute sums and exact distinct counts at multiple aggregation levels.

Distinct counts are not additive, so plain grouping sets shuffle every ID once per level. However, an ID that occurs in
only one group at the finest grain, as most orders do, counts once at every level and can be pre-aggregated. Only IDs
that span multiple groups are replicated to each level.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from tallystar.operators.frames import union_all

Levels = Mapping[str, Sequence[str]]


def level_columns(levels: Levels) -> list[str]:
    """Return the distinct grouping columns of all levels, in order of first use."""
    return list(dict.fromkeys(name for columns in levels.values() for name in columns))


def aggregate_by_level(
    df: DataFrame,
    levels: Levels,
    sum_cols: Sequence[str],
    distinct_cols: Mapping[str, str],
) -> DataFrame:
    """Aggregate to one row per ``level`` and non-empty group. Columns that a level does not group by are null.

    Args:
        levels: level name -> its grouping columns.
        sum_cols: columns to sum, which keep their names.
        distinct_cols: output column -> source column whose distinct non-null values are counted.
    """
    if not distinct_cols:
        base_df = (
            df.groupBy(*level_columns(levels)).agg(*_sum_columns(sum_cols))
            if len(levels) > 1
            else df
        )
        return _group_by_level(base_df, levels, _sum_columns(sum_cols))
    # Compute the sums only once, together with the first distinct count.
    partials = [
        _count_distinct_by_level(
            df, levels, sum_cols if index == 0 else [], output_col, id_col
        )
        for index, (output_col, id_col) in enumerate(distinct_cols.items())
    ]
    if len(partials) == 1:
        return partials[0]
    grouped = union_all(partials, fill_missing=True).groupBy(
        "level", *level_columns(levels)
    )
    return grouped.agg(*_sum_columns([*sum_cols, *distinct_cols]))


def _sum_columns(columns: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def _count_distinct_by_level(
    df: DataFrame, levels: Levels, sum_cols: Sequence[str], output_col: str, id_col: str
) -> DataFrame:
    if len(levels) == 1:
        return _group_by_level(
            df,
            levels,
            [*_sum_columns(sum_cols), count_distinct(id_col).alias(output_col)],
        )
    group_cols = level_columns(levels)
    group_ids = df.groupBy(*group_cols, col(id_col).alias("_id")).agg(
        count("*"), *_sum_columns(sum_cols)
    )
    # Each ID now has one row per finest-grain group, regardless of its input row count.
    is_single_group = count("_id").over(Window.partitionBy("_id")) == 1
    preaggregated = (
        group_ids.withColumn("_is_local", is_single_group)
        .groupBy(*group_cols, when(~col("_is_local"), col("_id")).alias("_shared_id"))
        .agg(count_if("_is_local").alias("_local_ids"), *_sum_columns(sum_cols))
    )
    distinct_count = F.sum("_local_ids") + count_distinct("_shared_id")
    return _group_by_level(
        preaggregated,
        levels,
        [*_sum_columns(sum_cols), distinct_count.alias(output_col)],
    )


def _group_by_level(
    df: DataFrame, levels: Levels, aggregates: list[Column]
) -> DataFrame:
    group_cols = level_columns(levels)
    if len(levels) == 1:
        return df.groupBy(lit(next(iter(levels))).alias("level"), *group_cols).agg(
            *aggregates
        )
    level = col("level")
    masked_cols = [
        when(level.isin([name for name in levels if c in levels[name]]), col(c)).alias(
            c
        )
        for c in group_cols
    ]
    return (
        df.withColumn("level", explode(lit(list(levels))))
        .groupBy("level", *masked_cols)
        .agg(*aggregates)
    )
