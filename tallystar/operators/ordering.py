"""Row numbers and running totals that avoid moving a whole table or group to a single partition.

Both operators range-partition the rows, compute results within each partition, and carry per-partition summaries over
to the following partitions. Spark resamples range boundaries for every plan, so the partitions are checkpointed first.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tallystar.operators.joins import lookup_join
from tallystar.runtime import checkpoint, get_shuffle_partitions, stage

_RANGE = "_range"
_POSITION = "_position"
_GROUP = "_group"


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort rows, adding the partition ID and a position that is consecutive in each partition."""
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint(
        ordered.withColumns(
            {_RANGE: spark_partition_id(), _POSITION: monotonically_increasing_id()}
        )
    )


def add_sequential_key(
    df: DataFrame, order_by: Sequence[Column | str], key_col: str, start: int = 1
) -> DataFrame:
    """Prepend a gapless sequential key column that numbers the rows from ``start`` in the given order.

    If ``order_by`` has no ties, the keys are independent of input partitioning. One count per partition is collected.
    """
    partitioned = _range_partition(df, order_by)
    partition_stats = sorted(
        partitioned.groupBy(_RANGE).agg(F.min(_POSITION), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, first_position, row_count in partition_stats:
        offsets[partition_id] = start - first_position
        start += row_count
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), col(_RANGE))
    return partitioned.select((col(_POSITION) + offset).alias(key_col), *df.columns)


def add_window_columns(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    number: str | None = None,
    totals: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Apply window functions to groups of any size. ``order_by`` must have no ties within a group.

    Args:
        number: output column for the 1-based row number within the group.
        totals: output column -> source column for a running total including the current row. Nulls count as zero.
        previous: output column -> source column to read from the previous row, like ``lag``.
        following: output column -> source column to read from the next row, like ``lead``.
    """
    sum_inputs = {name: col(source) for name, source in (totals or {}).items()} | (
        {number: lit(1)} if number else {}
    )
    shift_specs = [
        (name, source, lag, max_by) for name, source in (previous or {}).items()
    ]
    shift_specs += [
        (name, source, lead, min_by) for name, source in (following or {}).items()
    ]
    # Wrap the group key in a struct so that null keys still match in the join.
    partitioned = _range_partition(
        df.withColumn(_GROUP, struct(lit(0), *group_by)), [*group_by, *order_by]
    )

    partials = partitioned.groupBy(_GROUP, _RANGE).agg(
        *(F.sum(expr).alias(name) for name, expr in sum_inputs.items()),
        *(
            boundary_agg(source, _POSITION).alias(name)
            for name, source, _, boundary_agg in shift_specs
        ),
    )
    group_window = Window.partitionBy(_GROUP).orderBy(_RANGE)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    # Only a partition's first and last groups can span partitions, so at most two rows per partition are broadcast.
    carryover = partials.select(
        _GROUP,
        _RANGE,
        coalesce(lag(_RANGE).over(group_window), lead(_RANGE).over(group_window))
        .isNotNull()
        .alias("_is_split"),
        *(
            F.sum(name).over(preceding_window).alias(f"_carried_{name}")
            for name in sum_inputs
        ),
        *(
            shift_fn(name).over(group_window).alias(f"_carried_{name}")
            for name, _, shift_fn, _ in shift_specs
        ),
    ).where("_is_split")

    local_window = Window.partitionBy(_GROUP, _RANGE).orderBy(_POSITION)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    output_cols = [
        (
            zeroifnull(F.sum(expr).over(running_window))
            + zeroifnull(f"_carried_{name}")
        ).alias(name)
        for name, expr in sum_inputs.items()
    ]
    for name, source, shift_fn, _ in shift_specs:
        is_boundary = shift_fn(_POSITION).over(local_window).isNull()
        output_cols.append(
            when(is_boundary, col(f"_carried_{name}"))
            .otherwise(shift_fn(source).over(local_window))
            .alias(name)
        )
    # The window requires a shuffle. Repartitioning by range ID keeps it balanced, with one shuffle block per task.
    by_range = partitioned.repartitionById(
        get_shuffle_partitions(df.sparkSession), _RANGE
    )
    return by_range.join(broadcast(carryover), [_GROUP, _RANGE], "left").select(
        *df.columns, *output_cols
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows per group with their rank. Spark applies the limit in each task before shuffling."""
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, rank).where(col(rank_col) <= n)


def median_per_group(
    df: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return exact ``(*group_by, size, median)`` for groups of any size. Group keys and values must be non-null."""
    value_counts = stage(df.groupBy(*group_by, value_col).count())
    sizes = stage(value_counts.groupBy(*group_by).agg(F.sum("count").alias("size")))
    cumulative = lookup_join(
        add_window_columns(
            value_counts, group_by, [value_col], totals={"_up_to": "count"}
        ),
        sizes,
        group_by,
        "inner",
    )
    low, high = (
        F.min(when(F.expr(f"2 * _up_to {op} size"), col(value_col)))
        for op in (">=", ">")
    )
    return cumulative.groupBy(*group_by, "size").agg(((low + high) / 2).alias("median"))
