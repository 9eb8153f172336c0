"""Data profiling: schema checks, column statistics and precision loss from type casts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    spark_partition_id,
)
from pyspark.sql.types import DecimalType, StringType

from tallystar.functions.money import TOTAL_TYPE
from tallystar.functions.nulls import hash_or_null
from tallystar.operators.frames import create_local_df
from tallystar.schema import Table

# Each HyperLogLog (HLL) sketch has 2**14 buckets: at most 16 KiB, with a standard error below 1%.
SKETCH_BITS = 14
MERGE_BRANCHES = 512

# Decimals are multiplied by this factor so that conversion errors can be computed as integers.
_SCALE_FACTOR = 10**TOTAL_TYPE.scale


def compare_schema(df: DataFrame, table: Table) -> DataFrame:
    """Report each column's position and compare its actual and declared types. Columns missing on either side fail."""
    declared_types = {field.name: field.type.simpleString() for field in table.fields}
    actual_types = dict(df.dtypes)
    rows = [
        (position, name, dtype, declared_types.get(name))
        for position, (name, dtype) in enumerate(actual_types.items(), 1)
    ]
    rows += [
        (None, name, None, dtype)
        for name, dtype in declared_types.items()
        if name not in actual_types
    ]
    return create_local_df(
        df.sparkSession,
        [(*row, row[2] == row[3]) for row in rows],
        "ordinal_position int, column_name string, data_type string, declared_type string, passed boolean",
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type, non-null count and, for strings, maximum length."""
    summaries = []
    for position, field in enumerate(df.schema, 1):
        max_length = (
            f"max(length(`{field.name}`))"
            if isinstance(field.dataType, StringType)
            else "CAST(NULL AS INT)"
        )
        summaries.append(
            f"struct({position} AS ordinal_position, '{field.name}' AS column_name,"
            f" '{field.dataType.simpleString()}' AS data_type, count(`{field.name}`) AS filled_rows,"
            f" {max_length} AS max_length)"
        )
    return df.selectExpr(f"inline(array({', '.join(summaries)}))")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return ``(column, line_count)`` for each distinct value, including null."""
    return df.groupBy(column).agg(count("*").alias("line_count"))


def grain(df: DataFrame, key: str) -> DataFrame:
    """Return ``(row_count, distinct_keys)``, which are equal only if the key is unique and non-null."""
    return df.agg(
        count("*").alias("row_count"), count_distinct(key).alias("distinct_keys")
    )


def build_distinct_sketches(
    df: DataFrame,
    group_by: Sequence[str],
    count_cols: Mapping[str, str],
    sketch_cols: Mapping[str, str],
) -> DataFrame:
    """Compute exact non-null counts (``count_cols``) and mergeable HLL sketches (``sketch_cols``) per group.

    Both arguments map output columns to source columns. Values are hashed first because sketches support only a few
    types and ignore empty strings. Every input split produces its own sketches, so they are merged in two stages.
    """
    partials = (
        df.withColumn("_branch", spark_partition_id() % MERGE_BRANCHES)
        .groupBy(*group_by, "_branch")
        .agg(
            *(count(column).alias(name) for name, column in count_cols.items()),
            *(
                hll_sketch_agg(hash_or_null(column), SKETCH_BITS).alias(name)
                for name, column in sketch_cols.items()
            ),
        )
    )
    return partials.groupBy(*group_by).agg(
        *(expr(f"ifnull(sum(`{name}`), 0) AS `{name}`") for name in count_cols),
        *(expr(f"hll_union_agg(`{name}`) AS `{name}`") for name in sketch_cols),
    )


def estimate_cardinality(df: DataFrame) -> DataFrame:
    """Estimate cardinality as ``(column_name, filled_rows, distinct_values)`` in one pass, shuffling only sketches."""
    count_cols = {f"filled_{n}": name for n, name in enumerate(df.columns)}
    sketch_cols = {f"sketch_{n}": name for n, name in enumerate(df.columns)}
    stack_args = ", ".join(
        f"'{name}', filled_{n}, hll_sketch_estimate(sketch_{n})"
        for n, name in enumerate(df.columns)
    )
    stack_expr = f"stack({len(count_cols)}, {stack_args}) AS (column_name, filled_rows, distinct_values)"
    return build_distinct_sketches(df, [], count_cols, sketch_cols).selectExpr(
        stack_expr
    )


def measure_cast_loss(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure the precision lost by casting decimal columns to truncated integers, rounded integers or 32-bit floats.

    Returns one row per ``column_name`` and ``target_type`` with ``rows_changed``, ``total_abs_error`` and ``net_error``.
    """
    for name in columns:
        dtype = df.schema[name].dataType
        if (
            not isinstance(dtype, DecimalType)
            or dtype.scale > TOTAL_TYPE.scale
            or dtype.precision - dtype.scale > 11
        ):
            raise TypeError(
                f"{name} must be a decimal of at most 11 digits before the point and {TOTAL_TYPE.scale} after"
            )

    def sum_as_decimal(scaled_expr: str) -> str:
        return f"CAST(ifnull(sum({scaled_expr}), 0) * {Decimal(1) / _SCALE_FACTOR} AS {TOTAL_TYPE.simpleString()})"

    errors = {
        (name, target): error
        for name in columns
        for target, error in _conversion_errors(f"`{name}`").items()
    }
    summaries = [
        f"struct('{name}' AS column_name, '{target}' AS target_type, count_if(error_{n} != 0) AS rows_changed,"
        f" {sum_as_decimal(f'abs(error_{n})')} AS total_abs_error, {sum_as_decimal(f'error_{n}')} AS net_error)"
        for n, (name, target) in enumerate(errors)
    ]
    return (
        df.selectExpr(
            *(
                f"CAST(`{name}` * {_SCALE_FACTOR} AS BIGINT) AS `{name}`"
                for name in columns
            )
        )
        .selectExpr(
            *(f"{error} AS error_{n}" for n, error in enumerate(errors.values()))
        )
        .selectExpr(f"inline(array({', '.join(summaries)}))")
    )


def _conversion_errors(scaled_expr: str) -> dict[str, str]:
    """Return SQL for converted minus original, per type. Floats have 24 significant bits, so scaling as a double is exact."""
    fraction = f"({scaled_expr} % {_SCALE_FACTOR})"
    sign = f"IF({scaled_expr} < 0, -1, 1)"
    float_round_trip = f"floor(CAST(CAST(abs({scaled_expr}) / {_SCALE_FACTOR} AS FLOAT) AS DOUBLE) * {_SCALE_FACTOR} + 0.5D)"
    return {
        "int_truncated": f"-{fraction}",
        "int_rounded": f"IF(2 * abs({fraction}) >= {_SCALE_FACTOR}, {sign} * {_SCALE_FACTOR}, 0) - {fraction}",
        "float": f"{sign} * {float_round_trip} - {scaled_expr}",
    }
