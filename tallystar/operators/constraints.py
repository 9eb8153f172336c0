"""Find integrity constraint violations and fail the job if there are any.

Every check pre-aggregates by key before it shuffles or joins, so a skewed key costs only one row per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from tallystar.functions.nulls import any_null
from tallystar.operators.frames import union_all
from tallystar.runtime import stage
from tallystar.schema import Field, Table


class ConstraintError(ValueError):
    """Raised when data violates declared rules. ``violations`` maps each failed rule to its row or key count."""

    def __init__(self, violations: Mapping[str, int]) -> None:
        self.violations = dict(sorted(violations.items()))
        super().__init__(
            "; ".join(f"{rule}: {count}" for rule, count in self.violations.items())
        )


def _count_violations_per_column(
    df: DataFrame, conditions: Mapping[str, str]
) -> DataFrame:
    counts = df.selectExpr(
        *(
            f"count_if({condition}) AS `{name}`"
            for name, condition in conditions.items()
        )
    )
    return counts.unpivot([], None, "column_name", "violations")


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the nulls in each column in a single pass, returning ``(column_name, violations)``."""
    return _count_violations_per_column(
        df, {name: f"`{name}` IS NULL" for name in columns}
    )


def violates_field_type(df: DataFrame, field: Field) -> Column:
    """Flag values that exceed the field's maximum length or cannot be cast to its type without loss."""
    value = col(field.name)
    source_type = df.schema[field.name].dataType
    cast_value = value.try_cast(field.type)
    is_valid = cast_value.isNotNull()
    if field.max_length is not None:
        is_valid &= length(cast_value) <= field.max_length
    if source_type != field.type and isinstance(
        field.type, (IntegralType, DecimalType)
    ):
        # Cast via string so that floats compare by their displayed digits, ignoring binary representation error.
        is_valid &= (
            value.cast("string")
            .try_cast("decimal(38,18)")
            .eqNullSafe(cast_value.try_cast("decimal(38,18)"))
        )
    if isinstance(field.type, DateType) and isinstance(
        source_type, (TimestampType, TimestampNTZType)
    ):
        is_valid &= cast_value.cast(source_type) == value
    return value.isNotNull() & ~is_valid


def count_rows_per_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(*columns, row_count)`` for each distinct key."""
    return df.groupBy(*columns).agg(F.count("*").alias("row_count"))


def find_primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return ``(key, row_count)`` for null and duplicate keys."""
    return count_rows_per_key(df, [key]).where(f"row_count > 1 OR `{key}` IS NULL")


def find_unique_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(*columns, row_count)`` for each duplicate key. As in SQL, keys containing a null are exempt."""
    return count_rows_per_key(df.dropna(subset=list(columns)), columns).where(
        "row_count > 1"
    )


def count_orphan_rows(
    df: DataFrame, column: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return ``(column, row_count)`` for each non-null value missing from the parent table."""
    valid_keys = parent.select(col(parent_key).alias(column))
    return count_rows_per_key(df.dropna(subset=[column]), [column]).join(
        valid_keys, column, "left_anti"
    )


def find_orphan_keys(
    df: DataFrame, parents: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return each foreign key's distinct values missing from its single-column parent. ``df`` is scanned once."""
    if not parents:
        return {}
    counts = stage(
        df.groupingSets([[name] for name in parents], *parents).agg(
            F.count("*").alias("row_count")
        )
    )
    return {
        name: counts.select(name).dropna().join(keys.toDF(name), name, "left_anti")
        for name, keys in parents.items()
    }


def as_check(violations: DataFrame, rule: str) -> DataFrame:
    """Build a check for ``enforce`` that counts each row of ``violations`` once against ``rule``."""
    return violations.select(lit(rule).alias("rule"), expr("1L AS violations"))


def rule_name(table: Table, constraint_type: str, *columns: str) -> str:
    """Format the rule name reported in a ``ConstraintError``."""
    return f"{table.name} {constraint_type} ({', '.join(columns)})"


def primary_key_rule(table: Table) -> str:
    """Return the ``rule_name`` of the table's primary key."""
    return rule_name(table, "primary key", table.primary_key)


def key_checks(df: DataFrame, table: Table) -> list[DataFrame]:
    """Build the table's not-null and primary key checks for ``enforce``."""
    checks = []
    if table.not_null:
        # The filter is pushed down to the scan, where Parquet statistics let it skip row groups without nulls.
        rules = ", ".join(
            f"IF(`{name}` IS NULL, '{table.name} not null ({name})', NULL)"
            for name in table.columns
        )
        rows_with_nulls = df.where(any_null(table.columns))
        checks.append(
            rows_with_nulls.selectExpr(
                f"explode(array({rules})) AS rule", "1L AS violations"
            ).dropna()
        )
    if table.primary_key:
        checks.append(
            as_check(
                find_primary_key_violations(df, table.primary_key),
                primary_key_rule(table),
            )
        )
    return checks


def table_checks(df: DataFrame, table: Table) -> list[DataFrame]:
    """Build the table's not-null, primary key and uniqueness checks for ``enforce``."""
    checks = key_checks(df, table)
    if columns := table.unique:
        checks.append(
            as_check(
                find_unique_violations(df, columns),
                rule_name(table, "unique", *columns),
            )
        )
    return checks


def link_checks(
    df: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> list[DataFrame]:
    """Build foreign key checks for ``enforce`` from the results of ``find_orphan_keys``."""
    return [
        as_check(keys, rule_name(table, "foreign key", name))
        for name, keys in find_orphan_keys(df, parents).items()
    ]


def enforce(checks: Iterable[DataFrame]) -> None:
    """Run the checks as one query and raise a ``ConstraintError`` listing any violated rules."""
    checks = list(checks)
    if checks and (
        violations := union_all(checks)
        .where("violations > 0")
        .groupBy("rule")
        .sum("violations")
        .collect()
    ):
        raise ConstraintError(dict(violations))
