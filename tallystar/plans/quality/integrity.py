"""Report a star schema's primary and foreign key violations so they can be fixed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallystar.functions.dates import is_day_key
from tallystar.operators.constraints import (
    count_orphan_rows,
    find_primary_key_violations,
    count_rows_per_key,
)
from tallystar.operators.frames import union_with_label
from tallystar.operators.star import Star
from tallystar.schema import StarModel


def _cast_keys_to_string(violations: DataFrame) -> DataFrame:
    return violations.select(
        violations[0].cast("string").alias("key_value"), "row_count"
    )


def broken_primary_keys(lines: DataFrame, model: StarModel) -> DataFrame:
    """Find the null and duplicate keys that loading every line would create in the fact and natural-key dimensions."""
    candidates = {model.fact: lines} | {
        table: lines.select(*table.columns).distinct() for table in model.natural
    }
    violations = {
        table.name: find_primary_key_violations(df, table.primary_key)
        for table, df in candidates.items()
    }
    return union_with_label(
        {name: _cast_keys_to_string(df) for name, df in violations.items()},
        "table_name",
    )


def find_foreign_key_violations(star: Star) -> DataFrame:
    """Find the fact's orphaned foreign keys per ``link``. Without a date dimension, date keys must be valid dates."""
    violations = {}
    for key, table in star.model.links.items():
        if table == star.model.calendar and not star.has_calendar:
            violations[key] = count_rows_per_key(star.fact, [key]).where(
                ~is_day_key(key)
            )
        else:
            violations[key] = count_orphan_rows(
                star.fact, key, star.read(table), table.primary_key
            )
    return union_with_label(
        {key: _cast_keys_to_string(df) for key, df in violations.items()}, "link"
    )
