"""Build and extend dimensions from denormalized lines, and resolve the lines' dimension keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tallystar.functions.dates import date_key
from tallystar.functions.nulls import any_null, ascending_sort_keys
from tallystar.operators.constraints import enforce, table_checks
from tallystar.operators.joins import Lookup, apply_lookups
from tallystar.operators.ordering import add_sequential_key
from tallystar.operators.sieve import prune_lookup_table
from tallystar.runtime import (
    checkpoint,
    estimate_size_bytes,
    materialize_if_large,
    run_concurrently,
)
from tallystar.schema import StarModel, Table

HotKeys = Mapping[Table, Sequence[int]]


class Dimension(NamedTuple):
    """A dimension's ``members`` and its rejected combinations (``left_out``), which include a ``line_count``."""

    members: DataFrame
    left_out: DataFrame


def _count_combinations(lines: DataFrame, columns: list[str]) -> DataFrame:
    return checkpoint(lines.groupBy(*columns).agg(count("*").alias("line_count")))


def build_natural_key_dimension(
    lines: DataFrame, table: Table, strict: bool = False
) -> Dimension:
    """Build a dimension from the natural keys that have exactly one distinct non-null value per attribute.

    Conflicting keys are always rejected. With ``strict``, any null or conflict raises a ``ConstraintError`` instead.
    """
    key = table.primary_key
    versions = _count_combinations(lines, table.columns)
    if strict:
        enforce(table_checks(versions, table))
    is_consistent = expr(
        " AND ".join(f"min(`{name}`) = max(`{name}`)" for name in table.attributes)
    )
    members = (
        versions.dropna(subset=[key])
        .groupBy(key)
        .agg(
            *(F.min(name).alias(name) for name in table.attributes),
            is_consistent.alias("_settled"),
        )
        .where("_settled")
        .select(*table.columns)
    )
    return Dimension(members, versions.join(members, key, "left_anti"))


def number_members(combinations: DataFrame, table: Table, start: int = 1) -> DataFrame:
    """Assign consecutive surrogate keys to distinct combinations, ordered by the table's unique columns."""
    return add_sequential_key(
        combinations, ascending_sort_keys(*table.unique), table.primary_key, start
    ).select(*table.columns)


def build_surrogate_key_dimension(lines: DataFrame, table: Table) -> Dimension:
    """Build a dimension with one surrogate key per distinct attribute combination, rejecting those with nulls."""
    combinations = _count_combinations(lines, table.attributes)
    return Dimension(
        number_members(combinations.dropna(), table),
        combinations.where(any_null(table.attributes)),
    )


def build_new_members(
    lines: DataFrame, members: DataFrame, fact: DataFrame, table: Table
) -> DataFrame:
    """Assign surrogate keys to attribute combinations that have no nulls and are not yet in ``members``.

    New keys start above the maximum key in both the dimension and the fact table. Otherwise, a new member could reuse
    the key of an orphaned fact row and link it to the wrong attributes.
    """
    key = table.primary_key
    max_key = members.select(key).union(fact.select(key)).agg(F.max(key)).first()[0]
    new_combinations = (
        lines.select(*table.attributes)
        .dropna()
        .distinct()
        .join(members, table.attributes, "left_anti")
    )
    return number_members(
        new_combinations, table, 1 if max_key is None else max_key + 1
    )


def lookup_members(lines: DataFrame, members: DataFrame, table: Table) -> DataFrame:
    """Look up the members needed by a small batch of lines without shuffling the rest of the stored dimension.

    Members are deduplicated to their lowest key so that an externally built dimension cannot cause join fan-out.
    """
    min_key = F.min(table.primary_key).alias(table.primary_key)
    return materialize_if_large(
        prune_lookup_table(lines, members, table.attributes)
        .groupBy(*table.attributes)
        .agg(min_key)
    )


def derive_dimensions(
    lines: DataFrame, tables: Sequence[Table]
) -> dict[Table, DataFrame]:
    """Derive surrogate key dimensions from ``lines``. Nulls are kept, so a null-safe lookup matches every line."""

    def build_members(table: Table) -> DataFrame:
        return materialize_if_large(
            number_members(lines.select(*table.attributes).distinct(), table)
        )

    return dict(
        zip(
            tables,
            run_concurrently(
                lines.sparkSession, [partial(build_members, t) for t in tables]
            ),
            strict=True,
        )
    )


def with_dimension_keys(
    lines: DataFrame,
    dimensions: Mapping[Table, DataFrame],
    null_safe: bool = False,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Replace each dimension's attributes with its key. Unmatched lines are kept with a null key.

    Small dimensions are joined first to narrow the rows before a large one forces a shuffle. The lines are scanned
    for the hot keys of each large dimension, unless its ``hot_keys`` are provided.
    """
    tables = sorted(
        dimensions, key=lambda table: estimate_size_bytes(dimensions[table])
    )
    hot_keys = hot_keys or {}
    lookups = [
        Lookup(
            dimensions[table],
            table.attributes,
            null_safe=null_safe,
            replaces=True,
            hot_keys=hot_keys.get(table),
        )
        for table in tables
    ]
    return apply_lookups(lines, lookups)


def build_fact_rows(
    lines: DataFrame,
    dimensions: Mapping[Table, DataFrame],
    model: StarModel,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Build one fact row per line. Date keys are computed directly, avoiding a join to the date dimension."""
    with_date_keys = lines.withColumns(
        {key: date_key(col(date)) for date, key in model.date_keys.items()}
    )
    required_cols = {
        *model.fact.columns,
        *(name for table in dimensions for name in table.attributes),
    }
    projected = with_date_keys.select(
        *(name for name in with_date_keys.columns if name in required_cols)
    )
    return model.fact.conform(
        with_dimension_keys(projected, dimensions, hot_keys=hot_keys)
    )
