"""Infer a star schema for a flat table using only its column types and data.

Spark profiles every column and every pair of descriptive columns over the full table. The proposal is then derived
from those statistics, which have one row per column or column pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import permutations
from math import prod
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import DateType, FractionalType, NumericType

from tallystar.operators.dependencies import estimate_disagreement, measure_dependencies
from tallystar.operators.frames import create_local_df
from tallystar.operators.profiling import estimate_cardinality


@dataclass(frozen=True)
class Thresholds:
    """Tolerances for dirty data when inferring a star schema.

    Attributes:
        grain_uniqueness: minimum ratio of distinct values to non-null rows for a column to define the grain.
        degenerate_uniqueness: the same minimum for a degenerate dimension, which must also determine a date.
        strength: minimum proportional reduction in prediction error for one column to count as determining another.
        key_conflicts: maximum fraction of a natural key's values that may have conflicts, which need manual repair.
        junk_rows: maximum number of value combinations in a junk dimension.
    """

    grain_uniqueness: float = 0.9
    degenerate_uniqueness: float = 0.1
    strength: float = 0.9
    key_conflicts: float = 0.02
    junk_rows: int = 10_000


class _Dependency(NamedTuple):
    strength: float
    key_conflicts: float


class _ColumnAssignment(NamedTuple):
    table_name: str
    table_kind: str
    role: str


_GRAIN = _ColumnAssignment("fact", "fact", "grain")
_MEASURE = _ColumnAssignment("fact", "fact", "measure")
_DEGENERATE = _ColumnAssignment("fact", "degenerate", "key")
_DATE = _ColumnAssignment("dim_date", "calendar", "key")
_JUNK = _ColumnAssignment("dim_junk", "junk", "attribute")


def propose_star(df: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Return one row per column with its proposed table, table kind, role and supporting statistics.

    Kinds are ``fact``, ``degenerate``, ``calendar``, ``natural_key``, ``surrogate_key`` and ``junk``.
    """
    profile = estimate_cardinality(df).collect()
    cardinality = {row.column_name: row.distinct_values for row in profile}
    uniqueness = {
        row.column_name: row.distinct_values / max(row.filled_rows, 1)
        for row in profile
    }

    def get_columns_of_type(data_type: type) -> list[str]:
        return [
            field.name for field in df.schema if isinstance(field.dataType, data_type)
        ]

    date_columns = get_columns_of_type(DateType)
    assignments = dict.fromkeys(
        get_columns_of_type(FractionalType), _MEASURE
    ) | dict.fromkeys(date_columns, _DATE)

    def get_unassigned() -> list[str]:
        return [name for name in df.columns if name not in assignments]

    grain = max(get_unassigned(), key=uniqueness.get, default=None)
    if grain and uniqueness[grain] >= thresholds.grain_uniqueness:
        assignments[grain] = _GRAIN

    estimates = (
        estimate_disagreement(df, get_unassigned(), date_columns).dropna().collect()
        if get_unassigned() and date_columns
        else []
    )
    for name, _, disagreement in estimates:
        determines_date = disagreement <= 1 - thresholds.strength
        if determines_date and uniqueness[name] >= thresholds.degenerate_uniqueness:
            assignments[name] = _DEGENERATE

    dependencies = _measure_dependencies(df, sorted(permutations(get_unassigned(), 2)))
    strong_deps = {
        pair: dep
        for pair, dep in dependencies.items()
        if dep.strength >= thresholds.strength
    }
    for columns in _connected_components(strong_deps):
        assignments |= _propose_dimension(
            [name for name in df.columns if name in columns],
            dependencies,
            cardinality,
            thresholds,
        )
    assignments |= {
        name: _MEASURE
        for name in get_unassigned()
        if name in get_columns_of_type(NumericType)
    }
    assignments |= _assign_remaining_columns(get_unassigned(), cardinality, thresholds)

    def get_best_determinant(name: str) -> tuple:
        determinants = [
            (key, dep.strength)
            for (key, dependent), dep in strong_deps.items()
            if dependent == name
        ]
        return max(
            sorted(determinants),
            key=lambda candidate: candidate[1],
            default=(None, None),
        )

    return create_local_df(
        df.sparkSession,
        [
            (name, *assignments[name], cardinality[name], *get_best_determinant(name))
            for name in df.columns
        ],
        "column_name string, table_name string, table_kind string, role string,"
        " distinct_values bigint, determined_by string, strength double",
    )


def _measure_dependencies(
    df: DataFrame, pairs: list[tuple[str, str]]
) -> dict[tuple[str, str], _Dependency]:
    """Measure how well the first column of each pair predicts the second, relative to always predicting its mode.

    The first row of each key trivially satisfies the dependency, so it is excluded from the error rate.
    """
    if not pairs:
        return {}
    baseline_pairs = sorted({("_nothing", dependent) for _, dependent in pairs})
    rows = measure_dependencies(
        df.withColumn("_nothing", lit("")), pairs + baseline_pairs
    ).collect()
    stats = {
        (row.determinant, row.dependent): row
        for row in rows
        if row.row_count > row.key_count
    }
    error = {
        pair: row.rows_to_fix / (row.row_count - row.key_count)
        for pair, row in stats.items()
    }
    return {
        (a, b): _Dependency(
            1 - error[a, b] / error["_nothing", b],
            stats[a, b].violating_keys / stats[a, b].key_count,
        )
        for a, b in pairs
        if (a, b) in stats and error.get(("_nothing", b))
    }


def _connected_components(pairs: Iterable[tuple[str, str]]) -> list[set[str]]:
    groups: list[set[str]] = []
    for pair in pairs:
        overlapping = [group for group in groups if group & set(pair)]
        groups = [group for group in groups if group not in overlapping] + [
            set(pair).union(*overlapping)
        ]
    return groups


def _propose_dimension(
    columns: list[str],
    dependencies: Mapping[tuple[str, str], _Dependency],
    cardinality: Mapping[str, int],
    thresholds: Thresholds,
) -> dict[str, _ColumnAssignment]:
    """Propose a natural key if one column determines all the others with few conflicts, otherwise a surrogate key."""

    def get_conflict_rate(key: str) -> float:
        return max(
            (
                dependencies[key, other].key_conflicts
                if (key, other) in dependencies
                else 1
            )
            for other in columns
            if other != key
        )

    key = min(columns, key=lambda name: (get_conflict_rate(name), -cardinality[name]))
    table_name = f"dim_{key.split('_')[0]}"
    if get_conflict_rate(key) > thresholds.key_conflicts:
        return dict.fromkeys(
            columns, _ColumnAssignment(table_name, "surrogate_key", "attribute")
        )
    return {
        name: _ColumnAssignment(
            table_name, "natural_key", "key" if name == key else "attribute"
        )
        for name in columns
    }


def _assign_remaining_columns(
    columns: list[str], cardinality: Mapping[str, int], thresholds: Thresholds
) -> dict[str, _ColumnAssignment]:
    """Fill a junk dimension up to its size limit, lowest cardinality first. Other columns get their own dimensions."""
    assignments, sizes = {}, []
    for name in sorted(columns, key=cardinality.get):
        sizes.append(max(cardinality[name], 1))
        is_junk = prod(sizes) <= thresholds.junk_rows
        assignments[name] = (
            _JUNK if is_junk else _ColumnAssignment(f"dim_{name}", "natural_key", "key")
        )
    return assignments
