"""Validate raw lines against the star schema's constraints and split them into loadable and quarantined lines.

A line is loadable if it has no nulls, its primary key is unique, and none of its natural keys has conflicting
attributes on another line. When lines conflict, neither can be trusted, so both are quarantined.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    count_if,
    explode,
    expr,
    size,
    when,
)

from tallystar.functions.money import total
from tallystar.functions.nulls import any_null
from tallystar.operators.constraints import (
    as_check,
    primary_key_rule,
    find_unique_violations,
)
from tallystar.operators.dependencies import count_conflicts
from tallystar.operators.sieve import add_membership_flags
from tallystar.runtime import run_concurrently, stage
from tallystar.schema import StarModel, Table

InvalidKeys = dict[Table, DataFrame]


@dataclass(frozen=True)
class ScreeningResult:
    """Raw lines and the key values that violate the primary key of the fact table or a natural key dimension."""

    lines: DataFrame
    model: StarModel
    bad_keys: InvalidKeys

    @cached_property
    def _marked(self) -> DataFrame:
        """The lines with ``_is_loadable`` and one key violation flag per table, named after that table."""
        flagged = add_membership_flags(
            self.lines, {table.name: keys for table, keys in self.bad_keys.items()}
        )
        has_bad_key = expr(
            " OR ".join(table.name for table in self.bad_keys) or "false"
        )
        return flagged.withColumn(
            "_is_loadable", ~any_null(self.lines.columns) & ~has_bad_key
        )

    @property
    def loadable(self) -> DataFrame:
        return self._marked.where("_is_loadable").select(*self.lines.columns)

    @property
    def set_aside(self) -> DataFrame:
        """The quarantined lines with their ``reasons``, such as ``null ship_date`` or ``repeated row_id``."""
        reason_exprs = [
            f"IF(`{name}` IS NULL, 'null {name}', NULL)" for name in self.lines.columns
        ]
        for table in self.bad_keys:
            violation = "repeated" if table == self.model.fact else "conflicting"
            reason_exprs.append(
                f"IF({table.name}, '{violation} {table.primary_key}', NULL)"
            )
        reasons = array_compact(expr(f"array({', '.join(reason_exprs)})"))
        return self._marked.where("NOT _is_loadable").select(
            *self.lines.columns, reasons.alias("reasons")
        )

    @property
    def not_null_rule(self) -> str:
        return f"{self.model.source.name} not null"

    def checks(self) -> list[DataFrame]:
        """Return the checks that ``enforce`` runs to verify that every line is loadable."""
        not_null_check = as_check(
            self.lines.where(any_null(self.lines.columns)), self.not_null_rule
        )
        return [
            not_null_check,
            *(
                as_check(keys, primary_key_rule(table))
                for table, keys in self.bad_keys.items()
            ),
        ]


def screen_lines(
    lines: DataFrame, model: StarModel, bad_keys: InvalidKeys | None = None
) -> ScreeningResult:
    """Find duplicate and conflicting keys. Only key columns are shuffled; violations are staged so their size is known.

    If precomputed ``bad_keys`` are passed, no data is read. Pass ``{}`` for lines already known to be loadable.
    """
    lines = model.source.conform(lines)
    if bad_keys is not None:
        return ScreeningResult(lines, model, bad_keys)
    primary_key = model.fact.primary_key
    violations = {
        model.fact: find_unique_violations(lines, [primary_key]).select(primary_key)
    }
    for table in model.natural:
        conflicts = count_conflicts(
            lines, table.primary_key, {name: name for name in table.attributes}
        )
        violations[table] = conflicts.select(table.primary_key).dropna()
    staged = run_concurrently(
        lines.sparkSession, [partial(stage, keys) for keys in violations.values()]
    )
    return ScreeningResult(lines, model, dict(zip(violations, staged, strict=True)))


def quarantine_impact_by_reason(quarantined: DataFrame) -> DataFrame:
    """Aggregate quarantined lines and revenue by reason, including what fixing that reason alone would recover."""
    is_sole_reason = size("reasons") == 1
    return (
        quarantined.withColumn("reason", explode("reasons"))
        .groupBy("reason")
        .agg(
            count("*").alias("line_count"),
            total("sales").alias("revenue"),
            count_if(is_sole_reason).alias("recoverable_lines"),
            total(when(is_sole_reason, col("sales"))).alias("recoverable_revenue"),
        )
    )
