"""Create store tables from their declared schemas, then load them with constraints enforced on write.

Every incoming row is validated against the table's type, length, not-null, primary key, unique and foreign key
constraints. In strict mode, any invalid row rejects the whole batch with a ``ConstraintError`` listing each violated
constraint, and the store is unchanged. Otherwise valid rows are appended and invalid rows go to the quarantine table
defined by ``build_quarantine_table(table)``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    explode,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import IntegerType

from tallystar.operators.constraints import (
    find_orphan_keys,
    enforce,
    violates_field_type,
    count_rows_per_key,
    rule_name,
)
from tallystar.operators.sieve import add_membership_flags, prune_lookup_table
from tallystar.runtime import run_concurrently, stage, temporary_stages
from tallystar.schema import Field, Table, text
from tallystar.sources.store import Draft, Store


class _Rule(NamedTuple):
    kind: str
    columns: tuple[str, ...]

    @property
    def flag(self) -> str:
        """The name of the temporary column that flags violations of this rule."""
        return "_".join(["_breaks", *self.kind.split(), *self.columns])


def build_quarantine_table(table: Table) -> Table:
    """Define a quarantine table of rejected rows, with their ``batch`` and the invalid columns in ``broken_rules``.

    For type violations, ``offered`` holds the original row as JSON.
    """
    fields = (
        Field("batch", IntegerType()),
        *table.fields,
        text("broken_rules"),
        text("offered"),
    )
    return Table(f"{table.name}_refused", fields)


def replace_table(
    store: Store, table: Table, df: DataFrame | None = None, strict: bool = True
) -> DataFrame:
    """Create or replace the declared table, regardless of any existing schema, and load ``df`` if given."""
    draft = store.revise()
    draft.create(table)
    draft.tables.pop(build_quarantine_table(table).name, None)
    if df is not None:
        with temporary_stages():
            draft.append(
                table.name,
                _enforce_constraints(draft, table, df, {}, strict, draft.version),
            )
    return draft.publish().read(table.name)


def insert_into(
    store: Store,
    table: Table,
    df: DataFrame,
    by_position: bool = False,
    links: Mapping[str, Table] | None = None,
    strict: bool = True,
    batch: int | None = None,
    arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Append rows to an existing table and return the updated table. Existing rows are never modified.

    Columns are matched by name unless ``by_position`` is set. ``links`` maps each foreign key to the table it
    references in the same store. ``batch`` labels the quarantined rows and defaults to the store's version.
    ``arrange`` sets the storage layout of the valid rows, and must add the partition column if the table has one.
    """
    draft = store.revise()
    df = df.toDF(*table.columns) if by_position else df
    with temporary_stages():
        valid_df = _enforce_constraints(
            draft,
            table,
            df,
            links or {},
            strict,
            draft.version if batch is None else batch,
        )
        draft.append(table.name, arrange(valid_df))
    return draft.publish().read(table.name)


def _enforce_constraints(
    draft: Draft,
    table: Table,
    df: DataFrame,
    links: Mapping[str, Table],
    strict: bool,
    batch: int,
) -> DataFrame:
    """Return the valid rows. Invalid rows raise an error in strict mode and are quarantined otherwise."""
    flagged_df, rules = _flag_violations(draft, table, df, links)
    if not rules:
        return table.conform(df)
    if strict:
        rule_names = array(
            *(
                when(col(rule.flag), rule_name(table, rule.kind, *rule.columns))
                for rule in rules
            )
        )
        enforce(
            [
                flagged_df.select(
                    explode(array_compact(rule_names)).alias("rule"),
                    lit(1).alias("violations"),
                )
            ]
        )
        return table.conform(df)

    quarantine = build_quarantine_table(table)
    if quarantine.name not in draft.tables:
        draft.create(quarantine)
    violation_exprs = {
        name: " OR ".join(f"`{rule.flag}`" for rule in rules if name in rule.columns)
        for name in table.columns
    }
    invalid_columns = concat_ws(
        ",",
        *(when(F.expr(expr), name) for name, expr in violation_exprs.items() if expr),
    )
    flagged_df = flagged_df.withColumns(
        {"batch": lit(batch), "broken_rules": invalid_columns}
    )
    draft.append(quarantine.name, flagged_df.where("broken_rules != ''"))
    return flagged_df.where("broken_rules = ''").select(table.columns)


def _flag_violations(
    draft: Draft, table: Table, df: DataFrame, links: Mapping[str, Table]
) -> tuple[DataFrame, list[_Rule]]:
    """Return the typed rows with one violation flag per rule, along with the rules.

    Keys are checked separately to avoid shuffling valid rows.
    """
    table.require_columns(df)
    fields_to_check = [
        field
        for field in table.fields
        if field.max_length or df.schema[field.name].dataType != field.type
    ]
    row_checks = {
        _Rule("type", (field.name,)): violates_field_type(df, field)
        for field in fields_to_check
    }
    original_json = when(
        reduce(or_, row_checks.values(), lit(False)), to_json(struct(*table.columns))
    )
    required_columns = (
        table.columns if table.not_null else filter(None, [table.primary_key])
    )
    row_checks |= {
        _Rule("not null", (name,)): col(name).isNull() for name in required_columns
    }
    typed_df = df.select(
        *(col(field.name).try_cast(field.type) for field in table.fields),
        *(condition.alias(rule.flag) for rule, condition in row_checks.items()),
        original_json.alias("offered"),
    )

    key_rules = [
        _Rule("primary key", (table.primary_key,)),
        _Rule("unique", table.unique),
    ]
    invalid_keys = {
        rule: _find_conflicting_keys(typed_df, draft.read(table.name), rule.columns)
        for rule in key_rules
        if any(rule.columns)
    }
    parent_keys = {
        column: draft.read(parent.name).select(parent.primary_key)
        for column, parent in links.items()
    }
    invalid_keys |= {
        _Rule("foreign key", (column,)): keys_df
        for column, keys_df in find_orphan_keys(typed_df, parent_keys).items()
    }
    staged_dfs = run_concurrently(
        df.sparkSession, [partial(stage, keys_df) for keys_df in invalid_keys.values()]
    )
    return add_membership_flags(
        typed_df,
        {
            rule.flag: keys_df
            for rule, keys_df in zip(invalid_keys, staged_dfs, strict=True)
        },
    ), [*row_checks, *invalid_keys]


def _find_conflicting_keys(
    incoming_df: DataFrame, existing_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the incoming keys that are duplicated within the batch or already exist in the table."""
    counts_df = stage(
        count_rows_per_key(incoming_df.dropna(subset=list(columns)), columns)
    )
    matched_df = prune_lookup_table(
        counts_df, existing_df.select(*columns), columns
    ).join(counts_df, list(columns), "left_semi")
    return (
        counts_df.where("row_count > 1")
        .select(*columns)
        .unionByName(matched_df)
        .distinct()
    )
