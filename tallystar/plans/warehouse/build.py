"""Full rebuild of a star schema: write the dimensions, write the fact table, enforce constraints, then publish.

Valid lines are shuffled only when a dimension is too large to broadcast. The raw table is not modified.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from tallystar.functions.dates import date_key_to_date, date_key_to_year
from tallystar.operators.calendar import build_calendar
from tallystar.operators.constraints import enforce, link_checks, table_checks
from tallystar.operators.dimensions import number_members, build_fact_rows
from tallystar.operators.frames import fill_missing_labels, union_with_label
from tallystar.operators.joins import Lookup, hot_keys_from_counts
from tallystar.operators.star import PARTITION_YEAR, Star
from tallystar.plans.warehouse.screening import (
    InvalidKeys,
    ScreeningResult,
    screen_lines,
)
from tallystar.runtime import run_concurrently, stage, temporary_stages
from tallystar.schema import StarModel, Table
from tallystar.sources.sinks import insert_into
from tallystar.sources.store import Draft, Snapshot, Store

QUARANTINED_LINES = "quarantined_lines"

ProgressCallback = Callable[[str], None]


@temporary_stages()
def build_star(
    lines: DataFrame,
    model: StarModel,
    store: Store,
    strict: bool = False,
    progress: ProgressCallback | None = None,
    bad_keys: InvalidKeys | None = None,
) -> Star:
    """Rebuild the star schema in ``store`` from the loadable lines and quarantine the rest with their reasons.

    With ``strict``, any invalid line raises a ``ConstraintError`` listing the violated constraints. A rejected, failed
    or interrupted build leaves the previous version in place and is safe to retry. ``progress`` is called with the name
    of each completed step: ``dimensions``, ``fact`` and ``checks``.

    Pass ``bad_keys`` to reuse an earlier screening (see ``screen_lines``). The output is still fully validated.
    """
    screening = screen_lines(lines, model, bad_keys)
    if strict:
        enforce(screening.checks())
    return publish_star(screening, store, progress)


def publish_star(
    screening: ScreeningResult, store: Store, progress: ProgressCallback | None = None
) -> Star:
    """Build and publish a star schema from already screened lines. See ``build_star``."""
    draft = store.rebuild()
    members = _count_members(screening)
    steps = {
        "dimensions": partial(_write_dimensions, draft, screening.model, members),
        "fact": partial(_write_fact, draft, screening, members),
        "checks": partial(_enforce_constraints, draft, screening),
    }
    for name, step in steps.items():
        step()
        if progress:
            progress(name)
    return open_star(draft.publish(), screening.model)


def open_star(snapshot: Snapshot, model: StarModel) -> Star:
    """Load the star schema from a store snapshot."""
    read_table = cache(lambda table: snapshot.read(table.name))
    return Star(
        model,
        read_table(model.fact),
        read_table,
        has_calendar=model.calendar.name in snapshot.tables,
    )


def copy_star(star: Star, store: Store) -> Star:
    """Publish an externally built star schema as is, including orphan rows, so it can be maintained in ``store``."""
    model, draft = star.model, store.rebuild()
    tables = (
        (*model.dimensions, model.calendar) if star.has_calendar else model.dimensions
    )
    dimension_writes = [
        partial(draft.write, table.name, table.conform(star.read(table)))
        for table in tables
    ]
    fact_write = partial(
        draft.write,
        model.fact.name,
        laid_out(model.fact.conform(star.fact), model),
        PARTITION_YEAR,
    )
    run_concurrently(store.spark, [fact_write, *dimension_writes])
    return open_star(draft.publish(), model)


def append_facts(
    rows: DataFrame,
    model: StarModel,
    store: Store,
    strict: bool = False,
    batch: int | None = None,
) -> Star:
    """Append rows with resolved keys to the fact table, enforcing primary and foreign keys. Requires a stored calendar.

    Invalid rows are quarantined under ``batch`` (see ``sinks.build_quarantine_table``). With ``strict``, any violation
    rejects the whole batch.
    """
    apply_layout = partial(laid_out, model=model)
    insert_into(
        store,
        model.fact,
        rows,
        links=model.links,
        strict=strict,
        batch=batch,
        arrange=apply_layout,
    )
    return open_star(store.current(), model)


def copy_dimensions(star: Star, store: Store) -> Star:
    """Publish the dimensions with an empty fact table and a calendar covering the source's valid date keys."""
    model = star.model
    dates = star.fact.select(
        *(date_key_to_date(key).alias(date) for date, key in model.date_keys.items())
    )

    def read_table(table: Table) -> DataFrame:
        return (
            build_calendar(dates, dates.columns)
            if table == model.calendar
            else star.read(table)
        )

    return copy_star(Star(model, star.fact.limit(0), read_table), store)


def compact_fact(store: Store, model: StarModel) -> None:
    """Compact pending merge patches into the fact table to avoid the merge-on-read cost."""
    draft = store.revise()
    if draft.is_patched(model.fact.name):
        draft.write(
            model.fact.name,
            laid_out(draft.read(model.fact.name), model),
            PARTITION_YEAR,
        )
        draft.publish()


def count_table_rows(snapshot: Snapshot, model: StarModel) -> DataFrame:
    """Return ``(table_name, row_count)`` for the fact table and every dimension."""
    tables = {table.name: snapshot.read(table.name).select() for table in model.tables}
    row_counts = (
        union_with_label(tables, "table_name")
        .groupBy("table_name")
        .agg(count("*").alias("row_count"))
    )
    return fill_missing_labels(row_counts, "table_name", tables)


def partition_year(model: StarModel) -> Column:
    """Return the partition year of a fact row. Years outside 1-9999 map to partition 0."""
    year = date_key_to_year(col(model.date_keys[model.partition_date]))
    return when(year.between(1, 9999), year).otherwise(0)


def laid_out(fact: DataFrame, model: StarModel) -> DataFrame:
    """Add the year partition column and sort by date within partitions for writing. Requires no shuffle."""
    with_year = fact.withColumn(PARTITION_YEAR, partition_year(model))
    return with_year.sortWithinPartitions(
        PARTITION_YEAR, model.date_keys[model.partition_date]
    )


def build_constraint_checks(star: Star) -> list[DataFrame]:
    """Build all not-null, primary key, unique and foreign key checks for ``enforce``. Requires a calendar."""
    model = star.model
    table_dfs = {
        table: star.fact if table == model.fact else star.read(table)
        for table in model.tables
    }
    checks = [
        check for table, df in table_dfs.items() for check in table_checks(df, table)
    ]
    parent_keys = {
        key: table_dfs[dim].select(dim.primary_key) for key, dim in model.links.items()
    }
    return checks + link_checks(star.fact, model.fact, parent_keys)


def _count_members(screening: ScreeningResult) -> DataFrame:
    """Count loadable lines (``_lines``) per dimension member and date combination.

    Columns outside a row's grouping set are null.
    """
    model = screening.model
    dates = list(screening.model.date_keys)
    # The loadable filter reads every column, so collect the members of all dimensions in a single scan.
    groupings = [
        *(table.columns for table in model.natural),
        *(table.attributes for table in model.surrogate),
        dates,
    ]
    columns = [name for grouping in groupings for name in grouping]
    return stage(
        screening.loadable.groupingSets(groupings, *columns).agg(
            count("*").alias("_lines")
        )
    )


def _write_dimensions(draft: Draft, model: StarModel, members: DataFrame) -> None:
    def write_table(table: Table) -> None:
        if table == model.calendar:
            rows = build_calendar(members, list(model.date_keys))
        elif table in model.natural:
            rows = members.select(*table.columns).dropna()
        else:
            rows = number_members(members.select(*table.attributes).dropna(), table)
        draft.write(table.name, table.conform(rows))

    run_concurrently(
        draft.store.spark,
        [partial(write_table, table) for table in (*model.dimensions, model.calendar)],
    )


def _write_fact(draft: Draft, screening: ScreeningResult, members: DataFrame) -> None:
    model = screening.model

    def write_fact() -> None:
        dimensions = {table: draft.read(table.name) for table in model.surrogate}
        hot_keys = {}
        for table, dimension_df in dimensions.items():
            counts = members.dropna(subset=table.attributes)
            hot_keys[table] = hot_keys_from_counts(
                counts, Lookup(dimension_df, table.attributes), "_lines"
            )
        fact = build_fact_rows(screening.loadable, dimensions, model, hot_keys)
        draft.write(model.fact.name, laid_out(fact, model), PARTITION_YEAR)

    run_concurrently(
        draft.store.spark,
        [write_fact, lambda: draft.write(QUARANTINED_LINES, screening.set_aside)],
    )


def _enforce_constraints(draft: Draft, screening: ScreeningResult) -> None:
    # An unmatched dimension lookup leaves a null key, so the build fails here instead of silently dropping the line.
    enforce(build_constraint_checks(open_star(draft, screening.model)))
