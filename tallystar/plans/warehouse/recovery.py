"""Recover lines that a build would quarantine, using only unambiguous repairs.

A null is filled when lines with the same id have exactly one distinct non-null value, then identical lines are
deduplicated. Conflicts are left unresolved, so loadable lines are unchanged and the repair is idempotent.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when

from tallystar.functions.nulls import any_null
from tallystar.operators.constraints import count_rows_per_key, find_unique_violations
from tallystar.operators.joins import Lookup, apply_lookups
from tallystar.operators.sieve import add_membership_flags, may_be_listed
from tallystar.plans.warehouse.build import QUARANTINED_LINES
from tallystar.plans.warehouse.screening import screen_lines
from tallystar.retail import ORDER_LINES, RETAIL
from tallystar.runtime import run_concurrently, stage, temporary_stages
from tallystar.sources.store import Snapshot, Store

RECOVERED_LINES = "recovered_lines"

# Maps each id to the columns it should functionally determine.
FUNCTIONAL_DEPENDENCIES = {
    "customer_id": ("customer_name", "segment"),
    "product_id": ("product_name", "category", "sub_category"),
    "order_id": ("order_date", "ship_mode"),
}
_FILLABLE_COLUMNS = [
    name for names in FUNCTIONAL_DEPENDENCIES.values() for name in names
]


@temporary_stages()
def recover_lines(lines: DataFrame, store: Store) -> Snapshot:
    """Publish the repaired ``order_lines``, the remaining ``quarantined_lines`` and the ``recovered_lines``.

    Each recovered line records how many input lines were merged into it (``source_lines``) and how many of their nulls
    were filled (``filled_values``). Only lines with a null to fill or a duplicate row id are shuffled.
    """
    lines = ORDER_LINES.conform(lines)
    flagged = add_membership_flags(
        lines,
        {
            "_is_shared": stage(
                find_unique_violations(lines, ["row_id"]).select("row_id")
            )
        },
    )
    needs_repair = col("_is_shared") | any_null(["row_id", *_FILLABLE_COLUMNS])
    repaired = stage(
        _repair_lines(
            stage(count_rows_per_key(flagged.where(needs_repair), lines.columns)), lines
        )
    )

    draft = store.rebuild()
    draft.write(
        ORDER_LINES.name,
        flagged.where(~needs_repair)
        .select(lines.columns)
        .union(repaired.select(lines.columns)),
    )
    screening = screen_lines(draft.read(ORDER_LINES.name), RETAIL)
    recovered = replace(
        screening, lines=repaired.where("source_lines > 1 OR filled_values > 0")
    ).loadable
    outputs = {QUARANTINED_LINES: screening.set_aside, RECOVERED_LINES: recovered}
    run_concurrently(
        store.spark, [partial(draft.write, name, df) for name, df in outputs.items()]
    )
    return draft.publish()


def _repair_lines(candidates: DataFrame, lines: DataFrame) -> DataFrame:
    """Fill nulls in ``candidates`` (distinct lines with a ``row_count`` column) and deduplicate the result."""

    def build_fill_lookup(key: str) -> Lookup:
        columns = FUNCTIONAL_DEPENDENCIES[key]
        keys_to_fill = candidates.where(any_null(columns)).select(key).dropna()
        versions = (
            lines.select(key, *columns).where(may_be_listed(keys_to_fill)).distinct()
        )
        fill_values = [
            when(F.min(name) == F.max(name), F.min(name)).alias(f"_{name}")
            for name in columns
        ]
        return Lookup(stage(versions.groupBy(key).agg(*fill_values)), [key])

    joined = apply_lookups(
        candidates,
        run_concurrently(
            lines.sparkSession,
            [partial(build_fill_lookup, key) for key in FUNCTIONAL_DEPENDENCIES],
        ),
    )
    fill_count = sum(
        (col(name).isNull() & col(f"_{name}").isNotNull()).cast("int")
        for name in _FILLABLE_COLUMNS
    )
    filled = joined.withColumns(
        {
            "_gains": fill_count,
            **{name: coalesce(name, f"_{name}") for name in _FILLABLE_COLUMNS},
        }
    )
    counts = F.sum("row_count").alias("source_lines"), expr(
        "sum(row_count * _gains) AS filled_values"
    )
    return filled.groupBy(*lines.columns).agg(*counts)
