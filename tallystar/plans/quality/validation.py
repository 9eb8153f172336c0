"""Post-load data quality checks that catch corrupt data before it reaches downstream analysis."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, year
from pyspark.sql.types import DecimalType

from tallystar.functions.nulls import any_null
from tallystar.operators.frames import union_with_label
from tallystar.plans.quality.inventory import INVENTORY, build_layer_reports
from tallystar.retail import DECIMAL_COLUMNS, ORDER_LINES, RETAIL
from tallystar.sources.catalog import load_tables
from tallystar.sources.store import Snapshot, Store

CHECKS = "checks"


class ValidationError(ValueError):
    """Raised when a loaded table fails validation."""


@dataclass(frozen=True)
class Expectations:
    """Expectations for a complete load. Volume is checked only if ``row_count`` is set, using a relative tolerance."""

    first_year: int = 2011
    last_year: int = 2014
    row_count: int | None = None
    row_count_tolerance: float = 0.0


def volume_checks(expected: Expectations) -> list[Column]:
    """Return aggregates for ``row_count`` and, if an expected count is set, ``volume_ok``."""
    row_count = count("*")
    if expected.row_count is None:
        return [row_count.alias("row_count")]
    is_within_tolerance = (
        F.abs(row_count - expected.row_count)
        <= expected.row_count * expected.row_count_tolerance
    )
    return [row_count.alias("row_count"), is_within_tolerance.alias("volume_ok")]


def decimal_checks(lines: DataFrame) -> list[Column]:
    """Return aggregates for ``types_ok`` (money columns are decimals) and ``decimals_ok`` (any discount is fractional)."""
    is_decimal = all(
        isinstance(lines.schema[name].dataType, DecimalType) for name in DECIMAL_COLUMNS
    )
    return [
        lit(is_decimal).alias("types_ok"),
        (count_if(col("discount") % 1 != 0) > 0).alias("decimals_ok"),
    ]


def period(expected: Expectations) -> list[Column]:
    """Return aggregates for the first and last order dates, and ``period_ok`` (both are in their expected years)."""
    min_date = F.min("order_date")
    max_date = F.max("order_date")
    is_complete = year(min_date).eqNullSafe(expected.first_year) & year(
        max_date
    ).eqNullSafe(expected.last_year)
    return [
        min_date.alias("first_date"),
        max_date.alias("last_date"),
        is_complete.alias("period_ok"),
    ]


def missing_dates() -> list[Column]:
    """Return the ``rows_missing_dates`` aggregate. Date-based averages would silently skip these rows."""
    return [count_if(any_null(RETAIL.date_keys)).alias("rows_missing_dates")]


def validate(
    tables: Mapping[str, DataFrame], expected: Expectations = Expectations()
) -> DataFrame:
    """Run all checks in a single pass over each table. Failures are reported in ``passed`` rather than raised."""
    results_by_table = {
        name: lines.agg(
            *volume_checks(expected),
            *decimal_checks(lines),
            *period(expected),
            *missing_dates(),
        )
        for name, lines in tables.items()
    }
    report = union_with_label(results_by_table, "table_name")
    conditions = [
        *(name for name in report.columns if name.endswith("_ok")),
        "rows_missing_dates = 0",
    ]
    return report.withColumn("passed", expr(" AND ".join(conditions)))


def publish_checks(
    raw_store: Store, report_store: Store, expected: Expectations = Expectations()
) -> Snapshot:
    """Publish ``checks`` for the raw table, plus ``inventory`` and ``discounts`` for all tables in ``raw_store``."""
    checks = validate({ORDER_LINES.name: raw_store.read(ORDER_LINES.name)}, expected)
    return report_store.publish(
        {CHECKS: checks}
        | build_layer_reports(
            load_tables(raw_store.spark, raw_store.root), row_count=expected.row_count
        )
    )


def require_valid(reports: Snapshot) -> None:
    """Raise a ``ValidationError`` if ``publish_checks`` found a failed check or an unexpected table."""
    for name in (CHECKS, INVENTORY):
        require_passed(reports.read(name))


def require_passed(report: DataFrame) -> None:
    """Raise a ``ValidationError`` listing any tables where ``passed`` is false, to stop downstream jobs."""
    if failed_rows := report.where("NOT passed").drop("passed").collect():
        raise ValidationError(
            "; ".join(
                ", ".join(f"{k}={v}" for k, v in row.asDict().items())
                for row in failed_rows
            )
        )
