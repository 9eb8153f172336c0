"""Check the candidate keys for order lines, customers, products and orders before choosing the model's keys."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from tallystar.operators.dependencies import (
    count_conflicts,
    find_conflicting_keys,
    find_keys_with_multiple_values,
)
from tallystar.operators.frames import union_all
from tallystar.operators.profiling import compare_schema
from tallystar.retail import ORDER_LINES
from tallystar.runtime import run_concurrently, stage, temporary_stages
from tallystar.sources.store import Snapshot, Store

# Join keys for dimension lookups. A null key never matches.
LOOKUP_COLUMNS = (
    "customer_id",
    "product_id",
    "country",
    "state",
    "city",
    "region",
    "market",
    "ship_mode",
    "order_priority",
    "order_date",
    "ship_date",
)

# Attributes that should be constant per order or customer, keyed by the alias of their distinct count.
ORDER_ATTRIBUTES = {
    "order_dates": "order_date",
    "customers": "customer_id",
    "ship_modes": "ship_mode",
}
CUSTOMER_ATTRIBUTES = {"names": "customer_name", "segments": "segment"}
LOCATION_COLUMNS = ("country", "state", "city")


def customer_conflicts(lines: DataFrame) -> DataFrame:
    """Find customer ids with multiple names or segments. Any conflict rules out the id as a primary key."""
    return count_conflicts(lines, "customer_id", CUSTOMER_ATTRIBUTES)


def product_conflicts(lines: DataFrame) -> DataFrame:
    """Find product ids with multiple names, categories or sub-categories. Any conflict requires a surrogate key."""
    attributes = {
        "names": "product_name",
        "categories": "category",
        "sub_categories": "sub_category",
    }
    return count_conflicts(lines, "product_id", attributes)


def order_conflicts(lines: DataFrame) -> DataFrame:
    """Find order ids with conflicting dates, customers or ship modes, usually caused by a reused id."""
    return find_conflicting_keys(lines, "order_id", list(ORDER_ATTRIBUTES.values()))


def multi_location_customers(lines: DataFrame) -> DataFrame:
    """Find customer ids with multiple delivery locations, which rule out geography as a customer attribute."""
    return find_keys_with_multiple_values(lines, "customer_id", LOCATION_COLUMNS)


def diagnose(lines: DataFrame, store: Store) -> Snapshot:
    """Publish the ``columns`` schema comparison, the three conflict tables and the ``findings`` summary."""
    draft, count = store.rebuild(), col("found")
    conflicts = {
        check.__name__: check(lines) for check in (product_conflicts, order_conflicts)
    }
    details = {"columns": compare_schema(lines, ORDER_LINES), **conflicts}

    def check_customers() -> DataFrame:
        location_bounds = stage(_customer_location_bounds(lines))
        draft.write("customer_conflicts", customer_conflicts(location_bounds))
        return multi_location_customers(location_bounds)

    with temporary_stages():
        writes = [partial(draft.write, name, df) for name, df in details.items()]
        multi_location_df, *_ = run_concurrently(
            store.spark, [check_customers, *writes]
        )
        findings = [
            _check_grain_and_nulls(lines),
            *(
                _count_violations(draft.read(name), name, count == 0)
                for name in ("customer_conflicts", *conflicts)
            ),
            _count_violations(multi_location_df, "multi_location_customers", count > 0),
        ]
        draft.write(
            "findings", union_all(findings).select("finding", "found", "as_expected")
        )
    return draft.publish()


def _customer_location_bounds(lines: DataFrame) -> DataFrame:
    """Return two rows per customer version, with its min and max location. These suffice for both customer checks."""
    version_columns = ["customer_id", *CUSTOMER_ATTRIBUTES.values()]
    location = struct(*LOCATION_COLUMNS)
    bounds = lines.groupBy(*version_columns).agg(
        array(F.min(location), F.max(location)).alias("places")
    )
    return bounds.select(*version_columns, inline("places"))


def _check_grain_and_nulls(lines: DataFrame) -> DataFrame:
    """Check the grain and count null lookup keys in one scan, using grouping sets on row id and a null bitmask."""
    null_mask = sum(
        col(name).isNull().cast("int") * 2**bit
        for bit, name in enumerate(LOOKUP_COLUMNS)
    )
    grouped = lines.select("row_id", null_mask.alias("nulls")).groupingSets(
        [["row_id"], ["nulls"]], "row_id", "nulls"
    )
    row_count = expr("zeroifnull(sum(IF(nulls IS NULL, 0, lines)))")
    id_count = F.count("row_id")
    findings = {
        "row_count": (row_count, row_count == id_count),
        "distinct_row_ids": (id_count, row_count == id_count),
    }
    for bit, name in enumerate(LOOKUP_COLUMNS):
        null_count = expr(f"zeroifnull(sum(getbit(nulls, {bit}) * lines))")
        findings[f"null_{name}"] = (null_count, null_count == 0)
    finding_structs = [
        struct(
            lit(name).alias("finding"),
            count.alias("found"),
            as_expected.alias("as_expected"),
        )
        for name, (count, as_expected) in findings.items()
    ]
    return grouped.agg(F.count("*").alias("lines")).select(
        inline(array(*finding_structs))
    )


def _count_violations(
    violations: DataFrame, finding: str, as_expected: Column
) -> DataFrame:
    count_df = violations.agg(
        lit(finding).alias("finding"), F.count("*").alias("found")
    )
    return count_df.withColumn("as_expected", as_expected)
