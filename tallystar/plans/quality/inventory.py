"""Audit the raw layer by listing its tables and flagging unexpected imports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tallystar.functions.nulls import any_null
from tallystar.operators.frames import union_with_label, union_all
from tallystar.retail import ORDER_LINES, RETAIL
from tallystar.schema import Table
from tallystar.sources.catalog import load_tables
from tallystar.sources.store import NotPublishedError, Store

INVENTORY, DISCOUNTS = "inventory", "discounts"


def audit_layer(
    location: str,
    store: Store,
    expected: Table = ORDER_LINES,
    row_count: int | None = None,
) -> DataFrame:
    """Publish the output of ``build_layer_reports`` for a catalog schema, store or directory, and return the inventory.

    ``validation.require_passed`` raises if the inventory lists an unexpected import. The audited layer is not modified.
    """
    return store.publish(
        build_layer_reports(load_tables(store.spark, location), expected, row_count)
    ).read(INVENTORY)


def build_layer_reports(
    tables: Mapping[str, DataFrame],
    expected: Table = ORDER_LINES,
    row_count: int | None = None,
) -> dict[str, DataFrame]:
    """Build the table ``inventory`` and list the distinct ``discounts`` of each table that holds order lines.

    A table with all the expected columns but a different name is marked ``stray``, with ``passed`` set to false. These
    tables and the expected table are checked for column types, row count, missing dates and row id overlap.
    ``row_count`` is the required number of rows and defaults to that of the expected table.
    """
    imports = {
        name: df
        for name, df in tables.items()
        if set(expected.columns) <= set(df.columns)
    }
    if expected.name not in imports:
        raise NotPublishedError(
            f"The layer has no table {expected.name} with the declared columns"
        )
    expected_count = imports[expected.name].count() if row_count is None else row_count

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        role = (
            "expected"
            if name == expected.name
            else "stray" if name in imports else "other"
        )
        metrics = {"table_name": lit(name), "role": lit(role), "row_count": count("*")}
        if name in imports:
            metrics |= {
                "wrong_types": lit(
                    sum(
                        df.schema[field.name].dataType != field.type
                        for field in expected.fields
                    )
                ),
                "distinct_discounts": count_distinct("discount"),
                "volume_ok": count("*") == expected_count,
                "dates_ok": count_if(any_null(RETAIL.date_keys)) == 0,
            }
        return df.agg(*(metric.alias(label) for label, metric in metrics.items()))

    summaries = union_all(
        (summarize_table(name, df) for name, df in tables.items()), fill_missing=True
    )
    inventory = summaries.join(
        _count_id_overlaps(imports, expected.name), "table_name", "left"
    )
    discounts = {
        name: df.select("discount").distinct().dropna() for name, df in imports.items()
    }
    return {
        INVENTORY: inventory.withColumn("passed", col("role") != "stray"),
        DISCOUNTS: union_with_label(
            {name: df.selectExpr("string(discount)") for name, df in discounts.items()},
            "table_name",
        ),
    }


def _count_id_overlaps(
    imports: Mapping[str, DataFrame], expected_name: str
) -> DataFrame:
    """Count each table's distinct row ids present in and absent from the expected table, shuffling the ids once."""
    numeric_id = col("row_id").try_cast("long")
    keys = numeric_id.alias("number"), when(
        numeric_id.isNull(), col("row_id").cast("string")
    ).alias("no_number")
    ids = union_with_label(
        {
            name: df.dropna(subset=["row_id"]).select(*keys)
            for name, df in imports.items()
        },
        "table_name",
    )
    presence_flags = array(
        *(bool_or(col("table_name") == name) for name in imports)
    ).alias("holders")
    in_expected = col("holders")[list(imports).index(expected_name)]

    def count_overlap(index: int, name: str) -> Column:
        in_table = col("holders")[index]
        counts = count_if(in_table & in_expected).alias("shared_ids"), count_if(
            in_table & ~in_expected
        ).alias("extra_ids")
        return struct(lit(name).alias("table_name"), *counts)

    overlaps = array(
        *(count_overlap(index, name) for index, name in enumerate(imports))
    )
    return (
        ids.groupBy("number", "no_number").agg(presence_flags).select(inline(overlaps))
    )
