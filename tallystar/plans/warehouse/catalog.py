"""Expose the star schema to SQL clients and dashboards through catalog views whose names are stable across builds."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import BooleanType

from tallystar.functions.money import total
from tallystar.operators.frames import (
    quoted,
    create_local_df,
    union_with_label,
    union_all,
)
from tallystar.plans.warehouse.build import build_star, compact_fact
from tallystar.plans.warehouse.screening import InvalidKeys
from tallystar.schema import Field, StarModel, Table, text
from tallystar.sources.catalog import register_views
from tallystar.sources.store import Store

SCHEMA = "dw"
# A dashboard can use only one relationship to a table at a time and defaults to the active one.
RELATIONSHIPS = Table(
    "relationships",
    (
        text("link"),
        text("dimension"),
        text("dimension_key"),
        Field("is_active", BooleanType()),
    ),
)


def build_and_register(
    lines: DataFrame,
    model: StarModel,
    store: Store,
    schema: str = SCHEMA,
    bad_keys: InvalidKeys | None = None,
) -> None:
    """Rebuild the star schema with ``build_star`` and register its views once it is validated and published."""
    build_star(lines, model, store, bad_keys=bad_keys)
    register_star(store, model, schema)


def register_star(store: Store, model: StarModel, schema: str = SCHEMA) -> None:
    """Compact the fact table, then register views for the latest star schema and its ``relationships`` table."""
    compact_fact(store, model)
    inactive_keys = [
        key for date, key in model.date_keys.items() if date != model.partition_date
    ]
    rows = [
        (key, f"{schema}.{dim.name}", dim.primary_key, key not in inactive_keys)
        for key, dim in model.links.items()
    ]
    draft = store.revise()
    draft.write(
        RELATIONSHIPS.name,
        create_local_df(store.spark, rows, RELATIONSHIPS.schema).coalesce(1),
    )
    register_views(draft.publish(), [*model.tables, RELATIONSHIPS], schema)


def compute_relationship_stats(
    spark: SparkSession, model: StarModel, schema: str = SCHEMA
) -> DataFrame:
    """Query the views for each relationship's total and referenced dimension rows, joined fact rows and revenue."""

    @cache
    def read_view(table: Table) -> DataFrame:
        return spark.table(f"{quoted(schema)}.{table.name}")

    # Cast all keys to string so they share one column and a single shuffle groups each member with its fact rows.
    keys = {
        link: read_view(dim).select(col(dim.primary_key).cast("string"))
        for link, dim in model.links.items()
    }
    dim_keys = union_with_label(
        {link: df.toDF("key") for link, df in keys.items()}, "link"
    ).withColumn("member", lit(1))
    fk_columns = [col(link).cast("string").alias(link) for link in model.links]
    fact_keys = (
        read_view(model.fact)
        .unpivot("sales", fk_columns, "link", "key")
        .dropna(subset="key")
        .withColumn("line", lit(1))
    )
    per_key = (
        union_all([dim_keys, fact_keys], fill_missing=True)
        .groupBy("link", "key")
        .agg(
            F.sum("member").alias("members"),
            F.sum("line").alias("lines"),
            total("sales").alias("sales"),
        )
    )
    member_count = col("members")
    line_count = col("lines")
    stats = per_key.groupBy("link").agg(
        F.sum(member_count).alias("dimension_rows"),
        F.sum(when(line_count > 0, member_count)).alias("used_rows"),
        F.sum(member_count * line_count).alias("fact_rows"),
        total(member_count * col("sales")).alias("revenue"),
    )
    return (
        read_view(RELATIONSHIPS)
        .drop("dimension_key")
        .join(stats, "link", "left")
        .fillna(0)
    )
