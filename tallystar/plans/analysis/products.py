"""Product analyses: best sellers, revenue concentration, market basket analysis and entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, year

from tallystar.functions.money import TOTAL_TYPE, ratio, total
from tallystar.operators.components import connected_components
from tallystar.operators.cooccurrence import find_frequent_pairs
from tallystar.operators.joins import lookup_join
from tallystar.operators.ordering import add_window_columns, top_n_per_group
from tallystar.runtime import stage


def best_sellers(lines: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` products by revenue for each year and category."""
    product_cols = ["product_id", "product_name"]
    revenue = (
        lines.dropna(subset=["order_date", "category", *product_cols, "sales"])
        .groupBy(year("order_date").alias("year"), "category", *product_cols)
        .agg(total("sales").alias("revenue"))
    )
    top_products = top_n_per_group(
        revenue,
        ["year", "category"],
        [desc("revenue"), *product_cols],
        n,
        "product_rank",
    )
    return top_products.select(
        "year", "category", "product_rank", *product_cols, "revenue"
    )


def revenue_concentration(fact: DataFrame) -> DataFrame:
    """Rank all products by revenue and add the cumulative revenue and revenue share at each rank."""
    revenue = fact.groupBy("product_key").agg(total("sales").alias("revenue"))
    ranked = add_window_columns(
        revenue,
        [],
        [desc("revenue"), "product_key"],
        number="product_rank",
        totals={"running_revenue": "revenue"},
    )
    running_revenue = col("running_revenue").cast(TOTAL_TYPE)
    share = ratio(running_revenue, ranked.agg(total("revenue")).scalar())
    return ranked.select(
        "product_key",
        "revenue",
        "product_rank",
        running_revenue,
        share.alias("running_share"),
    )


def find_product_pairs(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return the product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    pairs = find_frequent_pairs(lines, "order_id", "product_id", min_orders)
    return pairs.toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b", "lift"
    )


def resolve_product_identities(lines: DataFrame) -> DataFrame:
    """Group product ids that are transitively linked by shared names, to track products across name and id changes."""
    name_totals = lines.dropna(subset=["product_id"]).groupBy(
        "product_id", "product_name"
    )
    name_totals = stage(name_totals.agg(total("sales").alias("revenue")))
    # Linking each id to the minimum id for its name gives the same connected components as linking all pairs.
    id_name_pairs = name_totals.select("product_id", "product_name").dropna()
    min_ids = id_name_pairs.groupBy("product_name").agg(
        F.min("product_id").alias("first_id")
    )
    edges = lookup_join(id_name_pairs, min_ids, ["product_name"], "inner").select(
        "product_id", "first_id"
    )
    roots = connected_components(edges).toDF("product_id", "root")

    products = (
        name_totals.groupBy("product_id")
        .agg(total("revenue").alias("revenue"))
        .join(roots, "product_id", "left")
    )
    members = stage(
        products.select(
            "product_id", coalesce("root", "product_id").alias("group_id"), "revenue"
        )
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"), total("revenue").alias("group_revenue")
    )
    return lookup_join(members.drop("revenue"), groups, ["group_id"], "inner").select(
        "product_id", *groups.columns
    )
