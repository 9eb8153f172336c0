"""Entry points that build a star schema from a data directory's raw table or maintain its mart."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.functions.nulls import ascending_sort_keys
from tallystar.operators.calendar import build_calendar
from tallystar.operators.dimensions import (
    Dimension,
    build_natural_key_dimension,
    derive_dimensions,
    build_surrogate_key_dimension,
    build_fact_rows,
    with_dimension_keys,
)
from tallystar.operators.ordering import add_sequential_key
from tallystar.operators.profiling import describe_columns
from tallystar.plans.warehouse import build, feed
from tallystar.plans.warehouse.history import build_scd2_history
from tallystar.plans.warehouse.recovery import RECOVERED_LINES, recover_lines
from tallystar.plans.warehouse.screening import (
    quarantine_impact_by_reason,
    screen_lines,
)
from tallystar.retail import (
    CUSTOMER,
    FACT,
    LINE_FEED,
    LOCATION,
    ORDER_LINES,
    PRODUCT,
    RETAIL,
    SHIPPING,
)
from tallystar.schema import Table
from tallystar.sources.sinks import replace_table
from tallystar.sources.store import Store
from tallystar.sources.tables import (
    read_with_declared_schema,
    read_mart,
    read_order_lines,
)


def build_star_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema from the raw table, quarantining invalid lines, and return the fact table."""
    star = build.build_star(
        read_order_lines(spark, data_dir), RETAIL, Store.scratch(spark, "star")
    )
    return star.fact.select(*FACT.columns)


def quarantine_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quarantined lines and revenue by reason to help prioritize data quality fixes."""
    return quarantine_impact_by_reason(
        screen_lines(read_order_lines(spark, data_dir), RETAIL).set_aside
    )


def sink_rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart from its own lines, dropping orphan rows and unused members, and return table row counts."""
    lines = read_mart(spark, data_dir).with_unmatched().lines(*ORDER_LINES.columns)
    store = Store.scratch(spark, "star")
    build.build_star(
        replace_table(store.child("raw"), ORDER_LINES.without_lengths(), lines),
        RETAIL,
        store,
    )
    return build.count_table_rows(store.current(), RETAIL)


def sink_replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw lines with their declared schema, quarantining length violations, and describe the columns."""
    lines = read_order_lines(spark, data_dir)
    return describe_columns(
        replace_table(Store.scratch(spark, "raw"), ORDER_LINES, lines, strict=False)
    )


def sink_insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the mart's rows into an empty fact table, enforcing constraints and quarantining orphans; return it."""
    mart = read_mart(spark, data_dir)
    store = Store.scratch(spark, "star")
    build.copy_dimensions(mart, store)
    return build.append_facts(mart.fact, RETAIL, store).fact.select(*FACT.columns)


def recover_quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the raw table with unambiguous nulls filled, and return the recovered lines."""
    return recover_lines(
        read_order_lines(spark, data_dir), Store.scratch(spark, "repaired")
    ).read(RECOVERED_LINES)


def _published(spark: SparkSession, table: Table, dimension: Dimension) -> DataFrame:
    tables = {
        table.name: dimension.members,
        f"{table.name}_left_out": dimension.left_out,
    }
    return Store.scratch(spark, table.name).publish(tables).read(table.name)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension and a reject table with the attribute versions of excluded ids."""
    return _published(
        spark,
        CUSTOMER,
        build_natural_key_dimension(read_order_lines(spark, data_dir), CUSTOMER),
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product dimension and a reject table of attribute combinations containing nulls."""
    return _published(
        spark,
        PRODUCT,
        build_surrogate_key_dimension(read_order_lines(spark, data_dir), PRODUCT),
    )


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the delivery location dimension and a reject table of attribute combinations containing nulls."""
    return _published(
        spark,
        LOCATION,
        build_surrogate_key_dimension(read_order_lines(spark, data_dir), LOCATION),
    )


def dim_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shipping dimension and a reject table of (ship mode, priority) pairs containing nulls."""
    return _published(
        spark,
        SHIPPING,
        build_surrogate_key_dimension(read_order_lines(spark, data_dir), SHIPPING),
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contiguous date dimension covering both order and ship dates."""
    return build_calendar(read_order_lines(spark, data_dir), list(RETAIL.date_keys))


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense, ordered surrogate keys to all orders. Orders that reuse an order id get separate keys."""
    key_columns = ["order_date", "order_id", "customer_id"]
    return add_sequential_key(
        read_order_lines(spark, data_dir).select(*key_columns).distinct(),
        ascending_sort_keys(*key_columns),
        "order_key",
    )


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the loadable lines as a dry run, without publishing."""
    lines = screen_lines(read_order_lines(spark, data_dir), RETAIL).loadable
    return build_fact_rows(lines, derive_dimensions(lines, RETAIL.surrogate), RETAIL)


def fact_null_safe_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up surrogate keys for every raw line using null-safe joins, so lines with null attributes still load."""
    attributes = [name for table in RETAIL.surrogate for name in table.attributes]
    lines = read_order_lines(spark, data_dir).select("row_id", "sales", *attributes)
    fact = with_dimension_keys(
        lines, derive_dimensions(lines, RETAIL.surrogate), null_safe=True
    )
    return fact.select("row_id", "product_key", "location_key", "shipping_key", "sales")


def star_to_flat_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart as a denormalized order lines table, keeping orphan rows, and return it."""
    lines = read_mart(spark, data_dir).with_unmatched().lines(*ORDER_LINES.columns)
    return replace_table(
        Store.scratch(spark, "extract"), ORDER_LINES.without_lengths(), lines
    )


def merge_feed_into_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into a copy of the mart and return the fact rows joined to the updated dimensions."""
    store = Store.scratch(spark, "star")
    build.copy_star(read_mart(spark, data_dir), store)
    merged = feed.merge_feed(
        read_with_declared_schema(spark, data_dir, LINE_FEED), store
    )
    keys = FACT.columns[:8]
    measures = FACT.columns[8:]
    return merged.with_unmatched().lines(
        *keys, "product_id", "city", "ship_mode", *measures
    )


def merge_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the mart's product dimension with new products from the change feed."""
    messages = read_with_declared_schema(spark, data_dir, LINE_FEED)
    return feed.extend_dimension(
        messages,
        read_mart(spark, data_dir),
        PRODUCT,
        Store.scratch(spark, PRODUCT.name),
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each customer's name and segment."""
    customers = read_mart(spark, data_dir).read(CUSTOMER)
    history = build_scd2_history(
        customers, read_with_declared_schema(spark, data_dir, LINE_FEED), CUSTOMER
    )
    return (
        Store.scratch(spark, "history")
        .publish({"customer_history": history})
        .read("customer_history")
    )
