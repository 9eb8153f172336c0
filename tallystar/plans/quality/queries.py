"""Entry points that run data quality checks and diagnostics on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallystar.functions.nulls import ascending_sort_keys
from tallystar.operators import constraints, profiling
from tallystar.operators.compare import build_table_inventory
from tallystar.operators.dependencies import measure_dependencies
from tallystar.operators.frames import union_with_label
from tallystar.plans.quality import diagnostics, integrity, spelling, validation
from tallystar.plans.quality.proposal import propose_star
from tallystar.plans.quality.reconcile import reconcile
from tallystar.retail import DECIMAL_COLUMNS, ORDER_LINES, RETAIL
from tallystar.sources.store import Store
from tallystar.sources.tables import (
    read_mart,
    read_order_lines,
    read_with_stored_schema,
)

# The raw table, a trial import of it with inferred types, and a duplicate left by running that import twice.
IMPORTS = ("order_lines", "trial_import")
RAW_LAYER = (*IMPORTS, "stray_import")

NAME_COLUMNS = (
    "customer_name",
    "product_name",
    "city",
    "state",
    "country",
    "ship_mode",
)
CANDIDATE_KEYS = (
    "order_id",
    "customer_id",
    "product_id",
    "sub_category",
    "city",
    "state",
    "country",
)
DESCRIPTIVE_COLUMNS = tuple(
    c for c in ORDER_LINES.columns if c not in ("row_id", "quantity", *DECIMAL_COLUMNS)
)


def _read_stored_tables(
    spark: SparkSession, data_dir: str, names: tuple[str, ...] = IMPORTS
) -> dict[str, DataFrame]:
    return {name: read_with_stored_schema(spark, data_dir, name) for name in names}


def _check_imports(
    spark: SparkSession, data_dir: str, checks: list[Column]
) -> DataFrame:
    return union_with_label(
        {
            name: df.agg(*checks)
            for name, df in _read_stored_tables(spark, data_dir).items()
        },
        "table_name",
    )


def validate_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all post-load checks on each imported table and report whether it passed."""
    return validation.validate(_read_stored_tables(spark, data_dir))


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each imported table and check the count against the raw table's."""
    expected = validation.Expectations(
        row_count=read_order_lines(spark, data_dir).count()
    )
    return _check_imports(
        spark, data_dir, validation.volume_checks(expected)
    ).withColumnRenamed("volume_ok", "passed")


def check_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each imported table's order date range and whether it falls within the expected years."""
    return _check_imports(spark, data_dir, validation.period(validation.Expectations()))


def check_missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows missing either date in each imported table. A table passes if there are none."""
    counts = _check_imports(spark, data_dir, validation.missing_dates())
    return counts.withColumn("passed", col("rows_missing_dates") == 0)


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored and declared type of every column in the imported tables."""
    tables = _read_stored_tables(spark, data_dir)
    return union_with_label(
        {
            name: profiling.compare_schema(df, ORDER_LINES)
            for name, df in tables.items()
        },
        "table_name",
    )


def check_value_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct discounts in each imported table. If only 0 and 1 appear, decimal precision was lost."""
    tables = _read_stored_tables(spark, data_dir)
    discount = col("discount").cast("decimal(14,4)")
    domains = {
        name: profiling.value_counts(df.select(discount), "discount")
        for name, df in tables.items()
    }
    return union_with_label(domains, "table_name").orderBy(
        *ascending_sort_keys("table_name", "discount")
    )


def check_table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw layer's tables with their sizes and flag duplicates."""
    return build_table_inventory(_read_stored_tables(spark, data_dir, RAW_LAYER))


def check_type_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision lost by casting the money columns to integers or floats."""
    return profiling.measure_cast_loss(
        read_order_lines(spark, data_dir), DECIMAL_COLUMNS
    )


def reconcile_reimport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the errors that type inference introduced in each line of the trial import."""
    return reconcile(
        read_with_stored_schema(spark, data_dir, "trial_import"),
        read_order_lines(spark, data_dir),
    )


def diagnose_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all modelling diagnostics and return their findings."""
    lines = read_with_stored_schema(spark, data_dir, ORDER_LINES.name)
    return diagnostics.diagnose(lines, Store.scratch(spark, "diagnostics")).read(
        "findings"
    )


def diag_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw column's type, non-null count and maximum string length."""
    return profiling.describe_columns(
        read_with_stored_schema(spark, data_dir, ORDER_LINES.name)
    )


def diag_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the row count with the distinct row id count. They match if the id uniquely identifies a line."""
    return profiling.grain(read_order_lines(spark, data_dir), "row_id")


def diag_customer_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer ids with more than one name or segment."""
    return diagnostics.customer_conflicts(read_order_lines(spark, data_dir))


def diag_product_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product ids with more than one name, category or sub-category."""
    return diagnostics.product_conflicts(read_order_lines(spark, data_dir))


def diag_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order ids with conflicting dates, customers or ship modes."""
    return diagnostics.order_conflicts(read_order_lines(spark, data_dir))


def diag_multi_location_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers with more than one delivery location."""
    customers = diagnostics.multi_location_customers(read_order_lines(spark, data_dir))
    return customers.agg(count("*").alias("customer_count"))


def diag_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in the join keys used for dimension lookups."""
    return constraints.count_nulls(
        read_order_lines(spark, data_dir), diagnostics.LOOKUP_COLUMNS
    )


def diag_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that differ only in case or whitespace."""
    return spelling.find_spelling_variants(
        read_order_lines(spark, data_dir), NAME_COLUMNS
    )


def match_misspelt_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for customer, product and location names that appear to be misspelt."""
    return spelling.suggest_spellings(read_order_lines(spark, data_dir))


def repair_misspelt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the raw lines for a build by standardizing names that differ in case, whitespace or Unicode form."""
    lines = read_order_lines(spark, data_dir)
    return spelling.repair_spellings(
        lines, spelling.suggest_spellings(lines, typos=False)
    )


def discover_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each candidate key's functional dependencies and count the rows that violate them."""
    pairs = [
        (key, other)
        for key in CANDIDATE_KEYS
        for other in DESCRIPTIVE_COLUMNS
        if other != key
    ]
    return measure_dependencies(read_order_lines(spark, data_dir), pairs).drop(
        "row_count"
    )


def propose_star_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a star schema for the raw table from its data alone."""
    return propose_star(read_with_stored_schema(spark, data_dir, ORDER_LINES.name))


def constraint_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the raw table. The star schema allows none."""
    return constraints.count_nulls(
        read_order_lines(spark, data_dir), ORDER_LINES.columns
    )


def constraint_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate values that would violate the primary keys of the fact and the customer dimension."""
    return integrity.broken_primary_keys(read_order_lines(spark, data_dir), RETAIL)


def constraint_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear more than once in the same order."""
    return constraints.find_unique_violations(
        read_order_lines(spark, data_dir), ["order_id", "product_id"]
    )


def constraint_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned values in all six foreign keys of the mart's fact table."""
    return integrity.find_foreign_key_violations(read_mart(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every raw column."""
    return profiling.estimate_cardinality(read_order_lines(spark, data_dir))
