"""DuckDB SQL equivalents of the data quality checks and diagnostics."""

from tallystar.plans.quality.diagnostics import LOOKUP_COLUMNS
from tallystar.plans.quality.queries import (
    CANDIDATE_KEYS,
    DESCRIPTIVE_COLUMNS,
    IMPORTS,
    NAME_COLUMNS,
    RAW_LAYER,
)
from tallystar.plans.sql import date_from_key, union
from tallystar.retail import DECIMAL_COLUMNS, ORDER_LINES


def _query_per_import(select_list: str) -> str:
    return union(
        f"SELECT '{name}' AS table_name, {select_list} FROM {name}" for name in IMPORTS
    )


def stored_types(table: str) -> str:
    """Build a query that lists a table's columns and data types, using Spark type names."""
    return f"""
        SELECT ordinal_position::INT AS ordinal_position, column_name,
               replace(replace(lower(data_type), 'varchar', 'string'), 'integer', 'int') AS data_type
        FROM information_schema.columns WHERE table_name = '{table}'"""


def _null_counts(columns) -> str:
    return union(
        f"SELECT '{c}' AS column_name, count(*) - count({c}) AS violations FROM order_lines"
        for c in columns
    )


def _conflicts(key: str, **columns_by_alias: str) -> str:
    distinct_counts = ", ".join(
        f"count(DISTINCT {column}) AS {alias}"
        for alias, column in columns_by_alias.items()
    )
    return f"SELECT {key}, {distinct_counts} FROM order_lines GROUP BY 1 HAVING greatest({', '.join(columns_by_alias)}) > 1"


def _is_duplicate(table: str, other_table: str) -> str:
    def select_schema_and_rows(table_name: str) -> str:
        rows_sql = (
            f"SELECT ({', '.join(ORDER_LINES.columns)})::VARCHAR FROM {table_name}"
        )
        return f"(SELECT column_name || data_type FROM ({stored_types(table_name)}) UNION ALL {rows_sql})"

    left_sql = select_schema_and_rows(table)
    right_sql = select_schema_and_rows(other_table)
    return f"NOT EXISTS ({left_sql} EXCEPT ALL {right_sql}) AND NOT EXISTS ({right_sql} EXCEPT ALL {left_sql})"


ROW_COUNTS = _query_per_import(
    "count(*) AS row_count, row_count = (SELECT count(*) FROM order_lines) AS passed"
)

DATE_RANGES = _query_per_import("""
    min(order_date) AS first_date, max(order_date) AS last_date,
    coalesce(year(first_date) = 2011 AND year(last_date) = 2014, false) AS period_ok""")

MISSING_DATES = _query_per_import(
    """
    count(*) - count(ship_date - order_date) AS rows_missing_dates, rows_missing_dates = 0 AS passed"""
)

DECLARED_TYPES = ", ".join(
    f"('{field.name}', '{field.type.simpleString()}')" for field in ORDER_LINES.fields
)

STORED_AND_DECLARED_TYPES = union(
    f"""SELECT '{name}' AS table_name, ordinal_position, column_name, data_type, declared_type,
               data_type = declared_type AS passed
        FROM ({stored_types(name)})
        JOIN (VALUES {DECLARED_TYPES}) AS d(column_name, declared_type) USING (column_name)"""
    for name in IMPORTS
)

LOAD_VALIDATION_RESULTS = f"""
    WITH types AS (
        SELECT table_name, bool_and(data_type LIKE 'decimal%') AS types_ok
        FROM ({STORED_AND_DECLARED_TYPES}) WHERE declared_type LIKE 'decimal%' GROUP BY 1
    ),
    fractions AS ({_query_per_import("coalesce(bool_or(discount <> round(discount)), false) AS decimals_ok")})
    SELECT table_name, row_count, types_ok, decimals_ok, first_date, last_date, period_ok, rows_missing_dates,
           types_ok AND decimals_ok AND period_ok AND rows_missing_dates = 0 AS passed
    FROM types NATURAL JOIN fractions
    NATURAL JOIN ({ROW_COUNTS}) NATURAL JOIN ({DATE_RANGES}) JOIN ({MISSING_DATES}) USING (table_name)"""

DISCOUNT_DOMAINS = (
    union(
        f"SELECT '{name}' AS table_name, discount::DECIMAL(14, 4) AS discount, count(*) AS line_count"
        f" FROM {name} GROUP BY ALL"
        for name in IMPORTS
    )
    + " ORDER BY 1, 2"
)

TABLE_INVENTORY = (
    union(
        f"""SELECT '{name}' AS table_name, (SELECT count(*)::INT FROM ({stored_types(name)})) AS column_count,
                   (SELECT count(*) FROM {name}) AS row_count,
                   (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows,
                   CASE {" ".join(f"WHEN {_is_duplicate(name, other)} THEN '{other}'" for other in sorted({*RAW_LAYER} - {name}))}
                   END AS duplicate_of"""
        for name in RAW_LAYER
    )
    + " ORDER BY 1"
)

_CONVERSIONS = {
    "int_truncated": "trunc({0})",
    "int_rounded": "round({0})",
    "float": "round(printf('%.28f', {0}::VARCHAR::FLOAT::DOUBLE)::DECIMAL(38, 28), 4)",
}

CAST_LOSS = union(
    f"""SELECT '{column}' AS column_name, '{target_type}' AS target_type, count(*) FILTER (error <> 0) AS rows_changed,
               coalesce(sum(abs(error)), 0)::DECIMAL(22, 4) AS total_abs_error,
               coalesce(sum(error), 0)::DECIMAL(22, 4) AS net_error
        FROM (SELECT {cast_template.format(column)}::DECIMAL(22, 4) - {column} AS error FROM order_lines)"""
    for column in DECIMAL_COLUMNS
    for target_type, cast_template in _CONVERSIONS.items()
)

REIMPORT_RECONCILIATION = """
    WITH ids AS (
        SELECT row_id, count(*) AS tried, (SELECT count(*) FROM order_lines o WHERE o.row_id = t.row_id) AS reloaded
        FROM trial_import t WHERE row_id IS NOT NULL GROUP BY 1
    )
    SELECT row_id, IF(t.sales IS DISTINCT FROM o.sales OR t.discount IS DISTINCT FROM o.discount, 'damaged', 'intact')
               AS status,
           (t.sales - o.sales)::DECIMAL(22, 4) AS sales_error,
           (t.discount - o.discount)::DECIMAL(22, 4) AS discount_error,
           coalesce(t.discount > 0.5, false) <> coalesce(o.discount > 0.5, false) AS filter_flipped
    FROM ids JOIN trial_import t USING (row_id) JOIN order_lines o USING (row_id) WHERE tried = 1 AND reloaded = 1
    UNION ALL
    SELECT row_id, IF(reloaded = 0, 'missing', 'repeated'), NULL, NULL, NULL
    FROM ids WHERE tried > 1 OR reloaded <> 1"""

COLUMN_DESCRIPTIONS = union(
    f"""SELECT {position} AS ordinal_position, '{field.name}' AS column_name,
               '{field.type.simpleString()}' AS data_type, count({field.name}) AS filled_rows,
               {f"max(length({field.name}))" if field.max_length else "NULL"}::INT AS max_length
        FROM order_lines""" for position, field in enumerate(ORDER_LINES.fields, 1)
)

GRAIN = "SELECT count(*) AS row_count, count(DISTINCT row_id) AS distinct_keys FROM order_lines"

CUSTOMER_CONFLICTS = _conflicts(
    "customer_id", names="customer_name", segments="segment"
)

PRODUCT_CONFLICTS = _conflicts(
    "product_id",
    names="product_name",
    categories="category",
    sub_categories="sub_category",
)

ORDER_CONFLICTS = f"SELECT order_id FROM ({_conflicts('order_id', a='order_date', b='customer_id', c='ship_mode')})"

MULTI_LOCATION_CUSTOMERS = f"SELECT count(*) AS customer_count FROM ({_conflicts('customer_id', places='[country, state, city]')})"

LOOKUP_NULLS = _null_counts(LOOKUP_COLUMNS)

NULLS_PER_COLUMN = _null_counts(ORDER_LINES.columns)

MODEL_FINDINGS = union(
    [
        f"SELECT 'row_count' AS finding, row_count AS found, row_count = distinct_keys AS as_expected FROM ({GRAIN})",
        f"SELECT 'distinct_row_ids', distinct_keys, row_count = distinct_keys FROM ({GRAIN})",
        f"SELECT 'customer_conflicts', count(*), count(*) = 0 FROM ({CUSTOMER_CONFLICTS})",
        f"SELECT 'product_conflicts', count(*), count(*) = 0 FROM ({PRODUCT_CONFLICTS})",
        f"SELECT 'order_conflicts', count(*), count(*) = 0 FROM ({ORDER_CONFLICTS})",
        f"SELECT 'multi_location_customers', customer_count, customer_count > 0 FROM ({MULTI_LOCATION_CUSTOMERS})",
        f"SELECT 'null_' || column_name, violations, violations = 0 FROM ({LOOKUP_NULLS})",
    ]
)

SPELLING_VARIANTS = union(f"""SELECT '{column}' AS column_name, spelling, line_count,
               first(spelling) OVER (PARTITION BY words ORDER BY line_count DESC, spelling) AS usual_spelling
        FROM (
            SELECT {column} AS spelling, count(*) AS line_count, regexp_extract_all(lower({column}), '[^ ]+') AS words
            FROM order_lines WHERE {column} IS NOT NULL GROUP BY 1
        )
        QUALIFY count(*) OVER (PARTITION BY words) > 1""" for column in NAME_COLUMNS)

DEPENDENCIES = union(
    f"""SELECT '{key}' AS determinant, '{dependent}' AS dependent, count(*) AS key_count,
               count(*) FILTER (versions > 1) AS violating_keys, coalesce(sum(against), 0)::BIGINT AS rows_to_fix,
               violating_keys = 0 AS holds
        FROM (
            SELECT count(*) AS versions, sum(n) - max(n) AS against
            FROM (SELECT {key}, {dependent}, count(*) AS n FROM order_lines GROUP BY ALL)
            WHERE {key} IS NOT NULL AND {dependent} IS NOT NULL GROUP BY {key}
        )"""
    for key in CANDIDATE_KEYS
    for dependent in DESCRIPTIVE_COLUMNS
    if dependent != key
)

PRIMARY_KEY_VIOLATIONS = """
    SELECT table_name, key_value, count(*) AS row_count
    FROM (
        SELECT 'fact_sales' AS table_name, row_id::VARCHAR AS key_value FROM order_lines
        UNION ALL
        SELECT 'dim_customer', customer_id FROM order_lines GROUP BY customer_id, customer_name, segment
    )
    GROUP BY ALL HAVING key_value IS NULL OR row_count > 1"""

REPEATED_ORDER_PRODUCTS = """
    SELECT order_id, product_id, count(*) AS row_count FROM order_lines
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL HAVING row_count > 1"""

_ORPHAN_CONDITIONS = {
    "order_date_key": f"{date_from_key('order_date_key')} IS NULL",
    "ship_date_key": f"{date_from_key('ship_date_key')} IS NULL",
    "customer_id": "customer_id NOT IN (SELECT customer_id FROM mart_customer)",
    "product_key": "product_key NOT IN (SELECT product_key FROM mart_product)",
    "location_key": "location_key NOT IN (SELECT location_key FROM mart_location)",
    "shipping_key": "shipping_key NOT IN (SELECT shipping_key FROM mart_shipping)",
}

FOREIGN_KEY_VIOLATIONS = union(
    f"""SELECT '{foreign_key}' AS link, {foreign_key}::VARCHAR AS key_value, count(*) AS row_count
        FROM mart_fact WHERE {is_orphaned} GROUP BY ALL"""
    for foreign_key, is_orphaned in _ORPHAN_CONDITIONS.items()
)

# Exact counts, used as the reference for the approximate cardinality estimates.
EXACT_CARDINALITY = union(
    f"SELECT '{c}' AS column_name, count({c}) AS filled_rows, count(DISTINCT {c}) AS distinct_values FROM order_lines"
    for c in ORDER_LINES.columns
)
