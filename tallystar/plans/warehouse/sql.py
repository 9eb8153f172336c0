"""DuckDB SQL for the expected results of building and maintaining the star schema."""

from tallystar.functions.dates import DAY_NAMES, MONTH_NAMES
from tallystar.plans.quality.sql import COLUMN_DESCRIPTIONS, CUSTOMER_CONFLICTS
from tallystar.plans.sql import (
    LINE_COLUMNS,
    MART_LINES,
    MERGED_LINES,
    date_from_key,
    loadable,
    union,
    within_max_lengths,
)
from tallystar.plans.warehouse.recovery import FUNCTIONAL_DEPENDENCIES
from tallystar.retail import FACT, ORDER_LINES

_PRODUCT = "product_id, product_name, category, sub_category"
_LOCATION = "market, country, state, city, region"
_SHIPPING = "ship_mode, order_priority"


def _dimension_query(surrogate_key: str, columns: str, order_by: str) -> str:
    return f"""SELECT row_number() OVER (ORDER BY {order_by}) AS {surrogate_key}, *
               FROM (SELECT DISTINCT {columns} FROM order_lines) WHERE COLUMNS(*) IS NOT NULL"""


def _fact_query(relation: str) -> str:
    return f"""
        SELECT row_id, order_id,
               strftime(order_date, '%Y%m%d')::INT AS order_date_key,
               strftime(ship_date, '%Y%m%d')::INT AS ship_date_key,
               customer_id,
               dense_rank() OVER (ORDER BY {_PRODUCT}) AS product_key,
               dense_rank() OVER (ORDER BY {_LOCATION}) AS location_key,
               dense_rank() OVER (ORDER BY {_SHIPPING}) AS shipping_key,
               quantity, sales, discount, profit, shipping_cost
        FROM {relation}"""


def star_row_counts(relation: str) -> str:
    """Return SQL for the row count of each star schema table, given a relation of loadable order lines."""
    day_count_expr = (
        "max(greatest(order_date, ship_date)) - min(least(order_date, ship_date)) + 1"
    )
    count_exprs = {
        "fact_sales": "count(*)",
        "dim_customer": "count(DISTINCT customer_id)",
        "dim_product": f"count(DISTINCT ({_PRODUCT}))",
        "dim_location": f"count(DISTINCT ({_LOCATION}))",
        "dim_shipping": f"count(DISTINCT ({_SHIPPING}))",
        "dim_date": f"coalesce({day_count_expr}, 0)",
    }
    counts_sql = union(
        f"SELECT '{name}' AS table_name, {expr} AS row_count FROM held"
        for name, expr in count_exprs.items()
    )
    return f"WITH held AS MATERIALIZED (SELECT * FROM {relation}) {counts_sql}"


CUSTOMER_DIMENSION = """
    SELECT customer_id, any_value(customer_name) AS customer_name, any_value(segment) AS segment
    FROM order_lines l WHERE customer_id IS NOT NULL
    GROUP BY 1 HAVING count(DISTINCT l.customer_name) = 1 AND count(DISTINCT l.segment) = 1"""
PRODUCT_DIMENSION = _dimension_query("product_key", _PRODUCT, _PRODUCT)
LOCATION_DIMENSION = _dimension_query(
    "location_key", "country, state, city, region, market", _LOCATION
)
SHIPPING_DIMENSION = _dimension_query("shipping_key", _SHIPPING, _SHIPPING)

CALENDAR = f"""
    WITH dates AS (SELECT unnest([order_date, ship_date]) AS day FROM order_lines),
    days AS (SELECT min(day) + unnest(range(max(day) - min(day) + 1))::INT AS day FROM dates)
    SELECT strftime(day, '%Y%m%d')::INT AS date_key, day AS calendar_date,
           year(day)::INT AS year, quarter(day)::INT AS quarter, month(day)::INT AS month,
           {list(MONTH_NAMES)}[month(day)] AS month_name, strftime(day, '%Y-%m') AS year_month,
           isodow(day)::INT AS iso_weekday, {list(DAY_NAMES)}[isodow(day)] AS day_name
    FROM days"""

ORDER_KEYS = """
    SELECT row_number() OVER (ORDER BY order_date, order_id, customer_id) AS order_key, *
    FROM (SELECT DISTINCT order_date, order_id, customer_id FROM order_lines)"""

LOADABLE_FACT = _fact_query(loadable("order_lines"))

NULL_SAFE_KEYS = f"SELECT row_id, product_key, location_key, shipping_key, sales FROM ({_fact_query('order_lines')})"

_VIOLATION_CONDITIONS = {
    f"null {name}": f"{name} IS NULL" for name in ORDER_LINES.columns
} | {
    "repeated row_id": "row_id IN (SELECT row_id FROM order_lines GROUP BY 1 HAVING count(*) > 1)",
    "conflicting customer_id": f"customer_id IN (SELECT customer_id FROM ({CUSTOMER_CONFLICTS}))",
}
_VIOLATION_LABELS = ", ".join(
    f"IF({condition}, '{reason}', NULL)"
    for reason, condition in _VIOLATION_CONDITIONS.items()
)

QUARANTINE_IMPACT_BY_REASON = f"""
    WITH judged AS (
        SELECT sales, list_distinct([{_VIOLATION_LABELS}]) AS faults FROM order_lines
    )
    SELECT reason, count(*) AS line_count, sum(sales)::DECIMAL(22, 4) AS revenue,
           count(*) FILTER (len(faults) = 1) AS recoverable_lines,
           (sum(sales) FILTER (len(faults) = 1))::DECIMAL(22, 4) AS recoverable_revenue
    FROM (SELECT *, unnest(faults) AS reason FROM judged) GROUP BY 1"""

REBUILT_MART_ROW_COUNTS = star_row_counts(loadable(MART_LINES))

STORED_COLUMNS = f"""
    WITH order_lines AS (SELECT * FROM main.order_lines WHERE {within_max_lengths(ORDER_LINES)}) {COLUMN_DESCRIPTIONS}"""

# Per-column conditions under which a mart fact row violates the constraints of a new star schema.
FACT_VIOLATION_CONDITIONS = {
    "order_id": "length(order_id) > 20",
    "order_date_key": f"{date_from_key('order_date_key')} IS NULL",
    "ship_date_key": f"{date_from_key('ship_date_key')} IS NULL",
    "customer_id": "length(customer_id) > 20 OR customer_id NOT IN (SELECT customer_id FROM mart_customer)",
    "product_key": "product_key NOT IN (SELECT product_key FROM mart_product)",
    "location_key": "location_key NOT IN (SELECT location_key FROM mart_location)",
    "shipping_key": "shipping_key NOT IN (SELECT shipping_key FROM mart_shipping)",
}
INSERTED_FACT = f"SELECT {', '.join(FACT.columns)} FROM mart_fact WHERE NOT ({' OR '.join(FACT_VIOLATION_CONDITIONS.values())})"

_FILL_VALUES = {
    name: f"(SELECT min(o.{name}) FROM order_lines o WHERE o.{key} = l.{key} HAVING count(DISTINCT o.{name}) = 1)"
    for key, dependent_columns in FUNCTIONAL_DEPENDENCIES.items()
    for name in dependent_columns
}
RECOVERED_LINES = f"""
    WITH filled AS (
        SELECT l.* REPLACE ({", ".join(f"coalesce(l.{name}, {value}) AS {name}" for name, value in _FILL_VALUES.items())}),
               {" + ".join(f"(l.{name} IS NULL)::INT" for name in _FILL_VALUES)} AS nulls_before
        FROM order_lines l
    ), repaired AS MATERIALIZED (
        SELECT {LINE_COLUMNS}, count(*) AS source_lines, sum(nulls_before)::BIGINT AS filled_values
        FROM filled GROUP BY ALL
    )
    SELECT * FROM {loadable("repaired")} WHERE row_id NOT IN (SELECT row_id FROM {loadable("order_lines")})"""

FLAT_EXTRACT = f"SELECT {LINE_COLUMNS} FROM {MART_LINES}"

# New surrogate key values are not guaranteed, so the three surrogate key columns are excluded.
MERGED_FACT_WITHOUT_KEYS = f"""
    SELECT row_id, order_id, order_date_key, ship_date_key, customer_id, product_id, city, ship_mode,
           quantity, sales, discount, profit, shipping_cost
    FROM {MERGED_LINES}"""

EXTENDED_PRODUCTS = f"""
    WITH keys AS (SELECT product_key FROM mart_product UNION SELECT product_key FROM mart_fact),
    unseen AS (SELECT {_PRODUCT} FROM line_feed WHERE NOT is_cancelled EXCEPT SELECT {_PRODUCT} FROM mart_product)
    SELECT *, false AS is_new FROM mart_product
    UNION ALL
    SELECT (SELECT coalesce(max(product_key), 0) FROM keys) + row_number() OVER (ORDER BY {_PRODUCT}), *, true
    FROM unseen WHERE COLUMNS(*) IS NOT NULL"""

CUSTOMER_VERSIONS = """
    WITH states AS (
        SELECT * FROM mart_customer
        UNION ALL BY NAME
        SELECT customer_id, customer_name, segment, changed_at, message_id FROM line_feed
        WHERE NOT is_cancelled AND customer_id IS NOT NULL AND customer_name IS NOT NULL AND segment IS NOT NULL
    ),
    starts AS (
        SELECT * FROM states WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST, message_id)
        QUALIFY lag([customer_name, segment]) OVER w IS DISTINCT FROM [customer_name, segment]
    )
    SELECT customer_id, (row_number() OVER w)::INT AS version_no, customer_name, segment, changed_at AS valid_from,
           lead(changed_at) OVER w AS valid_to, lead(customer_id) OVER w IS NULL AS is_current
    FROM starts WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST, message_id)"""
