"""Shared SQL fragments for the DuckDB reference queries, which compute expected results independently of Spark."""

from tallystar.retail import ORDER_LINES
from tallystar.schema import Table

LINE_COLUMNS = ", ".join(ORDER_LINES.columns)
IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in ORDER_LINES.columns)


def date_from_key(key: str) -> str:
    """Return SQL that parses a yyyyMMdd date key, yielding null if the key is invalid."""
    return f"IF({key} BETWEEN 10000000 AND 99999999, try_strptime({key}::VARCHAR, '%Y%m%d')::DATE, NULL)"


def rounded_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL for an exactly rounded ratio. Uses integer arithmetic because DuckDB divides decimals as doubles."""
    n = f"(({numerator}) * 10000)::HUGEINT"
    d = f"nullif((({denominator}) * 10000)::HUGEINT, 0)"
    unscaled = f"sign({n}) * sign({d}) * ((2 * abs({n}) * {10**scale} + abs({d})) // (2 * abs({d})))"
    return (
        f"(({unscaled})::DECIMAL(30, 0) * {10**-scale:.{scale}f})::DECIMAL(22, {scale})"
    )


def within_max_lengths(table: Table) -> str:
    """Return a predicate that checks each string column against its declared maximum length."""
    bounded_fields = [field for field in table.fields if field.max_length]
    return " AND ".join(
        f"coalesce(length({field.name}), 0) <= {field.max_length}"
        for field in bounded_fields
    )


def loadable(table_name: str) -> str:
    """Return a subquery selecting the lines that are valid to load into the star schema."""
    return f"""(
        SELECT * FROM {table_name}
        WHERE {IS_COMPLETE}
          AND row_id IN (SELECT row_id FROM {table_name} GROUP BY 1 HAVING count(*) = 1)
          AND customer_id IN (
              SELECT customer_id FROM {table_name} GROUP BY 1
              HAVING count(DISTINCT customer_name) <= 1 AND count(DISTINCT segment) <= 1)
    )"""


def union(statements) -> str:
    """Combine the statements with UNION ALL."""
    return " UNION ALL ".join(f"({statement})" for statement in statements)


# The denormalized mart: every fact row with its keys, parsed dates and dimension attributes (null if unmatched).
MART_LINES = f"""(
    SELECT *, {date_from_key("order_date_key")} AS order_date, {date_from_key("ship_date_key")} AS ship_date
    FROM mart_fact
    LEFT JOIN mart_customer USING (customer_id)
    LEFT JOIN mart_product USING (product_key)
    LEFT JOIN mart_location USING (location_key)
    LEFT JOIN mart_shipping USING (shipping_key)
)"""

# The mart's lines after merging the change feed.
MERGED_LINES = f"""(
    WITH winners AS (
        SELECT * FROM line_feed WHERE is_cancelled OR ({IS_COMPLETE})
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, message_id DESC) = 1
    )
    SELECT {LINE_COLUMNS}, order_date_key, ship_date_key FROM {MART_LINES} ANTI JOIN winners USING (row_id)
    UNION ALL
    SELECT {LINE_COLUMNS}, strftime(order_date, '%Y%m%d')::INT, strftime(ship_date, '%Y%m%d')::INT
    FROM winners WHERE NOT is_cancelled
)"""
