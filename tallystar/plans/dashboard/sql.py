"""DuckDB SQL equivalents of the measures and dashboard pages."""

from tallystar.functions.dates import DAY_NAMES
from tallystar.plans.sql import MART_LINES, union

_LINES = f"""(
    SELECT *, year(order_date)::INT AS year, quarter(order_date)::INT AS quarter,
           strftime(order_date, '%Y-%m') AS year_month, isodow(order_date)::INT AS iso_weekday,
           {list(DAY_NAMES)}[isodow(order_date)] AS day_name
    FROM {MART_LINES}
) AS lines"""

_REVENUE = "sum(sales)::DECIMAL(22, 4) AS revenue"
_PROFIT = "sum(lines.profit)::DECIMAL(22, 4) AS profit"
_MARGIN = "100 * sum(lines.profit) / nullif(sum(sales), 0) AS margin_pct"
_ORDERS = "count(DISTINCT order_id) AS order_count"
_ORDER_VALUE = "sum(sales) / count(DISTINCT order_id) AS avg_order_value"
_IS_LOSS = "coalesce(sum(lines.profit) < 0, false) AS is_loss"
_KPI_MEASURES = ", ".join([_REVENUE, _PROFIT, _MARGIN, _ORDERS, _ORDER_VALUE])


def _group_by_query(columns: str) -> str:
    return f"SELECT {columns} FROM {_LINES} GROUP BY ALL"


OVERALL_KPIS = f"SELECT {_KPI_MEASURES} FROM {_LINES}"
MONTHLY_METRICS = _group_by_query(f"year_month, {_REVENUE}, {_PROFIT}")
MARKET_REVENUE = _group_by_query(f"market, {_REVENUE}")
CATEGORY_REVENUE = _group_by_query(f"category, {_REVENUE}")
SUBCATEGORY_PROFIT = _group_by_query(f"sub_category, {_PROFIT}, {_IS_LOSS}")
QUARTERLY_REVENUE = _group_by_query(f"year, quarter, {_REVENUE}")
REGIONAL_PROFIT = _group_by_query(f"market, region, {_PROFIT}")
YEARLY_CATEGORY_MARGIN = _group_by_query(f"year, category, {_MARGIN}")
WEEKDAY_ORDERS = _group_by_query(f"iso_weekday, day_name, {_ORDERS}")
SHIPPING_ORDER_VALUE = _group_by_query(f"ship_mode, order_priority, {_ORDER_VALUE}")

_SLICER_FILTER = "year = 2014 AND region IN ('Heartland', 'North Coast') AND segment IN ('Household', 'Enterprise')"
_TILES = {
    "month": "year_month",
    "market": "market",
    "category": "category",
    "sub_category": "sub_category",
}

EXECUTIVE_PAGE = union(
    [
        f"SELECT 'kpi' AS tile, 'all' AS label, {_KPI_MEASURES}, {_IS_LOSS} FROM {_LINES} WHERE {_SLICER_FILTER}",
        *(
            f"SELECT '{tile}', {label}, {_KPI_MEASURES}, {_IS_LOSS} FROM {_LINES} WHERE {_SLICER_FILTER} GROUP BY 2"
            for tile, label in _TILES.items()
        ),
    ]
)

SLICER_CUBE = f"""
    SELECT grouping(year) = 0 AS by_year, grouping(region) = 0 AS by_region, grouping(segment) = 0 AS by_segment,
           year, region, segment, {_KPI_MEASURES}
    FROM {_LINES} GROUP BY CUBE (year, region, segment) HAVING count(*) > 0"""

KPIS_BY_SHIP_MONTH = f"""
    SELECT strftime(ship_date, '%Y-%m') AS year_month, ship_mode, {_KPI_MEASURES}
    FROM {MART_LINES} AS lines WHERE year(ship_date) = 2014 GROUP BY 1, 2"""

PRIOR_YEAR_SALES = f"""
    SELECT region, make_date(2014, month(order_date), 1) AS month_start,
           (sum(sales) FILTER (year = 2014))::DECIMAL(22, 4) AS revenue,
           (sum(sales) FILTER (year = 2013))::DECIMAL(22, 4) AS prior_revenue,
           100 * (revenue - prior_revenue) / nullif(prior_revenue, 0) AS yoy_pct
    FROM {_LINES} WHERE segment = 'Household' AND year IN (2013, 2014) GROUP BY 1, 2"""

YEARLY_GROWTH = f"""
    WITH years AS (SELECT country, year, {_REVENUE} FROM {_LINES} WHERE year IS NOT NULL GROUP BY 1, 2)
    SELECT y.*, p.revenue AS prior_revenue, 100 * (y.revenue - p.revenue) / nullif(p.revenue, 0) AS yoy_pct
    FROM years y LEFT JOIN years p ON p.country IS NOT DISTINCT FROM y.country AND p.year = y.year - 1"""

PRODUCT_PAGE = f"""
    SELECT CASE grouping(category, sub_category, product_id)
               WHEN 7 THEN 'total' WHEN 3 THEN 'category' WHEN 1 THEN 'sub_category' ELSE 'product' END AS level,
           category, sub_category, product_id, product_name, {_REVENUE}, {_PROFIT}, {_MARGIN}
    FROM {_LINES} GROUP BY ROLLUP (category, sub_category, (product_id, product_name)) HAVING count(*) > 0"""

GEOGRAPHY_PAGE = f"""
    SELECT CASE grouping(market, country, segment)
               WHEN 7 THEN 'total' WHEN 3 THEN 'market' WHEN 1 THEN 'country' ELSE 'segment' END AS level,
           market, country, segment, {_REVENUE}, {_ORDERS}, count(DISTINCT customer_id) AS customer_count,
           {_ORDER_VALUE}
    FROM {_LINES} GROUP BY ROLLUP (market, country, segment) HAVING count(*) > 0"""

SHIPPING_BACKLOG = f"""
    WITH lines AS (SELECT * FROM {MART_LINES} WHERE ship_mode IS NOT NULL AND ship_date >= order_date),
    days AS (
        SELECT ship_mode, min(order_date) + unnest(range(max(ship_date) - min(order_date) + 1))::INT AS day
        FROM lines GROUP BY 1
    )
    SELECT d.ship_mode, day AS calendar_date,
           count(*) FILTER (order_date = day) AS lines_ordered, count(*) FILTER (ship_date = day) AS lines_shipped,
           count(*) FILTER (ship_date > day) AS open_lines,
           coalesce(sum(sales) FILTER (ship_date > day), 0)::DECIMAL(22, 4) AS open_revenue
    FROM days d LEFT JOIN lines l ON l.ship_mode = d.ship_mode AND day BETWEEN order_date AND ship_date
    GROUP BY 1, 2"""
