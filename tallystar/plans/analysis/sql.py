"""DuckDB reference queries for the analyses, using the most direct implementation of each."""

from tallystar.plans.analysis.losses import DRILL_ATTRIBUTES
from tallystar.plans.analysis.outliers import PEER_GROUPS
from tallystar.plans.sql import MART_LINES, rounded_ratio, union

_REVENUE = "sum(sales)::DECIMAL(22, 4) AS revenue"


def _filled(*columns: str) -> str:
    return f"(SELECT * FROM order_lines WHERE {' AND '.join(f'{name} IS NOT NULL' for name in columns)})"


BEST_SELLERS = f"""
    SELECT year, category,
           (row_number() OVER (PARTITION BY year, category ORDER BY revenue DESC, product_id, product_name))::INT
               AS product_rank,
           product_id, product_name, revenue
    FROM (
        SELECT year(order_date)::INT AS year, category, product_id, product_name, {_REVENUE}
        FROM {_filled("order_date", "category", "product_id", "product_name", "sales")} GROUP BY ALL
    )
    QUALIFY product_rank <= 5"""

MONTHLY_CHANGE = f"""
    WITH sold AS (
        SELECT country, date_trunc('month', order_date)::DATE AS month_start, {_REVENUE}
        FROM {_filled("country", "order_date", "sales")} GROUP BY ALL
    ),
    spans AS (
        SELECT country,
               unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
        FROM sold GROUP BY 1
    ),
    months AS (SELECT country, month_start, coalesce(revenue, 0) AS revenue FROM spans NATURAL LEFT JOIN sold)
    SELECT m.*, p.revenue AS previous_revenue, (m.revenue - p.revenue)::DECIMAL(22, 4) AS revenue_change,
           100 * revenue_change / nullif(p.revenue, 0) AS change_pct
    FROM months m LEFT JOIN months p ON p.country = m.country AND p.month_start + INTERVAL 1 MONTH = m.month_start"""

RUNNING_TOTALS = """
    SELECT row_id, customer_id, order_date_key, row_number() OVER w AS line_number,
           (sum(sales) OVER w)::DECIMAL(22, 4) AS running_revenue,
           (sum(profit) OVER w)::DECIMAL(22, 4) AS running_profit
    FROM mart_fact WINDOW w AS (PARTITION BY customer_id ORDER BY order_date_key, row_id)"""

ORDER_GAPS = f"""
    SELECT *, row_number() OVER w AS order_number, (order_date - lag(order_date) OVER w)::INT AS days_since_previous
    FROM (
        SELECT customer_id, order_id, min(order_date) AS order_date, {_REVENUE}
        FROM {_filled("customer_id", "order_id", "order_date")} GROUP BY 1, 2
    )
    WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)"""

COHORTS = f"""
    WITH lines AS (
        SELECT *, date_trunc('quarter', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_start
        FROM {_filled("customer_id", "order_date")}
    )
    SELECT cohort_start,
           (4 * (year(order_date) - year(cohort_start)) + quarter(order_date) - quarter(cohort_start))::INT
               AS quarters_since,
           count(DISTINCT customer_id) AS customer_count, customer_count / any_value(size) AS retention, {_REVENUE}
    FROM lines NATURAL JOIN (SELECT cohort_start, count(DISTINCT customer_id) AS size FROM lines GROUP BY 1)
    GROUP BY 1, 2"""

REVENUE_CONCENTRATION = f"""
    SELECT *, row_number() OVER w AS product_rank, (sum(revenue) OVER w)::DECIMAL(22, 4) AS running_revenue,
           sum(revenue) OVER w / nullif(sum(revenue) OVER (), 0) AS running_share
    FROM (SELECT product_key, {_REVENUE} FROM mart_fact GROUP BY 1)
    WINDOW w AS (ORDER BY revenue DESC, product_key)"""

PRODUCT_PAIRS = f"""
    WITH items AS (
        SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
        FROM (SELECT DISTINCT order_id, product_id FROM {_filled("order_id", "product_id")})
    )
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
           a.orders AS orders_a, b.orders AS orders_b,
           count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM items) / a.orders / b.orders AS lift
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY 1, 2, 4, 5 HAVING count(*) >= 3"""

PRODUCT_IDENTITIES = f"""
    WITH RECURSIVE names AS (SELECT DISTINCT product_id, product_name FROM {_filled("product_id")}),
    reached(product_id, other) AS (
        SELECT product_id, product_id FROM names
        UNION
        SELECT r.product_id, b.product_id
        FROM reached r JOIN names a ON a.product_id = r.other JOIN names b ON b.product_name = a.product_name
    )
    SELECT product_id, group_id, count(*) OVER w AS group_size, (sum(revenue) OVER w)::DECIMAL(22, 4) AS group_revenue
    FROM (SELECT product_id, min(other) AS group_id FROM reached GROUP BY 1)
    JOIN (SELECT product_id, {_REVENUE} FROM order_lines GROUP BY 1) USING (product_id)
    WINDOW w AS (PARTITION BY group_id)"""


def _drill_step(step: int) -> str:
    candidates = union(
        f"""SELECT sub_category, {position} AS place, '{name}' AS attribute, {name}::VARCHAR AS member,
                   {name if name == "discount" else "NULL"}::DECIMAL(5, 4) AS number,
                   count(*) AS line_count, sum(profit)::DECIMAL(22, 4) AS profit
            FROM lines_{step - 1} WHERE {name} IS NOT NULL AND NOT list_contains(used, '{name}')
            GROUP BY sub_category, {name}"""
        for position, name in enumerate(DRILL_ATTRIBUTES)
    )
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {name}::VARCHAR" for name in DRILL_ATTRIBUTES
    )
    return f"""
        step_{step} AS MATERIALIZED (
            SELECT sub_category, {step} AS step, attribute, member, line_count, profit FROM ({candidates})
            QUALIFY row_number() OVER (PARTITION BY sub_category ORDER BY profit, place, number, member) = 1
                AND profit < 0
        ),
        lines_{step} AS MATERIALIZED (
            SELECT l.* REPLACE (list_append(used, attribute) AS used)
            FROM lines_{step - 1} l JOIN step_{step} USING (sub_category) WHERE member = CASE attribute {when_clauses} END
        )"""


_STEPS = range(1, len(DRILL_ATTRIBUTES) + 1)

LOSS_DRILL_DOWN = f"""
    WITH lines_0 AS (SELECT *, []::VARCHAR[] AS used FROM {_filled("sub_category", "profit")}),
    {", ".join(map(_drill_step, _STEPS))}
    {union(f"SELECT * FROM step_{step}" for step in _STEPS)}"""

GROUP_VS_OVERALL_MEANS = """
    SELECT sub_category, sum(l.profit)::DECIMAL(22, 4) AS profit, coalesce(sum(l.profit) < 0, false) AS is_loss,
           avg(discount) AS avg_discount, avg(shipping_cost) AS avg_shipping_cost,
           (SELECT avg(discount) FROM order_lines) AS overall_avg_discount,
           (SELECT avg(shipping_cost) FROM order_lines) AS overall_avg_shipping_cost
    FROM order_lines l GROUP BY 1"""

DISCOUNT_CEILINGS = f"""
    WITH lines AS {_filled("sub_category", "discount", "sales", "profit")}
    SELECT sub_category, sum(l.profit)::DECIMAL(22, 4) AS profit,
           sum(IF(discount > best_ceiling, -l.profit, 0))::DECIMAL(22, 4) AS profit_gain, best_ceiling,
           count(*) FILTER (discount > best_ceiling) AS lines_above,
           sum(IF(discount > best_ceiling, sales, 0))::DECIMAL(22, 4) AS revenue_above
    FROM lines l JOIN (SELECT DISTINCT sub_category, discount AS best_ceiling FROM lines) USING (sub_category)
    GROUP BY sub_category, best_ceiling
    QUALIFY row_number() OVER (PARTITION BY sub_category ORDER BY profit_gain DESC, best_ceiling DESC) = 1"""

# Derive the coefficients from correlations, and R-squared directly from the residuals.
MARGIN_REGRESSION = f"""
    WITH points AS (
        SELECT sub_category, (profit * 10000)::BIGINT / (sales * 10000)::BIGINT AS m, discount::DOUBLE AS d,
               (shipping_cost * 10000)::BIGINT / (sales * 10000)::BIGINT AS f
        FROM {_filled("sub_category", "profit", "discount", "shipping_cost")} WHERE sales > 0
    ),
    fits AS (
        SELECT sub_category,
               IF(min(m) = max(m), 0,
                  (corr(m, d) - corr(m, f) * corr(d, f)) / (1 - corr(d, f) ^ 2) * stddev(m) / stddev(d)) AS b,
               IF(min(m) = max(m), 0,
                  (corr(m, f) - corr(m, d) * corr(d, f)) / (1 - corr(d, f) ^ 2) * stddev(m) / stddev(f)) AS c,
               avg(m) - b * avg(d) - c * avg(f) AS a
        FROM points GROUP BY 1
        HAVING count(*) >= 10 AND min(d) < max(d) AND min(f) < max(f) AND corr(d, f) ^ 2 < 0.9999
    )
    SELECT sub_category, count(*) AS line_count, a AS intercept, b AS discount_effect, c AS freight_effect,
           IF(min(m) < max(m), 1 - avg((m - a - b * d - c * f) ^ 2) / var_pop(m), NULL) AS r_squared
    FROM points LEFT JOIN fits USING (sub_category) GROUP BY sub_category, a, b, c"""

# Exact values used to check the accuracy of the estimates.
EXACT_ORDER_COUNTS = f"""
    SELECT year, market, count(*) AS line_count,
           count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
    FROM (SELECT *, year(order_date)::INT AS year FROM {_filled("order_date", "market")})
    GROUP BY CUBE (year, market) HAVING count(*) > 0"""

ORDER_VALUES = f"SELECT segment, {_REVENUE} FROM {_filled('segment', 'order_id', 'sales')} GROUP BY segment, order_id"

GROWTH_BRIDGE = f"""
    WITH yearly AS (
        SELECT sub_category, product_id, year(order_date)::INT AS year, sum(sales)::DECIMAL(22, 4) AS sales,
               sum(quantity)::BIGINT AS units
        FROM {MART_LINES} WHERE order_date IS NOT NULL GROUP BY ALL
    ), paired AS (
        SELECT coalesce(n.sub_category, p.sub_category) AS sub_category, coalesce(n.year, p.year + 1) AS year,
               coalesce(n.sales, 0) AS now, coalesce(p.sales, 0) AS earlier,
               coalesce(n.units > 0 AND p.units > 0, false) AS goes_on,
               {rounded_ratio("p.sales * (n.units - p.units)", "p.units", 4)} AS volume
        FROM yearly n FULL JOIN yearly p ON n.year = p.year + 1
         AND n.sub_category IS NOT DISTINCT FROM p.sub_category AND n.product_id IS NOT DISTINCT FROM p.product_id
    )
    SELECT sub_category, year, sum(earlier)::DECIMAL(22, 4) AS prior_revenue,
           sum(IF(goes_on, 0, now))::DECIMAL(22, 4) AS gained_revenue,
           sum(IF(goes_on, 0, earlier))::DECIMAL(22, 4) AS lost_revenue,
           sum(IF(goes_on, volume, 0))::DECIMAL(22, 4) AS volume_effect,
           sum(IF(goes_on, now - earlier - volume, 0))::DECIMAL(22, 4) AS price_effect,
           sum(now)::DECIMAL(22, 4) AS revenue
    FROM paired WHERE year IN (SELECT year FROM yearly) AND year - 1 IN (SELECT year FROM yearly) GROUP BY ALL"""

_MEMBER_MARGINS = union(
    f"""SELECT '{dimension}' AS dimension, {group_col} AS peer_group, {member_col} AS member, {_REVENUE},
               sum(profit)::DECIMAL(22, 4) AS profit,
               {rounded_ratio("100 * sum(profit)", "sum(sales)", 2)} AS margin_pct
        FROM {MART_LINES} WHERE {group_col} IS NOT NULL GROUP BY 1, 2, 3 HAVING sum(sales) > 0"""
    for dimension, (group_col, member_col) in PEER_GROUPS.items()
)
MARGIN_OUTLIERS = f"""
    WITH centred AS (
        SELECT *, count(*) OVER peers AS peer_count, median(margin_pct::DECIMAL(22, 4)) OVER peers AS median_pct
        FROM ({_MEMBER_MARGINS}) WINDOW peers AS (PARTITION BY dimension, peer_group)
    )
    SELECT *, median(abs(margin_pct - median_pct)::DECIMAL(22, 4)) OVER (PARTITION BY dimension, peer_group) AS spread
    FROM centred QUALIFY spread > 0 AND abs(margin_pct - median_pct) > 5 * spread"""
