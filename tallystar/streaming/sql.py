"""DuckDB batch queries that reproduce the final results of the streaming jobs."""

from tallystar.plans.ingest.sql import ACCEPTED_LINES
from tallystar.plans.sql import MERGED_LINES

FILE_LEDGER = f"""
    SELECT e.file_name, count(a.line_no) AS loaded_lines,
           count(*) FILTER (e.line_no <> 1 AND a.line_no IS NULL) AS rejected_lines,
           sum(sales)::DECIMAL(22, 4) AS revenue, min(order_date) AS first_date, max(order_date) AS last_date
    FROM export_lines e LEFT JOIN ({ACCEPTED_LINES}) a ON a.file_name = e.file_name AND a.line_no = e.line_no
    GROUP BY 1"""

MESSAGE_KEYS = """
    SELECT message_id, row_id, min(p.product_key) AS product_key, min(l.location_key) AS location_key,
           min(s.shipping_key) AS shipping_key, count(c.customer_id) > 0 AS customer_known,
           least(count(c.customer_id), count(p.product_key), count(l.location_key), count(s.shipping_key)) > 0
               AS resolved
    FROM line_feed f
    LEFT JOIN mart_product p USING (product_id, product_name, category, sub_category)
    LEFT JOIN mart_location l USING (country, state, city, region, market)
    LEFT JOIN mart_shipping s USING (ship_mode, order_priority)
    LEFT JOIN mart_customer c ON c.customer_id = f.customer_id
    WHERE NOT is_cancelled GROUP BY 1, 2"""

CURRENT_MONTHS = f"""
    SELECT date_trunc('month', order_date)::DATE AS month_start, count(*) AS line_count,
           sum(sales)::DECIMAL(22, 4) AS revenue, sum(profit)::DECIMAL(22, 4) AS profit
    FROM {MERGED_LINES} WHERE order_date IS NOT NULL GROUP BY 1"""

DAILY_CHECKS = """
    SELECT changed_at::DATE AS change_day, sum(copies)::BIGINT AS deliveries, count(*) AS messages,
           count(*) FILTER (is_cancelled) AS cancellations,
           count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_messages,
           count(*) FILTER (NOT is_cancelled AND ship_date - order_date IS NULL) AS missing_dates,
           min(order_date) FILTER (NOT is_cancelled) AS first_date,
           max(order_date) FILTER (NOT is_cancelled) AS last_date
    FROM (SELECT *, count(*) AS copies FROM line_feed GROUP BY ALL) GROUP BY 1"""

ORDER_ALERTS = """
    SELECT order_id, count(DISTINCT order_date) AS order_dates, count(DISTINCT customer_id) AS customers,
           count(DISTINCT ship_mode) AS ship_modes
    FROM line_feed WHERE NOT is_cancelled AND order_id IS NOT NULL
    GROUP BY 1 HAVING greatest(order_dates, customers, ship_modes) > 1"""
