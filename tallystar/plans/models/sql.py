"""DuckDB SQL for the actuals and baselines used to evaluate the models."""

from tallystar.plans.sql import MART_LINES

# Each 2014 order line with its label and the historical loss rate at the same discount.
OUTCOMES_AND_BASELINE = f"""
    WITH lines AS (SELECT row_id, discount, year(order_date) AS year, profit < 0 AS is_loss FROM {MART_LINES}),
    rates AS (SELECT discount, avg(is_loss::INT) AS rate FROM lines WHERE year < 2014 GROUP BY 1)
    SELECT row_id, is_loss, coalesce(rate, (SELECT avg(is_loss::INT) FROM lines WHERE year < 2014)) AS baseline
    FROM lines LEFT JOIN rates USING (discount) WHERE year = 2014"""

ACTUAL_AND_PRIOR_REVENUE = f"""
    WITH lines AS (SELECT market, year(order_date) AS year, month(order_date) AS month, sales FROM {MART_LINES}),
    months AS (
        SELECT market, unnest(range(1, 13)) AS month FROM lines WHERE year < 2014 AND market IS NOT NULL GROUP BY 1
    )
    SELECT market, make_date(2014, month, 1) AS month_start,
           coalesce(sum(sales) FILTER (year = 2014), 0)::DECIMAL(22, 4) AS revenue,
           coalesce(sum(sales) FILTER (year = 2013), 0)::DECIMAL(22, 4) AS prior_revenue
    FROM months LEFT JOIN lines USING (market, month) GROUP BY 1, 2"""

CUSTOMER_PROFILES = """
    SELECT customer_id, count(DISTINCT order_id) AS order_count, avg(discount) AS avg_discount,
           avg((profit < 0)::INT) AS loss_share
    FROM mart_fact GROUP BY 1"""
