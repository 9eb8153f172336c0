"""DuckDB SQL reference queries for the business questions."""

from tallystar.plans.sql import MART_LINES, loadable, rounded_ratio, union

_REVENUE = "round(sum(sales), 2)::DECIMAL(22, 2) AS revenue"
_PROFIT = "round(sum(profit), 2)::DECIMAL(22, 2) AS profit"

# Question name -> (control total column, dimension attributes that must be non-null, query over `lines`).
_QUESTIONS = {
    "top_lines": (
        "sales",
        ["customer_name", "product_name"],
        "SELECT order_id, customer_name, product_name, sales FROM lines ORDER BY 4 DESC NULLS FIRST, 1, 2, 3 LIMIT 10",
    ),
    "top_orders": (
        "revenue",
        ["customer_name"],
        f"""SELECT order_id, customer_name, {_REVENUE}, count(*) AS line_count FROM lines
            GROUP BY ALL ORDER BY 3 DESC NULLS FIRST, 1, 2 LIMIT 10""",
    ),
    "order_count": (
        "order_count",
        [],
        "SELECT count(order_id) AS order_count FROM (SELECT DISTINCT order_id FROM lines)",
    ),
    "discounted_losses": (
        "profit",
        ["product_name"],
        """SELECT order_id, product_name, sub_category, discount, sales, profit FROM lines
           WHERE discount > 0.5 AND profit < 0 ORDER BY 6""",
    ),
    "category_margin": (
        "revenue",
        ["category"],
        f"""SELECT category, {_REVENUE}, {_PROFIT}, {rounded_ratio("100 * sum(profit)", "sum(sales)", 2)} AS margin_pct
            FROM lines GROUP BY 1 ORDER BY 3 DESC NULLS FIRST, 1""",
    ),
    "losing_subcategories": (
        "profit",
        ["sub_category"],
        f"""SELECT sub_category, {_PROFIT},
                   {rounded_ratio("sum(discount)", "count(discount)", 4)}::DECIMAL(5, 4) AS avg_discount
            FROM lines GROUP BY 1 HAVING sum(lines.profit) < 0 ORDER BY 2, 1""",
    ),
    "segment_order_value": (
        "avg_order_value",
        ["segment"],
        f"""SELECT segment, count(*) AS order_count, {rounded_ratio("sum(value)", "count(value)", 4)} AS avg_order_value
            FROM (SELECT segment, order_id, sum(sales) AS value FROM lines GROUP BY ALL)
            GROUP BY 1 ORDER BY 3 DESC NULLS FIRST, 1""",
    ),
    "top_countries": (
        "revenue",
        ["country"],
        f"""SELECT country, count(DISTINCT order_id) AS order_count, {_REVENUE} FROM lines
            GROUP BY 1 HAVING order_count > 100 ORDER BY 3 DESC NULLS FIRST, 1 LIMIT 5""",
    ),
    "yearly_revenue": (
        "revenue",
        ["order_date"],
        f"SELECT year(order_date)::INT AS year, {_REVENUE}, {_PROFIT} FROM lines GROUP BY 1 ORDER BY 1",
    ),
    "monthly_revenue": (
        "revenue",
        ["order_date"],
        f"""SELECT make_date(2014, month(order_date), 1) AS month_start, {_REVENUE} FROM lines
            WHERE year(order_date) = 2014 GROUP BY 1 ORDER BY 1""",
    ),
    "shipping_lag": (
        "avg_days",
        ["ship_mode", "order_date", "ship_date"],
        f"""SELECT ship_mode, {rounded_ratio("sum(days)", "count(days)", 2)} AS avg_days, count(*) AS line_count
            FROM (SELECT ship_mode, date_diff('day', order_date, ship_date) AS days FROM lines)
            GROUP BY 1 ORDER BY 2, 1""",
    ),
}


def _answer_query(question: str, lines: str = "order_lines") -> str:
    return f"WITH lines AS (SELECT * FROM {lines}) {_QUESTIONS[question][2]}"


def _star_answer_query(question: str) -> str:
    not_null_filter = " AND ".join(
        ["true", *(f"{name} IS NOT NULL" for name in _QUESTIONS[question][1])]
    )
    return _answer_query(question, f"{MART_LINES} WHERE {not_null_filter}")


def _control_totals(build_query) -> str:
    return union(
        f"""SELECT '{name}' AS question, count(*) AS row_count, sum({column})::DECIMAL(22, 4) AS total
            FROM ({build_query(name)})"""
        for name, (column, _, _) in _QUESTIONS.items()
    )


FLAT_TOP_LINES = _answer_query("top_lines")
FLAT_TOP_ORDERS = _answer_query("top_orders")
FLAT_ORDER_COUNT = _answer_query("order_count")
FLAT_DISCOUNTED_LOSSES = _answer_query("discounted_losses")
FLAT_CATEGORY_MARGIN = _answer_query("category_margin")
FLAT_LOSING_SUBCATEGORIES = _answer_query("losing_subcategories")
FLAT_SEGMENT_ORDER_VALUE = _answer_query("segment_order_value")
FLAT_TOP_COUNTRIES = _answer_query("top_countries")
FLAT_YEARLY_REVENUE = _answer_query("yearly_revenue")
FLAT_MONTHLY_REVENUE = _answer_query("monthly_revenue")
FLAT_SHIPPING_LAG = _answer_query("shipping_lag")
FLAT_CONTROL_TOTALS = _control_totals(_answer_query)

STAR_TOP_LINES = _star_answer_query("top_lines")
STAR_TOP_ORDERS = _star_answer_query("top_orders")
STAR_ORDER_COUNT = _star_answer_query("order_count")
STAR_DISCOUNTED_LOSSES = _star_answer_query("discounted_losses")
STAR_CATEGORY_MARGIN = _star_answer_query("category_margin")
STAR_LOSING_SUBCATEGORIES = _star_answer_query("losing_subcategories")
STAR_SEGMENT_ORDER_VALUE = _star_answer_query("segment_order_value")
STAR_TOP_COUNTRIES = _star_answer_query("top_countries")
STAR_YEARLY_REVENUE = _star_answer_query("yearly_revenue")
STAR_MONTHLY_REVENUE = _star_answer_query("monthly_revenue")
STAR_SHIPPING_LAG = _star_answer_query("shipping_lag")
STAR_CONTROL_TOTALS = _control_totals(_star_answer_query)

# A lossless star schema returns the same results as querying the loadable lines directly.
ANSWER_DIFFERENCES = f"WITH loadable_lines AS MATERIALIZED {loadable('order_lines')} " + union(
    f"""WITH flat AS ({_answer_query(name, lines)}), star AS ({_answer_query(name, "loadable_lines")})
        SELECT '{baseline}' AS baseline, '{name}' AS question,
               (SELECT count(*) FROM flat) AS flat_rows, (SELECT count(*) FROM star) AS star_rows,
               (SELECT count(*) FROM (FROM flat EXCEPT ALL FROM star)) AS flat_only,
               (SELECT count(*) FROM (FROM star EXCEPT ALL FROM flat)) AS star_only"""
    for baseline, lines in (("loadable", "loadable_lines"), ("all", "order_lines"))
    for name in _QUESTIONS
)
