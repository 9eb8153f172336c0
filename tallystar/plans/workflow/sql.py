"""DuckDB SQL for the expected result of the end-to-end pipeline."""

from tallystar.plans.ingest.sql import LOADED_LINES
from tallystar.plans.sql import loadable, rounded_ratio

MARGINS_FROM_CSV = f"""
    WITH raw AS MATERIALIZED ({LOADED_LINES})
    SELECT source, category,
           round(sum(sales), 2)::DECIMAL(22, 2) AS revenue, round(sum(l.profit), 2)::DECIMAL(22, 2) AS profit,
           {rounded_ratio("100 * sum(l.profit)", "sum(sales)", 2)} AS margin_pct
    FROM (SELECT 'flat' AS source, * FROM raw UNION ALL SELECT 'star', * FROM {loadable("raw")}) AS l
    GROUP BY 1, 2"""
