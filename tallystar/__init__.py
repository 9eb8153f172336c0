"""Sales data warehouse on Spark: from CSV exports to a validated star schema, reports and dashboards."""
