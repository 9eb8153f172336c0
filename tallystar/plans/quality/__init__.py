"""Data quality checks and dimensional modelling diagnostics for loaded tables."""
