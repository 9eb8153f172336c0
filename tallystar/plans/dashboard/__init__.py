"""Measures evaluated on the star schema with slicer filters, and the tables backing the dashboard pages."""
