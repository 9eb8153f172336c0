"""Retail jobs and reports, with one package per subject area.

In each package, ``queries`` defines ``(spark, data_dir)`` entry points that run the jobs on the tables in a data
directory, and ``sql`` provides independent DuckDB reference queries for the tests to compare against.
"""
