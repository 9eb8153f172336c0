"""Queries for the eleven business questions, against the raw table and the star schema."""
