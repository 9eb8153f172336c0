"""Ingestion, validation and profiling of CSV exports against a declared schema."""
