"""End-to-end pipeline, from CSV ingestion to reports on the star schema."""
