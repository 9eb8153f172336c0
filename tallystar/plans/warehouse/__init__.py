"""Build the star schema from raw order lines and update it incrementally from a change feed."""
