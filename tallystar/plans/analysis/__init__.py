"""Analyses of trends, customers, products and the root causes of losses, plus low-cost approximate aggregates."""
