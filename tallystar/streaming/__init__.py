"""Streaming jobs that incrementally update tables as CSV files and change messages arrive."""
