"""Null checks and null-aware hashing and sorting."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import asc_nulls_last, expr


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the columns is null."""
    return expr(" OR ".join(f"`{name}` IS NULL" for name in columns))


def hash_or_null(column: str) -> Column:
    """Return a 64-bit hash of the column. Unlike Spark's built-in hashes, this propagates nulls."""
    return expr(f"IF(`{column}` IS NULL, NULL, xxhash64(`{column}`))")


def ascending_sort_keys(*columns: str) -> list[Column]:
    """Return ascending sort keys with nulls last. Strings sort in code-point order."""
    return [asc_nulls_last(name) for name in columns]
