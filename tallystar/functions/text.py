"""String normalization and single-edit variant hashes for fuzzy name matching."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    lower,
    pandas_udf,
    regexp_replace,
    sequence,
    substr,
    transform,
    trim,
    xxhash64,
)


def normalize_spaces(name: Column) -> Column:
    """Trim leading and trailing spaces and collapse repeated spaces."""
    return trim(regexp_replace(name, " +", " "))


def normalize_case_and_spaces(name: Column) -> Column:
    """Lowercase the name and apply ``normalize_spaces``. Accents and Unicode form are not normalized."""
    return normalize_spaces(lower(name))


def casefold_nfd(name: Column) -> Column:
    """Case-fold the name, so ß matches SS, and normalize to NFD, which decomposes accents into combining marks.

    Spark has no built-in for either, so this uses a pandas UDF. Apply it to distinct names rather than to every row.
    """

    def normalize_names(names: pd.Series) -> pd.Series:
        return names.str.casefold().str.normalize("NFD")

    return pandas_udf(normalize_names, "string")(name)


def strip_accents(name: Column) -> Column:
    """Remove accents from a name already normalized with ``casefold_nfd``."""
    return regexp_replace(name, r"\p{M}", "")


def deletion_hashes(name: Column) -> Column:
    """Hash each variant of the name with one letter deleted. Digits are kept because they distinguish products."""
    return _edit_hashes(name, r"\A\p{L}", "")


def substitution_hashes(name: Column) -> Column:
    """Hash each variant with one letter replaced by a wildcard. Names that differ in one letter share a hash."""
    return _edit_hashes(name, r"\A\p{L}", "?")


def transposition_hashes(name: Column) -> Column:
    """Hash each variant of the name with two adjacent letters swapped."""
    return _edit_hashes(name, r"\A(\p{L})(\p{L})", "$2$1")


def _edit_hashes(name: Column, pattern: str, replacement: str) -> Column:
    """For each offset where ``pattern`` matches, hash the name with that match replaced."""

    def hash_variant(offset: Column) -> Column:
        edited_suffix = regexp_replace(substr(name, offset + 1), pattern, replacement)
        return xxhash64(concat(left(name, offset), edited_suffix))

    match_offsets = F.filter(
        sequence(lit(0), length(name)),
        lambda offset: substr(name, offset + 1).rlike(pattern),
    )
    return transform(match_offsets, hash_variant)
