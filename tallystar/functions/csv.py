"""Strict CSV parsing: RFC 4180 quoting, header normalization and casting to declared types.

Spark's CSV reader binds columns by position and silently repairs malformed quoting. These expressions let a load match
columns by name in each file and report a reason for every rejected line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    try_to_date,
    when,
)
from pyspark.sql.types import DateType, DecimalType, IntegralType, StringType

from tallystar.schema import Field

# Possessive quantifiers never backtrack, so fields of any length match in linear time without growing the stack.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_VALID_QUOTING_PATTERN = (
    rf'\A[^"]*+(?:(?<![^,])"{_QUOTED_CONTENT_PATTERN}"(?![^,])[^"]*+)*+\z'
)
_FIELD_PATTERN = rf'\G"?+((?<="){_QUOTED_CONTENT_PATTERN}|[^,]*+)"?+,'

INTEGER_PATTERN = r"\A-?[0-9]++\z"
DECIMAL = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields; null if the quoting is malformed. Text fields still need ``unescape``."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_QUOTING_PATTERN), quoted_fields
    )


def unescape(field: Column) -> Column:
    """Replace each doubled quote character with one."""
    return replace(field, lit('""'), lit('"'))


def parse_header(line: Column) -> Column:
    """Parse a header line into names, ignoring any byte-order mark; null if it is empty or has malformed quoting."""
    without_bom = regexp_replace(line, "\\A\ufeff", "")
    return when(without_bom != "", transform(split_fields(without_bom), unescape))


def column_name(header: Column) -> Column:
    """Normalize a header name to snake case: ``Order.Date`` and ``order date`` both become ``order_date``."""
    return btrim(regexp_replace(lower(header), r"[^\p{L}\p{Nd}]+", "_"), lit("_"))


def parse_value(value: Column, field: Field, date_format: str | None = None) -> Column:
    """Parse a value from ``split_fields`` as its declared type; null if it is empty or invalid.

    Values are not trimmed, and extra decimal places are rounded. Dates are yyyy-MM-dd unless ``date_format`` specifies
    another Spark datetime pattern.
    """
    if isinstance(field.type, StringType):
        text = unescape(value)
        return when(
            (
                length(text).between(1, field.max_length)
                if field.max_length
                else text != ""
            ),
            text,
        )
    if isinstance(field.type, DateType) and date_format:
        return try_to_date(value, date_format)
    return when(value.rlike(_get_type_pattern(field)), value.try_cast(field.type))


def classify_parse_error(value: Column, field: Field) -> Column:
    """Return the reason ``parse_value`` rejected a value: ``too_long``, ``unparsable`` or ``out_of_range``."""
    if isinstance(field.type, StringType):
        return lit("too_long")
    if isinstance(field.type, DateType):
        return lit("unparsable")
    return when(value.rlike(_get_type_pattern(field)), "out_of_range").otherwise(
        "unparsable"
    )


def _get_type_pattern(field: Field) -> str:
    for data_type, pattern in (
        (IntegralType, INTEGER_PATTERN),
        (DecimalType, DECIMAL),
        (DateType, ISO_DATE_PATTERN),
    ):
        if isinstance(field.type, data_type):
            return pattern
    raise TypeError(
        f"{field.name}: a CSV column is text, an integer, a decimal or a date"
    )
