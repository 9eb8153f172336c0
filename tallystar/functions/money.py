"""Exact monetary arithmetic. Amounts stay decimal and are rounded at most once, half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, nullifzero, try_divide
from pyspark.sql.types import DecimalType

TOTAL_TYPE = DecimalType(22, 4)


def total(amount: Column | str) -> Column:
    """Return the exact sum, with the same decimal type whether the inputs are line amounts or subtotals."""
    return F.sum(amount).cast(TOTAL_TYPE)


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount to two decimal places for reporting."""
    return F.round(amount, 2).cast(DecimalType(22, 2))


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the exact quotient rounded to ``scale`` decimal places; null if the denominator is zero.

    Decimal ``/`` and ``avg`` already round their result, so rounding again risks a double-rounding error: 1/20001 would
    become 0.0001. Truncating the quotient to one extra digit instead never moves it across the rounding midpoint.
    """
    working_scale = scale + 1
    scaled_numerator = numerator.cast(DecimalType(26, 4)) * 10**working_scale
    truncated = call_function("div", scaled_numerator, nullifzero(denominator)).cast(
        DecimalType(19, 0)
    )
    return F.round(truncated * Decimal(1).scaleb(-working_scale), scale).cast(
        DecimalType(22, scale)
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double; null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``ratio`` as a percentage."""
    return ratio(numerator * 100, denominator)
