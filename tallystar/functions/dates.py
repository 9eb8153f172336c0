"""Date keys and calendar attributes. None of them depends on the session's locale or time zone."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    expr,
    get,
    lit,
    month,
    quarter,
    substring_index,
    trunc,
    weekday,
    when,
)

# Portuguese month and weekday names, starting with January and Monday.
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)
DAY_NAMES = (
    "Segunda-feira",
    "Terça-feira",
    "Quarta-feira",
    "Quinta-feira",
    "Sexta-feira",
    "Sábado",
    "Domingo",
)


def date_key(day: Column) -> Column:
    """Convert a date to an integer yyyyMMdd key."""
    return F.year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def date_key_to_year(key: Column) -> Column:
    """Extract the year from a date key without validating the key."""
    return (key / 10000).cast("int")


def is_day_key(key: str) -> Column:
    """Check whether the named column is a valid eight-digit yyyyMMdd key. For example, 0 and 20140231 are invalid."""
    year = f"`{key}` DIV 10000"
    month_and_day = f"`{key}` % 10000"
    return expr(f"""`{key}` BETWEEN 10000101 AND 99991231
        AND {month_and_day} BETWEEN 101 AND 1231 AND `{key}` % 100 BETWEEN 1 AND 31
        AND {month_and_day} NOT IN (230, 231, 431, 631, 931, 1131)
        AND ({month_and_day} != 229 OR {year} % IF({year} % 100 = 0, 400, 4) = 0)""")


def date_key_to_date(key: str) -> Column:
    """Convert the named date key column to a date; null if the key is invalid."""
    return when(
        is_day_key(key),
        expr(f"make_date(`{key}` DIV 10000, `{key}` DIV 100 % 100, `{key}` % 100)"),
    )


def month_start(day: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def year_month(day: Column) -> Column:
    """Format a date as yyyy-MM."""
    return substring_index(day.cast("string"), "-", 2)


def iso_weekday(day: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def months_apart(end_date: Column, start_date: Column) -> Column:
    """Return the number of calendar months from ``start_date`` to ``end_date``, ignoring the day of the month."""
    return (
        (F.year(end_date) - F.year(start_date)) * 12
        + month(end_date)
        - month(start_date)
    )


def _lookup_name(names: Sequence[str], position: Column) -> Column:
    return get(lit(list(names)), position - 1)


CALENDAR_ATTRIBUTES: dict[str, Callable[[Column], Column]] = {
    "date_key": date_key,
    "year": F.year,
    "quarter": quarter,
    "month": month,
    "month_name": lambda day: _lookup_name(MONTH_NAMES, month(day)),
    "month_start": month_start,
    "year_month": year_month,
    "iso_weekday": iso_weekday,
    "day_name": lambda day: _lookup_name(DAY_NAMES, iso_weekday(day)),
}
