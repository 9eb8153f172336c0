"""Build the calendar dimension and fill gaps in time series."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    array_min,
    col,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.types import DateType, IntegerType

from tallystar.functions.dates import CALENDAR_ATTRIBUTES, months_apart
from tallystar.schema import Field, Table, text

CALENDAR = Table(
    "dim_date",
    (
        Field("date_key", IntegerType()),
        Field("calendar_date", DateType()),
        Field("year", IntegerType()),
        Field("quarter", IntegerType()),
        Field("month", IntegerType()),
        text("month_name"),
        text("year_month"),
        Field("iso_weekday", IntegerType()),
        text("day_name"),
    ),
    not_null=True,
    primary_key="date_key",
    unique=("calendar_date",),
)


def build_calendar(df: DataFrame, date_columns: Sequence[str]) -> DataFrame:
    """Return one row per day from the earliest to the latest date in ``date_columns``, or no rows if there are none."""
    dates = array(*date_columns)
    date_range = df.agg(
        F.min(array_min(dates)).alias("first"), F.max(array_max(dates)).alias("last")
    )
    offsets = date_range.select(
        "first", explode(sequence(lit(0), datediff("last", "first"))).alias("offset")
    )
    days = offsets.select(date_add("first", col("offset")).alias("calendar_date"))
    day = col("calendar_date")
    return days.select(
        *(
            CALENDAR_ATTRIBUTES[c](day).alias(c) if c != "calendar_date" else c
            for c in CALENDAR.columns
        )
    )


def fill_periods(
    df: DataFrame, group_by: Sequence[str], period: str, unit: Literal["day", "month"]
) -> DataFrame:
    """Add a zero-filled row for every missing period between a group's first and last period.

    ``df`` must have one row per group and period, so the date range bounds the size of each window partition.
    """
    diff_periods, add_periods = (
        (datediff, date_add) if unit == "day" else (months_apart, add_months)
    )
    start, step = col(period), col("_step")
    periods_to_next = diff_periods(
        lead(period).over(Window.partitionBy(*group_by).orderBy(period)), start
    )
    measure_columns = [name for name in df.columns if name not in (*group_by, period)]
    return (
        df.withColumn("_missing", zeroifnull(periods_to_next - 1))
        .withColumn("_step", explode(sequence(lit(0), "_missing")))
        .select(
            *group_by,
            add_periods(start, step).alias(period),
            *(
                when(step == 0, col(name)).otherwise(0).alias(name)
                for name in measure_columns
            ),
        )
    )
