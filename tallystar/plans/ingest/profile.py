"""Profile the validity and numeric precision of CSV values using a full scan rather than a sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    lit,
    map_filter,
    map_from_arrays,
    when,
)
from pyspark.sql.types import NumericType

from tallystar.functions.csv import DECIMAL, classify_parse_error, parse_value
from tallystar.operators.frames import fill_missing_labels
from tallystar.plans.ingest.headers import CsvFormat
from tallystar.plans.ingest.load import declared_fields, split_lines
from tallystar.schema import Table


def count_invalid_values(
    lines: DataFrame, table: Table, csv_format: CsvFormat = CsvFormat()
) -> DataFrame:
    """Count the ``too_long``, ``unparsable`` and ``out_of_range`` values in each declared column."""
    error_kinds = [
        when(
            (value != "") & parse_value(value, field, csv_format.date_format).isNull(),
            classify_parse_error(value, field),
        )
        for field, value in declared_fields(table).items()
    ]
    errors_by_column = map_from_arrays(lit(table.columns), array(*error_kinds))
    counts = (
        split_lines(lines, table, csv_format)
        .select(
            map_filter(errors_by_column, lambda _, kind: kind.isNotNull()).alias(
                "misfits"
            )
        )
        .select(explode_outer("misfits").alias("column_name", "kind"))
        .groupBy("column_name")
        .agg(
            *(
                count_if(col("kind") == kind).alias(kind)
                for kind in ("too_long", "unparsable", "out_of_range")
            )
        )
    )
    return fill_missing_labels(counts, "column_name", table.columns)


def profile_numeric_precision(
    lines: DataFrame,
    table: Table,
    sample_size: int = 100,
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Return the maximum number of integer and fractional digits in each numeric column.

    ``misleading_files`` counts the files where schema inference on the first ``sample_size`` data lines would see
    only whole numbers, infer an integer type, and truncate later fractional values.
    """
    numeric_cols = {
        f.name: value
        for f, value in declared_fields(table).items()
        if isinstance(f.type, NumericType)
    }
    numeric_values = (
        split_lines(lines, table, csv_format)
        .withColumns(numeric_cols)
        .unpivot(["file_name", "line_no"], list(numeric_cols), "column_name", "value")
        .where(col("value").rlike(DECIMAL))
        .withColumn(
            "integer_digits",
            expr("length(trim(LEADING '-0' FROM split_part(value, '.', 1)))"),
        )
        .withColumn(
            "fraction_digits",
            expr("length(trim(TRAILING '0' FROM split_part(value, '.', 2)))"),
        )
    )
    is_fractional = col("fraction_digits") > 0
    file_stats = numeric_values.groupBy("column_name", "file_name").agg(
        count("*").alias("numbers"),
        count_if(is_fractional).alias("fractional"),
        F.max("integer_digits").alias("max_integer_digits"),
        F.max("fraction_digits").alias("max_fraction_digits"),
        bool_or(is_fractional & col("line_no").between(2, sample_size + 1)).alias(
            "shows_early"
        ),
    )
    column_stats = file_stats.groupBy("column_name").agg(
        *(F.sum(name).alias(name) for name in ("numbers", "fractional")),
        *(
            F.max(name).alias(name)
            for name in ("max_integer_digits", "max_fraction_digits")
        ),
        count_if(expr("fractional > 0 AND NOT shows_early")).alias("misleading_files"),
    )
    return fill_missing_labels(column_stats, "column_name", numeric_cols)
