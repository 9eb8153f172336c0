"""Match each file's header to the declared schema, ignoring column order, case and punctuation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    forall,
    get,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
    when,
)

from tallystar.functions.csv import column_name, parse_header
from tallystar.schema import Table
from tallystar.sources.csv_files import is_header


@dataclass(frozen=True)
class CsvFormat:
    """Parsing options for files that differ from the default export format.

    Attributes:
        date_format: a Spark datetime pattern, if dates are not yyyy-MM-dd.
        renames: header name -> declared column, for headers that use a different name.
    """

    date_format: str | None = None
    renames: Mapping[str, str] = field(default_factory=dict)


def _parse_headers(lines: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Return each file's raw ``headers`` and normalized column ``names``. Both are null if the header is unparsable."""

    def resolve_name(header: Column) -> Column:
        name = column_name(header)
        return coalesce(
            *(
                when(name == column_name(lit(old)), new)
                for old, new in csv_format.renames.items()
            ),
            name,
        )

    return (
        lines.where(is_header(lines))
        .select("file_name", parse_header(col("line_text")).alias("headers"))
        .withColumn("names", transform("headers", resolve_name))
    )


def _count_occurrences(name: Column) -> Column:
    return size("names") - size(array_remove("names", name))


def parse_header_fields(
    lines: DataFrame, table: Table, csv_format: CsvFormat = CsvFormat()
) -> DataFrame:
    """Return one row per header field with its normalized name and whether that name is declared or duplicated."""
    name = get("names", "position")
    return (
        _parse_headers(lines, csv_format)
        .select("file_name", "names", posexplode("headers").alias("position", "header"))
        .select(
            "file_name",
            (col("position") + 1).alias("field_no"),
            "header",
            name.alias("column_name"),
            name.isin(table.columns).alias("is_declared"),
            (_count_occurrences(name) > 1).alias("collides"),
        )
    )


def check_file_conformance(
    lines: DataFrame, table: Table, csv_format: CsvFormat = CsvFormat()
) -> DataFrame:
    """Return one row per file listing missing or duplicate declared columns and the extra columns a load would drop."""
    declared = lit(table.columns)
    issues = {
        "missing_columns": array_except(declared, "names"),
        "repeated_columns": F.filter(
            declared, lambda name: _count_occurrences(name) > 1
        ),
        "dropped_columns": array_remove(array_except("names", declared), ""),
    }
    return (
        lines.groupBy("file_name")
        .agg(count_if(col("line_no") != 1).alias("data_lines"))
        .join(_parse_headers(lines, csv_format), "file_name", "left")
        .withColumn("names", coalesce("names", array()))
        .select(
            "file_name",
            "data_lines",
            *(array_join(sort_array(v), ",").alias(k) for k, v in issues.items()),
        )
        .withColumn("usable", expr("missing_columns = '' AND repeated_columns = ''"))
    )


def resolve_file_layouts(
    lines: DataFrame, table: Table, csv_format: CsvFormat = CsvFormat()
) -> DataFrame:
    """Return ``field_count`` and column ``positions`` for each file that has every declared column exactly once."""
    declared = lit(table.columns)
    positions = transform(
        declared,
        lambda name: when(
            _count_occurrences(name) == 1, array_position("names", name) - 1
        ),
    )
    layouts = _parse_headers(lines, csv_format).withColumns(
        {"field_count": size("names"), "found": positions}
    )
    valid_positions = when(
        forall("found", isnotnull), array(col("found").cast("array<int>"))
    )
    # Use explode to drop invalid files. A filter would be pushed down and reparse the header for every column.
    return layouts.select(
        "file_name", "field_count", explode(valid_positions).alias("positions")
    )
