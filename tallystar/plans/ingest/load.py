"""Load CSV lines into a table with a declared schema. Every data line is either loaded or quarantined."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, when

from tallystar.functions.csv import split_fields, parse_value
from tallystar.operators.constraints import enforce
from tallystar.operators.joins import lookup_join
from tallystar.plans.ingest.headers import CsvFormat, resolve_file_layouts
from tallystar.runtime import materialize_if_large, spread
from tallystar.schema import Field, Table, text
from tallystar.sources.csv_files import EXPORT_LINES, is_header
from tallystar.sources.store import Draft, Snapshot, Store

REJECTED_LINES = Table(
    "rejected_lines",
    (
        *EXPORT_LINES.pick("file_name", "line_no"),
        text("reason"),
        text("column_name"),
        *EXPORT_LINES.pick("line_text"),
    ),
)


def split_lines(
    lines: DataFrame, table: Table, csv_format: CsvFormat = CsvFormat()
) -> DataFrame:
    """Split data lines into ``_fields``, with the index of each declared column in ``_positions``.

    A line that cannot be split gets a rejection ``reason``: ``header`` if its file has no valid header, ``shape`` if
    its quoting is malformed or its field count differs from the header's, or ``hidden file`` if Spark cannot open
    the file.
    """
    layouts = materialize_if_large(resolve_file_layouts(lines, table, csv_format))
    fields = when(col("positions").isNotNull(), split_fields(col("line_text")))
    well_formed = "array_size(_fields) = field_count"
    file_error = "IF(line_no = 0 AND line_text IS NULL, 'hidden file', 'header')"
    # The explode generator blocks predicate pushdown, so each line is split once however many filters use its fields.
    return (
        lookup_join(spread(lines.where(~is_header(lines))), layouts, ["file_name"])
        .withColumn("_fields", explode(array(fields)))
        .selectExpr(
            *EXPORT_LINES.columns,
            f"CASE WHEN positions IS NULL THEN {file_error} WHEN {well_formed} THEN NULL ELSE 'shape' END AS reason",
            "_fields",
            f"IF({well_formed}, positions, NULL) AS _positions",
        )
    )


def declared_fields(table: Table) -> dict[Field, Column]:
    """Map each declared field to an expression that extracts its raw string from the output of ``split_lines``."""
    return {
        field: expr(f"get(_fields, get(_positions, {index}))")
        for index, field in enumerate(table.fields)
    }


def parse_lines(
    lines: DataFrame, table: Table, csv_format: CsvFormat = CsvFormat()
) -> DataFrame:
    """Parse data lines into the table's typed columns, with a rejection ``reason`` for invalid lines.

    Adds the reason ``value`` to those of ``split_lines``, with the first invalid column in ``column_name``.
    """
    typed_cols = {
        f.name: parse_value(value, f, csv_format.date_format)
        for f, value in declared_fields(table).items()
    }
    # The lambda also excludes this wide projection from whole-stage codegen, where it would be too large to compile.
    non_empty_flags = expr(
        "transform(_positions, position -> get(_fields, position) != '')"
    )
    error_cases = " ".join(
        f"WHEN `{c}` IS NULL AND get(_filled, {i}) THEN '{c}'"
        for i, c in enumerate(table.columns)
    )
    return (
        split_lines(lines, table, csv_format)
        .withColumns({**typed_cols, "_filled": non_empty_flags})
        .withColumn("column_name", expr(f"explode(array(CASE {error_cases} END))"))
        .withColumn("reason", expr("IF(column_name IS NULL, reason, 'value')"))
        .drop("_fields", "_positions", "_filled")
    )


def accepted_lines(
    lines: DataFrame, table: Table, csv_format: CsvFormat = CsvFormat()
) -> DataFrame:
    """Return the typed rows that a load would accept, with their source file and line number."""
    return (
        parse_lines(lines, table, csv_format)
        .where("reason IS NULL")
        .select("file_name", "line_no", *table.columns)
    )


def rejected_lines(
    lines: DataFrame, table: Table, csv_format: CsvFormat = CsvFormat()
) -> DataFrame:
    """Return the lines that a load would reject, with their source file, line number and rejection reason."""
    return (
        parse_lines(lines, table, csv_format)
        .where("reason IS NOT NULL")
        .select(*REJECTED_LINES.columns)
    )


def append_lines(
    draft: Draft, lines: DataFrame, table: Table, csv_format: CsvFormat = CsvFormat()
) -> DataFrame:
    """Parse the lines once, append each to the draft's target or quarantine table, and return the written rows."""
    is_rejected = col("reason").isNotNull()
    parsed = parse_lines(lines, table, csv_format).withColumn(
        "line_text", when(is_rejected, col("line_text"))
    )
    destination = when(is_rejected, REJECTED_LINES.name).otherwise(table.name)
    return draft.append_routed(parsed, destination, [table.name, REJECTED_LINES.name])


def load_csv(
    lines: DataFrame,
    table: Table,
    store: Store,
    strict: bool = False,
    csv_format: CsvFormat = CsvFormat(),
) -> Snapshot:
    """Overwrite the target table, including its schema, and the quarantine table from the CSV lines.

    With ``strict``, any rejected line raises a ``ConstraintError`` and the existing table is left unchanged.
    """
    draft = store.revise()
    draft.create(table)
    draft.create(REJECTED_LINES)
    append_lines(draft, lines, table, csv_format)
    if strict:
        rule = "concat_ws(' ', 'lines rejected for', reason, column_name) AS rule"
        enforce([draft.read(REJECTED_LINES.name).selectExpr(rule, "1L AS violations")])
    return draft.publish()
