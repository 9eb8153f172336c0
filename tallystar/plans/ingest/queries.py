"""Entry points for ingesting and profiling the raw CSV lines in a data directory's ``export_lines`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.plans.ingest import headers, load, profile
from tallystar.retail import ORDER_LINES
from tallystar.sources.csv_files import EXPORT_LINES
from tallystar.sources.store import Store
from tallystar.sources.tables import read_with_declared_schema


def load_raw_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files into the raw table, quarantine invalid lines, and read the table back."""
    lines = read_with_declared_schema(spark, data_dir, EXPORT_LINES)
    return load.load_csv(lines, ORDER_LINES, Store.scratch(spark, "raw")).read(
        ORDER_LINES.name
    )


def ingest_typed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the typed rows that a load would accept, with their source file and line number."""
    return load.accepted_lines(
        read_with_declared_schema(spark, data_dir, EXPORT_LINES), ORDER_LINES
    )


def ingest_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that a load would reject, with their source file, line number and rejection reason."""
    return load.rejected_lines(
        read_with_declared_schema(spark, data_dir, EXPORT_LINES), ORDER_LINES
    )


def ingest_normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header field to its normalized column name."""
    return headers.parse_header_fields(
        read_with_declared_schema(spark, data_dir, EXPORT_LINES), ORDER_LINES
    )


def ingest_conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's missing, duplicate and extra columns."""
    return headers.check_file_conformance(
        read_with_declared_schema(spark, data_dir, EXPORT_LINES), ORDER_LINES
    )


def profile_csv_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric column's precision and count files where sampling would wrongly infer an integer type."""
    return profile.profile_numeric_precision(
        read_with_declared_schema(spark, data_dir, EXPORT_LINES), ORDER_LINES
    )


def constraint_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values per column that are too long, unparsable or out of range."""
    return profile.count_invalid_values(
        read_with_declared_schema(spark, data_dir, EXPORT_LINES), ORDER_LINES
    )
