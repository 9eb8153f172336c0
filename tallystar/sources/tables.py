"""Readers for a data folder's input tables, each stored as a file or folder named ``NAME.parquet``."""

from __future__ import annotations

from functools import cache
from posixpath import basename, dirname, join

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators.star import Star
from tallystar.retail import (
    CUSTOMER,
    FACT,
    LOCATION,
    ORDER_LINES,
    PRODUCT,
    RETAIL,
    SHIPPING,
)
from tallystar.schema import Table
from tallystar.sources.files import ANY_FILE_AGE, FILES_PER_BATCH, Files

# Maps star schema tables to their exported names in a data folder. The export has no date dimension.
MART_NAMES = {
    FACT.name: "mart_fact",
    CUSTOMER.name: "mart_customer",
    PRODUCT.name: "mart_product",
    LOCATION.name: "mart_location",
    SHIPPING.name: "mart_shipping",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def read_with_stored_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema stored in its Parquet files, for schema validation."""
    return spark.read.parquet(table_path(data_dir, name))


def read_with_declared_schema(
    spark: SparkSession, data_dir: str, table: Table, name: str | None = None
) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(table.schema).parquet(
        table_path(data_dir, name or table.name)
    )


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw order lines table."""
    return read_with_declared_schema(spark, data_dir, ORDER_LINES)


def read_mart(spark: SparkSession, data_dir: str) -> Star:
    """Read the exported star schema. Its tables were copied separately, so the fact table may have orphan keys."""

    @cache
    def read_table(table: Table) -> DataFrame:
        return read_with_declared_schema(spark, data_dir, table, MART_NAMES[table.name])

    return Star(RETAIL, read_table(FACT), read_table, has_calendar=False)


def stream_with_declared_schema(
    spark: SparkSession,
    path: str,
    table: Table,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files with the declared schema. ``files_per_batch=None`` reads all available files at once."""
    if Files(spark, path).is_file():
        # The file source requires a folder or a glob, so turn a single file's path into a glob matching only that file.
        path = join(dirname(path), f"{{{basename(path)}}}")
    reader = spark.readStream.schema(table.schema).option("maxFileAge", ANY_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)
