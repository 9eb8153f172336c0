"""Register published tables as catalog views with stable names, and discover the tables in a schema or path."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators.frames import quoted
from tallystar.schema import Table
from tallystar.sources.files import Files
from tallystar.sources.store import Snapshot, Store


def register_views(snapshot: Snapshot, tables: Iterable[Table], schema: str) -> None:
    """Create or replace one view per table in ``schema``, pointing at this snapshot.

    Each view is replaced atomically and always exposes a complete table from a published version. With a metastore,
    the views persist across sessions.
    """
    spark = snapshot.store.spark
    queries = {table.name: _build_view_query(snapshot, table) for table in tables}
    create_schema(spark, schema, f"{snapshot.store.root}/_catalog")
    for name, query in queries.items():
        spark.sql(f"CREATE OR REPLACE VIEW {quoted(schema)}.{quoted(name)} AS {query}")


def create_schema(spark: SparkSession, schema: str, folder: str) -> None:
    """Create a catalog schema located at ``folder`` if it does not already exist."""
    location = Files(spark, folder).uri.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)} LOCATION '{location}'")


def load_tables(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Load all tables in a catalog schema or, if ``source`` has a slash, in a store or folder of ``NAME.parquet``."""
    if "/" not in source:
        names = [
            table.name
            for table in spark.catalog.listTables(quoted(source))
            if not table.isTemporary
        ]
        return {name: spark.table(f"{quoted(source)}.{quoted(name)}") for name in names}
    snapshot = Store(spark, source).current()
    tables = {name: snapshot.read(name) for name in snapshot.tables}
    for entry in Files(spark, source).names("*.parquet"):
        name = entry.removesuffix(".parquet")
        tables[entry if name in tables else name] = spark.read.parquet(
            f"{source}/{entry}"
        )
    return tables


def _build_view_query(snapshot: Snapshot, table: Table) -> str:
    columns = ", ".join(map(quoted, table.columns))
    typed_nulls = ", ".join(
        f"CAST(NULL AS {field.type.simpleString()}) AS {quoted(field.name)}"
        for field in table.fields
    )
    selects = [
        f"SELECT {columns} FROM parquet.{quoted(folder)}"
        for folder in snapshot.folders(table.name)
    ]
    return " UNION ALL ".join(selects) or f"SELECT {typed_nulls} WHERE false"
