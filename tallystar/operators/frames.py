"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return col(quoted(name))


def make_unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Append underscores to ``candidate`` until it does not collide with any column in ``dfs``."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=fill_missing),
        dfs,
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, prepending a ``label_col`` column with each row's source name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small metadata DataFrame as a local relation, which can be read without Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def fill_missing_labels(
    df: DataFrame,
    label_col: str,
    labels: Iterable[str],
    count_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Add a row for each label missing from a summary, with ``count_cols`` (default: all other columns) set to 0."""
    all_labels = create_local_df(
        df.sparkSession, [(label,) for label in labels], f"`{label_col}` string"
    )
    joined = all_labels.join(df, label_col, "left")
    count_cols = (
        [name for name in df.columns if name != label_col]
        if count_cols is None
        else count_cols
    )
    return joined.withColumns({name: zeroifnull(name) for name in count_cols})


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key. Uses an aggregate so that hot keys are reduced before the shuffle."""
    payload = F.struct(*(name for name in df.columns if name != key))
    return (
        df.groupBy(key)
        .agg(max_by(payload, F.struct(*order_by)).alias("latest"))
        .select(key, "latest.*")
    )
