"""Spark helpers shared by the corpus operators.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Other columns pass through unchanged,
unless an operator overwrites one with an output column of the same name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallystar.llm.batches import split_batches
from tallystar.operators.frames import column, make_unique_column_name
from tallystar.operators.sieve import may_be_listed
from tallystar.runtime import distribute_package, spread, stage

MAX_DOC_ID = 2**63 - 1
ARROW_BATCH_BYTES = 4 * 2**20

_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SAMPLING_BUCKETS = 2**40


def doc_id_sort_key() -> Column:
    """Return ``doc_id`` as a sort and join key. Null ids sort last."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))


def prepare_for_python_workers(df: DataFrame) -> DataFrame:
    """Prepare ``df`` for expensive per-row processing in Python workers.

    Sets an Arrow batch size suited to long texts unless the session already configures one.
    """
    distribute_package(df.sparkSession)
    if df.sparkSession.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)
    return spread(df)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns. The struct is evaluated once per row, regardless of downstream filters."""
    temp_name = make_unique_column_name("_fields", df)
    struct_df = df.withColumn(temp_name, explode(array(struct_col)))
    return struct_df.withColumns(
        {
            field: col(temp_name)[field]
            for field in struct_df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def apply_text_udf(compute_fields: Callable[[pa.Array], dict], schema: str) -> Column:
    """Compute a struct column from ``text`` with an Arrow UDF.

    ``compute_fields`` maps a small batch of texts to one array per field. Null texts are passed as empty strings.
    """
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    def compute_structs(texts):
        chunks = [pa.array([], pa.struct(fields))]
        for batch in split_batches([pa.record_batch({"text": texts})]):
            values = compute_fields(batch["text"])
            chunks.append(
                pa.StructArray.from_arrays(
                    [pa.array(values[f.name], f.type) for f in fields], fields=fields
                )
            )
        return pa.concat_arrays(chunks)

    distribute_package(SparkSession.active())
    return arrow_udf(compute_structs, struct_type)("text")


def row_as_struct(df: DataFrame) -> Column:
    """Wrap all columns in one struct so that their names cannot collide with intermediate columns."""
    return struct(*map(column, df.columns)).alias("row")


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Return the distinct ``text`` values. Texts known to be unique by their hash skip the deduplication shuffle."""
    hashed_df = docs.select("text", xxhash64("text").alias("text_hash"))
    is_possible_duplicate = may_be_listed(
        stage(hashed_df.groupBy("text_hash").count().where("count > 1").drop("count"))
    )
    deduplicated_df = stage(
        hashed_df.where(is_possible_duplicate).select("text").distinct()
    )
    return spread(hashed_df.where(~is_possible_duplicate).select("text")).union(
        deduplicated_df
    )


def average_labels(labels_df: DataFrame) -> DataFrame:
    """Return the mean ``label`` per document as ``(doc_id, target)``, ignoring rows with a null id or label."""
    non_null_df = labels_df.dropna(subset=["doc_id", "label"])
    return stage(
        non_null_df.groupBy(col("doc_id").cast("long")).agg(
            avg(col("label").cast("double")).alias("target")
        )
    )


def draw(df: DataFrame, key: Column, sample_size: int) -> DataFrame:
    """Sample about ``sample_size`` rows, or all if there are fewer. Hashing ``key`` keeps retries deterministic."""
    return df.where(is_sampled(key, lit(sample_size / max(df.count(), 1))))


def is_sampled(key: Column, fraction: Column) -> Column:
    """Check whether ``key`` falls in a hash-based sample of the given ``fraction`` of keys."""
    return pmod(xxhash64(key), lit(_SAMPLING_BUCKETS)) < fraction * _SAMPLING_BUCKETS


def aggregate_to_array(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate each partition's batches into a fixed-shape array with ``accumulate``, then sum the arrays in Spark."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros(shape)
        for batch in batches:
            accumulate(partial_sums, batch)
        nonzero_indices = np.flatnonzero(partial_sums)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": partial_sums.flat[nonzero_indices]}
        )

    distribute_package(df.sparkSession)
    sums = (
        df.mapInArrow(aggregate_partition, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total
