"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate and pack.

    spark-submit corpus_pipeline.py DATA_FOLDER TARGET

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder with ``documents``, ``labels`` and
``benchmark``. All stages except the last preserve their input columns. See the operators' docstrings for how nulls,
ties and duplicate rows are handled; an empty corpus produces an empty table at every stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tallystar.llm.corpus import row_as_struct
from tallystar.llm.decontamination import drop_contaminated
from tallystar.llm.packing import pack_documents
from tallystar.llm.quality_rules import apply_quality_rules
from tallystar.llm.queries import filter_trusted_documents, with_checksums
from tallystar.llm.simhash import drop_near_duplicates
from tallystar.llm.substring_dedup import remove_repeated_spans
from tallystar.runtime import stage
from tallystar.session import build_session
from tallystar.sources.tables import read_with_stored_schema


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Those labelled good are trusted."""
    evaluated_df = apply_quality_rules(
        docs.select("text", row_as_struct(docs)),
        filter_trusted_documents(spark, docs, sf_dir),
    )
    return evaluated_df.where("kept").select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per group. Texts without words form one group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen spans and update ``n_chars``. Drop a document only if all of its text was removed."""
    deduplicated_df = remove_repeated_spans(
        docs.select("doc_id", "text", row_as_struct(docs))
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", length("text").cast("long"))
    return (
        deduplicated_df.where("removed_chars = 0 OR text != ''")
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_with_stored_schema(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed piece, with its token ids. A null or empty text yields only a separator token."""
    return with_checksums(pack_documents(docs))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet on shared storage."""
    docs = read_with_stored_schema(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_folder")
    parser.add_argument("target", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_folder).write.parquet(arguments.target)
