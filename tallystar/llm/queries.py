"""Corpus queries over the tables in a data directory: ``documents``, ``labels``, ``benchmark`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, substring_index

from tallystar.llm.decontamination import find_leaks
from tallystar.llm.language_id import fit_language_model, identify_languages
from tallystar.llm.packing import pack_documents
from tallystar.llm.quality_classifier import fit_quality_model, score_quality
from tallystar.llm.quality_rules import apply_quality_rules
from tallystar.llm.simhash import find_near_duplicate_groups
from tallystar.llm.substring_dedup import remove_repeated_spans
from tallystar.llm.toxicity import fit_toxicity_model, score_toxicity
from tallystar.llm.warc import extract_page_id, read_warc, write_warc
from tallystar.operators.sieve import semi_join
from tallystar.runtime import new_scratch_path
from tallystar.sources.tables import read_with_stored_schema

# Scores at or above this threshold predict label 1.
DECISION_THRESHOLD = 0.3


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out the labels of a quarter of the documents."""
    docs = read_with_stored_schema(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    model = fit_toxicity_model(
        docs, _read_labels(spark, data_dir, "toxic").where(~is_held_out)
    )
    return _select_predictions(score_toxicity(docs, model), is_held_out)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, holding out the labels of a fifth of the documents."""
    docs = read_with_stored_schema(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    model = fit_quality_model(
        docs, _read_labels(spark, data_dir, "quality").where(~is_held_out)
    )
    return _select_predictions(score_quality(docs, model), is_held_out)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality rule metrics and whether it passes the filter."""
    docs = read_with_stored_schema(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = apply_quality_rules(
        docs, filter_trusted_documents(spark, docs, data_dir)
    )
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "log_ratio")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_with_stored_schema(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    predictions = identify_languages(docs, fit_language_model(docs.where(~is_held_out)))
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_with_stored_schema(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans that occur earlier in the corpus from each document, and report what was removed."""
    return remove_repeated_spans(
        read_with_stored_schema(spark, data_dir, "documents").select("doc_id", "text")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contaminated (document, benchmark item) pair with the evidence for the match."""
    docs = read_with_stored_schema(spark, data_dir, "documents")
    benchmark = read_with_stored_schema(spark, data_dir, "benchmark")
    return find_leaks(docs, benchmark).drop("text_hash")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    records = read_warc(
        write_warc(
            read_with_stored_schema(spark, data_dir, "pages"),
            new_scratch_path(spark, "archives"),
        )
    )
    digest = substring_index("payload_digest", ":", -1).alias("payload_digest")
    page_id = extract_page_id("record_id").alias("page_id")
    original_page_id = extract_page_id("refers_to").alias("refers_to")
    return records.select(
        page_id, "payload_bytes", digest, "record_type", original_page_id
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    return with_checksums(
        pack_documents(read_with_stored_schema(spark, data_dir, "documents"))
    ).drop("ids")


def filter_trusted_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the documents with at least one good quality label and no bad ones."""
    min_labels = (
        _read_labels(spark, data_dir, "quality")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    return semi_join(
        docs.select("doc_id", "text"), min_labels.where("label = 1"), ["doc_id"]
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed piece's token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_with_stored_schema(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, where ``of`` is the number of folds. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _select_predictions(scored: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
