"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import length, xxhash64
from tokenizers import Tokenizer

import corpus_pipeline
from tallystar.llm import decontamination
from tallystar.llm.latent_space import bucket_vectors
from tallystar.llm.packing import get_default_tokenizer_path
from tallystar.llm.words import split_lowercase_words
from tallystar.operators import joins
from tallystar.operators.frames import create_local_df
from tallystar.operators.joins import find_hot_keys
from tallystar.runtime import get_shuffle_partitions, stage
from tests.llm.made_up import documents, edge_case_rows, prose, with_clashing_columns

PASSAGE = prose("passage", 6)
ITEM = prose("item", 3)


def data_folder(spark, data_dir, rows, high_quality_ids) -> str:
    tables = {
        "documents": with_clashing_columns(
            documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
        ),
        "labels": create_local_df(
            spark,
            [(doc_id, 1) for doc_id in high_quality_ids],
            "doc_id long, quality int",
        ),
        "benchmark": create_local_df(spark, [(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean_texts = {n: prose(n, 30) for n in range(150)}
    injected_texts = {
        n: prose(n).upper().replace(" ", "!! ") for n in range(200, 220)
    } | {
        300: clean_texts[7].replace(" ", "  "),
        301: f"{prose(301)} {PASSAGE}",
        302: f"{prose(302)} {PASSAGE} {prose(402)}",
        303: PASSAGE,
        304: f"{prose(304)} {ITEM}",
    }
    data_dir = data_folder(
        spark,
        tmp_path,
        [*(clean_texts | injected_texts).items(), *edge_case_rows()],
        range(100),
    )
    docs, dropped_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        output_df = stage(stage_fn(spark, docs, data_dir))
        assert output_df.schema == docs.schema
        dropped_ids.append(
            {
                row.doc_id
                for row in docs.select("doc_id")
                .exceptAll(output_df.select("doc_id"))
                .collect()
            }
        )
        docs = output_df
    assert dropped_ids == [
        {*range(200, 220), *range(10_000, 10_007), None},
        {300, 10_020},
        {303},
        {304},
    ]
    assert docs.where("n_chars != length(text)").isEmpty()

    pieces = (
        corpus_pipeline.pack_sequences(spark, docs, data_dir)
        .where("doc_id = 302")
        .orderBy("start")
        .collect()
    )
    *ids, separator = np.frombuffer(
        b"".join(piece.ids for piece in pieces), "<u4"
    ).tolist()
    assert (
        Tokenizer.from_file(get_default_tokenizer_path()).decode(ids),
        separator,
    ) == (f"{prose(302)} {prose(402)}", 1)


@pytest.mark.parametrize("number, fewer_rows", [(1, 4), (2, 0), (3, 0)])
def test_downstream_stages_handle_unfiltered_edge_cases(
    spark, tmp_path, number, fewer_rows
):
    data_dir = data_folder(spark, tmp_path, edge_case_rows(), [])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_rows = docs.collect()
    output_rows = corpus_pipeline.STAGES[number][1](spark, docs, data_dir).collect()
    assert len(output_rows) == len(input_rows) - fewer_rows and all(
        row in input_rows for row in output_rows
    )


def test_decontamination_fits_latent_space_on_all_documents(
    spark, tmp_path, monkeypatch
):
    unique_words = [f"only{n}" for n in range(2000)]
    vector_tables = []

    def bucket_vectors_spy(*args):
        vector_tables.append(bucket_vectors(*args))
        return vector_tables[-1]

    monkeypatch.setattr(decontamination, "bucket_vectors", bucket_vectors_spy)
    rows = [(n, f"{prose(n, 1)} {word}") for n, word in enumerate(unique_words)]
    data_dir = data_folder(spark, tmp_path, [*rows, (-1, ITEM)], [])
    clean_df = corpus_pipeline.drop_benchmark_leaks(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    assert sorted(clean_df.select("doc_id", "text").collect()) == rows
    [vectors] = vector_tables
    assert (
        vectors[
            split_lowercase_words(pa.array(unique_words)).hashes() % (len(vectors) - 1)
        ]
        .any(axis=1)
        .all()
    )


def test_hot_key_detection_counts_all_rows_in_every_join(
    spark, tmp_path, monkeypatch, as_if_large
):
    actual, expected = [], []

    def find_hot_keys_spy(df, lookups):
        hot_keys = find_hot_keys(df, lookups)
        actual.extend(map(set, hot_keys))
        for lookup in lookups:
            counts = Counter(
                key for (key,) in df.select(xxhash64(*lookup.on)).collect()
            )
            expected.append(
                {
                    key
                    for key, n in counts.items()
                    if 2 * n * get_shuffle_partitions(spark) >= counts.total()
                }
            )
        return hot_keys

    monkeypatch.setattr(joins, "find_hot_keys", find_hot_keys_spy)
    texts = [
        *(f"{prose(n)} {PASSAGE}" for n in range(100)),
        *[prose("copied")] * 10,
        ITEM,
    ]
    pieces_df = corpus_pipeline.run(
        spark, data_folder(spark, tmp_path, enumerate(texts), [])
    )
    assert {piece.doc_id for piece in pieces_df.collect()} == set(range(101))
    assert any(expected) and actual == expected


def test_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, data_folder(spark, tmp_path, [], [])).collect() == []
    )
