"""Benchmark decontamination tests against exact reference methods. Items and their paraphrases are synthetic."""

import random
import re
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallystar.llm import decontamination, queries
from tallystar.llm.decontamination import (
    LeakSearchConfig,
    longest_common_run,
    common_subsequence,
    drop_contaminated,
    find_leaks,
    build_position_masks,
)
from tallystar.llm.latent_space import (
    LatentSpaceConfig,
    bucket_vectors,
    compute_idf,
    iter_passages,
    randomised_svd,
)
from tallystar.llm.words import split_lowercase_words
from tallystar.operators.frames import create_local_df
from tests.duck import fetch
from tests.llm.made_up import (
    WORDS,
    documents,
    sort_rows,
    edge_case_rows,
    prose,
    vocabulary,
    with_clashing_columns,
)

SMALL = LeakSearchConfig(
    LatentSpaceConfig(buckets=2**12, rank=48), max_fitting_docs=200
)


def benchmark(spark, rows):
    return create_local_df(spark, rows, "item_id long, text string")


def flat_index(items, answer, config):
    """Build a one-dimensional index in which every passage is similar to every item."""
    block = pa.table(
        {"item_id": range(len(items)), "text": items, "answer": [answer] * len(items)}
    )
    return decontamination._build_index(
        block, np.ones((config.space.buckets + 1, 1), np.float32), config
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=80), st.lists(st.integers(0, 4), max_size=40)
)
def test_bit_parallel_comparisons_match_dynamic_programming(left, right):
    lcs, run = np.zeros((2, len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        lcs[i + 1, j + 1] = max(
            lcs[i, j] + (left[i] == right[j]), lcs[i + 1, j], lcs[i, j + 1]
        )
        run[i + 1, j + 1] = (run[i, j] + 1) * (left[i] == right[j])
    masks = build_position_masks(left)
    assert (common_subsequence(masks, right), longest_common_run(masks, right)) == (
        lcs.max(),
        run.max(),
    )


@settings(deadline=None)
@given(
    st.lists(st.text("abc", max_size=30).map(" ".join), min_size=1, max_size=5),
    st.integers(1, 4),
)
def test_passage_terms_match_word_counts(texts, stride):
    config = LatentSpaceConfig(stride=stride)
    words = split_lowercase_words(pa.array(texts))
    doc_buckets = np.split(words.hashes() % config.buckets, words.bounds[1:-1])
    for passages in iter_passages(words, words.hashes(), config, 7):
        positions = enumerate(zip(passages.texts, passages.starts, strict=True))
        counts = Counter(
            (bucket, i)
            for i, (doc_index, start) in positions
            for bucket in doc_buckets[doc_index][start : start + 2 * stride]
        )
        assert sorted(zip(*passages.terms(config), strict=True)) == sorted(
            (*key, n) for key, n in counts.items()
        )


def test_word_overlap_prefilter_skips_low_overlap_candidates(monkeypatch):
    items = [prose(f"item {n}", 4) for n in range(10)]
    lcs_spy = Mock(wraps=common_subsequence)
    index = flat_index(items, WORDS[0], SMALL)
    low_overlap_vocab = WORDS[:3] + vocabulary("cfghpqvwxyz")
    clean = split_lowercase_words(
        pa.array([prose(n, 30, low_overlap_vocab) for n in range(20)])
    )
    leaked = split_lowercase_words(pa.array([f"{prose('before')} {items[3]}"]))
    monkeypatch.setattr(decontamination, "common_subsequence", lcs_spy)
    assert (
        list(decontamination._find_batch_leaks(clean, clean.hashes(), index, SMALL))
        == []
    )
    assert lcs_spy.call_count == 0
    assert list(
        decontamination._find_batch_leaks(leaked, leaked.hashes(), index, SMALL)
    ) == [(0, 3, 1.0, 1.0, 40, True)]
    assert lcs_spy.called


@pytest.mark.parametrize("seed", range(8))
def test_word_overlap_prefilter_does_not_change_results(monkeypatch, seed):
    rng = random.Random(seed)
    thresholds = {
        "min_share": rng.choice([0.4, 1.0]),
        "min_share_with_answer": rng.choice([0.5, 0.9]),
    }
    config = LeakSearchConfig(
        LatentSpaceConfig(stride=1 + seed % 3, buckets=64),
        min_run=seed,
        min_words=seed // 2,
        **thresholds,
    )
    items = [rng.choices(WORDS[: 4 + 10 * seed], k=size) for size in (0, 1, 4, 10, 70)]
    texts = [
        "",
        WORDS[0],
        *(" ".join(item) for item in items),
        " ".join(items[-1][30 : 30 + seed]),
    ]
    for item in items * 4:
        keep_prob = rng.random()
        perturbed = " ".join(
            word if rng.random() < keep_prob else rng.choice(WORDS) for word in item
        )
        texts.append(
            f"{prose(keep_prob, rng.randrange(2))} {perturbed} {prose(-keep_prob, rng.randrange(2))}"
        )
    words = split_lowercase_words(pa.array(texts))
    index = flat_index(list(map(" ".join, items)), WORDS[0], config)
    monkeypatch.setattr(decontamination, "_PLACES_PER_STEP", 97)
    monkeypatch.setattr(decontamination, "_REGION_WORDS_PER_STEP", 64)
    leaks = sorted(
        decontamination._find_batch_leaks(words, words.hashes(), index, config)
    )
    monkeypatch.setattr(decontamination, "_possible", lambda candidates, *_: candidates)
    assert leaks and leaks == sorted(
        decontamination._find_batch_leaks(words, words.hashes(), index, config)
    )


def test_distributed_svd_matches_top_components_of_exact_svd(spark):
    config = LatentSpaceConfig(buckets=256, rank=4, power_steps=2)
    texts = [prose(n, 2, WORDS[10 * (n % 4) : 10 * (n % 4) + 10]) for n in range(120)]
    counts = np.array(
        [
            np.bincount(
                split_lowercase_words(pa.array([t])).hashes().astype(np.uint8),
                minlength=256,
            )
            for t in texts
        ]
    )
    docs = documents(spark, enumerate(texts)).withColumn("weight", lit(1.0))
    idf = compute_idf(docs, config)
    assert idf == pytest.approx(np.log(122 / ((counts > 0).sum(axis=0) + 1)))
    _, exact_values, exact_components = np.linalg.svd(
        counts * idf / np.linalg.norm(counts * idf, axis=1, keepdims=True)
    )
    components, singular_values = randomised_svd(docs, idf, config)
    assert singular_values == pytest.approx(exact_values[:4], rel=0.01)
    assert np.linalg.norm(exact_components[:4] @ components, axis=1) == pytest.approx(
        1, abs=0.01
    )


def test_singular_values_of_long_weighted_texts_match_passage_matrix(spark):
    config = LatentSpaceConfig(buckets=128, rank=128)
    rows = [(prose(n, n * n), 1.0 + n % 3) for n in range(14)]
    idf, matrix = np.linspace(1, 2, 128), []
    for text, weight in rows[1:]:
        buckets = (split_lowercase_words(pa.array([text])).hashes() % 128).astype(int)
        for start in range(0, max(len(buckets) - config.stride, 1), config.stride):
            vector = (
                np.bincount(buckets[start : start + 2 * config.stride], minlength=128)
                * idf
            )
            matrix.append(vector * np.sqrt(weight) / np.linalg.norm(vector))
    _, singular_values = randomised_svd(
        create_local_df(spark, rows, "text string, weight double"), idf, config
    )
    assert singular_values == pytest.approx(
        np.linalg.svd(matrix, compute_uv=False), rel=0.002
    )


def test_latent_space_is_fitted_on_all_distinct_texts(spark, monkeypatch):
    texts = [prose(n, 2) for n in range(2500)]
    item = prose("item", 3)
    fitted_texts = []

    def bucket_vectors_spy(df, *args):
        fitted_texts.extend(row.text for row in df.where("weight > 0").collect())
        return bucket_vectors(df, *args)

    monkeypatch.setattr(decontamination, "bucket_vectors", bucket_vectors_spy)
    find_leaks(
        documents(spark, enumerate(texts + texts[:5] * 20)),
        benchmark(spark, [(1, item)]),
        SMALL,
    )
    assert sorted(fitted_texts) == sorted([*texts, item])


def test_sample_leaks_match_substring_search(spark, sample_dir):
    def fetch_normalized(query: str) -> list[tuple]:
        return [
            (i, f" {' '.join(re.findall(r'\w+', text.lower()))} ")
            for i, text in fetch(sample_dir, query)
        ]

    docs = fetch_normalized("SELECT doc_id, text FROM documents")
    items = fetch_normalized("SELECT item_id, text FROM benchmark")
    expected = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    }
    actual = {row[:2] for row in queries.benchmark_leaks(spark, sample_dir).collect()}
    assert (
        expected
        and expected <= actual
        and {doc_id for doc_id, _ in actual} == {doc_id for doc_id, _ in expected}
    )


def test_finds_paraphrased_items_across_blocks_without_false_positives(spark):
    rng = random.Random(1)
    items = [prose(f"item {n}", 2 + n % 4) for n in range(100)]
    texts = []
    for n, item in enumerate(items):
        words = item.split()
        for position in rng.sample(range(len(words)), len(words) // 4):
            words[position] = " ".join(rng.choices(WORDS, k=rng.randint(0, 2)))
        texts.append(
            f"{prose(n, 3)[: rng.randrange(150)]} {' '.join(words)} {prose(n + 500)}"
        )
    docs = documents(
        spark, enumerate([*texts, *(prose(n, 30) for n in range(1000, 1200))])
    )
    leaks = find_leaks(
        docs, benchmark(spark, enumerate(items)), LeakSearchConfig(block_chars=15_000)
    ).collect()
    assert (
        all(row.doc_id == row.item_id and row.common_share >= 0.75 for row in leaks)
        and len(leaks) >= 95
    )


def test_partial_match_with_answer_or_long_quotation_is_a_leak(spark):
    words = WORDS[2000:2030]
    partial_match = " ".join(
        word if position % 5 < 3 else "and" for position, word in enumerate(words)
    )
    texts = [
        f"{partial_match}? Forty two.",
        f"{partial_match}? Nobody knows.",
        " ".join(words[5:19]),
        " ".join(words[5:15]),
    ]
    items_df = create_local_df(
        spark,
        [(1, " ".join(words), "forty-two")],
        "item_id long, text string, answer string",
    )
    docs = documents(
        spark,
        enumerate(f"{prose(n)} {text} {prose(n + 9)}" for n, text in enumerate(texts)),
    )
    leaks_df = find_leaks(docs, items_df, SMALL).select(
        "doc_id", "longest_run", "answer_found"
    )
    assert sorted(leaks_df.collect()) == [(0, 3, True), (2, 14, False)]


def test_finds_all_short_items_given_half_their_words_and_answer(spark):
    rng = random.Random(2)
    items = [prose(f"item {n}", 2) for n in range(100)]
    texts = []
    for n, item in enumerate(items):
        words = item.split()
        for position in rng.sample(range(len(words) - 4), len(words) // 2):
            words[position] = rng.choice(WORDS)
        texts.append(
            f"{prose(n, 3)[: rng.randrange(150)]} {' '.join(words)} {prose(n + 500)}"
        )
    docs = documents(
        spark, enumerate([*texts, *(prose(n, 30) for n in range(1000, 1200))])
    )
    leaks = find_leaks(docs, benchmark(spark, enumerate(items))).collect()
    assert sorted(row[:2] for row in leaks) == [(n, n) for n in range(100)]
    assert all(row.answer_found and -1 <= row.cosine <= 1 for row in leaks)


def test_drops_contaminated_rows_and_preserves_edge_cases(spark, as_if_large):
    item = prose("item", 3)
    contaminated_rows = [
        (1, item),
        (1, item),
        (None, item.upper()),
        (10_021, item),
        (2, f"{prose('long', 7000)} {item}"),
    ]
    docs = with_clashing_columns(
        documents(spark, [*contaminated_rows, *edge_case_rows()])
    )
    clean_df = drop_contaminated(
        docs,
        benchmark(spark, [(1, item), (None, item), (2, None), (3, ""), (4, "x")]),
        SMALL,
    )
    assert clean_df.columns == docs.columns and sort_rows(
        row[:2] for row in clean_df.collect()
    ) == sort_rows(edge_case_rows())


@pytest.mark.parametrize("doc_count, item_count", [(0, 1), (1, 0), (0, 0)])
def test_empty_tables(spark, doc_count, item_count):
    rows = [(1, prose(1))]
    assert (
        find_leaks(
            documents(spark, rows * doc_count),
            benchmark(spark, rows * item_count),
            SMALL,
        ).collect()
        == []
    )
