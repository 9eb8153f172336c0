"""Tests for SimHash grouping and the trie join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tallystar.llm import queries
from tallystar.llm.hamming_trie import (
    build_exact_match_masks,
    find_hamming_edges,
    cluster_keys,
)
from tallystar.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tallystar.operators.frames import create_local_df
from tests.duck import fetch
from tests.llm.made_up import (
    documents,
    sort_rows,
    edge_case_rows,
    prose,
    with_clashing_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
        for i in range(max(len(words) - 3, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def label_connected_components(adjacency: np.ndarray) -> list[int]:
    labels = np.arange(len(adjacency))
    while (
        (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels.tolist()


def cluster_brute_force(keys, budget: int = 4) -> list[int]:
    keys = np.array(keys, np.uint64)
    return label_connected_components(np.bitwise_count(keys[:, None] ^ keys) <= budget)


def reference_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    labels = cluster_brute_force(fingerprints)
    doc_ids_by_label = {}
    for (doc_id, _), label in zip(rows, labels, strict=True):
        doc_ids_by_label.setdefault(label, set()).add(doc_id)
    component_ids = [
        min(doc_ids_by_label[label] - {None}, default=None) for label in labels
    ]
    return list(
        zip((doc_id for doc_id, _ in rows), fingerprints, component_ids, strict=True)
    )


def clustered_keys(seed: int, count: int) -> list[int]:
    """Generate chains and clusters of keys with Hamming distances just above and below the threshold."""
    rng, keys = random.Random(seed), [0, 2**64 - 1]
    while len(keys) < count:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([1, 3, 4, 4, 5, 5, 30]))
        )
        keys.append(rng.choice(keys) ^ flip_mask)
    return sorted(set(keys))


@settings(deadline=None, max_examples=40)
@given(st.integers(0, 10**6), st.integers(0, 6))
def test_trie_join_matches_brute_force_and_never_links_across_tries(seed, budget):
    left = clustered_keys(seed, 200)
    right = clustered_keys(seed + 1, 50)
    actual = cluster_keys(
        np.array(left + right, np.uint64), np.array([0, len(left)]), budget
    )
    assert actual.tolist() == cluster_brute_force(left, budget) + [
        len(left) + i for i in cluster_brute_force(right, budget)
    ]


def test_dense_cluster_is_joined_without_enumerating_all_pairs():
    assert not cluster_keys(
        np.arange(2**16, dtype=np.uint64) << 20, np.array([0]), 4
    ).any()


@pytest.mark.parametrize("count", [0, 10**7, 10**10, 10**12])
def test_near_duplicates_match_under_some_mask_at_every_corpus_size(count):
    rng = random.Random(count)
    masks = build_exact_match_masks(count, 4)
    differences = [
        sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(2000)
    ]
    assert all(
        any(difference & mask == 0 for mask in masks) for difference in differences
    )


def test_paging_oversized_subtries_preserves_connected_components(spark):
    keys = clustered_keys(7, 400)
    signed_keys = np.array(keys, np.uint64).view(np.int64).tolist()
    edges = find_hamming_edges(
        create_local_df(spark, zip(signed_keys), "fingerprint long"), 4, page_size=6
    ).collect()
    adjacency = np.eye(len(keys), dtype=bool)
    for src, dst in edges:
        adjacency[signed_keys.index(src), signed_keys.index(dst)] = True
    assert label_connected_components(adjacency | adjacency.T) == cluster_brute_force(
        keys
    )


def test_sample_groups_match_reference(spark, sample_dir):
    expected = reference_groups(fetch(sample_dir, "SELECT doc_id, text FROM documents"))
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected
    ]
    assert sort_rows(queries.simhash_groups(spark, sample_dir).collect()) == sort_rows(
        expected
    )


def duplicate_and_edge_case_rows() -> list[tuple]:
    text = prose(1, 300)
    return [
        *enumerate([text + " more", *[text] * 30, text.upper(), "new " + text]),
        (None, text),
        *edge_case_rows(),
    ]


def test_duplicate_and_edge_case_groups_match_reference(spark, as_if_large):
    rows = duplicate_and_edge_case_rows()
    actual = find_near_duplicate_groups(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert sort_rows(
        (i, fingerprint % 2**64, component) for i, fingerprint, component in actual
    ) == sort_rows(reference_groups(rows))
    assert sum(row.component_id == 0 for row in actual) == 34


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = duplicate_and_edge_case_rows()
    docs = with_clashing_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    expected = [
        rows[first_index]
        for first_index in set(
            cluster_brute_force([reference_fingerprint(text) for _, text in rows])
        )
    ]
    assert deduped_df.columns == docs.columns and sort_rows(
        row[:2] for row in deduped_df.collect()
    ) == sort_rows(expected)


def test_empty_corpus(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
