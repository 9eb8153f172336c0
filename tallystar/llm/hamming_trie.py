"""Link 64-bit fingerprints within a given Hamming distance using a binary trie self-join.

The join traverses pairs of trie nodes and counts the bits in which their prefixes differ. A pair and all its
descendants are pruned as soon as that count exceeds the distance budget.

A single trie allows no pruning near the root, where every prefix exists, so the bits are split into blocks. Two
fingerprints within distance ``d`` differ in at most ``d`` blocks. One trie is built for each combination of matching
blocks, with those blocks at the top and required to match exactly. The subtries below are independent, so Spark
distributes them across tasks. A subtrie too large for one task is split into pages of adjacent leaves: Spark joins
traverse the node pairs above the pages, and tasks traverse those within each candidate page pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    explode,
    expr,
    lit,
    shiftright,
    xxhash64,
)

from tallystar.llm.batches import find_run_starts, rebatch_by_key
from tallystar.operators.joins import lookup_join
from tallystar.operators.ordering import add_window_columns
from tallystar.runtime import distribute_package, stage

BITS = 64
PAGE_SIZE = 20_000
# Target mean subtrie size, used to choose the block count. More, shorter blocks give more tries with smaller subtries.
MEAN_SUBTRIE_SIZE = 128

_PAIRS_PER_STEP = 2**16
_SUBTRIE_KEY = ["mask", "prefix"]


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return ``(one, other)`` edges with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must have a single ``fingerprint`` column of distinct longs, and is scanned several times. Each
    task emits at most one edge per fingerprint rather than all pairs. ``page_size`` limits task memory, not the result.
    """
    distribute_package(fingerprints.sparkSession)
    masks = array(
        *(
            lit(mask).cast("long")
            for mask in build_exact_match_masks(fingerprints.count(), max_distance)
        )
    )
    leaves = fingerprints.withColumn("mask", explode(masks))
    leaves = leaves.withColumn("prefix", col("fingerprint").bitwiseAND(col("mask")))
    skewed_keys = stage(
        leaves.groupBy(*_SUBTRIE_KEY).count().where(col("count") > page_size)
    )
    work_units = lookup_join(leaves, skewed_keys, _SUBTRIE_KEY, "left_anti").select(
        xxhash64(*_SUBTRIE_KEY).alias("unit"), "fingerprint"
    )
    if max_subtrie_size := skewed_keys.agg(F.max("count")).first()[0]:
        paged_leaves = add_window_columns(
            lookup_join(leaves, skewed_keys, _SUBTRIE_KEY, "left_semi"),
            _SUBTRIE_KEY,
            ["fingerprint"],
            number="leaf",
        )
        paged_leaves = stage(
            paged_leaves.select(
                *_SUBTRIE_KEY,
                "fingerprint",
                expr(f"(leaf - 1) div {page_size}").alias("page"),
            )
        )
        height = ((max_subtrie_size - 1) // page_size).bit_length()
        paged_units = lookup_join(
            paged_leaves,
            _find_candidate_page_pairs(paged_leaves, height, max_distance),
            [*_SUBTRIE_KEY, "page"],
            "inner",
        )
        work_units = work_units.unionByName(paged_units.select("unit", "fingerprint"))
    sorted_units = work_units.repartition("unit").sortWithinPartitions("unit")
    return sorted_units.mapInArrow(
        partial(_generate_edges, budget=max_distance), "one long, other long"
    )


def build_exact_match_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return one mask per trie, as a signed long, selecting the bits that must match exactly.

    Any pair within ``max_distance`` matches under at least one mask.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    num_blocks = max_distance + 1
    while (
        num_blocks < min(2 * max_distance, BITS)
        and num_fingerprints >> (BITS - BITS * max_distance // num_blocks)
        > MEAN_SUBTRIE_SIZE
    ):
        num_blocks += 1
    block_masks = [
        2 ** (BITS * (i + 1) // num_blocks) - 2 ** (BITS * i // num_blocks)
        for i in range(num_blocks)
    ]
    return (
        np.array(
            list(map(sum, combinations(block_masks, num_blocks - max_distance))),
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _find_candidate_page_pairs(
    paged_leaves: DataFrame, height: int, budget: int
) -> DataFrame:
    """Prune the node pairs above the pages and return each remaining page pair as a work unit, one row per page."""
    bit_aggregates = bit_and("fingerprint").alias("all"), bit_or("fingerprint").alias(
        "any"
    )
    pages = stage(paged_leaves.groupBy(*_SUBTRIE_KEY, "page").agg(*bit_aggregates))
    pairs = pages.where("page = 0").select(
        *_SUBTRIE_KEY, col("page").alias("a"), col("page").alias("b")
    )
    for level in reversed(range(height)):
        nodes = pages.groupBy(*_SUBTRIE_KEY, shiftright("page", level)).agg(
            bit_and("all"), bit_or("any")
        )
        for side in "ab":
            pairs = pairs.withColumn(
                side, explode(array(2 * col(side), 2 * col(side) + 1))
            )
            pairs = pairs.join(
                nodes.toDF(*_SUBTRIE_KEY, side, f"all_{side}", f"any_{side}"),
                [*_SUBTRIE_KEY, side],
            )
        min_distance = bit_count(
            _exclusive_bits("a", "b").bitwiseOR(_exclusive_bits("b", "a"))
        )
        pairs = stage(
            pairs.where((col("a") <= col("b")) & (min_distance <= budget)).select(
                *_SUBTRIE_KEY, "a", "b"
            )
        )
    page = explode(array_distinct(array("a", "b"))).alias("page")
    return pairs.select(
        *_SUBTRIE_KEY, page, xxhash64(*_SUBTRIE_KEY, "a", "b").alias("unit")
    )


def _exclusive_bits(side: str, other_side: str) -> Column:
    """Return the bits set in every leaf under ``side`` and in no leaf under ``other_side``."""
    return col(f"all_{side}").bitwiseAND(bitwise_not(f"any_{other_side}"))


def _generate_edges(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, "unit"):
        unit_ids = table["unit"].to_numpy()
        keys = table["fingerprint"].to_numpy().view(np.uint64)
        order = np.lexsort((keys, unit_ids))
        # Work units with colliding hashes are merged, so deduplicate the fingerprints within each unit.
        order = order[
            np.union1d(find_run_starts(unit_ids[order]), find_run_starts(keys[order]))
        ]
        keys = keys[order]
        roots = cluster_keys(keys, find_run_starts(unit_ids[order]), budget)
        non_roots = np.flatnonzero(roots != np.arange(len(keys)))
        yield pa.record_batch(
            {
                "one": keys[non_roots].view(np.int64),
                "other": keys[roots[non_roots]].view(np.int64),
            }
        )


class _Tries(NamedTuple):
    """Path-compressed tries. Each node covers the keys from ``first`` to ``last``, which match on the ``fixed`` bits.

    A node's children are at ``left`` and ``left + 1``. For a leaf, ``left`` is -1.
    """

    first: np.ndarray
    last: np.ndarray
    fixed: np.ndarray
    left: np.ndarray


def cluster_keys(keys: np.ndarray, starts: np.ndarray, budget: int) -> np.ndarray:
    """Return, for each key, the index of the first key in its connected component.

    ``keys`` holds one sorted, deduplicated segment per trie, beginning at the offsets in ``starts``. Node pairs are
    traversed depth-first in batches to bound memory use. Pairs whose leaves are already all connected are also pruned,
    which avoids quadratic cost on dense clusters.
    """
    tries = _build_tries(keys, starts)
    prefixes = keys[tries.first]
    sizes = tries.last - tries.first
    roots = np.arange(len(keys))
    node_components = np.where(sizes == 0, tries.first, -1)
    left_children = tries.left[tries.left >= 0]
    stack = [np.stack([left_children, left_children + 1])]
    while stack:
        pairs = stack.pop()
        while stack and pairs.shape[1] < _PAIRS_PER_STEP // 2:
            pairs = np.hstack([stack.pop(), pairs])
        if pairs.shape[1] > _PAIRS_PER_STEP:
            stack.append(pairs[:, :-_PAIRS_PER_STEP])
        a, b = pairs[:, -_PAIRS_PER_STEP:]
        is_close = (
            np.bitwise_count(
                (prefixes[a] ^ prefixes[b]) & tries.fixed[a] & tries.fixed[b]
            )
            <= budget
        )
        a, b = a[is_close], b[is_close]
        is_unmerged = (node_components[a] != node_components[b]) | (
            node_components[a] < 0
        )
        a, b = a[is_unmerged], b[is_unmerged]
        larger = np.where(sizes[a] >= sizes[b], a, b)
        smaller = a + b - larger
        children = tries.left[larger]
        is_leaf = children < 0
        if is_leaf.any():
            roots = _union_components(
                roots, tries.first[larger[is_leaf]], tries.first[smaller[is_leaf]]
            )
            run_ids = np.cumsum(np.diff(roots, prepend=0) != 0)
            node_components = np.where(
                run_ids[tries.first] == run_ids[tries.last], roots[tries.first], -1
            )
        if not is_leaf.all():
            children = children[~is_leaf]
            smaller = smaller[~is_leaf]
            stack.append(
                np.stack(
                    [np.concatenate([children, children + 1]), np.tile(smaller, 2)]
                )
            )
    return roots


def _build_tries(keys: np.ndarray, starts: np.ndarray) -> _Tries:
    """Build the tries level by level, splitting each node at the most significant bit on which its keys differ."""
    first = starts
    last = np.append(starts[1:], len(keys)) - 1
    levels, node_count = [], 0
    while len(first):
        node_count += len(first)
        is_internal = first < last
        levels.append(
            (
                first,
                last,
                np.where(is_internal, node_count + 2 * np.cumsum(is_internal) - 2, -1),
            )
        )
        first = first[is_internal]
        last = last[is_internal]
        low, high = first, last
        while (high - low > 1).any():
            middle = (low + high) // 2
            is_left = (keys[middle] ^ keys[first]) < (keys[middle] ^ keys[last])
            low = np.where(is_left, middle, low)
            high = np.where(is_left, high, middle)
        first = np.column_stack([first, high]).ravel()
        last = np.column_stack([low, last]).ravel()

    first, last, left = map(np.concatenate, zip(*levels, strict=True))
    fixed = np.full(node_count, 2**BITS - 1, np.uint64)
    for _, _, left_children in reversed(levels):
        node_count -= len(left_children)
        nodes = node_count + np.flatnonzero(left_children >= 0)
        left_children = left_children[left_children >= 0]
        fixed[nodes] = (
            fixed[left_children]
            & fixed[left_children + 1]
            & ~(keys[first[left_children]] ^ keys[first[left_children + 1]])
        )
    return _Tries(first, last, fixed, left)


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the components joined by each edge, compressing paths so every key points to its component's first key."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
