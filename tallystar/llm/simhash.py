"""Near-duplicate detection with SimHash.

Based on Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002). Texts that share most of their
shingles get fingerprints within a small Hamming distance. Fingerprints are deduplicated first, so the search in
``hamming_trie`` processes each group of exact duplicates only once.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct, xxhash64
from xxhash import xxh64_intdigest

from tallystar.llm.corpus import (
    prepare_for_python_workers,
    apply_text_udf,
    doc_id_sort_key,
    row_as_struct,
)
from tallystar.llm.hamming_trie import BITS, PAGE_SIZE, find_hamming_edges
from tallystar.operators.components import connected_components
from tallystar.operators.joins import lookup_join
from tallystar.operators.ordering import top_n_per_group
from tallystar.runtime import stage

SEED = 42

_SHINGLES_PER_STEP = 2**16 - 1


@dataclass(frozen=True)
class SimHashConfig:
    """Texts match if their fingerprints over ``shingle_words``-word shingles differ in at most ``max_distance`` bits.

    ``page_size`` limits how many fingerprints a task holds in memory and does not affect the resulting groups.
    """

    shingle_words: int = 4
    max_distance: int = 4
    page_size: int = PAGE_SIZE


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per row, labelling each connected component by its smallest id.

    Matches are grouped transitively. Null, empty and blank texts have fingerprint 0 and are matched like any other.
    Long texts are not truncated. Duplicate rows are preserved, and different texts with the same id are handled
    independently. A row with a null id still joins its group; a group with only null ids has a null ``component_id``.
    Other columns are ignored, and an empty corpus returns no rows.
    """
    grouped = _assign_groups(docs, config)
    component_ids = stage(
        grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    )
    return lookup_join(grouped.drop("version"), component_ids, ["group"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep only the row with the smallest id in each ``find_near_duplicate_groups`` group, with all its columns.

    Null ids sort last. Ties are broken by the smaller text hash, and then arbitrarily.
    """
    min_key = F.min(struct(doc_id_sort_key().alias("rank"), "version")).alias("first")
    canonical_keys = stage(
        _assign_groups(docs, config).groupBy("group").agg(min_key).select("first.*")
    )
    keyed = docs.select(
        doc_id_sort_key().alias("rank"),
        xxhash64("text").alias("version"),
        row_as_struct(docs),
    )
    deduplicated = top_n_per_group(keyed, canonical_keys.columns, ["rank"], 1, "copy")
    return deduplicated.join(
        canonical_keys, canonical_keys.columns, "left_semi"
    ).select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of UTF-8 text as a signed long, by strict bitwise majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A-Z is lowercased. A text shorter than a shingle forms one shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, offset, None) for offset in range(shingle_size)),
            strict=False,
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _assign_groups(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's id, text hash and fingerprint, along with the representative fingerprint of its group."""

    def fingerprint_batch(texts: pa.Array) -> dict:
        return {
            "fingerprint": [
                fingerprint(text.encode(), config.shingle_words)
                for text in texts.to_pylist()
            ]
        }

    fingerprint_col = apply_text_udf(fingerprint_batch, "fingerprint long")[
        "fingerprint"
    ].alias("fingerprint")
    texts = prepare_for_python_workers(docs.select("doc_id", "text"))
    fingerprints = stage(
        texts.select("doc_id", xxhash64("text").alias("version"), fingerprint_col)
    )
    edges = find_hamming_edges(
        stage(fingerprints.select("fingerprint").distinct()),
        config.max_distance,
        config.page_size,
    )
    grouped = lookup_join(
        fingerprints,
        connected_components(edges).toDF("fingerprint", "group"),
        ["fingerprint"],
    )
    return stage(grouped.withColumn("group", coalesce("group", "fingerprint")))
