"""Detect benchmark contamination in a corpus, including paraphrased items.

Each corpus passage is embedded in a latent semantic space and compared with the benchmark passages by cosine
similarity. Similar passages become candidates, which are verified against the surrounding words: how many of the item's
words appear in the same order (the longest common subsequence, or LCS), and whether the item's answer is present. A
loose paraphrase can have low similarity, so every occurrence of an answer also produces candidates. A word overlap
prefilter rejects most candidates before word order is compared. The latent space is fitted on the whole corpus, and
texts are shuffled only for deduplication.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, pmod, xxhash64, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from tallystar.llm.batches import ranges, find_run_starts, split_batches
from tallystar.llm.corpus import (
    distinct_texts,
    prepare_for_python_workers,
    doc_id_sort_key,
    row_as_struct,
)
from tallystar.llm.latent_space import (
    LatentSpaceConfig,
    bucket_vectors,
    compute_idf,
    iter_passages,
)
from tallystar.llm.term_models import find
from tallystar.llm.words import Words, split_lowercase_words, mix64
from tallystar.operators.frames import union_all
from tallystar.operators.sieve import anti_join
from tallystar.runtime import stage, temporary_stages

_ITEM_PASSAGES_PER_STEP = 1024
_PLACES_PER_STEP = 4096
_REGION_WORDS_PER_STEP = 2**15
_SLOT_BITS = 18
_SLOT_MASK = 2**_SLOT_BITS - 1
_ANSWER_KEY_WORDS = 4
_LEAKS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("item_id", pa.int64()),
        ("cosine", pa.float64()),
        ("common_share", pa.float64()),
    ]
    + [
        ("longest_run", pa.int64()),
        ("answer_found", pa.bool_()),
        ("text_hash", pa.int64()),
    ]
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and resource limits for leak detection.

    Attributes:
        space: Latent space settings. The space is fitted on the benchmark and the deduplicated corpus, with the total
            corpus weight capped at that of the benchmark.
        min_cosine: Minimum cosine similarity for a passage to be verified word by word. Text next to an answer is
            verified regardless of similarity.
        min_share: Fraction of an item's words that must appear in order to count as a leak.
        min_share_with_answer: Fraction that is sufficient when the item's answer is also found.
        min_run: Number of consecutive matching words that counts as a leak regardless of the fraction matched.
        min_words: Minimum number of matching words for any leak, since smaller overlaps occur by chance.
        closing_words: Number of trailing words used as the answer when an item has none.
        max_fitting_docs: Ignored. Accepted for backward compatibility.
        block_chars: Approximate size of a benchmark block, each of which has its own latent space. A space
            distinguishes about five passages per dimension, so raising this without raising the rank reduces recall.
        blocks_per_pass: Number of blocks a task holds at once. Additional blocks require more passes over the corpus.
    """

    space: LatentSpaceConfig = LatentSpaceConfig()
    min_cosine: float = 0.6
    min_share: float = 0.7
    min_share_with_answer: float = 0.5
    min_run: int = 13
    min_words: int = 8
    closing_words: int = 4
    max_fitting_docs: int | None = None
    block_chars: int = 60_000
    blocks_per_pass: int = 6


class _BenchmarkItem(NamedTuple):
    """A tokenized benchmark item. ``places`` maps each word hash to a bitmask of its positions in the item."""

    item_id: int | None
    size: int
    places: dict[int, int]
    answer: list[int]


class _BenchmarkIndex(NamedTuple):
    """Index of one benchmark block: its items, plus the embedding, item number and word offset of each passage.

    ``answers`` maps an answer prefix to item numbers, keyed by the prefix's word count and then by its hash.
    ``slot_counts`` holds the number of item words in each slot (see ``_hash_to_slots``).
    """

    table: np.ndarray
    items: list[_BenchmarkItem]
    vectors: np.ndarray
    numbers: np.ndarray
    starts: np.ndarray
    answers: dict[int, dict[int, list[int]]]
    slot_counts: np.ndarray


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the best match for each pair of a document row and a benchmark item that leaked into it.

    ``benchmark`` has an integer ``item_id``, a ``text`` and an optional ``answer``. The result has ``doc_id``,
    ``item_id``, ``cosine``, ``common_share``, ``longest_run``, ``answer_found``, and ``text_hash`` to distinguish texts
    that share an id. Matching ignores case and punctuation, and long texts are not truncated. Null or empty texts and
    items never match. Null ids are preserved, and duplicate rows and items are each reported. Ties between matches in a
    text are broken by higher cosine similarity. The result is empty if either input is empty.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    answer = col("answer").cast("string") if "answer" in benchmark.columns else lit("")
    items = benchmark.select(
        col("item_id").cast("long"), "text", answer.alias("answer")
    ).fillna("")
    with temporary_stages():
        index_batches = batched(
            _build_indexes(texts, items, config), config.blocks_per_pass
        )
        return union_all(
            _search_indexes(texts, indexes, config) for indexes in index_batches
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_leaks``, preserving all columns."""
    leaked_keys = stage(
        find_leaks(docs, benchmark, config)
        .select(doc_id_sort_key().alias("rank"), "text_hash")
        .distinct()
    )
    keyed_docs = docs.select(
        doc_id_sort_key().alias("rank"),
        xxhash64("text").alias("text_hash"),
        row_as_struct(docs),
    )
    return anti_join(keyed_docs, leaked_keys, leaked_keys.columns).select("row.*")


def build_position_masks(words: Sequence[int]) -> dict[int, int]:
    """Map each word to a bitmask of the positions where it occurs."""
    masks: dict[int, int] = {}
    for position, word in enumerate(words):
        masks[word] = masks.get(word, 0) | 1 << position
    return masks


def common_subsequence(places: dict[int, int], words: Sequence[int]) -> int:
    """Return the longest common subsequence length, using the bit-parallel algorithm of Allison and Dix (1986)."""
    row = 0
    for matches in filter(None, map(places.get, words)):
        combined = row | matches
        row = combined & ~(combined - (2 * row + 1))
    return row.bit_count()


def longest_common_run(places: dict[int, int], words: Sequence[int]) -> int:
    """Return the length of the longest contiguous run of words shared by both sequences."""
    end_masks = [places.get(word, 0) for word in words]
    length = step = int(any(end_masks))
    # Two runs that start ``step`` words apart and are at least that long merge into a run ``step`` words longer.
    while step:
        extended = [
            previous << step & current
            for previous, current in zip(end_masks, end_masks[step:], strict=False)
        ]
        if any(extended):
            end_masks, length, step = extended, length + step, 2 * step
        else:
            step //= 2
    return length


def _count_characters(df: DataFrame, *columns: str) -> int:
    return df.agg(zeroifnull(F.sum(F.length(concat(*columns))))).first()[0]


def _build_indexes(
    texts: DataFrame, items: DataFrame, config: LeakSearchConfig
) -> Iterator[_BenchmarkIndex]:
    idf = compute_idf(texts, config.space)
    corpus = distinct_texts(texts)
    corpus_chars = max(_count_characters(corpus, "text"), 1)
    num_blocks = max(
        math.ceil(_count_characters(items, "text", "answer") / config.block_chars), 1
    )
    for block_id in range(num_blocks):
        block = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        corpus_weight = min(_count_characters(block, "text") / corpus_chars, 1.0)
        weighted_texts = corpus.withColumn("weight", lit(corpus_weight)).union(
            block.select("text", lit(1.0))
        )
        yield _build_index(
            block.toArrow(), bucket_vectors(weighted_texts, idf, config.space), config
        )


def _build_index(
    block: pa.Table, table: np.ndarray, config: LeakSearchConfig
) -> _BenchmarkIndex:
    words, answers = (
        split_lowercase_words(block[name].combine_chunks())
        for name in ("text", "answer")
    )
    hashes = words.hashes()
    answer_hashes = answers.hashes()
    items = []
    for i, item_id in enumerate(block["item_id"].to_pylist()):
        item_hashes = _get_text_word_hashes(words, hashes, i).tolist()
        answer = _get_text_word_hashes(answers, answer_hashes, i).tolist()
        items.append(
            _BenchmarkItem(
                item_id,
                len(item_hashes),
                build_position_masks(item_hashes),
                answer or item_hashes[-config.closing_words :],
            )
        )
    parts = [
        (passages.embed(table), passages.texts, passages.starts)
        for passages in iter_passages(words, hashes, config.space)
    ]
    empty_part = table[:0], words.bounds[:0], words.bounds[:0]
    vectors, item_numbers, starts = map(
        np.concatenate, zip(empty_part, *parts, strict=True)
    )
    # Drop the dimensions a small benchmark does not span, where words around a leak would only dilute its similarity.
    eigenvalues, eigenvectors = np.linalg.eigh(vectors.T.astype(float) @ vectors)
    basis = eigenvectors[:, eigenvalues > 1e-6].astype(np.float32)
    slot_counts = np.bincount(
        _hash_to_slots(hashes, words.texts), minlength=_SLOT_MASK + 1
    )
    slot_counts = slot_counts.astype(np.min_scalar_type(slot_counts.max()))
    return _BenchmarkIndex(
        table @ basis,
        items,
        vectors @ basis,
        item_numbers,
        starts,
        _build_answer_index(items),
        slot_counts,
    )


def _hash_to_slots(hashes: np.ndarray, item_numbers: np.ndarray) -> np.ndarray:
    """Hash each (word, item number) pair to a slot index."""
    return (hashes.view(np.int64) + item_numbers) & _SLOT_MASK


def _build_answer_index(
    items: Sequence[_BenchmarkItem],
) -> dict[int, dict[int, list[int]]]:
    answer_index: dict[int, dict[int, list[int]]] = {}
    for item_number, item in enumerate(items):
        if item.size:
            prefix = np.array(item.answer[:_ANSWER_KEY_WORDS], np.uint64)
            answer_index.setdefault(len(prefix), {}).setdefault(
                _hash_ngrams(prefix, len(prefix)).item(), []
            ).append(item_number)
    return answer_index


def _hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    ngram_hashes = hashes
    for offset in range(1, size):
        ngram_hashes = mix64(ngram_hashes[:-1]) + hashes[offset:]
    return ngram_hashes


def _search_indexes(
    texts: DataFrame, indexes: Sequence[_BenchmarkIndex], config: LeakSearchConfig
) -> DataFrame:
    broadcast_indexes = texts.sparkSession.sparkContext.broadcast(indexes)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_lowercase_words(batch["text"])
            hashes, doc_ids, text_hashes = (
                words.hashes(),
                batch["doc_id"].to_pylist(),
                batch["text_hash"].to_pylist(),
            )
            leaks = [
                leak
                for index in broadcast_indexes.value
                for leak in _find_batch_leaks(words, hashes, index, config)
            ]
            if rows := [
                (doc_ids[text_idx], *evidence, text_hashes[text_idx])
                for text_idx, *evidence in leaks
            ]:
                yield pa.record_batch(
                    list(map(list, zip(*rows, strict=True))), schema=_LEAKS_SCHEMA
                )

    return (
        prepare_for_python_workers(texts)
        .withColumn("text_hash", xxhash64("text"))
        .mapInArrow(search_partition, from_arrow_schema(_LEAKS_SCHEMA))
    )


def _find_batch_leaks(
    words: Words, hashes: np.ndarray, index: _BenchmarkIndex, config: LeakSearchConfig
) -> Iterator[tuple]:
    """Yield ``(text index, item id, cosine, *evidence)`` for the best match of each leaked item in each text."""
    best_matches: dict[tuple, tuple] = {}
    cosines = _find_passage_candidates(words, hashes, index, config)
    for text_idx, item_number, start in _possible(
        cosines, words, hashes, index, config
    ):
        if evidence := _verify_candidate(
            _get_text_word_hashes(words, hashes, text_idx),
            start,
            index.items[item_number],
            config,
        ):
            best_matches[text_idx, item_number] = max(
                (*evidence, cosines[text_idx, item_number, start]),
                best_matches.get((text_idx, item_number), ()),
            )
    matched_pairs = set(best_matches)
    answer_candidates = (
        candidate
        for candidate in _find_answer_candidates(words, hashes, index)
        if candidate[:2] not in matched_pairs
    )
    for text_idx, item_number, start in _possible(
        answer_candidates, words, hashes, index, config
    ):
        word_hashes = _get_text_word_hashes(words, hashes, text_idx)
        if evidence := _verify_candidate(
            word_hashes, start, index.items[item_number], config
        ):
            cosine = _max_cosine_at(
                word_hashes, start, item_number, index, config.space
            )
            best_matches[text_idx, item_number] = max(
                (*evidence, cosine), best_matches.get((text_idx, item_number), ())
            )
    for (text_idx, item_number), (*evidence, cosine) in best_matches.items():
        yield text_idx, index.items[item_number].item_id, round(cosine, 3), *evidence


def _find_passage_candidates(
    words: Words, hashes: np.ndarray, index: _BenchmarkIndex, config: LeakSearchConfig
) -> dict[tuple, float]:
    """Map each ``(text index, item number, start offset)`` candidate with a similar passage to its highest cosine."""
    best_cosines: dict[tuple, float] = {}
    for passages in iter_passages(words, hashes, config.space):
        vectors = passages.embed(index.table)
        for offset in range(0, len(index.vectors), _ITEM_PASSAGES_PER_STEP):
            cosines = (
                vectors @ index.vectors[offset : offset + _ITEM_PASSAGES_PER_STEP].T
            )
            is_similar = cosines >= config.min_cosine
            rows = np.flatnonzero(is_similar.any(axis=1))
            row_positions, columns = np.divmod(
                np.flatnonzero(is_similar[rows]), cosines.shape[1]
            )
            text_passages = rows[row_positions]
            item_passages = offset + columns
            keys = (
                passages.texts[text_passages],
                index.numbers[item_passages],
                passages.starts[text_passages] - index.starts[item_passages],
            )
            candidates = zip(*(part.tolist() for part in keys), strict=True)
            for candidate, cosine in zip(
                candidates, cosines[text_passages, columns].tolist(), strict=True
            ):
                if cosine > best_cosines.setdefault(candidate, cosine):
                    best_cosines[candidate] = cosine
    return best_cosines


def _find_answer_candidates(
    words: Words, hashes: np.ndarray, index: _BenchmarkIndex
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(text index, item number, start offset)`` candidates before and after each answer prefix match."""
    for size, items_by_hash in index.answers.items():
        ngram_hashes = _hash_ngrams(hashes, size)
        matches = find(ngram_hashes, np.array(sorted(items_by_hash), np.uint64))[0]
        text_indices = np.searchsorted(words.bounds, matches, "right") - 1
        positions = matches - words.bounds[text_indices]
        for text_idx, position, key in zip(
            text_indices.tolist(),
            positions.tolist(),
            ngram_hashes[matches].tolist(),
            strict=True,
        ):
            for item_number in items_by_hash[key]:
                yield text_idx, item_number, position - index.items[item_number].size
                yield text_idx, item_number, position


def _possible(
    places: Iterable[tuple],
    words: Words,
    hashes: np.ndarray,
    index: _BenchmarkIndex,
    config: LeakSearchConfig,
) -> Iterator[tuple]:
    """Prefilter ``(text index, item number, start offset)`` candidates by word overlap with the item.

    Never drops a candidate that ``_verify_candidate`` would accept.
    """
    padding = 2 * config.space.stride
    lowest_share = min(config.min_share, config.min_share_with_answer)
    for batch in batched(places, _PLACES_PER_STEP):
        text_indices, item_numbers, starts = (
            np.fromiter(chain.from_iterable(batch), np.int64).reshape(-1, 3).T
        )
        sizes = np.array([index.items[item_number].size for _, item_number, _ in batch])
        region_starts = words.bounds[text_indices] + np.maximum(starts - padding, 0)
        lengths = (
            np.minimum(
                words.bounds[text_indices] + starts + sizes + padding,
                words.bounds[text_indices + 1],
            )
            - region_starts
        )
        chunks = np.split(
            np.arange(len(batch)),
            find_run_starts(np.cumsum(lengths) // _REGION_WORDS_PER_STEP)[1:],
        )
        max_lcs, max_run = np.hstack(
            [
                _compute_overlap_upper_bounds(
                    hashes, region_starts[i], lengths[i], item_numbers[i], index
                )
                for i in chunks
            ]
        )
        is_possible = (max_lcs >= config.min_words) & (
            (max_lcs / sizes >= lowest_share) | (max_run >= config.min_run)
        )
        yield from compress(batch, is_possible.tolist())


def _compute_overlap_upper_bounds(
    hashes: np.ndarray,
    region_starts: np.ndarray,
    lengths: np.ndarray,
    item_numbers: np.ndarray,
    index: _BenchmarkIndex,
) -> np.ndarray:
    """Return upper bounds on ``common_subsequence`` and ``longest_common_run`` for each region and its item.

    Row 0 is the number of shared words, ignoring order. Row 1 is the longest run of words that each occur somewhere in
    the item. Slot collisions can only increase the bounds.
    """
    region_ids = np.repeat(np.arange(len(region_starts)), lengths)
    slots = _hash_to_slots(
        hashes[ranges(region_starts, lengths)], item_numbers[region_ids]
    )
    hits = np.flatnonzero(index.slot_counts.take(slots) > 0)
    region_ids = region_ids[hits]
    bounds = np.zeros((2, len(region_starts)), np.int64)
    region_slot_keys = np.sort(region_ids << _SLOT_BITS | slots[hits])
    group_starts = find_run_starts(region_slot_keys)
    overlap_counts = np.minimum(
        np.diff(group_starts, append=len(hits)),
        index.slot_counts[region_slot_keys[group_starts] & _SLOT_MASK],
    )
    np.add.at(bounds[0], region_ids[group_starts], overlap_counts)
    run_starts = find_run_starts(hits - np.arange(len(hits)) + region_ids)
    np.maximum.at(
        bounds[1], region_ids[run_starts], np.diff(run_starts, append=len(hits))
    )
    return bounds


def _max_cosine_at(
    text: np.ndarray,
    start: int,
    number: int,
    index: _BenchmarkIndex,
    space: LatentSpaceConfig,
) -> float:
    """Return the highest cosine similarity between an item's passages and the text's passages around ``start``."""
    end = min(max(start + index.items[number].size, 1), len(text))
    passage_starts = range(
        max(start // space.stride - 1, 0) * space.stride, end, space.stride
    )
    sums = np.array(
        [
            index.table[text[i : i + 2 * space.stride] % space.buckets].sum(axis=0)
            for i in passage_starts
        ]
    )
    vectors = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return float((vectors @ index.vectors[index.numbers == number].T).max())


def _verify_candidate(
    text: np.ndarray, start: int, item: _BenchmarkItem, config: LeakSearchConfig
) -> tuple[float, int, bool] | None:
    """Return ``(common share, longest run, answer found)`` if the item leaked near word offset ``start``, else None."""
    padding = 2 * config.space.stride
    region_start = max(start - padding, 0)
    region_end = start + item.size + padding
    region = text[region_start:region_end].tolist()
    lcs_length = common_subsequence(item.places, region)
    share = lcs_length / item.size
    lowest_share = min(config.min_share, config.min_share_with_answer)
    if lcs_length < config.min_words or (
        lcs_length < config.min_run and share < lowest_share
    ):
        return None
    run_length = longest_common_run(item.places, region)
    answer_length = len(item.answer)
    has_answer = (
        longest_common_run(
            build_position_masks(item.answer),
            text[region_start : region_end + answer_length].tolist(),
        )
        == answer_length
    )
    is_leak = (
        share >= (lowest_share if has_answer else config.min_share)
        or run_length >= config.min_run
    )
    return (share, run_length, has_answer) if is_leak else None


def _get_text_word_hashes(words: Words, hashes: np.ndarray, number: int) -> np.ndarray:
    return hashes[words.bounds[number] : words.bounds[number + 1]]
