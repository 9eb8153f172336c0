"""Latent semantic analysis of passages: hashed TF-IDF vectors, reduced by a distributed randomised SVD.

Based on Halko et al., "Finding Structure with Randomness" (2011). The passage matrix ``A`` is never materialised. In
each iteration, every partition multiplies its passages by a thin matrix ``Q`` and Spark sums the partial products of
``A'AQ``, whose size depends only on the bucket count and the rank. These tall matrices are summed in row slices and
orthonormalised through their small Gram matrix. The texts are not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.batches import (
    bounds_to_segment_ids,
    ranges,
    find_run_starts,
    split_batches,
)
from tallystar.llm.corpus import prepare_for_python_workers, aggregate_to_array
from tallystar.llm.words import Words, split_lowercase_words
from tallystar.runtime import estimate_size_bytes, stage, temporary_stages

_PASSAGES_PER_STEP = 1024
# The matrix product updates each bucket once per batch, so batches are large enough for most buckets to recur.
_PASSAGES_PER_PRODUCT = 2**14
_BYTES_PER_PRODUCT = 2**20
# Number of thin-matrix rows that fit in the CPU cache while being summed.
_ROWS_PER_SUM = 768
# Each task emits a full tall matrix as its partial product, which should be small relative to its input text.
_BYTES_PER_PARTIAL_PRODUCT = 2**27
_NUM_SLICES = 128
_TALL_MATRIX_SCHEMA = "slice long, values binary"
# Orthonormal basis entries lie in [-1, 1], and three digits of precision are enough for cosine similarity.
_BASIS_TYPE = np.float16


@dataclass(frozen=True)
class LatentSpaceConfig:
    """Passages start every ``stride`` words and are twice that long. Words are hashed into ``buckets`` buckets.

    The SVD keeps ``rank`` components. It computes ``oversampling`` extra components and runs ``power_steps`` power
    iterations, with a minimum of one.
    """

    stride: int = 12
    buckets: int = 2**15
    rank: int = 128
    oversampling: int = 8
    power_steps: int = 1
    seed: int = 0

    @property
    def width(self) -> int:
        """Number of components the SVD computes, including oversampling."""
        return min(self.rank + self.oversampling, self.buckets)


class Passages(NamedTuple):
    """A batch of overlapping passages, where passage ``i`` starts at word ``starts[i]`` of text ``texts[i]``.

    Its two halves are rows ``first[i]`` and ``first[i] + 1`` of ``halves``, which holds each word's bucket id.
    Positions past the end of a text hold a dedicated padding bucket with zero weight.
    """

    texts: np.ndarray
    starts: np.ndarray
    first: np.ndarray
    halves: np.ndarray

    def terms(
        self, config: LatentSpaceConfig
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse term frequencies as ``(bucket, passage, count)``, sorted by passage and then by bucket."""
        buckets = (
            self.halves.astype(np.uint32)
            .take(self.first[:, None] + [0, 1], axis=0)
            .reshape(-1, 2 * config.stride)
        )
        buckets.sort()
        is_run_start = np.ones(buckets.shape, bool)
        np.not_equal(
            buckets.ravel()[1:], buckets.ravel()[:-1], out=is_run_start.ravel()[1:]
        )
        is_run_start[:, 0] = True
        is_word = buckets < config.buckets
        run_starts = np.flatnonzero(is_word & is_run_start)
        duplicates = np.flatnonzero(~is_run_start[is_word])
        # Each duplicate counts towards the closest preceding run start.
        counts = (
            np.bincount(
                duplicates - np.arange(1, len(duplicates) + 1),
                minlength=len(run_starts),
            )
            + 1
        )
        return (
            buckets.take(run_starts).astype(np.int64),
            run_starts // buckets.shape[1],
            counts,
        )

    def embed(self, embeddings: np.ndarray) -> np.ndarray:
        """Return L2-normalised passage vectors from per-bucket embeddings. Shared halves are summed only once."""
        half_sums = _sum_selected_rows(embeddings, self.halves)
        vectors = half_sums[self.first] + half_sums[self.first + 1]
        vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-12)[
            :, None
        ]
        return vectors


def iter_passages(
    words: Words,
    hashes: np.ndarray,
    config: LatentSpaceConfig,
    batch_size: int = _PASSAGES_PER_STEP,
) -> Iterator[Passages]:
    """Yield all passages of the texts in batches of ``batch_size``. Every word is in at least one passage."""
    word_counts = np.diff(words.bounds)
    half_counts = np.where(
        word_counts > 0, np.maximum(-(-word_counts // config.stride), 2), 0
    )
    half_bounds = np.concatenate([[0], np.cumsum(half_counts)])
    halves = np.full((half_bounds[-1], config.stride), config.buckets)
    halves.ravel()[ranges(half_bounds[:-1] * config.stride, word_counts)] = (
        hashes % config.buckets
    )
    first_halves = ranges(half_bounds[:-1], np.maximum(half_counts - 1, 0))
    text_ids = bounds_to_segment_ids(half_bounds)[first_halves]
    starts = (first_halves - half_bounds[text_ids]) * config.stride
    for offset in range(0, len(first_halves), batch_size):
        chunk = slice(offset, offset + batch_size)
        low, high = first_halves[chunk][[0, -1]]
        yield Passages(
            text_ids[chunk],
            starts[chunk],
            first_halves[chunk] - low,
            halves[low : high + 2],
        )


def compute_idf(docs: DataFrame, config: LatentSpaceConfig) -> np.ndarray:
    """Compute each bucket's smoothed inverse document frequency, treating each passage as a document."""

    def accumulate_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for _, passages in _iter_batch_passages(split_batches([batch]), config):
            np.add.at(counts, passages.terms(config)[0], 1.0)
            counts[-1] += len(passages.first)

    counts = aggregate_to_array(
        prepare_for_python_workers(docs.select("text")),
        accumulate_counts,
        (config.buckets + 1,),
    )
    return np.log((counts[-1] + 2) / (counts[:-1] + 1))


def bucket_vectors(
    texts: DataFrame, idf: np.ndarray, config: LatentSpaceConfig
) -> np.ndarray:
    """Build the embedding table for ``Passages.embed`` from rows with ``text`` and ``weight`` columns."""
    components, _ = randomised_svd(texts, idf, config)
    embeddings = np.zeros((config.buckets + 1, components.shape[1]), np.float32)
    np.multiply(components, idf[:, None], out=embeddings[:-1])
    return embeddings


def randomised_svd(
    texts: DataFrame, idf: np.ndarray, config: LatentSpaceConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top right singular vectors (as columns) and singular values of the passage TF-IDF matrix.

    Each passage is scaled so that its squared norm equals the ``weight`` of its text. ``texts`` is scanned once for the
    random initialisation and once per power iteration. Only each iteration's basis is collected to the driver.
    """
    sc = texts.sparkSession.sparkContext
    df = texts.select("text", "weight")
    num_partitions = min(
        max(
            sc.defaultParallelism, estimate_size_bytes(df) // _BYTES_PER_PARTIAL_PRODUCT
        ),
        2**31 - 1,
    )
    df = prepare_for_python_workers(df).coalesce(num_partitions)
    basis = None
    for _ in range(1 + max(config.power_steps, 1)):
        basis_bc = sc.broadcast(basis)
        with temporary_stages():
            slices, eigenvalues = _orthonormalize(
                stage(_multiply_gram_matrix(df, idf, basis_bc, config)), config.width
            )
            basis = np.concatenate(
                [
                    _decode_matrix(values, _BASIS_TYPE, config.width)
                    for _, values in sorted(slices.collect())
                ]
            )
        basis_bc.destroy()
    return basis[:, : config.rank], np.sqrt(eigenvalues[: config.rank])


def _orthonormalize(matrix_df: DataFrame, width: int) -> tuple[DataFrame, np.ndarray]:
    """Compute a tall matrix's left singular vectors and singular values, largest first, from its small Gram matrix.

    Columns beyond the numerical rank are set to zero.
    """

    def accumulate_gram(gram: np.ndarray, batch: pa.RecordBatch) -> None:
        for values in batch["values"]:
            block = _decode_matrix(values.as_buffer(), np.float32, width).astype(float)
            gram += block.T @ block

    eigenvalues, eigenvectors = np.linalg.eigh(
        aggregate_to_array(matrix_df, accumulate_gram, (width, width))
    )
    is_nonzero = eigenvalues > 1e-10 * eigenvalues[-1]
    whitening = np.fliplr(
        eigenvectors * is_nonzero / np.sqrt(np.where(is_nonzero, eigenvalues, 1))
    )

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = (
                _decode_matrix(values.as_buffer(), np.float32, width) @ whitening
                for values in batch["values"]
            )
            yield pa.record_batch(
                {
                    "slice": batch["slice"],
                    "values": [b.astype(_BASIS_TYPE).tobytes() for b in blocks],
                }
            )

    return matrix_df.mapInArrow(whiten, _TALL_MATRIX_SCHEMA), np.sqrt(
        np.maximum(eigenvalues[::-1], 0)
    )


def _multiply_gram_matrix(
    texts: DataFrame, idf: np.ndarray, basis: Broadcast, config: LatentSpaceConfig
) -> DataFrame:
    """Multiply ``A'A`` by ``basis``, or by a Gaussian matrix seeded identically in every task if it holds ``None``.

    Each slice of the product is summed by one task.
    """

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor, total = np.zeros((2, config.buckets + 1, config.width), np.float32)
        if basis.value is None:
            np.random.default_rng(config.seed).standard_normal(
                dtype=np.float32, out=factor[:-1]
            )
        else:
            factor[:-1] = basis.value
        factor[:-1] *= idf[:, None]
        for batch, passages in _iter_batch_passages(
            split_batches(batches, _BYTES_PER_PRODUCT), config, _PASSAGES_PER_PRODUCT
        ):
            buckets, rows, counts = passages.terms(config)
            weights = batch["weight"].to_numpy()[passages.texts] / np.bincount(
                rows, (counts * idf[buckets]) ** 2
            )
            _add_partial_product(total, passages, weights, factor)
        total[:-1] *= idf[:, None]
        for slice_id, block in enumerate(np.array_split(total[:-1], _NUM_SLICES)):
            yield pa.record_batch({"slice": [slice_id], "values": [block.tobytes()]})

    def sum_partials(partials):
        total = sum(
            np.frombuffer(block.as_buffer(), np.float32) for block in partials["values"]
        )
        return pa.table({"slice": partials["slice"][:1], "values": [total.tobytes()]})

    return (
        texts.mapInArrow(compute_partials, _TALL_MATRIX_SCHEMA)
        .groupBy("slice")
        .applyInArrow(sum_partials, _TALL_MATRIX_SCHEMA)
    )


def _add_partial_product(
    total: np.ndarray, passages: Passages, weights: np.ndarray, factor: np.ndarray
) -> None:
    """Add ``C'WC @ factor`` to ``total`` in place, where ``C`` holds the term counts and ``W`` is ``diag(weights)``."""
    num_halves, stride = passages.halves.shape
    scales = np.zeros((num_halves - 1, 1), np.float32)
    scales[passages.first, 0] = weights
    # Each half accumulates the vectors of both passages that contain it. The last row stays zero for padding.
    half_vectors = np.zeros((num_halves + 1, factor.shape[1]), np.float32)
    for low in range(0, num_halves - 1, _ROWS_PER_SUM):
        high = min(low + _ROWS_PER_SUM, num_halves - 1)
        sums = _sum_selected_rows(factor, passages.halves[low : high + 1])
        vectors = (sums[:-1] + sums[1:]) * scales[low:high]
        half_vectors[low:high] += vectors
        half_vectors[low + 1 : high + 1] += vectors

    packed_keys = np.sort(
        passages.halves << 32 | np.arange(num_halves)[:, None], axis=None
    )
    buckets = packed_keys >> 32
    half_ids = np.append(packed_keys & (2**32 - 1), num_halves)
    run_starts = find_run_starts(buckets)
    run_lengths = np.diff(run_starts, append=num_halves * stride)
    # Round word counts up to three significant bits, so buckets of equal padded size can share a vectorised sum.
    padded_sizes = run_lengths + -run_lengths % 2 ** np.maximum(
        np.frexp(run_lengths)[1] - 3, 0
    )
    for size in np.unique(padded_sizes):
        run_ids = np.flatnonzero(padded_sizes == size)
        offsets = np.arange(size)
        step = max(_ROWS_PER_SUM // size, 1)
        indices = half_ids[
            np.where(
                offsets < run_lengths[run_ids, None],
                run_starts[run_ids, None] + offsets,
                -1,
            )
        ]
        run_buckets = buckets[run_starts[run_ids]]
        for low in range(0, len(run_buckets), step):
            sums = half_vectors.take(indices[low : low + step].T, axis=0).sum(axis=0)
            sums += total.take(run_buckets[low : low + step], axis=0)
            total[run_buckets[low : low + step]] = sums


def _sum_selected_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows of ``matrix`` selected by each row of ``indices``."""
    sums = np.empty((len(indices), matrix.shape[1]), np.float32)
    step = max(_ROWS_PER_SUM // indices.shape[1], 1)
    for low in range(0, len(indices), step):
        matrix.take(indices[low : low + step].T, axis=0).sum(
            axis=0, out=sums[low : low + step]
        )
    return sums


def _decode_matrix(buffer: bytes | pa.Buffer, dtype: type, width: int) -> np.ndarray:
    return np.frombuffer(buffer, dtype).reshape(-1, width)


def _iter_batch_passages(
    batches: Iterator[pa.RecordBatch],
    config: LatentSpaceConfig,
    batch_size: int = _PASSAGES_PER_STEP,
) -> Iterator[tuple[pa.RecordBatch, Passages]]:
    for batch in batches:
        words = split_lowercase_words(batch["text"])
        for passages in iter_passages(words, words.hashes(), config, batch_size):
            yield batch, passages
