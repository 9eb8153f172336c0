"""Sparse bag-of-terms models, where the terms of a text are its lowercased words and their stems.

An *example* is a row with a ``text``, a ``target`` from 0 to 1 and a ``weight``. Spark counts terms across the examples
and groups the examples by their set of candidate terms; the models are fitted to those aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    log,
    log2,
    xxhash64,
    zeroifnull,
)

from tallystar.llm.batches import bounds_to_segment_ids, find_run_starts, split_batches
from tallystar.llm.corpus import (
    prepare_for_python_workers,
    apply_text_udf,
    with_struct_fields,
)
from tallystar.llm.words import (
    hash_bytes,
    hash_ranges_polynomial,
    split_lowercase_words,
    mix64,
)
from tallystar.runtime import stage

# Stems are word prefixes of these byte lengths. They match inflected and compound forms in any language.
STEM_BYTES = (4, 5, 7)

_FILTER_BITS = 20
_COUNTING_BYTES = 2**21
# MinHash LSH: texts sharing 80% of their shingles almost always collide in a band; texts sharing 20% rarely do.
_SHINGLE_WORDS, _BANDS, _HASHES_PER_BAND = 3, 8, 4


class Terms(NamedTuple):
    """Hashed terms. ``hashes`` has one column per word: the word hash, then its stem hashes (0 if the word is too short)."""

    hashes: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Terms:
        words = split_lowercase_words(texts)
        hashes = np.zeros((1 + len(STEM_BYTES), len(words.starts)), np.uint64)
        hashes[0] = words.hashes()
        for row, stem_length in enumerate(STEM_BYTES, 1):
            has_stem = words.ends - words.starts >= stem_length
            starts = words.starts[has_stem]
            hashes[row, has_stem] = ~hash_bytes(
                words.data, starts, starts + stem_length
            )
        return cls(hashes, words.texts)

    def held(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct ``(text index, vocabulary index)`` pairs of terms found in a sorted vocabulary."""
        match_indices, vocab_indices = find(self.hashes.ravel(), vocabulary)
        vocab_size = max(len(vocabulary), 1)
        return np.divmod(
            np.unique(
                self.texts[match_indices % max(len(self.texts), 1)] * vocab_size
                + vocab_indices
            ),
            vocab_size,
        )


class TermSets(NamedTuple):
    """Distinct term sets as sparse ``(sets, terms)`` pairs, with weighted sums of ``target`` and ``1 - target`` per set."""

    vocabulary: np.ndarray
    sets: np.ndarray
    terms: np.ndarray
    positives: np.ndarray
    negatives: np.ndarray


class TermSelection(NamedTuple):
    """Feature selection result: the terms ``picked`` to cover the positive examples, and all ``candidates`` considered."""

    picked: np.ndarray
    candidates: np.ndarray


class LinearModel(NamedTuple):
    """Logistic regression on binary term-presence features."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        text_ids, vocab_indices = Terms.of(texts).held(self.vocabulary)
        return _sigmoid(
            self.bias + np.bincount(text_ids, self.weights[vocab_indices], len(texts))
        )


def hash_vocabulary(words: Iterable[str]) -> np.ndarray:
    """Return a sorted vocabulary of distinct whole-word hashes."""
    return np.unique(split_lowercase_words(pa.array(list(words), pa.string())).hashes())


def find(hashes: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return matching indices into ``hashes`` and a sorted vocabulary. A bitmap prefilter avoids most binary searches."""
    bitmap = np.zeros(2**_FILTER_BITS, bool)
    bitmap[vocabulary >> (64 - _FILTER_BITS)] = True
    candidates = np.flatnonzero(bitmap[(hashes >> (64 - _FILTER_BITS)).view(np.int64)])
    vocab_indices = np.minimum(
        np.searchsorted(vocabulary, hashes[candidates]), len(vocabulary) - 1
    )
    is_match = vocabulary[vocab_indices] == hashes[candidates]
    return candidates[is_match], vocab_indices[is_match]


def compute_minhash_bands(texts: pa.Array, num_bands: int) -> np.ndarray:
    """Compute ``num_bands`` MinHash bands per text. Exact duplicates match in every band, and near duplicates in most."""
    words = split_lowercase_words(texts)
    starts = np.arange(len(words.starts))
    has_words = np.diff(words.bounds) > 0
    shingles = hash_ranges_polynomial(
        words.hashes(),
        starts,
        np.minimum(starts + _SHINGLE_WORDS, words.bounds[1:][words.texts]),
    )
    bands = np.zeros((len(texts), num_bands), np.uint64)
    for i, multiplier in enumerate(
        mix64(np.arange(1, 1 + num_bands * _HASHES_PER_BAND, dtype=np.uint64)) | 1
    ):
        min_hashes = np.full(len(texts), multiplier)
        min_hashes[has_words] = np.minimum.reduceat(
            shingles * multiplier, words.bounds[:-1][has_words]
        )
        bands[:, i % num_bands] = mix64(bands[:, i % num_bands] + min_hashes)
    return bands.view(np.int64)


def duplicate_weight(duplicate_count: Column) -> Column:
    """Return the per-row weight that gives ``n`` duplicates a total weight of ``1 + log2(n)``."""
    return ((1 + log2(duplicate_count)) / duplicate_count).alias("weight")


def downweight_duplicates(df: DataFrame) -> DataFrame:
    """Build weighted examples from a bounded, materialised DataFrame with ``text`` and ``target``. No rows are dropped.

    Texts are downweighted as duplicates if they share a MinHash band and their targets are on the same side of 0.5.
    """

    def compute_bands(texts: pa.Array) -> dict:
        return {"bands": compute_minhash_bands(texts, _BANDS).tolist()}

    keyed_df = df.withColumn("version", xxhash64("text", "target"))
    bands_df = with_struct_fields(
        prepare_for_python_workers(keyed_df),
        apply_text_udf(compute_bands, "bands array<long>"),
    )
    buckets = bands_df.select(
        "version", (col("target") > 0.5).alias("side"), explode("bands").alias("band")
    )
    bucket_sizes = buckets.withColumn(
        "copies", count("*").over(Window.partitionBy("side", "band"))
    )
    weights = stage(
        bucket_sizes.groupBy("version").agg(duplicate_weight(F.max("copies")))
    )
    return keyed_df.join(broadcast(weights), "version").select(
        "text", "target", "weight"
    )


def find_cooccurring_words(
    docs: DataFrame,
    target: Callable[[pa.Array], np.ndarray],
    seed_terms: np.ndarray,
    base_rate: float,
    min_nats: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Find words that occur mostly in positive texts and co-occur with many distinct sets of ``seed_terms``.

    ``target`` scores the texts in ``docs``. Returns the sorted word hashes and their document frequencies.
    Positive texts with the same seed terms count once, so duplicate texts do not inflate a word's support.
    A word's positive rate must exceed ``base_rate`` with a log-likelihood ratio of at least ``min_nats``.
    """

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _COUNTING_BYTES):
            terms = Terms.of(batch["text"])
            contexts = np.zeros(len(batch), np.int64)
            seed_text_ids, seed_indices = terms.held(seed_terms)
            np.bitwise_xor.at(
                contexts, seed_text_ids, seed_terms.view(np.int64)[seed_indices]
            )
            words, word_indices, text_ids = _find_term_occurrences(
                terms.hashes[0], terms.texts, len(batch)
            )
            is_positive = target(batch["text"])[text_ids] > 0.5
            negative_counts = np.bincount(
                word_indices[~is_positive], minlength=len(words)
            )
            positive_contexts = contexts[text_ids[is_positive]]
            yield pa.record_batch(
                {
                    "term": words,
                    "context": pa.nulls(len(words), pa.int64()),
                    "against": negative_counts,
                }
            )
            yield pa.record_batch(
                {
                    "term": words.take(word_indices[is_positive]),
                    "context": positive_contexts,
                    "against": 0 * positive_contexts,
                }
            )

    partial_counts = prepare_for_python_workers(docs.select("text")).mapInArrow(
        count_cooccurrences, "term long, context long, against long"
    )
    totals = partial_counts.groupBy("term").agg(
        count_distinct("context"), F.sum("against"), count("context")
    )
    totals = totals.toDF("term", "support", "against", "positives")
    support = col("support")
    negatives = col("against")
    positive_rate = support / (support + negatives)
    log_likelihood_ratio = support * log(positive_rate / base_rate) + zeroifnull(
        negatives * log((1 - positive_rate) / (1 - base_rate))
    )
    significant_terms = totals.where(
        (positive_rate > max(base_rate, 0.5)) & (log_likelihood_ratio >= min_nats)
    )
    words, doc_frequencies = (
        column.to_numpy()
        for column in significant_terms.select("term", negatives + col("positives"))
        .toArrow()
        .columns
    )
    order = np.argsort(words.view(np.uint64))
    return words.view(np.uint64)[order], doc_frequencies[order]


def build_term_sets(examples: DataFrame, vocabulary: np.ndarray) -> TermSets:
    """Aggregate a bounded number of examples by the set of vocabulary terms they contain."""

    def extract_terms(texts: pa.Array) -> dict:
        text_ids, vocab_indices = Terms.of(texts).held(vocabulary)
        bounds = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        return {
            "terms": pa.ListArray.from_arrays(
                bounds.astype(np.int32), vocab_indices.astype(np.int32)
            )
        }

    terms_df = prepare_for_python_workers(examples).withColumn(
        "terms", apply_text_udf(extract_terms, "terms array<int>")["terms"]
    )
    aggregations = expr("sum(weight * target) AS positives"), expr(
        "sum(weight * (1 - target)) AS negatives"
    )
    table = terms_df.groupBy("terms").agg(*aggregations).toArrow()
    bounds = np.concatenate(
        [[0], np.cumsum(pc.list_value_length(table["terms"]).to_numpy())]
    )
    positives = table["positives"].to_numpy()
    terms = pc.list_flatten(table["terms"]).to_numpy()
    return TermSets(
        vocabulary,
        bounds_to_segment_ids(bounds),
        terms,
        positives,
        table["negatives"].to_numpy(),
    )


def select_terms(
    examples: DataFrame, terms_per_pass: int, error_cost: float, min_gain: float
) -> TermSelection:
    """Greedily select terms that cover the positive examples, until no remaining term reaches ``min_gain``.

    An example's residual weight is halved each time one of its terms is selected. Words that only co-occur with a
    predictive word, as in duplicates of one text, therefore lose their support. Each Spark pass collects the top
    ``terms_per_pass`` candidates, then all terms are re-ranked using the residual weights.
    """
    selected = candidates = hash_vocabulary([])
    meets_min_gain = col("gain") >= min_gain
    is_candidate = meets_min_gain | (col("gain") > 1)
    while len(
        top_terms := _collect_top_terms(
            _gains(examples, selected, error_cost).where(is_candidate), terms_per_pass
        )
    ):
        prev_selected = selected
        candidates = np.union1d(candidates, top_terms)
        is_candidate = meets_min_gain
        selected = _extend_selection(
            build_term_sets(examples, np.union1d(top_terms, selected)),
            selected,
            error_cost,
            min_gain,
        )
        # Gains never increase, so a pass that returns fewer terms than the limit has seen every eligible term.
        if len(top_terms) < terms_per_pass or len(selected) == len(prev_selected):
            break
    return TermSelection(selected, candidates)


def fit_logistic_regression(
    data: TermSets,
    base_rate: float,
    l1: float = 0.1,
    l2: float = 0.05,
    num_iterations: int = 60,
) -> LinearModel:
    """Fit elastic-net logistic regression to soft targets by coordinate descent, shrinking the bias to ``logit(base_rate)``."""
    order = np.argsort(data.terms, kind="stable")
    rows_by_term = np.split(
        data.sets[order],
        np.searchsorted(data.terms[order], np.arange(1, len(data.vocabulary))),
    )
    sample_weights = data.positives + data.negatives
    prior_logit = np.log(base_rate / (1 - base_rate))
    weights = np.zeros(1 + len(data.vocabulary))
    margins = np.full(len(sample_weights), prior_logit)
    for _ in range(num_iterations):
        for j, rows in zip(
            range(len(weights)), [slice(None), *rows_by_term], strict=False
        ):
            probabilities = _sigmoid(margins[rows])
            gradient = (
                sample_weights[rows] * probabilities - data.positives[rows]
            ).sum() + l2 * weights[j]
            hessian = (
                sample_weights[rows] * probabilities * (1 - probabilities)
            ).sum() + l2
            newton_estimate = weights[j] - gradient / hessian
            step = np.clip(
                np.sign(newton_estimate) * max(abs(newton_estimate) - l1 / hessian, 0)
                - weights[j],
                -1,
                1,
            )
            weights[j] += step
            margins[rows] += step
    return LinearModel(data.vocabulary, weights[1:], prior_logit + weights[0])


def _gains(examples: DataFrame, selected: np.ndarray, error_cost: float) -> DataFrame:
    """Compute each unselected term's gain: its residual positive weight minus ``error_cost`` times its negative weight."""

    def compute_partial_gains(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _COUNTING_BYTES):
            terms = Terms.of(batch["text"])
            targets = batch["target"].to_numpy()
            residuals = targets * 0.5 ** np.bincount(
                terms.held(selected)[0], minlength=len(batch)
            )
            gains = batch["weight"].to_numpy() * (
                residuals - error_cost * (1 - targets)
            )
            for hashes in terms.hashes:
                distinct_terms, term_indices, text_ids = _find_term_occurrences(
                    hashes, terms.texts, len(batch)
                )
                term_gains = pa.record_batch(
                    {
                        "term": distinct_terms,
                        "gain": np.bincount(term_indices, gains[text_ids]).astype(
                            float
                        ),
                    }
                )
                yield term_gains.filter(
                    ~np.isin(distinct_terms.to_numpy(), selected.view(np.int64))
                )

    partial_gains = (
        prepare_for_python_workers(examples)
        .mapInArrow(compute_partial_gains, "term long, gain double")
        .where("term != 0")
    )
    return partial_gains.groupBy("term").agg(F.round(F.sum("gain"), 6).alias("gain"))


def _extend_selection(
    data: TermSets, selected: np.ndarray, error_cost: float, min_gain: float
) -> np.ndarray:
    """Greedily extend the ``selected`` terms until no remaining vocabulary term reaches ``min_gain``."""
    vocab_size = len(data.vocabulary)
    is_selected = np.isin(data.vocabulary, selected)
    residuals = data.positives * 0.5 ** np.bincount(
        data.sets[is_selected[data.terms]], minlength=len(data.positives)
    )
    costs = np.where(
        is_selected,
        np.inf,
        error_cost * np.bincount(data.terms, data.negatives[data.sets], vocab_size),
    )
    while (
        gains := (
            np.bincount(data.terms, residuals[data.sets], vocab_size) - costs
        ).round(6)
    ).max() >= min_gain:
        best_index = gains.argmax()
        residuals[data.sets[data.terms == best_index]] /= 2
        costs[best_index] = np.inf
    return data.vocabulary[np.isinf(costs)]


def _find_term_occurrences(
    hashes: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms and the distinct ``(term index, text index)`` pairs of their occurrences."""
    encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
    pairs = np.sort(encoded.indices.to_numpy().astype(np.int64) * num_texts + text_ids)
    return encoded.dictionary, *np.divmod(pairs[find_run_starts(pairs)], num_texts)


def _collect_top_terms(term_gains: DataFrame, limit: int) -> np.ndarray:
    top_terms = term_gains.orderBy(desc("gain"), "term").limit(limit)
    return np.sort(
        np.array([row.term for row in top_terms.collect()], np.int64).view(np.uint64)
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
