"""Language identification using error-correcting output codes.

Each language is assigned a codeword. Each bit splits the languages into two classes and is predicted by a naive Bayes
classifier over hashed character n-grams. A text is assigned the language whose codeword minimises the loss, with each
bit weighted by its classifier's reliability for that language. Based on Dietterich and Bakiri, "Solving Multiclass
Learning Problems via Error-Correcting Output Codes" (1995), and Escalera et al., "Loss-Weighted Decoding for
Error-Correcting Output Coding" (2008).
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays

from tallystar.llm.batches import split_batches
from tallystar.llm.corpus import (
    prepare_for_python_workers,
    is_sampled,
    apply_text_udf,
    aggregate_to_array,
    with_struct_fields,
)

UNDETERMINED = "und"

_MAX_EXHAUSTIVE_LANGUAGES = 6
_CHARACTERS_PER_STEP = 2**16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Margins are averaged over n-grams. Adding this many neutral n-grams prevents overconfidence on very short texts.
_NEUTRAL_GRAMS = 20
_TYPICAL_MARGIN = 4.0


@dataclass(frozen=True)
class LanguageIdConfig:
    """Settings for the language classifiers.

    Attributes:
        longest_gram: Maximum n-gram length in characters. All lengths from one up to this are used.
        bucket_bits: Number of bits in each n-gram hash.
        max_languages: Training fails above this many languages, since each task holds a row of counts per language.
        max_tuning_docs: Approximate sample size for calibrating classifier thresholds and reliabilities, split evenly
            across languages. N-grams are still counted over all documents.
    """

    longest_gram: int = 4
    bucket_bits: int = 16
    max_languages: int = 256
    max_tuning_docs: int = 20_000


class LanguageModel(NamedTuple):
    """A fitted language identification model.

    ``code`` and ``reliabilities`` have shape (languages, bits), and ``weights`` has shape (buckets, bits).
    """

    settings: LanguageIdConfig
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliabilities: np.ndarray

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted logistic loss of every codeword for each row of margins."""
        positive_weights = self.reliabilities * (self.code > 0)
        negative_weights = self.reliabilities * (self.code < 0)
        return (
            np.logaddexp(0, -margins) @ positive_weights.T
            + np.logaddexp(0, margins) @ negative_weights.T
        )


def build_code_matrix(num_languages: int) -> np.ndarray:
    """Return a +1/-1 codeword per language, using an exhaustive code for few languages and otherwise a Hadamard code."""
    rows = np.arange(num_languages)[:, None]
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        return 1 - 2 * (np.arange(1, 2**num_languages // 2) >> rows & 1)
    return 1 - 2 * (
        np.bitwise_count(
            np.arange(1, 2 ** (num_languages - 1).bit_length()) & rows
        ).astype(int)
        & 1
    )


def fit_language_model(
    docs: DataFrame, config: LanguageIdConfig = LanguageIdConfig()
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns.

    Rows with a null language or no letters contribute no n-grams. Duplicate rows are counted each time.
    """
    labelled_docs = docs.select("lang", "text").where("lang IS NOT NULL")
    doc_counts = dict(
        sorted(labelled_docs.groupBy("lang").count().take(config.max_languages + 1))
    )
    if len(doc_counts) > config.max_languages:
        raise ValueError(
            f"There are more than {config.max_languages} languages; raise max_languages"
        )
    language_ids = {language: i for i, language in enumerate(doc_counts)}
    code = build_code_matrix(len(doc_counts))
    if len(doc_counts) < 2:
        return LanguageModel(
            config,
            list(doc_counts),
            code,
            np.zeros((2**config.bucket_bits, 0), np.float32),
            code,
        )

    def count_ngrams(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in split_batches([batch]):
            for language, text in zip(
                chunk["lang"].to_pylist(), chunk["text"].to_pylist(), strict=True
            ):
                for buckets in _iter_ngram_buckets(text, config):
                    np.add.at(counts[language_ids[language]], buckets, 1.0)

    counts = aggregate_to_array(
        prepare_for_python_workers(labelled_docs),
        count_ngrams,
        (len(doc_counts), 2**config.bucket_bits),
    )
    weights = _fit_naive_bayes(counts, code)

    sample_fractions = {
        language: config.max_tuning_docs / len(doc_counts) / doc_count
        for language, doc_count in doc_counts.items()
    }
    sample_fraction = map_from_arrays(
        lit(list(sample_fractions)), lit(list(sample_fractions.values()))
    )[col("lang")]
    sampled_docs = prepare_for_python_workers(
        labelled_docs.where(is_sampled(col("text"), sample_fraction)).distinct()
    )
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)
    margins = apply_text_udf(
        lambda texts: {
            "bits": list(_compute_margins(texts, broadcast_weights.value, config))
        },
        "bits array<double>",
    )
    table = sampled_docs.select("lang", margins["bits"].alias("bits")).toArrow()
    labels = np.array(
        [language_ids[language] for language in table["lang"].to_pylist()], np.intp
    )
    sample_margins = (
        table["bits"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(labels), code.shape[1])
    )
    return LanguageModel(
        config,
        list(doc_counts),
        code,
        *_calibrate_classifiers(weights, code, labels, sample_margins),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.9
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` (0 to 1), ``runner_up`` and ``ambiguous`` (score below ``min_score``).

    Predictions depend only on the full text, so identical texts get identical results. A text that is null or has no
    letters is labelled ``und`` with a score of 0, as is every text if the model has no languages. Ties resolve to the
    language that sorts first and are flagged as ambiguous. An empty corpus returns no rows. Input columns are
    preserved unless an output column has the same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> dict:
        model = broadcast_model.value
        losses = model.losses(_compute_margins(texts, model.weights, model.settings))
        likelihoods = np.exp(losses.min(axis=1, keepdims=True, initial=np.inf) - losses)
        # Pad with two zero-probability placeholders in case there is no top language or runner-up.
        probabilities = np.pad(
            likelihoods / likelihoods.sum(axis=1, keepdims=True), ((0, 0), (0, 2))
        ).round(6)
        ranking = np.argsort(
            np.pad(losses, ((0, 0), (0, 2)), constant_values=np.inf),
            axis=1,
            kind="stable",
        )
        ranked_languages = np.array([*model.languages, None, None], object)[ranking]
        is_identifiable = np.array(
            [
                bool(model.languages) and any(map(str.isalpha, text))
                for text in texts.to_pylist()
            ]
        )
        scores = probabilities.max(axis=1) * is_identifiable
        return {
            "lang_pred": np.where(
                is_identifiable, ranked_languages[:, 0], UNDETERMINED
            ),
            "score": scores,
            "runner_up": np.where(is_identifiable, ranked_languages[:, 1], None),
            "ambiguous": scores < min_score,
        }

    predictions = apply_text_udf(
        predict_batch,
        "lang_pred string, score double, runner_up string, ambiguous boolean",
    )
    return with_struct_fields(prepare_for_python_workers(docs), predictions)


def _fit_naive_bayes(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Return the log-likelihood ratio per bucket and bit, weighting languages equally regardless of frequency."""
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothing = 0.02 * frequencies.mean(axis=0)[:, None] + 0.1 / counts.shape[1]
    log_positive, log_negative = (
        np.log(frequencies.T @ class_mask / class_mask.sum(axis=0) + smoothing)
        for class_mask in (code > 0, code < 0)
    )
    return (log_positive - log_negative).astype(np.float32)


def _calibrate_classifiers(
    weights: np.ndarray, code: np.ndarray, labels: np.ndarray, margins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Centre each classifier between its two classes, rescale it, and estimate its reliability for each language."""
    language_masks = labels == np.arange(len(code))[:, None]
    doc_counts = language_masks.sum(axis=1, keepdims=True)
    means = language_masks @ margins / np.maximum(doc_counts, 1)
    min_positive = np.where(code > 0, means, np.inf).min(axis=0)
    max_negative = np.where(code < 0, means, -np.inf).max(axis=0)
    thresholds = (min_positive + max_negative) / 2
    scales = _TYPICAL_MARGIN / np.maximum(np.abs(means - thresholds).mean(axis=0), 1e-3)
    accuracies = (
        language_masks.astype(float) @ ((margins - thresholds) * code[labels] > 0) + 1
    ) / (doc_counts + 2)
    return ((weights - thresholds) * scales).astype(
        np.float32
    ), accuracies / accuracies.mean(axis=1, keepdims=True)


def _compute_margins(
    texts: pa.Array, weights: np.ndarray, config: LanguageIdConfig
) -> np.ndarray:
    margins = np.zeros((len(texts), weights.shape[1]))
    for row, text in zip(margins, texts.to_pylist(), strict=True):
        ngram_count = _NEUTRAL_GRAMS
        for buckets in _iter_ngram_buckets(text, config):
            row += np.ones(len(buckets), np.float32) @ weights.take(buckets, axis=0)
            ngram_count += len(buckets)
        row /= ngram_count
    return margins


def _iter_ngram_buckets(text: str, config: LanguageIdConfig) -> Iterator[np.ndarray]:
    """Yield n-gram hash buckets in bounded chunks, after lowercasing and collapsing non-letters to single spaces."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = _build_letter_mask().take(code_points)
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[0] = keep_mask.any()
    code_points = np.where(is_letter, code_points, np.uint32(ord(" ")))[keep_mask]
    for start in range(0, len(code_points), _CHARACTERS_PER_STEP):
        hashes = np.zeros(
            min(len(code_points) - start, _CHARACTERS_PER_STEP), np.uint32
        )
        ngram_hashes = []
        for offset in range(start, start + config.longest_gram):
            next_chars = code_points[offset : offset + _CHARACTERS_PER_STEP]
            hashes = (hashes[: len(next_chars)] + next_chars) * _HASH_MULTIPLIER
            ngram_hashes.append(hashes)
        yield np.concatenate(ngram_hashes) >> (32 - config.bucket_bits)


@cache
def _build_letter_mask() -> np.ndarray:
    """Return a boolean lookup table of the code points that are Unicode letters or combining marks."""
    return np.array(
        [
            unicodedata.category(chr(code_point))[0] in "LM"
            for code_point in range(sys.maxunicode + 1)
        ]
    )
