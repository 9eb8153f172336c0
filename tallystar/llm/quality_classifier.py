"""Quality classifier: kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, "Random Features for Large-Scale Kernel Machines", 2007) approximate the
Gaussian kernel with a fixed-size linear model. Each partition computes partial sums of the normal equations, so all
labelled documents are used and only one small system is solved. Only the statistics are shuffled, never the texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, coalesce, col, count, lit, stddev_pop

from tallystar.llm.corpus import (
    prepare_for_python_workers,
    average_labels,
    apply_text_udf,
    aggregate_to_array,
    with_struct_fields,
)
from tallystar.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from tallystar.operators.sieve import may_be_listed
from tallystar.runtime import stage, temporary_stages

# Bin width for calibrating ridge scores. Out-of-range scores are clipped into the first or last bin.
SCORE_STEP = 0.002
SCORE_RANGE = (-1.0, 2.0)


@dataclass(frozen=True)
class KernelRidgeConfig:
    """``bandwidth`` is the kernel width in standard deviations of the statistics; ``penalty`` is the L2 penalty."""

    features: int = 256
    bandwidth: float = 8.0
    penalty: float = 0.01
    seed: int = 0


class FourierFeatures(NamedTuple):
    """Maps statistics to vectors whose dot products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, scales: np.ndarray, config: KernelRidgeConfig) -> FourierFeatures:
        rng = np.random.default_rng(config.seed)
        frequencies = rng.normal(size=(len(scales), config.features)) / (
            config.bandwidth * scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, config.features))

    def of(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


class QualityModel(NamedTuple):
    """A fitted model. Calibration maps ridge score ``knots[i]`` to probability ``chances[i]``, interpolating linearly."""

    features: FourierFeatures
    weights: np.ndarray
    mean: float
    knots: np.ndarray
    chances: np.ndarray


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: KernelRidgeConfig = KernelRidgeConfig()
) -> QualityModel:
    """Fit the model on every document listed in ``labels`` (``doc_id``, ``label``; 1 means good).

    Calibration uses leave-one-out scores, which have a closed form for ridge regression, so it needs no holdout set.
    Null and unmatched labels are ignored, and multiple labels for a document are averaged. Duplicate documents each
    count, and null text is treated as empty. With no labelled documents, the model scores every text 0.5.
    """
    with temporary_stages():
        targets = average_labels(labels)
        candidates = docs.select(col("doc_id").cast("long"), "text").where(
            may_be_listed(targets.select("doc_id"))
        )
        statistics = apply_text_udf(
            lambda texts: {"values": list(compute_text_statistics(texts))},
            "values array<float>",
        )["values"]
        train_df = stage(
            prepare_for_python_workers(candidates)
            .select("doc_id", statistics.alias("values"))
            .join(targets, "doc_id")
        )

        stddevs = [stddev_pop(col("values")[i]) for i in range(len(STATISTIC_NAMES))]
        mean, *scales = train_df.agg(
            coalesce(avg("target"), lit(0.5)), *stddevs
        ).first()
        feature_map = FourierFeatures.draw(
            np.array([max(scale or 0, 0.02) for scale in scales]), config
        )

        def accumulate_normal_equations(acc: np.ndarray, batch: pa.RecordBatch) -> None:
            augmented = np.column_stack(
                [
                    feature_map.of(_to_feature_matrix(batch["values"])),
                    batch["target"].to_numpy() - mean,
                ]
            )
            acc += np.triu(augmented.T @ augmented)

        upper_triangle = aggregate_to_array(
            train_df, accumulate_normal_equations, (config.features + 1,) * 2
        )
        gram = (upper_triangle + np.triu(upper_triangle, 1).T)[:-1, :-1]
        # Avoid ``inv``: OpenBLAS's threaded LU can deadlock in a process that has forked, as PySpark does at startup.
        inverse = np.linalg.pinv(
            gram + config.penalty * np.eye(config.features), hermitian=True
        )
        weights = inverse @ upper_triangle[:-1, -1]

        def leave_one_out_score(values, targets):
            features = feature_map.of(_to_feature_matrix(values))
            centered_targets = targets.to_numpy() - mean
            leverages = ((features @ inverse) * features).sum(axis=1)
            return pa.array(
                np.clip(
                    mean
                    + (features @ weights - leverages * centered_targets)
                    / (1 - leverages),
                    *SCORE_RANGE,
                )
            )

        score_bin = F.round(
            arrow_udf(leave_one_out_score, "double")("values", "target") / SCORE_STEP
        ).alias("step")
        bins = sorted(
            train_df.select(score_bin, "target")
            .groupBy("step")
            .agg(avg("target"), count("*"))
            .collect()
        )
    knots, positive_rates, counts = np.array(bins or [(0, mean, 1)], float).T
    return QualityModel(
        feature_map,
        weights,
        mean,
        knots * SCORE_STEP,
        isotonic_regression(positive_rates, counts),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``ridge_score`` and a calibrated ``score`` between 0 and 1, both computed from the full text alone.

    Null text is scored using the statistics of an empty text. Identical texts get identical scores, and an empty corpus
    returns no rows. Other columns are preserved unless an output column overwrites them.
    """

    def score_batch(texts: pa.Array) -> dict:
        ridge_scores = (
            model.mean
            + model.features.of(compute_text_statistics(texts)) @ model.weights
        ).round(9)
        return {
            "score": np.interp(ridge_scores, model.knots, model.chances).clip(0, 1),
            "ridge_score": ridge_scores,
        }

    return with_struct_fields(
        prepare_for_python_workers(docs),
        apply_text_udf(score_batch, "score double, ridge_score double"),
    )


def isotonic_regression(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing weighted least-squares fit to ``values``, using pool adjacent violators (PAVA)."""
    pools: list[tuple[float, float, int]] = []
    for value, weight in zip(values, weights, strict=True):
        length = 1
        while pools and pools[-1][0] >= value:
            prev_value, prev_weight, prev_length = pools.pop()
            value = (value * weight + prev_value * prev_weight) / (weight + prev_weight)
            weight = weight + prev_weight
            length = length + prev_length
        pools.append((value, weight, length))
    return np.repeat([pool[0] for pool in pools], [pool[2] for pool in pools])


def _to_feature_matrix(values: pa.Array) -> np.ndarray:
    return values.flatten().to_numpy().reshape(-1, len(STATISTIC_NAMES))
