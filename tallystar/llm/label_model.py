"""A generative model that combines the votes of noisy labelling functions (LFs) into probabilistic labels.

Based on Ratner et al., "Data Programming" (2016). A latent label determines the probability that each LF fires. To
avoid double-counting redundant LFs, each may also depend on one other LF: the dependencies form the tree with maximum
mutual information given label 1 (Friedman et al., "Bayesian Network Classifiers", 1997). Expectation maximisation fits
the tree and the conditional probabilities to the counts of the vote patterns. With ``n`` LFs there are at most
``2**n`` patterns.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MAX_STEPS = 200

# Pseudocounts of (not fired, fired) per label. They make a rarely observed LF weak evidence for label 1.
_PRIOR_COUNTS = np.array([[9.9, 0.1], [9.0, 1.0]])
_PRIOR_LABELS = np.array([9.0, 1.0])
# Weight of the model's posterior for a vote pattern, as an equivalent number of labelled rows with that pattern.
_VOTER_PRIOR_WEIGHT = 1.0
# A dependency also applies under label 0 only if the LFs' correlation under label 1 exceeds this threshold.
# Otherwise label 0 could explain away true agreement.
_MIN_REPEAT_CORRELATION = 0.8


class LabelModel(NamedTuple):
    """Fitted label model parameters.

    ``rates[label, LF, parent's vote, vote]`` is the conditional probability of a vote. An independent LF is its own
    parent. ``accuracies`` holds the probability of label 1 given that each LF fires, and ``correlations`` holds the
    pairwise LF correlations conditional on the label.
    """

    priors: np.ndarray
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        votes = votes.astype(np.intp)
        log_likelihoods = np.log(self.rates)[
            :, np.arange(votes.shape[1]), votes[:, self.parents], votes
        ].sum(axis=2)
        log_joint = log_likelihoods + np.log(self.priors)[:, None]
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))


def fit_label_model(
    votes: np.ndarray, unlabelled_counts: np.ndarray, labelled_counts: np.ndarray
) -> LabelModel:
    """Fit the model to the distinct patterns in ``votes``, given the unlabelled and labelled row counts of each.

    ``labelled_counts`` has one row per label (0 and 1) and may be all zeros. Labelled rows keep their label and, if at
    least one LF fired, also inform the posterior of unlabelled rows with the same pattern. Otherwise a large corpus
    would outweigh them, and the latent label could drift to an unrelated property such as language.
    """
    anchor_counts = labelled_counts * votes.any(axis=1)

    def blend_with_labels(probabilities: np.ndarray) -> np.ndarray:
        return (anchor_counts[1] + _VOTER_PRIOR_WEIGHT * probabilities) / (
            anchor_counts.sum(axis=0) + _VOTER_PRIOR_WEIGHT
        )

    posterior = blend_with_labels(1 - 0.99 * 0.3 ** votes.sum(axis=1))
    for _ in range(MAX_STEPS):
        model = _estimate_parameters(
            votes,
            labelled_counts + unlabelled_counts * np.stack([1 - posterior, posterior]),
        )
        previous_posterior = posterior
        posterior = blend_with_labels(model.posterior(votes))
        if np.abs(posterior - previous_posterior).max(initial=0) < 1e-4:
            break
    return model


def _estimate_parameters(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    lf_ids = np.arange(votes.shape[1])
    one_hot = (
        np.stack([~votes, votes], axis=2)
        .reshape(len(votes), 2 * len(lf_ids))
        .astype(float)
    )
    pair_counts = np.stack([(one_hot.T * weight) @ one_hot for weight in weights])
    pair_counts = pair_counts.reshape(2, len(lf_ids), 2, len(lf_ids), 2).transpose(
        0, 1, 3, 2, 4
    )
    marginal_counts = pair_counts[:, lf_ids, lf_ids].sum(axis=2)
    label_totals = weights.sum(axis=1)

    expected_counts = np.einsum(
        "yia,yjb,y->yijab",
        marginal_counts,
        marginal_counts,
        1 / np.maximum(label_totals, 1e-9),
    )
    covariances = (pair_counts - expected_counts)[..., 1, 1]
    gains = (
        pair_counts[1] * np.log((pair_counts[1] + 1e-9) / (expected_counts[1] + 1e-9))
    ).sum(axis=(2, 3))
    parents = _maximum_spanning_tree(gains)
    # A dependency adds two parameters, so keep it only if it improves the Bayesian information criterion.
    parents = np.where(
        gains[parents, lf_ids] > np.log1p(label_totals.sum()), parents, lf_ids
    )
    is_redundant = (
        _covariance_to_correlation(covariances[1])[parents, lf_ids]
        > _MIN_REPEAT_CORRELATION
    )
    is_dependent = (parents != lf_ids) & np.stack(
        [is_redundant, np.ones_like(is_redundant)]
    )

    # Smooth the conditional rates so they back off to the LF's marginal rate when the parent's vote is rare.
    marginal_rates = _normalize_counts(marginal_counts + _PRIOR_COUNTS[:, None])
    rates = _normalize_counts(
        pair_counts[:, parents, lf_ids] + 2 * marginal_rates[:, :, None]
    )
    rates = np.where(is_dependent[..., None, None], rates, marginal_rates[:, :, None])
    priors = _normalize_counts(label_totals + _PRIOR_LABELS)
    accuracies = _normalize_counts(marginal_rates[..., 1].T * priors)[:, 1]
    return LabelModel(
        priors,
        parents,
        rates,
        accuracies,
        _covariance_to_correlation(covariances.sum(axis=0)),
    )


def _covariance_to_correlation(covariances: np.ndarray) -> np.ndarray:
    std_devs = np.sqrt(np.maximum(np.diag(covariances), 1e-9))
    return covariances / np.outer(std_devs, std_devs)


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = np.zeros(len(edge_weights), np.intp)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)
