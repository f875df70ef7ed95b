"""A generative model of noisy labelling functions, fitted to their agreement (Ratner et al., "Data Programming", 2016).

Each document belongs to a latent component: negative, high-signal positive (many labelling functions fire) or
low-signal positive (few fire). Given the component, each labelling function (LF) fires with its own probability,
which may also depend on one other LF. These dependencies form the tree with maximum conditional mutual information
(Chow and Liu, 1968), so correlated LFs are not double-counted. Expectation-maximisation needs only the count of
each vote pattern, so it scales to any corpus size. Rows with a known label are clamped to that label.
"""

from dataclasses import dataclass

import numpy as np

# Each latent component's label and priors: its proportion of the documents, and the firing rates of LFs that
# vote for label 0 and for label 1.
COMPONENT_LABELS = np.array([0, 1, 1])
LOW_SIGNAL_COMPONENT = 2
PRIOR_PROPORTIONS = np.array([0.9, 0.05, 0.05])
PRIOR_RATES = np.array([[0.1, 0.0005], [0.01, 0.3], [0.01, 0.06]])
PRIOR_PSEUDOCOUNT = 4.0

# A dependency between two LFs is modelled only if its G statistic exceeds this threshold.
MIN_DEPENDENCE = 15.0
TOLERANCE = 1e-5


@dataclass(frozen=True)
class LabelModel:
    """``rates[k, v, p]`` is the probability that LF ``v`` fires in component ``k`` when LF ``parents[v]`` votes ``p``.

    An LF with no dependency has parent -1.
    """

    shares: np.ndarray
    parents: np.ndarray
    rates: np.ndarray

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each component and each row of 0/1 ``votes``."""
        rates = self.rates[
            :, np.arange(len(self.parents)), _parent_votes(votes, self.parents)
        ]
        return (
            np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
            + np.log(self.shares)[:, None]
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each row is positive."""
        log_joint = self.log_joint(votes)
        return COMPONENT_LABELS @ np.exp(log_joint - np.logaddexp.reduce(log_joint))


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents >= 0, votes[:, parents], 0)


def _fit_dependency_tree(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest of significant dependencies, given the component."""
    states = np.stack([1 - votes, votes], axis=2)
    joint = (
        np.einsum("kr,rap,rbq->kabpq", weights, states, states, optimize=True) + 1e-12
    )
    expected = (
        joint.sum(axis=4, keepdims=True)
        * joint.sum(axis=3, keepdims=True)
        / joint.sum(axis=(3, 4), keepdims=True)
    )
    g_stats = 2 * (joint * np.log(joint / expected)).sum(axis=(0, 3, 4))
    parents = np.full(len(g_stats), -1)
    best_scores = np.full(len(g_stats), MIN_DEPENDENCE)
    unvisited = np.ones(len(g_stats), bool)
    while unvisited.any():
        node = np.flatnonzero(unvisited)[best_scores[unvisited].argmax()]
        unvisited[node] = False
        improved = unvisited & (g_stats[node] > best_scores)
        parents[improved], best_scores[improved] = node, g_stats[node][improved]
    return parents


def _m_step(
    votes: np.ndarray, weights: np.ndarray, parents: np.ndarray, prior_rates: np.ndarray
) -> LabelModel:
    totals = weights.sum(axis=1)
    base_rates = (weights @ votes + PRIOR_PSEUDOCOUNT * prior_rates) / (
        totals[:, None] + PRIOR_PSEUDOCOUNT
    )
    parent_votes = _parent_votes(votes, parents)
    rates = [
        (weights @ (votes * mask) + base_rates) / (weights @ mask + 1)
        for mask in (1 - parent_votes, parent_votes)
    ]
    proportions = (totals + PRIOR_PSEUDOCOUNT * PRIOR_PROPORTIONS) / (
        totals.sum() + PRIOR_PSEUDOCOUNT
    )
    return LabelModel(
        proportions, parents, np.clip(np.stack(rates, axis=2), 1e-12, 1 - 1e-12)
    )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, polarities: np.ndarray
) -> LabelModel:
    """Fit the model to rows of 0/1 ``votes`` that occur ``counts`` times, with ``labels`` 0, 1 or -1 for unknown.

    ``polarities`` holds the label that each LF votes for. Every iteration refits the dependencies along with
    the rates, so correlation between LFs is modelled before it can be mistaken for a separate component.
    """
    prior_rates = PRIOR_RATES[:, polarities]
    best_log_likelihood = -np.inf
    model = LabelModel(
        PRIOR_PROPORTIONS,
        np.full(len(polarities), -1),
        np.stack([prior_rates] * 2, axis=2),
    )
    log_mask = np.where(labels == 1 - COMPONENT_LABELS[:, None], -np.inf, 0)
    if not (labels == 1).any():
        # Without labelled positives, an isolated correct vote is indistinguishable from a false positive.
        log_mask[LOW_SIGNAL_COMPONENT] = -np.inf
    while True:
        log_joint = model.log_joint(votes) + log_mask
        log_marginals = np.logaddexp.reduce(log_joint)
        weights = counts * np.exp(log_joint - log_marginals)
        log_likelihood = counts @ log_marginals / max(counts.sum(), 1)
        if log_likelihood < best_log_likelihood + TOLERANCE:
            return model
        model = _m_step(
            votes, weights, _fit_dependency_tree(votes, weights), prior_rates
        )
        best_log_likelihood = log_likelihood
