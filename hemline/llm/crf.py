"""Training and inference for a pairwise conditional random field (CRF), using loopy belief propagation."""

from dataclasses import dataclass, replace

import numpy as np

# A node resends its messages only if its log odds changed by more than this. Convergence is not guaranteed on
# a graph with cycles, so iterations are capped. Both rules apply to each connected component independently.
TOLERANCE = 0.2
MAX_ITERATIONS = 12
LOG_ZERO = -60.0

TRAINING_STEPS = 45
LEARNING_RATE = 0.8
L2_PENALTY = 0.2


@dataclass(frozen=True)
class Graph:
    """Node ``n`` has feature ``features[f, n]`` with value ``values[f, n]``, and label ``observed[n]`` (-1 if unknown).

    Edge ``e`` runs from ``left[e]`` to ``right[e]`` and has type ``kinds[e]``; edges of one type share a potential.
    """

    features: np.ndarray
    values: np.ndarray
    observed: np.ndarray
    left: np.ndarray
    right: np.ndarray
    kinds: np.ndarray


@dataclass(frozen=True)
class Potentials:
    """Log potentials ``unary[label, feature]`` and ``pairwise[edge type, left label, right label]``."""

    unary: np.ndarray
    pairwise: np.ndarray


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(np.maximum(scores - scores.max(axis=0), LOG_ZERO))
    return exp_scores / exp_scores.sum(axis=0)


def _propagate_beliefs(
    potentials: Potentials, graph: Graph
) -> tuple[np.ndarray, np.ndarray]:
    """Run loopy sum-product and return the node log beliefs and the edge log messages (forward, then backward)."""
    labels = np.arange(len(potentials.unary))[:, None]
    beliefs = sum(
        potentials.unary.take(ids, axis=1) * values
        for ids, values in zip(graph.features, graph.values)
    )
    is_latent = graph.observed < 0
    beliefs[:, ~is_latent] = np.where(labels == graph.observed[~is_latent], 0, LOG_ZERO)
    sources = np.append(graph.left, graph.right)
    targets = np.append(graph.right, graph.left)
    edge_types = np.append(graph.kinds, graph.kinds + len(potentials.pairwise))
    factors = np.exp(
        np.concatenate([potentials.pairwise.transpose(0, 2, 1), potentials.pairwise])
    )
    messages = np.zeros((len(labels), len(sources)), beliefs.dtype)
    has_changed = np.ones(len(is_latent), bool)
    for _ in range(MAX_ITERATIONS):
        active = np.flatnonzero(has_changed[sources] & is_latent[targets])
        if not len(active):
            break
        outgoing = _softmax(
            beliefs.take(sources[active], axis=1)
            - messages.take(active - len(graph.left), axis=1)
        )
        for edge_type in np.flatnonzero(np.bincount(edge_types[active])):
            indices = np.flatnonzero(edge_types[active] == edge_type)
            outgoing[:, indices] = factors[edge_type] @ outgoing.take(indices, axis=1)
        outgoing = np.log(outgoing)
        deltas, messages[:, active] = outgoing - messages.take(active, axis=1), outgoing
        updates = np.array(
            [np.bincount(targets[active], delta, len(is_latent)) for delta in deltas],
            beliefs.dtype,
        )
        beliefs += updates
        has_changed = np.ptp(updates, axis=0) > TOLERANCE
    return beliefs, messages


def compute_marginals(potentials: Potentials, graph: Graph) -> np.ndarray:
    """Return each node's marginal label probabilities: exact on a shallow tree, approximate on a graph with cycles."""
    return _softmax(_propagate_beliefs(potentials, graph)[0])


def _compute_gradient(
    potentials: Potentials, graph: Graph, one_hot: np.ndarray
) -> Potentials:
    """Return observed minus expected counts for every potential, given the true labels as one-hot columns."""
    beliefs, messages = _propagate_beliefs(potentials, graph)
    errors, (forward, backward) = one_hot - _softmax(beliefs), np.split(
        messages, 2, axis=1
    )
    feature_count = potentials.unary.shape[1]
    unary = [
        np.bincount(
            graph.features.ravel(), (graph.values * error).ravel(), feature_count
        )
        for error in errors
    ]
    left = _softmax(beliefs[:, graph.left] - backward)
    right = _softmax(beliefs[:, graph.right] - forward)
    pairwise = []
    for edge_type, factor in enumerate(np.exp(potentials.pairwise)):
        mask = graph.kinds == edge_type
        normalisers = (left[:, mask] * (factor @ right[:, mask])).sum(axis=0)
        expected = factor * (left[:, mask] / normalisers @ right[:, mask].T)
        pairwise.append(
            one_hot[:, graph.left[mask]] @ one_hot[:, graph.right[mask]].T - expected
        )
    return Potentials(np.array(unary), np.array(pairwise))


def fit_potentials(
    graph: Graph, labels: np.ndarray, initial: Potentials, agreement_only: np.ndarray
) -> Potentials:
    """Maximise the likelihood of ``labels`` using AdaGrad, with L2 regularisation towards ``initial``.

    Edge types flagged in ``agreement_only`` learn a single weight for matching labels, shared by all labels.
    A bias towards one label on such edges would accumulate over a frequent word and outweigh all other evidence.
    """
    used_features, features = np.unique(graph.features, return_inverse=True)
    graph = replace(graph, features=features.reshape(graph.values.shape))
    priors = initial.unary[:, used_features], initial.pairwise
    weights = [prior.copy() for prior in priors]
    accumulators = [np.ones_like(prior) for prior in priors]
    identity = np.eye(len(initial.unary), dtype=initial.unary.dtype)
    for _ in range(TRAINING_STEPS):
        gradient = _compute_gradient(Potentials(*weights), graph, identity[:, labels])
        agreement = identity * gradient.pairwise.trace(axis1=1, axis2=2)[:, None, None]
        grads = gradient.unary, np.where(
            agreement_only[:, None, None], agreement, gradient.pairwise
        )
        for weight, prior, accumulator, grad in zip(
            weights, priors, accumulators, grads
        ):
            grad = grad - L2_PENALTY * (weight - prior)
            accumulator += grad**2
            weight += LEARNING_RATE * grad / np.sqrt(accumulator)
    unary = initial.unary.copy()
    unary[:, used_features] = weights[0]
    return Potentials(unary, weights[1])
