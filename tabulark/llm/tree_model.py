"""A tree-structured conditional random field (CRF), with exact inference by sum-product message passing.

Each node takes one of `N_STATES` states. The log-potential of each (parent state, node state) pair is the sum of the
weights for the node's features. Node 0 is a virtual root shared by all trees and is fixed in state 0. Message passing
is vectorized over all nodes at the same depth, across all trees.
"""

import numpy as np

from tabulark.llm.optimize import minimize

N_STATES = 3


class Tree:
    """A tree stored as an array of parent indices, with nodes grouped into levels from the top down."""

    def __init__(self, parent: np.ndarray, depth: np.ndarray):
        self.parent = parent
        self.levels = np.split(
            np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
        )[1:]

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its descendants."""
        totals = values.astype(np.int64)
        for nodes in reversed(self.levels):
            np.add.at(totals, self.parent[nodes], totals[nodes])
        return totals

    def sum_above(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        totals = values.astype(np.int64)
        for nodes in self.levels:
            totals[nodes] += totals[self.parent[nodes]]
        return totals


def log_potentials(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Compute log-potentials indexed by (parent state, node state, node).

    `weights` is indexed by (parent state, node state, feature value).
    """
    return sum(weights.take(column, axis=2) for column in features.T)


def temper_potentials(
    potentials: np.ndarray, influence: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Scale each node's effect on its parent's state by `influence`, preserving its own conditional distribution.

    Returns the tempered potentials and P(node state | parent state) computed from each node's local potentials alone.
    """
    max_potential = potentials.max(axis=1, keepdims=True)
    unnormalized = np.exp(potentials - max_potential)
    total = unnormalized.sum(axis=1, keepdims=True)
    return (
        potentials - (1 - influence) * (max_potential + np.log(total)),
        unnormalized / total,
    )


def sum_product(tree: Tree, potentials: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the pairwise marginals, indexed by (parent state, node state, node), and the log partition function."""
    child_messages = np.zeros(potentials.shape[1:])
    marginals = np.zeros_like(potentials)
    for nodes in reversed(tree.levels):
        beliefs = potentials.take(nodes, axis=2) + child_messages.take(nodes, axis=1)
        max_belief = beliefs.max(axis=1, keepdims=True)
        unnormalized = np.exp(beliefs - max_belief)
        total = unnormalized.sum(axis=1, keepdims=True)
        marginals[:, :, nodes] = unnormalized / total
        for state, upward_messages in enumerate((max_belief + np.log(total))[:, 0]):
            np.add.at(child_messages[state], tree.parent[nodes], upward_messages)
    # At this point `marginals` is still conditioned on the parent state. The downward message is the parent's marginal.
    marginals[0, 0, 0] = 1
    for nodes in tree.levels:
        marginals[:, :, nodes] *= marginals.take(tree.parent[nodes], axis=2).sum(
            axis=0
        )[:, None]
    return marginals, child_messages[0, 0]


def fit_weights(
    tree: Tree,
    features: np.ndarray,
    influence: np.ndarray,
    states: np.ndarray,
    n_values: int,
    penalty: float,
    steps: int,
) -> np.ndarray:
    """Fit the weights by maximizing the L2-regularized likelihood of the given states.

    Each weight is the sum of a pairwise term and a unary term for the node's state, so a feature observed under one
    parent state generalizes to the others.
    """
    patterns, pattern_ids = np.unique(features, axis=0, return_inverse=True)
    observed = np.zeros((N_STATES, N_STATES, len(states)))
    observed[states[tree.parent], states, np.arange(len(states))] = 1

    def to_weights(params: np.ndarray) -> np.ndarray:
        return params[:-1] + params[-1]

    def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        potentials, local_probs = temper_potentials(
            log_potentials(to_weights(params), patterns).take(pattern_ids, axis=2),
            influence,
        )
        expected, log_normalizer = sum_product(tree, potentials)
        residuals = expected - observed
        residuals -= (
            (1 - influence) * local_probs * residuals.sum(axis=1, keepdims=True)
        )
        gradient = penalty * params
        for parent_state, state in np.ndindex(N_STATES, N_STATES):
            pattern_grad = np.bincount(pattern_ids, residuals[parent_state, state])
            gradient[[parent_state, -1], state] += np.bincount(
                patterns.ravel(), pattern_grad.repeat(patterns.shape[1]), n_values
            )
        return (
            log_normalizer
            - (potentials * observed)[:, :, 1:].sum()
            + penalty / 2 * (params**2).sum(),
            gradient,
        )

    # Precondition the optimizer: frequent feature values have the highest curvature, so they get smaller steps.
    scale = (np.bincount(features.ravel(), minlength=n_values) + 1.0) ** -0.25

    def compute_preconditioned_loss(point: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = compute_loss(point * scale)
        return loss, gradient * scale

    return to_weights(
        minimize(
            compute_preconditioned_loss,
            np.zeros((N_STATES + 1, N_STATES, n_values)),
            steps,
        )
        * scale
    )
