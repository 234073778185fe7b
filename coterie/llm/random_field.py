"""A pairwise conditional random field (CRF) with loopy belief propagation for inference.

Arrays indexed by label use the label as their first axis.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, pairwise

import numpy as np

MESSAGE_PASSES = 6
# During training, variables with this label use the model's marginals as soft labels.
UNLABELLED = -1
# Adam hyperparameters: the moment decay rates (beta1, beta2) and the initial learning rate.
MOMENTUM = 0.9
VARIANCE_MEMORY = 0.99
LEARNING_RATE = 0.25


@dataclass(frozen=True)
class FieldGraph:
    """The variables and edges of a CRF.

    Attributes:
        features: The feature index of each variable, with one row per feature template.
        ends: The two endpoint variables of each edge, as two rows.
        kinds: Offsets delimiting the edges of each type.
        shares: The weight of each edge's message to its first variable. When many edges carry the
            same evidence, weights that sum to 1 prevent overcounting it.
    """

    features: np.ndarray
    ends: np.ndarray
    kinds: np.ndarray
    shares: np.ndarray | float = 1.0


@dataclass(frozen=True)
class RandomField:
    """CRF weights: unary by label and feature, and pairwise by edge type and endpoint labels."""

    unary: np.ndarray
    binary: np.ndarray

    def marginals(self, graph: FieldGraph) -> np.ndarray:
        """Return the probability of each label for each variable."""
        return self._propagate(graph)[0]

    def fitted(
        self,
        batches: Sequence[tuple[FieldGraph, np.ndarray]],
        steps: int,
        l2_penalty: float,
    ) -> RandomField:
        """Return a copy trained with Adam on the L2-regularized log-likelihood, cycling batches.

        Pairwise weights are constrained to only penalize differing labels. If they could reward a
        label, enough edges would cause it to be predicted without any supporting evidence.
        """
        model = RandomField(self.unary.copy(), self.binary.copy())
        params = (model.unary, model.binary)
        means, variances = (
            [np.zeros_like(param) for param in params] for _ in range(2)
        )
        for step, (graph, labels) in zip(range(1, steps + 1), cycle(batches)):
            step_size = LEARNING_RATE * (1 - (step - 1) / steps)
            step_size *= (1 - VARIANCE_MEMORY**step) ** 0.5 / (1 - MOMENTUM**step)
            gradients = model.gradients(graph, labels)
            for param, gradient, mean, variance in zip(
                params, gradients, means, variances
            ):
                gradient -= l2_penalty * param
                mean += (1 - MOMENTUM) * (gradient - mean)
                variance += (1 - VARIANCE_MEMORY) * (gradient**2 - variance)
                param += step_size * mean / (np.sqrt(variance) + 1e-6)
            model.binary[:] = np.minimum(model.binary, 0) * (
                1 - np.eye(len(model.unary))
            )
        return model

    def gradients(
        self, graph: FieldGraph, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unary and pairwise gradients: observed minus expected feature counts."""
        marginals, cavities = self._propagate(graph)
        observed = np.eye(len(self.unary), dtype=np.float32).take(labels, axis=1)
        observed = np.where(labels == UNLABELLED, marginals, observed)
        residuals = observed - marginals
        unary = sum(
            _scatter_add(residuals, features, self.unary.shape[1])
            for features in graph.features
        )
        binary = np.zeros_like(self.binary)
        for edge_type, (start, stop) in enumerate(pairwise(graph.kinds)):
            potential = np.exp(self.binary[edge_type])
            src, dst = (cavity[:, start:stop] for cavity in cavities)
            normalisers = (src * (potential @ dst)).sum(axis=0)
            targets = [
                observed.take(endpoints[start:stop], axis=1) for endpoints in graph.ends
            ]
            binary[edge_type] = targets[0] @ targets[1].T - potential * (
                src / normalisers @ dst.T
            )
        return unary, binary

    def _propagate(self, graph: FieldGraph) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the marginals and both endpoints' cavity distributions (excluding the edge)."""
        unary_scores = sum(
            self.unary.take(features, axis=1) for features in graph.features
        )
        potentials = np.exp(self.binary)
        beliefs = unary_scores
        messages = [
            np.zeros((len(unary_scores), graph.ends.shape[1]), np.float32)
            for _ in range(2)
        ]
        for iteration in range(MESSAGE_PASSES + 1):
            cavities = [
                _softmax(beliefs.take(endpoints, axis=1) - incoming)
                for endpoints, incoming in zip(graph.ends, messages)
            ]
            if iteration == MESSAGE_PASSES:
                break
            for potential, (start, stop) in zip(potentials, pairwise(graph.kinds)):
                messages[0][:, start:stop] = np.log(
                    potential @ cavities[1][:, start:stop]
                )
                messages[1][:, start:stop] = np.log(
                    potential.T @ cavities[0][:, start:stop]
                )
            messages[0] *= graph.shares
            beliefs = unary_scores + sum(
                _scatter_add(incoming, endpoints, unary_scores.shape[1])
                for endpoints, incoming in zip(graph.ends, messages)
            )
        return _softmax(beliefs), cavities


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=0))
    return weights / weights.sum(axis=0)


def _scatter_add(values: np.ndarray, indices: np.ndarray, size: int) -> np.ndarray:
    return np.array([np.bincount(indices, row, size) for row in values], np.float32)
