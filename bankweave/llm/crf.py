"""A linear-chain conditional random field (Lafferty et al., ICML 2001), vectorized over batches of sequences.

Each token has one feature index per feature template. Tag 0 is the start state of every sequence.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np

from bankweave.llm.arrays import lengths_to_bounds, bounds_to_segment_ids, concat_ranges


class Lattice:
    """A time-major token layout, longest sequence first, so that each time step is one contiguous slice."""

    def __init__(self, bounds: np.ndarray):
        lengths = np.diff(bounds)
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=2))[:-1]
        step_bounds = lengths_to_bounds(batch_sizes)
        self.order = bounds[np.argsort(-lengths, kind="stable")][
            concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
        ] + bounds_to_segment_ids(step_bounds)
        self.firsts, *later_steps = (
            slice(*span) for span in pairwise(step_bounds.tolist())
        )
        self.steps = [
            (slice(start, start + curr.stop - curr.start), curr)
            for start, curr in zip(step_bounds.tolist(), later_steps)
        ]


class ChainCrf:
    def __init__(self, tag_count: int, template_sizes: Sequence[int]):
        self.transitions = np.zeros((tag_count, tag_count))
        self.weights = [np.zeros((size, tag_count)) for size in template_sizes]

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Return the emission scores, with one row per tag and one column per token."""
        scores = 0
        for weights, feature_ids in zip(self.weights, features, strict=True):
            scores += weights.take(feature_ids, axis=0)
        return scores.T

    def viterbi(self, features: Iterable[np.ndarray], bounds: np.ndarray) -> np.ndarray:
        """Decode the highest-scoring tag path for each sequence."""
        lattice = Lattice(bounds)
        best_scores = self.emissions(features).take(lattice.order, axis=1)
        best_scores[:, lattice.firsts] += self.transitions[0, :, None]
        for prev, curr in lattice.steps:
            best_scores[:, curr] += (
                best_scores[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)

        path = best_scores.argmax(axis=0)
        for prev, curr in reversed(lattice.steps):
            path[prev] = (
                best_scores[:, prev] + self.transitions.take(path[curr], axis=1)
            ).argmax(axis=0)
        tags = np.empty_like(path)
        tags[lattice.order] = path
        return tags

    def fit(
        self,
        features: Iterable[np.ndarray],
        tags: np.ndarray,
        bounds: np.ndarray,
        epochs: int,
        l2_penalty: float,
    ) -> None:
        """Maximize the L2-regularized conditional log-likelihood with full-batch AdaGrad."""
        lattice = Lattice(bounds)
        tag_count = len(self.transitions)
        features = [feature_ids[lattice.order] for feature_ids in features]
        observed = np.eye(tag_count)[:, tags[lattice.order]]
        observed_transitions = sum(
            observed[:, prev] @ observed[:, curr].T for prev, curr in lattice.steps
        )

        parameters = [self.transitions, *self.weights]
        accumulators = [np.ones_like(parameter) for parameter in parameters]
        for _ in range(epochs):
            expected, expected_transitions = self.marginals(
                self.emissions(features), lattice
            )
            errors = observed - expected
            gradients = [observed_transitions - expected_transitions]
            gradients[0][0] += errors[:, lattice.firsts].sum(axis=1)
            for weights, feature_ids in zip(self.weights, features):
                gradients.append(
                    np.stack(
                        [
                            np.bincount(feature_ids, error, len(weights))
                            for error in errors
                        ],
                        axis=1,
                    )
                )
            for parameter, gradient, accumulator in zip(
                parameters, gradients, accumulators
            ):
                gradient -= l2_penalty * parameter
                accumulator += gradient**2
                parameter += gradient / np.sqrt(accumulator)

    def marginals(
        self, emissions: np.ndarray, lattice: Lattice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token tag probabilities and expected transition counts with the forward-backward algorithm."""
        emissions = np.ascontiguousarray(emissions)
        potentials = np.exp(emissions - emissions.max(axis=0))
        transition_potentials = np.exp(self.transitions)
        forward = potentials.copy()
        backward = np.ones_like(potentials)
        scales = np.ones(potentials.shape[1])
        forward[:, lattice.firsts] *= transition_potentials[0, :, None]
        forward[:, lattice.firsts] /= forward[:, lattice.firsts].sum(axis=0)
        for prev, curr in lattice.steps:
            forward[:, curr] *= transition_potentials.T @ forward[:, prev]
            scales[curr] = forward[:, curr].sum(axis=0)
            forward[:, curr] /= scales[curr]

        pairwise_sums = np.zeros_like(transition_potentials)
        for prev, curr in reversed(lattice.steps):
            message = potentials[:, curr] * backward[:, curr] / scales[curr]
            backward[:, prev] = transition_potentials @ message
            pairwise_sums += forward[:, prev] @ message.T
        return forward * backward, pairwise_sums * transition_potentials
