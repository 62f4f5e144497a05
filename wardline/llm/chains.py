"""Scaled forward-backward algorithm, vectorised over a batch of Markov chains.

The sequences in a batch are concatenated and split into equal-length lanes that are processed in
lockstep. Each lane starts from an initial estimate and is then recomputed from the previous lane's
actual output message, until the messages converge to within rounding error. The result matches the
sequential recursion, but one long text takes no more steps than many short ones.

Arrays have one row per state and one column per position.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wardline.llm.arrays import segment_sums

_MAX_LANE_LENGTH = 250
_STEPS_PER_CHECK = 25


@dataclass(frozen=True)
class Posterior:
    """State marginals per position, with expected initial-state and transition counts."""

    marginals: np.ndarray
    starts: np.ndarray
    transitions: np.ndarray
    log_likelihood: float


@dataclass(frozen=True)
class MarkovChain:
    """Positive initial-state weights and transition weights, indexed ``[from_state, to_state]``."""

    start: np.ndarray
    transition: np.ndarray

    def log_likelihoods(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log of the total weight of all state paths for each sequence."""
        messages = _forward_messages(
            emissions, offsets[:-1], self.start, self.transition
        )
        messages *= emissions
        return segment_sums(np.log(messages.sum(axis=0)), offsets)

    def posterior(self, emissions: np.ndarray, offsets: np.ndarray) -> Posterior:
        """Run forward-backward, given each state's emission weight at each position."""
        length = emissions.shape[1]
        incoming = _forward_messages(
            emissions, offsets[:-1], self.start, self.transition
        )
        forward = incoming * emissions
        scales = forward.sum(axis=0)
        forward /= scales
        uniform = np.ones_like(self.start)
        backward = _forward_messages(
            emissions[:, ::-1], length - offsets[1:], uniform, self.transition.T
        )
        marginals = forward * backward[:, ::-1]
        marginals /= marginals.sum(axis=0)

        sequence_starts = offsets[:-1][np.diff(offsets) > 0]
        posterior_ratios = np.divide(marginals, incoming, out=incoming)
        posterior_ratios[:, sequence_starts] = 0
        return Posterior(
            marginals,
            marginals[:, sequence_starts].sum(axis=1, dtype=np.float64),
            self.transition * (forward[:, :-1] @ posterior_ratios[:, 1:].T),
            float(np.log(scales).sum(dtype=np.float64)),
        )


def _forward_messages(
    emissions: np.ndarray,
    sequence_starts: np.ndarray,
    start: np.ndarray,
    transition: np.ndarray,
) -> np.ndarray:
    """Compute the scaled weight of each state at each position, given only earlier positions."""
    n_states, length = emissions.shape
    n_steps = min(int(length**0.5) + 1, _MAX_LANE_LENGTH)
    n_lanes = length // n_steps + 1
    start = start.astype(emissions.dtype)[:, None]
    step_matrix = np.vstack([transition.T, np.ones(n_states)]).astype(
        emissions.dtype, order="C"
    )
    tolerance = 64 * np.finfo(emissions.dtype).eps

    padded = np.ones((n_states, n_lanes * n_steps), emissions.dtype)
    padded[:, :length] = emissions
    by_lane = padded.reshape(n_states, n_lanes, n_steps)
    weights = np.ascontiguousarray(by_lane.transpose(2, 0, 1))
    restarts = np.zeros(n_lanes * n_steps, bool)
    restarts[sequence_starts] = restarts[length:] = True
    restarts = np.ascontiguousarray(restarts.reshape(n_lanes, n_steps).T)
    messages = np.empty_like(weights)

    def propagate(
        message: np.ndarray, weights: np.ndarray, restarts: np.ndarray, out: np.ndarray
    ) -> np.ndarray:
        for weight, restart, incoming in zip(weights, restarts, out):
            incoming[:] = message
            incoming[:, restart.nonzero()[0]] = start
            message = step_matrix @ (incoming * weight)
            # Normalise by the last row, which holds the total weight before the transition.
            message = message[:-1] * np.reciprocal(message[-1])
        return message

    message, active_lanes = propagate(start, weights, restarts, messages), np.arange(
        n_lanes
    )
    while len(active_lanes):
        has_successor = active_lanes < n_lanes - 1
        active_lanes, message = (
            active_lanes[has_successor] + 1,
            message[:, has_successor],
        )
        for block_start in range(0, n_steps, _STEPS_PER_CHECK):
            block = slice(block_start, block_start + _STEPS_PER_CHECK)
            previous = messages[block][-1].take(active_lanes, axis=1)
            block_weights = weights[block].take(active_lanes, axis=2)
            updated = np.empty_like(block_weights)
            message = propagate(
                message,
                block_weights,
                restarts[block].take(active_lanes, axis=1),
                updated,
            )
            messages[block, :, active_lanes] = updated
            unconverged = (np.abs(updated[-1] - previous) > tolerance * previous).any(
                axis=0
            )
            active_lanes, message = active_lanes[unconverged], message.compress(
                unconverged, axis=1
            )
            if not len(active_lanes):
                break

    by_lane[:] = messages.transpose(1, 2, 0)
    return padded[:, :length]
