"""Forward-backward inference for a linear-chain conditional random field over concatenated sequences."""

import numpy as np

_LANE_LENGTH = 64
_CONVERGENCE_TOLERANCE = 1e-6


class Posterior:
    """The posterior distribution over labels, given ``emissions`` scores of shape (labels, positions).

    ``transitions[a, b]`` scores label ``b`` following label ``a``, and ``is_start`` marks the start of each sequence.
    """

    def __init__(
        self, emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
    ):
        self._potentials = np.exp(emissions - emissions.max(axis=0), dtype=np.float32)
        self._moves = np.exp(transitions - transitions.max(), dtype=np.float32)
        self._continues = ~is_start[1:]
        self._forward = (
            _forward_messages(self._potentials, self._moves.T, is_start)
            * self._potentials
        )
        self._backward = _forward_messages(
            self._potentials[:, ::-1], self._moves, np.roll(is_start, -1)[::-1]
        )[:, ::-1]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        joint = self._forward * self._backward
        return joint / joint.sum(axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        forward = self._forward[:, :-1][:, self._continues]
        backward = (self._potentials * self._backward)[:, 1:][:, self._continues]
        return self._moves * (
            forward @ (backward / (forward * (self._moves @ backward)).sum(axis=0)).T
        )


def _forward_messages(
    potentials: np.ndarray, transition_potentials: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the incoming forward message at each position of each sequence, up to a scale factor.

    The recurrence is sequential, so the positions are split into fixed-length lanes and vectorised across lanes.
    Each lane takes the previous lane's output as its input, and the pass repeats until convergence. This usually
    takes two passes, as the influence of earlier positions decays quickly, and at most one pass per lane.
    """
    n_labels, length = potentials.shape
    n_lanes = length // _LANE_LENGTH + 1
    padding = (0, n_lanes * _LANE_LENGTH - length)
    lane_potentials = np.pad(potentials, ((0, 0), padding), constant_values=1).reshape(
        n_labels, n_lanes, _LANE_LENGTH
    )
    lane_potentials = np.ascontiguousarray(lane_potentials.transpose(2, 0, 1))
    reset_mask = (
        np.pad(is_start, padding, constant_values=True).reshape(n_lanes, _LANE_LENGTH).T
    )
    messages = np.empty_like(lane_potentials)
    lane_inputs = np.ones((n_labels, n_lanes), lane_potentials.dtype)
    for _ in range(n_lanes):
        message = lane_inputs
        for step in range(_LANE_LENGTH):
            messages[step] = np.where(reset_mask[step], 1, message)
            message = transition_potentials @ (messages[step] * lane_potentials[step])
            message /= message.sum(axis=0)
        if np.allclose(
            lane_inputs[:, 1:], message[:, :-1], rtol=_CONVERGENCE_TOLERANCE, atol=0
        ):
            break
        lane_inputs[:, 1:] = message[:, :-1]
    return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :length]
