"""Forward-backward inference for linear-chain CRFs over the words of one chunk of text.

Lafferty, McCallum and Pereira, "Conditional random fields", ICML 2001.
"""

from typing import NamedTuple

import numpy as np

# A chunk's sequences are concatenated and split into lanes of this many words for vectorized processing.
LANE_WORDS = 64

# Label potentials are clipped to at least exp(-MAX_SCORE_GAP) times the largest, to prevent underflow.
MAX_SCORE_GAP = 50.0


class Posterior(NamedTuple):
    """Marginal probabilities (labels by words) and expected transition counts."""

    marginals: np.ndarray
    transitions: np.ndarray


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> Posterior:
    """Compute the posterior from emission `scores` (labels by words) and transition scores.

    Args:
        is_start: mask of the words that start a sequence and so are independent of the previous word.
    """
    emissions = np.exp(np.maximum(scores - scores.max(axis=0), -MAX_SCORE_GAP))
    exp_transitions = np.exp(transitions.astype(np.float64))
    alpha = (
        _compute_forward_messages(emissions, exp_transitions.T, is_start) * emissions
    )
    beta = _compute_forward_messages(
        emissions[:, ::-1], exp_transitions, np.roll(is_start, -1)[::-1]
    )[:, ::-1]
    marginals = alpha * beta
    forward = alpha[:, :-1]
    backward = (beta * emissions)[:, 1:]
    scale = ~is_start[1:] / (forward * (exp_transitions @ backward)).sum(axis=0)
    return Posterior(
        marginals / marginals.sum(axis=0),
        exp_transitions * ((forward * scale) @ backward.T),
    )


def _compute_forward_messages(
    emissions: np.ndarray, exp_transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Return the forward message into each word, up to a scale factor.

    Each lane is initialized with the preceding lane's final message from the previous iteration. At
    convergence, the result equals that of a sequential pass over the whole sequence. The effect of the
    initial message decays quickly, so this nearly always takes two iterations, regardless of text length.
    """
    num_labels, num_words = emissions.shape
    padding = -num_words % LANE_WORDS
    lanes = np.pad(emissions, ((0, 0), (0, padding)), constant_values=1.0).reshape(
        num_labels, -1, LANE_WORDS
    )
    lanes = np.ascontiguousarray(lanes.transpose(2, 0, 1))
    is_start = np.pad(is_start, (0, padding)).reshape(-1, LANE_WORDS).T
    messages = np.empty_like(lanes)
    initial = np.ones(lanes.shape[1:])
    while True:
        message = initial
        for step in range(LANE_WORDS):
            messages[step] = np.where(is_start[step], 1.0, message)
            message = exp_transitions @ (messages[step] * lanes[step])
            message /= message.sum(axis=0)
        next_initial = np.roll(message, 1, axis=1)
        if np.allclose(next_initial, initial, rtol=1e-12, atol=0):
            return messages.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_words]
        initial = next_initial
