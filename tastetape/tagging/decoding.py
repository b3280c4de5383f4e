"""Viterbi decoding, vectorized over a batch of passages."""

from collections.abc import Callable

import numpy as np


def viterbi_decode(
    lengths: np.ndarray,
    opening: Callable[[np.ndarray], np.ndarray],
    step: Callable[[np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's state on its passage's best path, and the log score of each path.

    Tokens are indexed consecutively across passages, which must be non-empty. Given an array of token indices,
    ``opening`` returns the initial state log scores and ``step`` returns the state-to-state transition log scores.
    Passages are sorted by descending length and decoded together, so Python loops only over positions.
    """
    order = np.argsort(-lengths, kind="stable")
    start_offsets = (lengths.cumsum() - lengths)[order]
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
    scores = opening(start_offsets)
    backpointers = np.zeros((lengths.sum(), scores.shape[1]), np.int32)
    for position, num_active in enumerate(active_counts[1:], start=1):
        token_indices = start_offsets[:num_active] + position
        path_scores = scores[:num_active, :, None] + step(token_indices)
        backpointers[token_indices], scores[:num_active] = path_scores.argmax(
            axis=1
        ), path_scores.max(axis=1)

    states = np.empty(len(backpointers), np.int32)
    current_states = scores.argmax(axis=1)
    for position, num_active in reversed(list(enumerate(active_counts))):
        token_indices = start_offsets[:num_active] + position
        states[token_indices] = current_states[:num_active]
        current_states[:num_active] = backpointers[
            token_indices, current_states[:num_active]
        ]
    return states, scores.max(axis=1)[np.argsort(order)]
