"""A linear-chain conditional random field. ``transitions[a, b]`` scores tag ``b`` after ``a``."""

import numpy as np

from swelter.llm.arrays import lengths_to_offsets

OUTSIDE = 0


def loss_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute negative log-likelihood gradients for ``tags[time, window]`` via forward-backward."""
    exp_emissions = np.exp(
        np.maximum(emissions - emissions.max(axis=1, keepdims=True), -25)
    )
    exp_transitions = np.exp(transitions)
    forward = exp_emissions.copy()
    backward = exp_emissions.copy()
    for time in range(1, len(emissions)):
        forward[time] *= exp_transitions.T @ forward[time - 1]
        forward[time] /= forward[time].sum(axis=0)
        backward[-time - 1] *= exp_transitions @ backward[-time]
        backward[-time - 1] /= backward[-time - 1].sum(axis=0)
    marginals = forward * (backward / exp_emissions)
    marginals /= marginals.sum(axis=1, keepdims=True)
    scaled_forward = forward[:-1] / (
        forward[:-1] * (exp_transitions @ backward[1:])
    ).sum(axis=1, keepdims=True)
    one_hot = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        emissions.dtype
    )
    expected_transitions = exp_transitions * (scaled_forward @ backward[1:].mT).sum(
        axis=0
    )
    return marginals - one_hot, expected_transitions - (
        one_hot[:-1] @ one_hot[1:].mT
    ).sum(axis=0)


def independent_gradients(emissions: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Compute emission gradients of per-position softmax cross-entropy, ignoring transitions."""
    exp_emissions = np.exp(
        np.maximum(emissions - emissions.max(axis=1, keepdims=True), -25)
    )
    one_hot = tags[:, None] == np.arange(emissions.shape[1])[:, None]
    return exp_emissions / exp_emissions.sum(axis=1, keepdims=True) - one_hot


def entity_candidate_mask(
    entity_margin: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return a mask of positions where the best path may have a tag other than ``OUTSIDE``.

    ``entity_margin`` is the best entity emission minus the ``OUTSIDE`` emission. A run of entity
    tags must outscore the all-``OUTSIDE`` path, so a position is pruned if no segment containing
    it can do so, even assuming the best emission and transition at every step.
    """
    max_transition_gain = float(transitions.max() - transitions[OUTSIDE, OUTSIDE])
    prefix_gains = np.concatenate(
        [[0], np.cumsum(entity_margin + max_transition_gain, dtype=np.float64)]
    )
    max_segment_gain = np.maximum.accumulate(prefix_gains[:0:-1])[
        ::-1
    ] - np.minimum.accumulate(prefix_gains[:-1])
    return max_segment_gain + max_transition_gain > 0


def viterbi_decode(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Viterbi-decode a batch of sequences, assuming ``OUTSIDE`` before and after each one.

    ``emissions[position, tag]`` holds the concatenated sequences.
    """
    offsets = lengths_to_offsets(lengths)
    by_length = np.argsort(-lengths)
    starts = offsets[by_length]
    active_counts = np.searchsorted(
        -lengths[by_length], -np.arange(lengths.max(initial=0))
    )
    scores = emissions.astype(float)
    backpointers = np.zeros(emissions.shape, np.uint8)
    scores[starts] += transitions[OUTSIDE]
    for step in range(1, len(active_counts)):
        positions = starts[: active_counts[step]] + step
        candidate_scores = scores[positions - 1, :, None] + transitions
        backpointers[positions] = candidate_scores.argmax(axis=1)
        scores[positions] += candidate_scores.max(axis=1)
    tags = np.zeros(len(emissions), np.uint8)
    tags[offsets[1:] - 1] = (scores[offsets[1:] - 1] + transitions[:, OUTSIDE]).argmax(
        axis=1
    )
    for step in range(len(active_counts) - 1, 0, -1):
        positions = starts[: active_counts[step]] + step
        tags[positions - 1] = backpointers[positions, tags[positions]]
    return tags
