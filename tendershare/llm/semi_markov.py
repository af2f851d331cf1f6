"""Dynamic programming for a semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A token sequence is split into labeled segments of bounded length. ``scores[i, n, label]`` scores the segment of
length ``n + 1`` ending at token ``i``, and ``transitions[a, b]`` scores the transition from label ``a`` to ``b``.
Each sequence starts with a transition from label 0. Sequences are batched, with one token of each processed per step.
"""

from collections.abc import Callable, Iterator

import numpy as np

from tendershare.llm.arrays import changes, parent_indices, concat_ranges

IMPOSSIBLE_SCORE = -1e9
_TOKENS_PER_BLOCK = 2048


def best_segments(
    score_fn: Callable[[np.ndarray], np.ndarray],
    transitions: np.ndarray,
    offsets: np.ndarray,
    max_tokens: int,
) -> Iterator[tuple[int, int, int]]:
    """Run Viterbi decoding and yield (first token, last token, label) for each segment with a nonzero label.

    ``score_fn`` scores the segments ending at the given tokens, so only one block of scores is in memory at a time.
    """
    nodes, entry_scores = _build_lattice(offsets, max_tokens, transitions)
    end_scores = np.zeros((nodes.size, len(transitions)))
    backpointers = np.zeros((nodes.size, len(transitions)), np.int8)
    order, positions = _sort_by_position(offsets)
    for start in range(0, order.size, _TOKENS_PER_BLOCK):
        block = slice(start, start + _TOKENS_PER_BLOCK)
        step_starts = np.flatnonzero(changes(positions[block]))[1:]
        for tokens, scores in zip(
            np.split(order[block], step_starts),
            np.split(score_fn(order[block]), step_starts),
        ):
            candidates = (
                entry_scores[nodes[tokens, None] - np.arange(max_tokens)] + scores
            )
            end_scores[tokens], backpointers[tokens] = candidates.max(
                axis=1
            ), candidates.argmax(axis=1)
            entry_scores[nodes[tokens] + 1] = (
                end_scores[tokens, :, None] + transitions
            ).max(axis=1)
    for sequence_start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        outgoing_scores = 0
        while end > sequence_start:
            label = int((end_scores[end - 1] + outgoing_scores).argmax())
            start = end - 1 - int(backpointers[end - 1, label])
            if label:
                yield start, end - 1, label
            end = start
            outgoing_scores = transitions[:, label]


def expected_counts(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute segment marginal probabilities and expected transition counts with the forward-backward algorithm."""
    nodes, entry_scores = _build_lattice(offsets, scores.shape[1], transitions)
    order, positions = _sort_by_position(offsets)
    steps = np.split(order, np.flatnonzero(changes(positions))[1:])
    lags = np.arange(scores.shape[1])
    end_scores = np.zeros(scores[:, 0].shape)
    segment_probs = np.zeros(scores.shape)
    transition_probs = np.zeros((nodes.size, *transitions.shape))
    for tokens in steps:
        end_scores[tokens], segment_probs[tokens] = _softmax(
            entry_scores[nodes[tokens, None] - lags] + scores[tokens]
        )
        entry_scores[nodes[tokens] + 1], transition_probs[tokens] = _softmax(
            end_scores[tokens, :, None] + transitions
        )

    last_tokens = np.unique(offsets)[1:] - 1
    final_probs = np.zeros(end_scores.shape)
    entry_probs = np.zeros(entry_scores.shape)
    final_probs[last_tokens] = _softmax(end_scores[last_tokens])[1]
    for tokens in reversed(steps):
        transition_probs[tokens] *= entry_probs[nodes[tokens] + 1, None]
        segment_probs[tokens] *= (
            final_probs[tokens] + transition_probs[tokens].sum(axis=2)
        )[:, None]
        entry_probs[nodes[tokens, None] - lags] += segment_probs[tokens]
    transition_probs[steps[0], 0] += entry_probs[nodes[steps[0]]]
    return segment_probs, transition_probs.sum(axis=0)


def _build_lattice(
    offsets: np.ndarray, max_tokens: int, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node before each token and the per-label entry scores. Unreachable nodes separate the sequences."""
    nodes = np.arange(offsets[-1]) + max_tokens * (parent_indices(offsets) + 1)
    entry_scores = np.full(
        (offsets[-1] + max_tokens * offsets.size, len(transitions)), IMPOSSIBLE_SCORE
    )
    entry_scores[offsets[:-1] + max_tokens * np.arange(1, offsets.size)] = transitions[
        0
    ]
    return nodes, entry_scores


def _sort_by_position(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    positions = concat_ranges(0, np.diff(offsets))
    order = np.argsort(positions, kind="stable")
    return order, positions[order]


def _softmax(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-sum-exp and softmax probabilities along axis 1."""
    max_logits = logits.max(axis=1, keepdims=True)
    exp_logits = np.exp(np.maximum(logits - max_logits, -50))
    total = exp_logits.sum(axis=1, keepdims=True)
    return (max_logits + np.log(total))[:, 0], exp_logits / total
