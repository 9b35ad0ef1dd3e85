"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, ACL 2003).

Texts are encoded as a stream of word hashes. Each text is followed by `END_TOKEN`, which also serves as the history
for the next text's first word, so a stream starts with an `END_TOKEN` that is not part of any text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from claimstrata.llm.hashing import combine_hashes

END_TOKEN = np.uint64(2**64 - 1)

# The low three bits of an n-gram's key hold its length.
MAX_ORDER = 7
_LENGTH_BITS = np.uint64(MAX_ORDER)

# The empty history has the smallest key, so it is the first state.
_NO_NGRAM = np.uint64(0)
_ROOT = 0

_LANE_TOKENS = 256


@dataclass(frozen=True)
class Smoothing:
    """Witten-Bell-style interpolation: P(w | h) = (c(hw) + t P(w | shorter h)) / (c(h) + t).

    `t` is the number of distinct words that follow `h`, estimated with Heaps' law as `strength * c(h) ** growth`.
    All weights can thus be derived from n-gram counts, and no task has to collect every successor of a frequent word.
    The empty history uses add-one smoothing with a single unknown-word class. Every state's probabilities sum to 1.
    """

    strength: float = 8.0
    growth: float = 0.75


def ngram_length(keys: np.ndarray) -> np.ndarray:
    """Return the n-gram length encoded in each key."""
    return keys & _LENGTH_BITS


def extend_ngram_keys(histories: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the keys of the n-grams formed by appending one word to each history."""
    return (combine_hashes(histories, words) & ~_LENGTH_BITS) | (
        ngram_length(histories) + np.uint64(1)
    )


def ngram_keys(stream: np.ndarray, order: int) -> np.ndarray:
    """Return a matrix whose row `n - 1` holds the n-gram key ending at each token (0 if it crosses a text boundary)."""
    keys = np.zeros((order, len(stream)), np.uint64)
    keys[0] = extend_ngram_keys(keys[0], stream)
    for row in range(1, order):
        histories = keys[row - 1, :-1]
        can_extend = (histories != _NO_NGRAM) & (
            (stream[:-1] != END_TOKEN) | (row == 1)
        )
        keys[row, 1:] = np.where(
            can_extend, extend_ngram_keys(histories, stream[1:]), _NO_NGRAM
        )
    return keys


def ngram_counts(stream: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and counts of all n-grams in the stream up to length `order`."""
    keys = ngram_keys(stream, order)[:, 1:]
    return np.unique(keys[keys != _NO_NGRAM], return_counts=True)


class BackoffAutomaton:
    """The subset of an n-gram model that is reachable from one token stream.

    Each n-gram seen in training is an arc from its history's state, weighted by its log10 probability. An n-gram
    shorter than the model order is also a state. Its failure arc leads to the same history without the first word
    and carries the log10 backoff weight, the probability mass reserved for that shorter history.

    Args:
        keys, counts: The sorted keys of the stream's n-grams, and their counts in the training corpus.
        total: The number of training tokens, plus the vocabulary size, plus one for unknown words.
    """

    def __init__(
        self,
        stream: np.ndarray,
        keys: np.ndarray,
        counts: np.ndarray,
        order: int,
        total: int,
        smoothing: Smoothing,
    ) -> None:
        self._stream, self._order = stream, order
        self._keys = np.concatenate([[_NO_NGRAM], keys[counts > 0]])
        arc_counts = np.concatenate([[0.0], counts[counts > 0]])
        lengths = ngram_length(self._keys).astype(np.int8)

        arcs = [self._find(row) for row in ngram_keys(stream, order)]
        source_states, self._failure = np.zeros((2, len(arc_counts)), np.int32)
        for lower_order, higher_order in zip(arcs, arcs[1:]):
            source_states[higher_order[1:]], self._failure[higher_order] = (
                lower_order[:-1],
                lower_order,
            )
        self._failure[_ROOT] = _ROOT

        self._target = np.where(
            lengths < order, np.arange(len(arc_counts), dtype=np.int32), self._failure
        )
        for row in arcs[1:]:
            self._target[row[stream == END_TOKEN]] = arcs[0][0]
        self._target[_ROOT] = _ROOT

        num_successors = (
            smoothing.strength * np.maximum(arc_counts, 1) ** smoothing.growth
        )
        probability = (arc_counts + 1) / total
        for length in range(2, order + 1):
            arc_ids = np.flatnonzero(lengths == length)
            history = source_states[arc_ids]
            pseudocounts = num_successors[history] * probability[self._failure[arc_ids]]
            probability[arc_ids] = (arc_counts[arc_ids] + pseudocounts) / (
                arc_counts[history] + num_successors[history]
            )
        self._weight = np.log10(probability)
        self._backoff = np.log10(num_successors / (arc_counts + num_successors))
        self.token_counts = arc_counts[arcs[0]]

    def traverse(self) -> np.ndarray:
        """Compute the log10 probability of each token in the stream in a single left-to-right pass.

        The state depends only on the last `order - 1` tokens, so the stream is split into lanes that overlap by that
        many tokens and advance in lockstep. This gives the same weights as a sequential traversal.
        """
        overlap = self._order - 1
        num_tokens = len(self._stream)
        padded = np.pad(
            self._stream, (overlap, -num_tokens % _LANE_TOKENS), mode="edge"
        )
        lanes = np.lib.stride_tricks.sliding_window_view(
            padded, overlap + _LANE_TOKENS
        )[::_LANE_TOKENS]
        states = np.full(len(lanes), _ROOT, np.int32)
        weights = np.stack([self._advance(states, words) for words in lanes.T], axis=1)
        return weights[:, overlap:].ravel()[:num_tokens]

    def _advance(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state in place by one word, following failure arcs until an arc matches. Return path weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            current_states = states[pending]
            arc_ids = self._find(
                extend_ngram_keys(self._keys[current_states], words[pending])
            )
            consumed = (arc_ids != _ROOT) | (current_states == _ROOT)
            weights[pending] += np.where(
                consumed, self._weight[arc_ids], self._backoff[current_states]
            )
            states[pending] = np.where(
                consumed, self._target[arc_ids], self._failure[current_states]
            )
            pending = pending[~consumed]
        return weights

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Look up the arc for each key. Unseen n-grams map to the root's self-loop, which consumes any unknown word."""
        sort_order = np.argsort(keys)
        indices = np.empty(len(keys), np.int32)
        indices[sort_order] = (
            np.searchsorted(self._keys, keys[sort_order], side="right") - 1
        )
        return np.where(self._keys[indices] == keys, indices, _ROOT)
