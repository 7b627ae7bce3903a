"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003)."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

ROOT = 0
_LANE_LENGTH = 128


def arc_keys(states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    return states.astype(np.int64) << 32 | word_ids


@dataclass(frozen=True)
class BackoffAutomaton:
    """A backoff automaton whose states are the n-gram histories seen in training. ``ROOT`` is the empty history.

    Each arc consumes a word, is weighted by its log probability and leads to the longest known history. If a state
    has no arc for the word, its failure arc drops the oldest word and applies the backoff weight. The root has
    an arc for every word, including out-of-vocabulary words.
    """

    history_length: int
    arcs: pd.Index
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    def step(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Advance each of ``states`` in place by its corresponding word and return the log probabilities."""
        log_probs = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self.arcs.get_indexer(arc_keys(states[pending], word_ids[pending]))
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            log_probs[matched] += self.arc_weights[arcs]
            states[matched] = self.arc_targets[arcs]
            log_probs[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return log_probs

    def traverse(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the log probability of each word given the preceding words.

        Scoring is vectorized across fixed-length segments (lanes). Each lane after the first is initialized from
        the preceding ``history_length`` words, so it starts in exactly the previous lane's final state.
        """
        log_probs = np.empty(len(word_ids))
        lane_starts = np.arange(0, len(word_ids), _LANE_LENGTH)
        states = np.full(len(lane_starts), ROOT)
        for offset in range(-self.history_length, 0):
            self.step(states[1:], word_ids[lane_starts[1:] + offset])
        for offset in range(min(_LANE_LENGTH, len(word_ids))):
            current_ids = word_ids[offset::_LANE_LENGTH]
            log_probs[offset::_LANE_LENGTH] = self.step(
                states[: len(current_ids)], current_ids
            )
        return log_probs
