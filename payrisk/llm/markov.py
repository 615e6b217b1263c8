"""A hidden Markov language model over word symbols, in numpy.

Forward and backward recursions are scaled at every step and run over many
sequences side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Training reads longer texts in runs of this many words.
RUN = 256


@dataclass(frozen=True)
class HiddenMarkov:
    """start: probability of each state at the first word; move: from state (row)
    to state; emit: of each symbol (row) in each state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def log10_likelihood(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Exact log-likelihood of each sequence symbols[bounds[i]:bounds[i + 1]]."""
        length = np.diff(bounds)
        order = np.argsort(-length, kind="stable")
        at, length = bounds[:-1][order], length[order]
        alive = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left")
        total = np.zeros(len(length))
        state = np.broadcast_to(self.start, (len(length), len(self.start)))
        for t, n in enumerate(alive.tolist()):
            state = (state[:n] if t == 0 else state[:n] @ self.move) * self.emit[symbols[at[:n] + t]]
            scale = state.sum(1)
            total[:n] += np.log10(scale)
            state = state / scale[:, None]
        out = np.empty(len(length))
        out[order] = total
        return out

    def expected_counts(self, symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Baum-Welch counts of starts, moves and emissions over the sequences.

        Sequences are read in runs; a later run begins in any state alike."""
        states = len(self.start)
        cuts = [np.arange(a, b, RUN) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()) if b > a]
        starts, moves, emits = np.zeros(states), np.zeros((states, states)), np.zeros_like(self.emit)
        if not cuts:
            return starts, moves, emits
        at = np.concatenate(cuts)
        first = np.concatenate([np.arange(len(c)) == 0 for c in cuts])
        length = np.minimum(np.repeat([b for a, b in zip(bounds[:-1], bounds[1:]) if b > a], [len(c) for c in cuts]) - at, RUN)
        order = np.argsort(-length, kind="stable")
        at, first, length = at[order], first[order], length[order]
        alive = np.searchsorted(-length, -np.arange(length[0]), "left").tolist()
        emit, move = self.emit.astype(np.float32), self.move.astype(np.float32)
        said = [symbols[at[:n] + t] for t, n in enumerate(alive)]
        forward, scales = [], []
        state = np.where(first[:, None], self.start, 1 / states).astype(np.float32)
        for t, n in enumerate(alive):
            state = (state[:n] if t == 0 else state[:n] @ move) * emit[said[t]]
            scale = state.sum(1, keepdims=True)
            state = state / scale
            forward.append(state)
            scales.append(scale)
        backward, seen = np.ones((alive[-1], states), np.float32), []
        for t in range(len(alive) - 1, -1, -1):
            seen.append(forward[t] * backward)
            if t:
                ahead = emit[said[t]] * backward / scales[t]
                moves += forward[t - 1][: alive[t]].T @ ahead
                backward = np.ones((alive[t - 1], states), np.float32)
                backward[: alive[t]] = ahead @ move.T
        starts += seen[-1][first].sum(0)
        every, weight = np.concatenate(said[::-1]), np.concatenate(seen)
        for k in range(states):
            emits[:, k] = np.bincount(every, weight[:, k], len(emits))
        return starts, moves * self.move, emits


def maximise(starts: np.ndarray, moves: np.ndarray, emits: np.ndarray, prior: np.ndarray, single: np.ndarray) -> HiddenMarkov:
    """The model that the counts suggest.

    prior: probability of each symbol in the corpus, worth ten words per state.
    single: for each symbol, the share of its occurrences by words seen only
    once. A state meets an unknown word (the last symbol) as often as such.
    """
    emit = (emits + 10 * prior[:, None]) / (emits.sum(0) + 10)
    unknown = np.clip((emit * single[:, None]).sum(0), 1e-6, 0.5)
    emit = emit * (1 - unknown) / emit[:-1].sum(0)
    emit[-1] = unknown
    start, move = starts + 1, moves + 1
    return HiddenMarkov(start / start.sum(), move / move.sum(1, keepdims=True), emit)
