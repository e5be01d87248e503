"""A linear-chain conditional random field with two labels, for many sequences at once.

Sequences are stored end to end in flat arrays.  The recursions walk all of them in lockstep,
so a step costs a few array operations whatever the number of sequences.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Steps:
    """Which items are first, second, ... in their sequence; sequences ordered by length."""

    def __init__(self, lengths: np.ndarray) -> None:
        order = np.argsort(-lengths, kind="stable")
        starts = np.concatenate([[0], np.cumsum(lengths)])[order]
        alive = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
        self.items = [starts[:n] + t for t, n in enumerate(alive)]
        self.owner = np.repeat(np.arange(len(lengths)), lengths)
        self.last = np.cumsum(lengths) - 1


class Crf(NamedTuple):
    """``weights`` scores label 1 of an item against label 0; ``moves[i, j]`` scores i before j."""

    weights: np.ndarray
    moves: np.ndarray

    def _passes(self, scores: np.ndarray, steps: Steps) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        emit = np.stack([np.zeros_like(scores), scores], axis=1)
        ahead, back = emit.copy(), np.zeros_like(emit)
        for before, now in zip(steps.items, steps.items[1:], strict=False):
            into = ahead[before[: len(now)], :, None] + self.moves
            ahead[now] += np.logaddexp(into[:, 0], into[:, 1])
        for now, after in zip(steps.items[-2::-1], steps.items[:0:-1], strict=False):
            out = (emit[after] + back[after])[:, None, :] + self.moves
            back[now[: len(after)]] = np.logaddexp(out[:, :, 0], out[:, :, 1])
        total = np.logaddexp(*ahead[steps.last].T)[steps.owner]
        return ahead, back, total

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The probability of label 1 for every item (forward-backward)."""
        ahead, back, total = self._passes(features @ self.weights, Steps(lengths))
        return np.exp(np.minimum(ahead[:, 1] + back[:, 1] - total, 0))

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The most likely labels of every sequence (Viterbi)."""
        steps = Steps(lengths)
        scores = features @ self.weights
        best = np.stack([np.zeros_like(scores), scores], axis=1)
        came = np.zeros((len(scores), 2), np.int64)
        for before, now in zip(steps.items, steps.items[1:], strict=False):
            into = best[before[: len(now)], :, None] + self.moves
            came[now] = into.argmax(axis=1)
            best[now] += into.max(axis=1)
        labels = np.zeros(len(scores), np.int64)
        labels[steps.last] = best[steps.last].argmax(axis=1)
        for now, after in zip(steps.items[-2::-1], steps.items[:0:-1], strict=False):
            labels[now[: len(after)]] = came[after, labels[after]]
        return labels


def train(features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, rounds: int = 150, penalty: float = 1e-4) -> Crf:
    """Fit by gradient ascent (Adam) on the mean log-likelihood of the label sequences."""
    steps, n = Steps(lengths), len(features)
    later = np.setdiff1d(np.arange(n), np.cumsum(lengths) - lengths)
    moved = np.zeros((2, 2))
    np.add.at(moved, (labels[later - 1], labels[later]), 1)
    state = np.zeros(features.shape[1] + 4)
    mean, spread = np.zeros_like(state), np.zeros_like(state)
    for t in range(1, rounds + 1):
        model = Crf(state[:-4], state[-4:].reshape(2, 2))
        scores = features @ model.weights
        ahead, back, total = model._passes(scores, steps)
        missed = labels - np.exp(np.minimum(ahead[:, 1] + back[:, 1] - total, 0))
        onward = back[later] + np.stack([np.zeros(len(later)), scores[later]], axis=1)
        pairs = ahead[later - 1][:, :, None] + model.moves + onward[:, None, :] - total[later, None, None]
        slope = np.concatenate([features.T @ missed, (moved - np.exp(np.minimum(pairs, 0)).sum(axis=0)).ravel()]) / n
        slope -= penalty * state
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        state = state + 0.1 * (mean / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.99**t)) + 1e-9)
    return Crf(state[:-4], state[-4:].reshape(2, 2))
