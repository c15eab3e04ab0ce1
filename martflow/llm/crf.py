"""Linear-chain conditional random fields over many short sequences at once, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Chain:
    """Weights of a trained field: one row of `emit` per feature, one column per label."""

    emit: np.ndarray
    step: np.ndarray


class Sequences:
    """Items of many sequences one after the other, walked position by position through all sequences together."""

    def __init__(self, lengths: np.ndarray):
        starts = np.concatenate(([0], np.cumsum(lengths)[:-1])).astype(np.int64) if len(lengths) else np.zeros(0, np.int64)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
        self.at = [starts[:n] + t for t, n in enumerate(active.tolist())]
        self.size = int(lengths.sum())

    def marginals(self, chain: Chain, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Label probabilities of each item, expected label pairs, and the sum of log normalisers (forward-backward)."""
        scores = features @ chain.emit
        top = scores.max(axis=1, keepdims=True) if len(scores) else scores
        local, move = np.exp(scores - top), np.exp(chain.step)
        ahead, back, scale = np.empty_like(local), np.ones_like(local), np.empty(len(local))
        for t, now in enumerate(self.at):
            a = local[now] if t == 0 else (ahead[self.at[t - 1][: len(now)]] @ move) * local[now]
            scale[now] = a.sum(axis=1)
            ahead[now] = a / scale[now][:, None]
        pairs = np.zeros_like(chain.step)
        for t in range(len(self.at) - 1, 0, -1):
            now = self.at[t]
            before = self.at[t - 1][: len(now)]
            later = local[now] * back[now] / scale[now][:, None]
            back[before] = later @ move.T
            pairs += (ahead[before].T @ later) * move
        return ahead * back, pairs, float(np.log(scale).sum() + top.sum())

    def best_labels(self, chain: Chain, features: np.ndarray) -> np.ndarray:
        """The likeliest labelling of every sequence (Viterbi)."""
        scores = features @ chain.emit
        came = np.zeros(scores.shape, np.int8)
        best = scores.copy()
        for before, now in zip(self.at, self.at[1:]):
            options = best[before[: len(now)], :, None] + chain.step
            came[now] = options.argmax(axis=1)
            best[now] += options.max(axis=1)
        labels = best.argmax(axis=1)
        for before, now in zip(self.at[-2::-1], self.at[:0:-1]):
            labels[before[: len(now)]] = came[now, labels[now]]
        return labels


def fit(features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, kinds: int, ridge: float = 1.0,
        rounds: int = 200, rate: float = 0.2) -> Chain:
    """Maximise the penalised conditional likelihood of the given labels by gradient steps of adapted size."""
    walk = Sequences(lengths)
    truth = np.eye(kinds)[labels]
    linked = np.ones(len(labels), bool)
    linked[np.cumsum(lengths) - 1] = False
    first = np.flatnonzero(linked)
    seen_pairs = truth[first].T @ truth[first + 1]
    parts = [np.zeros((features.shape[1], kinds)), np.zeros((kinds, kinds))]
    mean, spread = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for turn in range(1, rounds + 1):
        given, pairs, _ = walk.marginals(Chain(*parts), features)
        slopes = [features.T @ (truth - given) - ridge * parts[0], seen_pairs - pairs - ridge * parts[1]]
        for k, slope in enumerate(slopes):
            slope = slope / len(labels)
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            spread[k] = 0.99 * spread[k] + 0.01 * slope**2
            parts[k] = parts[k] + rate * (mean[k] / (1 - 0.9**turn)) / (np.sqrt(spread[k] / (1 - 0.99**turn)) + 1e-8)
    return Chain(*parts)
