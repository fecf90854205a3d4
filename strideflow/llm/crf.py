"""A linear-chain conditional random field with two labels, 0 (clean) and 1 (marked).

Only ratios matter for two labels, so messages are kept as the odds of label 1 to label 0.
Sequences lie one after another in flat arrays; ``first`` marks where each begins.
"""

from __future__ import annotations

import numpy as np

#: Tokens per column when a long array is swept in parallel columns.
COLUMN = 512


def _sweep(gain: np.ndarray, reset: np.ndarray, enter: float, change: np.ndarray) -> np.ndarray:
    """The recursion x[t] = gain[t] * (c01 + c11 x[t-1]) / (c00 + c10 x[t-1]), with the
    fraction replaced by ``enter`` where ``reset`` is set.

    The array is cut into columns that advance together. Each column needs the last value
    of the one before it: sweeps repeat until those values no longer change.
    """
    n = len(gain)
    width = -(-n // COLUMN)
    gains = np.ones(width * COLUMN)
    gains[:n] = gain
    resets = np.ones(width * COLUMN, bool)
    resets[:n] = reset
    gains = np.ascontiguousarray(gains.reshape(width, COLUMN).T)
    resets = np.ascontiguousarray(resets.reshape(width, COLUMN).T)
    out = np.empty_like(gains)
    before = np.full(width, enter)
    while True:
        x = before
        for t in range(COLUMN):
            ratio = (change[0, 1] + change[1, 1] * x) / (change[0, 0] + change[1, 0] * x)
            x = gains[t] * np.where(resets[t], enter, ratio)
            out[t] = x
        after = np.concatenate([[enter], x[:-1]])
        if np.allclose(after, before, rtol=1e-12, atol=0):
            return out.T.ravel()[:n]
        before = after


def messages(scores: np.ndarray, first: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward odds of label 1 for each token; their product is its marginal odds.

    ``scores`` are the tokens' log odds by their features, ``change[a, b]`` the weight
    factor of label a being followed by b.
    """
    odds = np.exp(np.clip(scores, -50, 50))
    forward = _sweep(odds, first, 1.0, change)
    last = np.concatenate([first[1:], [True]])
    # the odds that reach token t from the right, each including the next token's own
    with_own = _sweep(odds[::-1], last[::-1], 1.0, change.T)[::-1]
    return forward, with_own / odds


def marginals(scores: np.ndarray, first: np.ndarray, change: np.ndarray) -> np.ndarray:
    """The probability of label 1 for each token."""
    if not len(scores):
        return np.zeros(0)
    forward, backward = messages(scores, first, change)
    odds = forward * backward
    return odds / (1 + odds)


def fit(features: np.ndarray, n_features: int, first: np.ndarray, labels: np.ndarray,
        steps: int = 80, rate: float = 0.3, decay: float = 1e-4) -> tuple[np.ndarray, float, np.ndarray]:
    """Weights per feature, bias and label changes that maximise the labels' likelihood.

    ``features`` holds the feature numbers of each token, padded with ``n_features``.
    Gradients come from forward-backward marginals of labels and of neighbouring labels.
    """
    weights = np.zeros(n_features + 2 + 4)  # features, padding, bias, changes
    weights[n_features + 1] = -5.0  # marked tokens are rare
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    inner = np.flatnonzero(~first)
    seen = np.bincount(labels[inner - 1] * 2 + labels[inner], minlength=4)
    for step in range(1, steps + 1):
        change = np.exp(weights[-4:]).reshape(2, 2)
        scores = weights[features].sum(1) + weights[n_features + 1]
        forward, backward = messages(scores, first, change)
        p = forward * backward / (1 + forward * backward)
        left, own, right = forward[inner - 1], np.exp(np.clip(scores[inner], -50, 50)), backward[inner]
        both = np.stack([np.full(len(inner), change[0, 0]), change[0, 1] * own * right,
                         left * change[1, 0], left * change[1, 1] * own * right])
        gradient = np.zeros_like(weights)
        miss = labels - p
        for column in features.T:
            gradient[:n_features + 1] += np.bincount(column, miss, n_features + 1)
        gradient[n_features] = 0
        gradient[n_features + 1] = miss.sum()
        gradient[-4:] = seen - (both / both.sum(0)).sum(1)
        gradient = gradient / len(labels) - decay * weights
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        weights += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights[:n_features + 1], float(weights[n_features + 1]), np.exp(weights[-4:]).reshape(2, 2)
