"""Two-state linear-chain conditional random field over many sequences at once.

All sequences of a batch lie in one array; ``first`` marks where each begins.
With two states a forward or backward message is one ratio, and passing it on
is a linear-fractional map. Maps compose, so the messages of a long sequence
come from three vectorised sweeps over blocks, exact at any length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_BLOCK = 128
_LIMIT = 30.0


def _sweep(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray) -> np.ndarray:
    """x[i] = (a[i] x[i-1] + b[i]) / (c[i] x[i-1] + d[i]), with x[-1] = 1."""
    n = len(a)
    width = -(-n // _BLOCK)
    maps = np.zeros((4, width * _BLOCK))
    maps[0, n:] = maps[3, n:] = 1.0
    for row, values in zip(maps, (a, b, c, d), strict=True):
        row[:n] = values
    # One block per column; step t of every block lies together.
    maps = np.ascontiguousarray(maps.reshape(4, width, _BLOCK).transpose(0, 2, 1))
    p, q, r, s = np.ones(width), np.zeros(width), np.zeros(width), np.ones(width)
    for t in range(_BLOCK):
        a, b, c, d = maps[:, t]
        p, q, r, s = a * p + b * r, a * q + b * s, c * p + d * r, c * q + d * s
        scale = 1.0 / (p + q + r + s)
        p, q, r, s = p * scale, q * scale, r * scale, s * scale
    enter, x = np.empty(width), 1.0
    for k, (pk, qk, rk, sk) in enumerate(zip(p.tolist(), q.tolist(), r.tolist(), s.tolist(), strict=True)):
        enter[k] = x
        x = (pk * x + qk) / (rk * x + sk)
    out = np.empty((_BLOCK, width))
    for t in range(_BLOCK):
        a, b, c, d = maps[:, t]
        enter = (a * enter + b) / (c * enter + d)
        out[t] = enter
    return out.T.reshape(-1)[:n]


@dataclass
class Chain:
    """Log potentials: ``switch[i][j]`` for moving from state i to j, ``begin`` for starting in state 1."""

    switch: np.ndarray
    begin: float

    def messages(self, scores: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Evidence, forward and backward ratios of state 1 to state 0."""
        e = np.exp(np.clip(scores, -_LIMIT, _LIMIT))
        t = np.exp(self.switch)
        one = np.ones(len(e))
        forward = _sweep(
            np.where(first, 0.0, e * t[1, 1]), np.where(first, e * np.exp(self.begin), e * t[0, 1]),
            np.where(first, 0.0, t[1, 0]), np.where(first, 1.0, t[0, 0]),
        )
        last = np.append(first[1:], True)
        after = np.append(e[1:], 1.0)
        backward = _sweep(*(x[::-1] for x in (
            np.where(last, 0.0, after * t[1, 1]), np.where(last, 1.0, t[1, 0]),
            np.where(last, 0.0, after * t[0, 1]), np.where(last, 1.0, one * t[0, 0]),
        )))[::-1]
        return e, forward, backward

    def marginals(self, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of state 1 at every position."""
        if not len(scores):
            return np.zeros(0)
        _, forward, backward = self.messages(scores, first)
        odds = forward * backward
        return odds / (1.0 + odds)


def fit(
    apply: Callable[[np.ndarray], np.ndarray], pull: Callable[[np.ndarray], np.ndarray], size: int,
    states: np.ndarray, first: np.ndarray, steps: int = 80, rate: float = 0.2, ridge: float = 1e-4,
) -> tuple[np.ndarray, Chain]:
    """Maximum-likelihood weights and transitions by gradient ascent with adaptive steps.

    ``apply(weights)`` scores every position; ``pull(residual)`` sums the
    features weighted by a residual of each position.
    """
    theta = np.zeros(size + 5)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    inner, n = ~first, len(states)
    seen = np.array([[np.mean((states[:-1] == i) & (states[1:] == j) & inner[1:]) for j in (0, 1)] for i in (0, 1)])
    for step in range(1, steps + 1):
        chain = Chain(theta[size : size + 4].reshape(2, 2), theta[-1])
        e, forward, backward = chain.messages(apply(theta[:size]), first)
        odds = forward * backward
        at = odds / (1.0 + odds)
        t, before, here = np.exp(chain.switch), forward[:-1], (e * backward)[1:]
        pairs = np.stack([t[0, 0] + 0 * here, t[0, 1] * here, t[1, 0] * before, t[1, 1] * before * here])
        pairs = (pairs / pairs.sum(0))[:, inner[1:]].sum(1) / max(1, n - 1)
        slope = np.concatenate([
            pull(states - at) / n, seen.ravel() - pairs, [np.mean((states - at)[first]) * np.mean(first)],
        ]) - ridge * theta
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        theta += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return theta[:size], Chain(theta[size : size + 4].reshape(2, 2), float(theta[-1]))


def logistic(x: np.ndarray, y: np.ndarray, steps: int = 40, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression (last one: the constant) by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        hessian = (x * (p * (1 - p))[:, None]).T @ x / len(y) + ridge * np.eye(len(w))
        w += np.clip(np.linalg.solve(hessian, x.T @ (y - p) / len(y) - ridge * w), -4, 4)
    return w


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)
