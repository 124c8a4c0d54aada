"""Binary random fields: nodes with features, and edges between nodes that tend to agree."""

from __future__ import annotations

import math


def fit_field(features, labels, edges, prior, steps: int = 300, rate: float = 0.1, pull: float = 0.003):
    """(node weights, agreement per kind of edge) by pseudo-likelihood.

    Each node is predicted from its features and the labels of its neighbours.
    ``edges`` are (node, node, kind) rows.  ``prior`` are the weights that features
    without evidence keep, agreements last.
    """
    import numpy as np
    x, y, prior = np.asarray(features, float), np.asarray(labels, float), np.asarray(prior, float)
    kinds = len(prior) - x.shape[1]
    around = np.zeros((len(x), kinds))
    for a, b, kind in edges:
        around[a, kind] += 2 * y[b] - 1
        around[b, kind] += 2 * y[a] - 1
    x, w = np.hstack([x, around]), prior.copy()
    for _ in range(steps):
        miss = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) - y
        w -= rate * (x.T @ miss / len(x) + pull * (w - prior))
    return w[:len(w) - kinds].tolist(), np.maximum(w[len(w) - kinds:], 0).tolist()


def message(belief: float, agreement: float) -> float:
    """Log-odds that a node of log-odds ``belief`` sends over an edge (sum-product)."""
    return 2 * math.atanh(math.tanh(min(max(belief, -30.0), 30.0) / 2) * math.tanh(agreement))


def tree_beliefs(own: list[float], parents: list[int], agreement: float) -> list[float]:
    """Exact log-odds of all nodes of one or more trees: one pass upward, one downward.

    Parents come before their children; a root's parent is -1.
    """
    up, sent = list(own), [0.0] * len(own)
    for i in range(len(own) - 1, 0, -1):
        if parents[i] >= 0:
            sent[i] = message(up[i], agreement)
            up[parents[i]] += sent[i]
    for i in range(1, len(own)):
        if parents[i] >= 0:
            up[i] += message(up[parents[i]] - sent[i], agreement)
    return up


def loopy_beliefs(own: list[float], edges: list[tuple[int, int, float]], rounds: int = 10) -> list[float]:
    """Log-odds of all nodes of a graph with cycles after ``rounds`` of damped messages."""
    forward, backward, total = [0.0] * len(edges), [0.0] * len(edges), list(own)
    for _ in range(rounds if edges else 0):
        for k, (a, b, agreement) in enumerate(edges):
            forward[k] = (forward[k] + message(total[a] - backward[k], agreement)) / 2
            backward[k] = (backward[k] + message(total[b] - forward[k], agreement)) / 2
        total = list(own)
        for k, (a, b, _) in enumerate(edges):
            total[b] += forward[k]
            total[a] += backward[k]
    return total
