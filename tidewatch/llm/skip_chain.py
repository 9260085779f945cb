"""A conditional random field whose chain skips: distant occurrences of a token share their evidence."""

from __future__ import annotations

import numpy as np

NEXT, REPEAT = 0, 1  # kinds of edges


class Graph:
    """Tokens of many texts at once: hashed features of each, and edges between pairs."""

    def __init__(self, features: np.ndarray, edges: np.ndarray):
        """``edges`` has rows (kind, first token, second token)."""
        self.features, count = features, len(edges)
        self.kind = np.r_[edges[:, 0], edges[:, 0]]
        self.source, self.target = np.r_[edges[:, 1], edges[:, 2]], np.r_[edges[:, 2], edges[:, 1]]
        self.reverse = np.r_[np.arange(count, 2 * count), np.arange(count)]  # the same edge the other way


class SkipChain:
    """Labels for tokens, from their features, the labels beside them and those of their repetitions."""

    def __init__(self, labels: int, buckets: int = 1 << 14):
        self.labels = labels
        self.unary = np.zeros((buckets, labels))
        self.prior = np.stack([np.zeros((labels, labels)), 2 * np.eye(labels)])  # a repeated token keeps its label
        self.pair = self.prior.copy()

    def _potentials(self, graph: Graph) -> np.ndarray:
        """For each directed edge, by label of its source and of its target."""
        forwards = np.arange(len(graph.kind)) < len(graph.kind) // 2
        table = self.pair[graph.kind]
        return np.where(forwards[:, None, None], table, table.transpose(0, 2, 1))

    def fit(self, graph: Graph, label: np.ndarray, steps: int = 200, rate: float = 0.1, shrink: float = 1e-4) -> None:
        """Maximise every token's probability given the labels around it (pseudo-likelihood)."""
        n, half = max(len(label), 1), len(graph.kind) // 2
        truth = np.eye(self.labels)[label]
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (self.unary, self.pair)]
        for step in range(1, steps + 1):
            score = self.unary[graph.features].sum(1)
            np.add.at(score, graph.target, self._potentials(graph)[np.arange(len(graph.kind)), label[graph.source]])
            error = (_normal(score) - truth) / n
            unary, pair = shrink * self.unary, shrink * (self.pair - self.prior)
            np.add.at(unary, graph.features, error[:, None, :])
            ahead, back = slice(0, half), slice(half, None)
            np.add.at(pair, (graph.kind[ahead], label[graph.source[ahead]]), error[graph.target[ahead]])
            np.add.at(pair.transpose(0, 2, 1), (graph.kind[back], label[graph.source[back]]), error[graph.target[back]])
            for weight, gradient, (m, v) in zip((self.unary, self.pair), (unary, pair), moments):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                weight -= rate * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)

    def marginals(self, graph: Graph, rounds: int = 12) -> np.ndarray:
        """Probability of each label of each token, by loopy message passing."""
        own, table = self.unary[graph.features].sum(1), self._potentials(graph)
        message = np.zeros((len(graph.kind), self.labels))
        for _ in range(rounds):
            belief = own.copy()
            np.add.at(belief, graph.target, message)
            sent = (belief[graph.source] - message[graph.reverse])[:, :, None] + table
            peak = sent.max(1, keepdims=True)
            new = np.log(np.exp(sent - peak).sum(1)) + peak[:, 0]
            message = 0.5 * message + 0.5 * (new - new.max(1, keepdims=True))
        belief = own.copy()
        np.add.at(belief, graph.target, message)
        return _normal(belief)


def _normal(score: np.ndarray) -> np.ndarray:
    if not len(score):
        return score
    chance = np.exp(score - score.max(1, keepdims=True))
    return chance / chance.sum(1, keepdims=True)
