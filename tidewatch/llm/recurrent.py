"""A small bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd

WORD = re.compile(r"\w+")
CHAR_BUCKETS = 4096


def sigmoid(x):
    return 0.5 * np.tanh(0.5 * x) + 0.5


class WindowClassifier:
    """Probability that a window of words belongs to class 1.

    A word enters as its own vector (one for all words outside the vocabulary) beside the mean of its
    character pairs' vectors.  One gated unit reads the window forwards, one backwards; attention weighs
    their states into one, which a logistic layer judges.
    """

    def __init__(self, words: dict[str, float], width: int = 32, word_size: int = 8, char_size: int = 4, hidden: int = 8, seed: int = 1):
        """``words`` has each vocabulary word with a first guess of its weight for class 1."""
        r = np.random.default_rng(seed)
        small = lambda *shape: (r.standard_normal(shape) * 0.3 / shape[0] ** 0.5).astype(np.float32)
        self.width, self.hidden = width, hidden
        self.number = {w: i + 1 for i, w in enumerate(words)}
        self.p = {
            "word": np.concatenate([np.zeros((1, word_size)), small(len(words), word_size)]).astype(np.float32),
            "char": small(CHAR_BUCKETS, char_size),
            "attend": small(2 * hidden, 2 * hidden), "query": small(2 * hidden), "out": small(2 * hidden), "bias": np.zeros(1, np.float32),
        }
        self.p["word"][1:, 0] = list(words.values())
        for way in "fb":
            self.p |= {f"in_{way}": small(word_size + char_size, 3 * hidden) * 3, f"state_{way}": small(hidden, 3 * hidden) * 3, f"shift_{way}": np.zeros(3 * hidden, np.float32)}

    def spell(self, words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vocabulary number of each of ``words``, the character pairs of all, and where each word's begin."""
        number = np.fromiter((self.number.get(w, 0) for w in words), np.int64, len(words))
        text = np.frombuffer(" ".join([*words, ""]).encode("utf-8", "replace"), np.uint8).astype(np.int64)
        before = np.r_[32, text[:-1]]
        begin = np.flatnonzero(before == 32)[: len(words)]
        return number, (before * 31 + text * 257) % CHAR_BUCKETS, begin

    def inputs(self, spelled) -> np.ndarray:
        number, pairs, begin = spelled
        size = np.diff(np.r_[begin, len(pairs)])[:, None].astype(np.float32)
        return np.concatenate([self.p["word"][number], np.add.reduceat(self.p["char"][pairs], begin) / size], 1)

    def _read(self, entered, at, mask, way, keep=None):
        """States after each step; row t of ``at`` has each window's word of step t."""
        h, u = np.zeros((at.shape[1], self.hidden), np.float32), self.p[f"state_{way}"]
        k = self.hidden
        states = np.empty((*at.shape, k), np.float32)
        for t in range(len(at)):
            hu, x = h @ u, entered[at[t]]
            gates = sigmoid(x[:, : 2 * k] + hu[:, : 2 * k])
            new = np.tanh(x[:, 2 * k :] + gates[:, k:] * hu[:, 2 * k :])
            z = gates[:, :k] * mask[t] + (1 - mask[t])  # a missing word leaves the state as it is
            if keep is not None:
                keep.append((h, hu[:, 2 * k :], gates, new, z))
            h = states[t] = new + z * (h - new)
        return states

    def _read_both(self, entered, at, mask, keep=(None, None)):
        """States of both units, word by word."""
        forward = self._read(entered[0], at, mask, "f", keep[0])
        return np.concatenate([forward, self._read(entered[1], at[::-1], mask[::-1], "b", keep[1])[::-1]], 2)

    def _pool(self, states, mask):
        tanh = np.tanh(states @ self.p["attend"])
        weight = np.exp(tanh @ self.p["query"]) * mask[:, :, 0]
        weight /= np.maximum(weight.sum(0), 1e-9)
        return tanh, weight, (weight[:, :, None] * states).sum(0)

    def probability(self, entered: tuple, windows: np.ndarray, at_once: int = 4000) -> np.ndarray:
        """For ``windows`` of numbers of words that ``entered`` has (see ``enter``); -1 marks a missing word."""
        found = [np.zeros(0)]
        for i in range(0, len(windows), at_once):
            at = np.ascontiguousarray(windows[i : i + at_once].T)
            mask = (at >= 0)[:, :, None].astype(np.float32)
            pooled = self._pool(self._read_both(entered, at, mask), mask)[2]
            found.append(sigmoid(pooled @ self.p["out"] + self.p["bias"]))
        return np.concatenate(found)

    def enter(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each word adds to the gates of either unit."""
        return tuple(inputs @ self.p[f"in_{w}"] + self.p[f"shift_{w}"] for w in "fb")

    def gradients(self, spelled, windows: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        p, k, inputs = self.p, self.hidden, self.inputs(spelled)
        entered, mask = self.enter(inputs), (windows.T >= 0)[:, :, None].astype(np.float32)
        keep = {"f": [], "b": []}
        states = self._read_both(entered, windows.T, mask, (keep["f"], keep["b"]))
        tanh, weight, pooled = self._pool(states, mask)
        error = (sigmoid(pooled @ p["out"] + p["bias"]) - target) / len(target)
        g = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * p["out"]
        d_weight = (states * d_pooled).sum(2)
        d_logit = weight * (d_weight - (weight * d_weight).sum(0))
        g["query"] = np.tensordot(d_logit, tanh, 2)
        d_tanh = d_logit[:, :, None] * p["query"] * (1 - tanh**2)
        g["attend"] = np.tensordot(states, d_tanh, ((0, 1), (0, 1)))
        d_states = weight[:, :, None] * d_pooled + d_tanh @ p["attend"].T
        d_entered = {w: np.zeros_like(x) for w, x in zip("fb", entered)}
        for way, part, order in (("f", slice(0, k), 1), ("b", slice(k, 2 * k), -1)):
            outer, m, at = d_states[::order, :, part], mask[::order], windows.T[::order]
            u, carry = p[f"state_{way}"], np.zeros((len(target), k), np.float32)
            g[f"state_{way}"] = np.zeros_like(u)
            for t in range(len(outer) - 1, -1, -1):
                h, hu, gates, new, z = keep[way][t]
                carry = carry + outer[t]
                d_new = carry * (1 - z) * (1 - new**2)
                d_gates = np.concatenate([carry * (h - new) * m[t], d_new * hu], 1) * gates * (1 - gates)
                d_hu = np.concatenate([d_gates, d_new * gates[:, k:]], 1)
                g[f"state_{way}"] += h.T @ d_hu
                carry = carry * z + d_hu @ u.T
                there = at[t] >= 0
                np.add.at(d_entered[way], at[t][there], np.concatenate([d_gates, d_new], 1)[there])
        d_inputs = 0
        for way, d in d_entered.items():
            g[f"in_{way}"], g[f"shift_{way}"] = inputs.T @ d, d.sum(0)
            d_inputs = d_inputs + d @ p[f"in_{way}"].T
        number, pairs, begin = spelled
        size = np.diff(np.r_[begin, len(pairs)])
        g["word"], g["char"] = np.zeros_like(p["word"]), np.zeros_like(p["char"])
        np.add.at(g["word"], number, d_inputs[:, : p["word"].shape[1]])
        np.add.at(g["char"], pairs, np.repeat(d_inputs[:, p["word"].shape[1] :] / size[:, None], size, axis=0))
        return g


def windows_of(counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over texts of ``counts`` words that follow one another, and each window's text.

    Each window shares a quarter of its words with the next; -1 fills up the last ones.  A text without
    words has none.
    """
    step = width - width // 4
    number = np.where(counts > 0, np.maximum(-(-(counts - width // 4) // step), 1), 0)
    text = np.repeat(np.arange(len(counts)), number)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)) * step
    at = start[:, None] + np.arange(width)
    begin = np.cumsum(counts) - counts
    return np.where(at < counts[text][:, None], at + begin[text][:, None], -1), text


def text_scores(model: WindowClassifier, texts) -> np.ndarray:
    """The highest window probability of each text; without words, what the model says of nothing."""
    words = [WORD.findall((t or "").lower()) for t in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    score = np.full(len(counts), -1.0)
    code, distinct = pd.factorize(np.array([w for ws in words for w in ws], object))
    if len(distinct):
        entered = model.enter(model.inputs(model.spell(distinct)))
        windows, text = windows_of(counts, model.width)
        np.maximum.at(score, text, model.probability(entered, np.where(windows >= 0, code[windows], -1)))
    return np.where(counts > 0, score, float(sigmoid(model.p["bias"])[0]))
