"""A small character tagger: bidirectional LSTM with CRF transitions.

Written in numpy for short windows of text.  Both directions run as one
stacked recurrence, so a step costs one matrix product for all windows.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 16


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Tagger:
    """Tags each character of windows given as (n, width) symbol numbers."""

    def __init__(self, symbols: int, tags: int, seed: int = 5):
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.normal(size=shape) * 0.15).astype(np.float32)
        self.p = {"input": draw(2, symbols, 4 * HIDDEN), "state": draw(2, HIDDEN, 4 * HIDDEN),
                  "emit": draw(2 * HIDDEN, tags), "base": np.zeros(tags, np.float32), "move": draw(tags, tags)}
        self.p["input"][:, :, HIDDEN : 2 * HIDDEN] += 1  # remember by default

    def _states(self, x: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states (n, width, 2 * HIDDEN) and what the gradient needs."""
        n, width = x.shape
        both = np.stack((x, x[:, ::-1]))
        h = c = np.zeros((2, n, HIDDEN), np.float32)
        out, trace = np.empty((2, n, width, HIDDEN), np.float32), []
        for t in range(width):
            z = h @ self.p["state"]
            z[0] += self.p["input"][0][both[0, :, t]]
            z[1] += self.p["input"][1][both[1, :, t]]
            gates = _sigmoid(z[..., : 3 * HIDDEN])
            i, f, o = np.split(gates, 3, axis=-1)
            g = np.tanh(z[..., 3 * HIDDEN :])
            before, c = (h, c), f * c + i * g
            squashed = np.tanh(c)
            h = o * squashed
            out[:, :, t] = h
            trace.append((before, i, f, o, g, squashed))
        return np.concatenate((out[0], out[1][:, ::-1]), -1), trace

    def _gradient(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        n, width = x.shape
        states, trace = self._states(x)
        scores = states @ self.p["emit"] + self.p["base"]
        d_scores, d_move = _crf_gradient(scores, self.p["move"], y)
        grad = {"emit": np.einsum("nth,ntk->hk", states, d_scores), "base": d_scores.sum((0, 1)), "move": d_move,
                "input": np.zeros_like(self.p["input"]), "state": np.zeros_like(self.p["state"])}
        d_states = d_scores @ self.p["emit"].T
        d_out = np.stack((d_states[..., :HIDDEN], d_states[:, ::-1, HIDDEN:]))
        both = np.stack((x, x[:, ::-1]))
        d_h = d_c = np.zeros((2, n, HIDDEN), np.float32)
        for t in range(width - 1, -1, -1):
            (h, c), i, f, o, g, squashed = trace[t]
            d_h = d_h + d_out[:, :, t]
            d_c = d_c + d_h * o * (1 - squashed**2)
            d_z = np.concatenate((d_c * g * i * (1 - i), d_c * c * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - g**2)), -1)
            grad["state"] += h.transpose(0, 2, 1) @ d_z
            for way in (0, 1):
                np.add.at(grad["input"][way], both[way, :, t], d_z[way])
            d_h, d_c = d_z @ self.p["state"].transpose(0, 2, 1), d_c * f
        return {k: v / n for k, v in grad.items()}

    def train(self, x: np.ndarray, y: np.ndarray, steps: int, batch: int = 64, rate: float = 0.02) -> Tagger:
        """Fit on windows ``x`` with tags ``y`` by Adam."""
        random = np.random.default_rng(11)
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            some = random.integers(0, len(x), batch)
            for k, g in self._gradient(x[some], y[some]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                size = np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6
                self.p[k] = (self.p[k] - rate * (1 - 0.9 * step / steps) * first[k] / (1 - 0.9**step) / size).astype(np.float32)
        return self

    def tag(self, x: np.ndarray) -> np.ndarray:
        """The most likely sequence of tags of each window."""
        scores = self._states(x)[0] @ self.p["emit"] + self.p["base"]
        best, back = scores[:, 0], []
        for t in range(1, x.shape[1]):
            move = best[:, :, None] + self.p["move"]
            back.append(move.argmax(1))
            best = move.max(1) + scores[:, t]
        tags = [best.argmax(1)]
        for step in reversed(back):
            tags.append(step[np.arange(len(x)), tags[-1]])
        return np.stack(tags[::-1], 1)


def _crf_gradient(scores: np.ndarray, move: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slope of the negative log-likelihood by scores and by transitions."""
    n, width, tags = scores.shape
    emit, step = np.exp(scores - scores.max(-1, keepdims=True)), np.exp(move)
    ahead, behind = np.empty_like(emit), np.ones_like(emit)
    ahead[:, 0] = emit[:, 0]
    for t in range(1, width):
        ahead[:, t] = (ahead[:, t - 1] @ step) * emit[:, t]
        ahead[:, t] /= ahead[:, t].sum(-1, keepdims=True)
    for t in range(width - 2, -1, -1):
        behind[:, t] = (emit[:, t + 1] * behind[:, t + 1]) @ step.T
        behind[:, t] /= behind[:, t].sum(-1, keepdims=True)
    chance = ahead * behind
    chance /= chance.sum(-1, keepdims=True)
    after = emit[:, 1:] * behind[:, 1:]
    total = ((ahead[:, :-1] @ step) * after).sum(-1, keepdims=True)
    d_move = np.einsum("nti,ntj->ij", ahead[:, :-1] / total, after) * step
    np.subtract.at(d_move, (y[:, :-1], y[:, 1:]), 1)
    np.subtract.at(chance, (np.arange(n)[:, None], np.arange(width), y), 1)
    return chance, d_move
