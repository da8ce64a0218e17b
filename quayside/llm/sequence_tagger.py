"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Characters are read in overlapping windows, forwards and backwards. Where windows
overlap, their scores for a character are averaged with more weight towards a window's
middle, and one Viterbi pass over the whole passage picks its tags.
"""

from __future__ import annotations

import numpy as np

WINDOW, STRIDE, HIDDEN = 64, 32, 16
# Symbols: printable ASCII, any other letter, anything else, and padding.
LETTER, OTHER, PAD, SYMBOLS = 95, 96, 97, 98


def symbols(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    plain = (codes >= 32) & (codes < 127)
    return np.where(plain, codes - 32, np.where(codes >= 0xC0, LETTER, OTHER))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _softmax_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class Tagger:
    """Parameters, per direction: input table, recurrence, bias; then output and transitions."""

    def __init__(self, tags: int, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        self.tags = tags
        self.p = {"out": rng.normal(0, 0.1, (2 * HIDDEN, tags)), "bias": np.zeros(tags), "move": np.zeros((tags, tags))}
        for way in ("on", "back"):
            self.p["in_" + way] = rng.normal(0, 0.2, (SYMBOLS, 4 * HIDDEN))
            self.p["re_" + way] = rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))
            self.p["in_" + way][:, HIDDEN : 2 * HIDDEN] += 1.0  # remember by default

    def _run(self, x: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """Hidden states (time, batch, hidden) of one direction; ``keep`` gets the gates."""
        h = c = np.zeros((x.shape[1], HIDDEN))
        states = np.empty((*x.shape, HIDDEN))
        for t in range(len(x)):
            z = self.p["in_" + way][x[t]] + h @ self.p["re_" + way]
            gates = _sigmoid(z[:, : 3 * HIDDEN])
            i, f, o, g = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :], np.tanh(z[:, 3 * HIDDEN :])
            before, last = c, h
            c = f * c + i * g
            squashed = np.tanh(c)
            h = states[t] = o * squashed
            if keep is not None:
                keep.append((i, f, o, g, before, squashed, last))
        return states

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Tag scores (time, batch, tags) of windows ``x`` (time, batch)."""
        both = np.concatenate([self._run(x, "on"), self._run(x[::-1], "back")[::-1]], 2)
        return both @ self.p["out"] + self.p["bias"]

    def _back(self, x: np.ndarray, way: str, kept: list, grad: np.ndarray, grads: dict) -> None:
        dh_next = dc_next = 0.0
        inputs = np.empty((*x.shape, 4 * HIDDEN))
        for t in range(len(x) - 1, -1, -1):
            i, f, o, g, before, squashed, last = kept[t]
            dh = grad[t] + dh_next
            dc = dc_next + dh * o * (1 - squashed**2)
            dz = inputs[t] = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], 1)
            grads["re_" + way] += last.T @ dz
            dh_next, dc_next = dz @ self.p["re_" + way].T, dc * f
        shown = np.eye(SYMBOLS)[x.ravel()]
        grads["in_" + way] += shown.T @ inputs.reshape(-1, 4 * HIDDEN)

    def gradient(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict]:
        """Mean negative log likelihood of tag paths ``y`` and its gradient."""
        on, back, n = [], [], x.shape[1]
        both = np.concatenate([self._run(x, "on", on), self._run(x[::-1], "back", back)[::-1]], 2)
        e, move = both @ self.p["out"] + self.p["bias"], self.p["move"]
        ahead, behind = np.empty_like(e), np.zeros_like(e)
        ahead[0] = e[0]
        for t in range(1, len(x)):
            ahead[t] = _softmax_sum(ahead[t - 1][:, :, None] + move, 1) + e[t]
        for t in range(len(x) - 2, -1, -1):
            behind[t] = _softmax_sum(move + (e[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _softmax_sum(ahead[-1], 1)
        de = np.exp(ahead + behind - total[:, None])
        pairs = np.exp(ahead[:-1, :, :, None] + move + (e[1:] + behind[1:])[:, :, None, :] - total[:, None, None]).sum((0, 1))
        gold = np.take_along_axis(e, y[..., None], 2).sum() + move[y[:-1], y[1:]].sum()
        de -= np.eye(self.tags)[y]
        np.add.at(pairs, (y[:-1], y[1:]), -1)
        grads = {k: np.zeros_like(v) for k, v in self.p.items()}
        grads["out"], grads["bias"], grads["move"] = np.tensordot(both, de, ((0, 1), (0, 1))), de.sum((0, 1)), pairs
        dh = de @ self.p["out"].T
        self._back(x, "on", on, dh[..., :HIDDEN], grads)
        self._back(x[::-1], "back", back, dh[::-1, :, HIDDEN:], grads)
        return (total.sum() - gold) / n, {k: v / n for k, v in grads.items()}

    def fit(self, windows: np.ndarray, tags: np.ndarray, steps: int = 300, batch: int = 64, rate: float = 0.02, seed: int = 5) -> None:
        """Adam steps over shuffled windows (count, time)."""
        rng, rows = np.random.default_rng(seed), np.zeros(0, np.int64)
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            if len(rows) < batch:
                rows = np.append(rows, rng.permutation(len(windows)))
            own, rows = rows[:batch], rows[batch:]
            _, grads = self.gradient(windows[own].T, tags[own].T)
            pace = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for k, g in grads.items():
                g = np.clip(g, -5, 5)
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                self.p[k] = self.p[k] - pace * first[k] / (np.sqrt(second[k]) + 1e-8)

    def tag(self, passages: list[str], at_once: int = 512) -> list[np.ndarray]:
        """The tags of every character of each passage."""
        found: list[np.ndarray] = [np.zeros(0, np.int64)] * len(passages)
        order = sorted(range(len(passages)), key=lambda k: len(passages[k]))
        while order:
            longest = len(passages[order[-1]])
            n = max(1, min(len(order), at_once * WINDOW // (longest + 1)))
            order, own = order[:-n], order[-n:]
            for k, path in zip(own, self._tag_alike([symbols(passages[k]) for k in own]), strict=True):
                found[k] = path
        return found

    def _tag_alike(self, rows: list[np.ndarray]) -> list[np.ndarray]:
        """Tag passages of similar length together."""
        steps = max(-(-(max(map(len, rows)) - WINDOW) // STRIDE), 0) + 1
        length = (steps - 1) * STRIDE + WINDOW
        x = np.full((length, len(rows)), PAD)
        for k, row in enumerate(rows):
            x[: len(row), k] = row
        weight = (np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1]) + 1.0)[:, None, None]
        e, sums = np.zeros((length, len(rows), self.tags)), np.zeros((length, 1, 1))
        for s in range(0, steps * STRIDE, STRIDE):
            e[s : s + WINDOW] += weight * self.scores(x[s : s + WINDOW])
            sums[s : s + WINDOW] += weight
        e /= sums
        best, come = e[0], np.zeros((length, len(rows), self.tags), np.int8)
        for t in range(1, length):
            reach = best[:, :, None] + self.p["move"]
            come[t] = reach.argmax(1)
            best = reach.max(1) + e[t]
        path = np.zeros((length, len(rows)), np.int64)
        path[-1] = best.argmax(1)
        for t in range(length - 1, 0, -1):
            path[t - 1] = come[t, np.arange(len(rows)), path[t]]
        return [path[: len(row), k] for k, row in enumerate(rows)]
