"""A character-level bidirectional LSTM with a CRF on top, in NumPy.

It labels every character of a fixed-length window.  Training follows the exact
gradient of the CRF's log-likelihood through both LSTMs, with Adam.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 96
STRIDE = 48
HIDDEN = 16
_CHARS = 98  # padding, line break, printable ASCII, everything else


def char_codes(texts: list[str], width: int = WINDOW) -> np.ndarray:
    """Code of every character of each window, padded with 0."""
    raw = np.frombuffer("".join(t.ljust(width, "\0") for t in texts).encode("utf-32-le"), "<u4")
    codes = np.where((raw >= 32) & (raw < 127), raw - 30, 97)
    codes = np.where(raw == 10, 1, np.where(raw == 0, 0, codes))
    return codes.reshape(len(texts), width).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


@dataclass
class CharTagger:
    """``weights``: ``input`` (2, characters, 4H) and ``state`` (2, H, 4H) of
    the two directions, ``out`` (2H, L) and ``bias`` (L), and the transition
    scores ``move`` (L, L) from row to column."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, labels: int, hidden: int = HIDDEN, seed: int = 0) -> CharTagger:
        rng = np.random.default_rng(seed)
        start = {"input": rng.normal(0, 0.3, (2, _CHARS, 4 * hidden)),
                 "state": rng.normal(0, hidden ** -0.5, (2, hidden, 4 * hidden)),
                 "out": rng.normal(0, 0.3, (2 * hidden, labels)), "bias": np.zeros(labels),
                 "move": np.zeros((labels, labels))}
        start["input"][:, :, hidden:2 * hidden] += 1.0  # remember by default
        return cls({k: v.astype(np.float32) for k, v in start.items()})

    def _states(self, codes: np.ndarray, keep: bool):
        """Hidden states of both directions, (T, 2, B, H), each in the order it
        reads; with ``keep`` also what the backward pass needs."""
        w = self.weights
        hidden = w["state"].shape[1]
        count, length = codes.shape
        h = np.zeros((2, count, hidden), np.float32)
        c = np.zeros_like(h)
        states = np.empty((length, 2, count, hidden), np.float32)
        saved = []
        for t in range(length):
            gates = np.stack([w["input"][0][codes[:, t]], w["input"][1][codes[:, length - 1 - t]]])
            gates += h @ w["state"]
            open_ = _sigmoid(gates[:, :, :3 * hidden])
            new = np.tanh(gates[:, :, 3 * hidden:])
            i, f, o = np.split(open_, 3, axis=2)
            before, c = c, f * c + i * new
            bent = np.tanh(c)
            if keep:
                saved.append((h, before, i, f, o, new, bent))
            h = o * bent
            states[t] = h
        return states, saved

    def _emissions(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        both = np.concatenate([states[:, 0], states[::-1, 1]], axis=2)
        return both @ self.weights["out"] + self.weights["bias"], both

    def _marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-likelihood of everything, label probabilities (T, B, L), and the
        expected number of moves (L, L) summed over windows."""
        move = self.weights["move"]
        length = len(scores)
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + move, axis=1)
        for t in range(length - 2, -1, -1):
            back[t] = _log_sum((scores[t + 1] + back[t + 1])[:, None, :] + move, axis=2)
        total = _log_sum(ahead[-1], axis=1)
        pairs = np.exp(ahead[:-1, :, :, None] + move + (scores[1:] + back[1:])[:, :, None, :]
                       - total[None, :, None, None]).sum(axis=(0, 1))
        return total, np.exp(ahead + back - total[None, :, None]), pairs

    def fit(self, codes: np.ndarray, labels: np.ndarray, steps: int, batch: int = 64,
            rate: float = 0.02, seed: int = 0) -> None:
        """Adam on random batches of windows."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            some = rng.integers(0, len(codes), batch)
            slope = self._gradient(codes[some], labels[some])
            scale = min(1.0, 5.0 / (1e-9 + np.sqrt(sum((g ** 2).sum() for g in slope.values()))))
            now = rate * min(1.0, 2.0 * (1 - step / (steps + 1)))
            for k, g in slope.items():
                g = g * scale
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.weights[k] = (self.weights[k] - now * (first[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)

    def _gradient(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slope of the mean negative log-likelihood of a batch."""
        w = self.weights
        count, length = codes.shape
        states, saved = self._states(codes, keep=True)
        scores, both = self._emissions(states)
        _, chance, pairs = self._marginals(scores)
        right = labels.T
        np.add.at(pairs, (right[:-1], right[1:]), -1.0)
        error = chance
        np.add.at(error, (np.arange(length)[:, None], np.arange(count)[None, :], right), -1.0)
        error = (error / count).astype(np.float32)
        slope = {"move": pairs / count, "bias": error.sum(axis=(0, 1)),
                 "out": np.tensordot(both, error, axes=((0, 1), (0, 1))),
                 "input": np.zeros_like(w["input"]), "state": np.zeros_like(w["state"])}
        down = error @ w["out"].T
        hidden = w["state"].shape[1]
        down = np.stack([down[:, :, :hidden], down[::-1, :, hidden:]], axis=1)
        dh, dc = np.zeros_like(down[0]), np.zeros_like(down[0])
        gates = np.empty((length, 2, count, 4 * hidden), np.float32)
        for t in range(length - 1, -1, -1):
            h, before, i, f, o, new, bent = saved[t]
            dh = dh + down[t]
            dc = dc + dh * o * (1 - bent ** 2)
            gates[t] = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f),
                                       dh * bent * o * (1 - o), dc * i * (1 - new ** 2)], axis=2)
            slope["state"] += h.transpose(0, 2, 1) @ gates[t]
            dh = gates[t] @ w["state"].transpose(0, 2, 1)
            dc = dc * f
        for way, order in ((0, codes.T), (1, codes.T[::-1])):
            np.add.at(slope["input"][way], order.ravel(),
                      gates[:, way].reshape(-1, 4 * hidden))
        return slope

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Probability of each label for every character, (B, T, L)."""
        scores, _ = self._emissions(self._states(codes, keep=False)[0])
        return self._marginals(scores)[1].transpose(1, 0, 2)
