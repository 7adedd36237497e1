"""A character tagger: a bidirectional LSTM with CRF transitions, written and trained in numpy.

Characters are small whole numbers, tags too. Both directions run as one batched
matrix product per step. Gates are computed as tanh, so a step needs one pass of
it over all four.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 8


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class Tagger:
    """Weights: ``inputs`` (direction, character, 4 gates), ``state`` (direction, hidden, 4 gates), ``out`` (direction, hidden, tag), ``bias`` and ``moves`` between tags."""

    def __init__(self, characters: int, tags: int, seed: int = 0) -> None:
        draw, h = np.random.default_rng(seed), HIDDEN
        self.weights = {
            "inputs": draw.normal(0, 0.3, (2, characters, 4 * h)),
            "state": draw.normal(0, 0.3, (2, h, 4 * h)),
            "out": draw.normal(0, 0.3, (2, h, tags)),
            "bias": np.zeros(tags),
            "moves": np.zeros((tags, tags)),
        }
        self.weights["inputs"][:, :, h : 2 * h] += 0.5  # remember at first
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def emissions(self, text: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Scores (step, row, tag) of texts (step, row); ``keep`` gets what training needs of every step."""
        w, h = self.weights, HIDDEN
        steps, rows = text.shape
        scores = np.empty((steps, rows, len(w["bias"])), np.float32)
        scores[:] = w["bias"]
        hidden, cell = np.zeros((2, rows, h), np.float32), np.zeros((2, rows, h), np.float32)
        gates = np.empty((2, rows, 4 * h), np.float32)
        for t in range(steps):
            np.matmul(hidden, w["state"], out=gates)
            gates[0] += w["inputs"][0].take(text[t], axis=0)
            gates[1] += w["inputs"][1].take(text[steps - 1 - t], axis=0)
            np.tanh(gates, out=gates)
            admit, forget, show = (0.5 + 0.5 * gates[:, :, k * h : (k + 1) * h] for k in range(3))
            before, cell = cell, forget * cell + admit * gates[:, :, 3 * h :]
            shown = np.tanh(cell)
            if keep is not None:
                keep.append((hidden, before, gates.copy(), shown))
            hidden = show * shown
            if keep is not None:
                keep[-1] += (hidden,)
            scores[t] += hidden[0] @ w["out"][0]
            scores[steps - 1 - t] += hidden[1] @ w["out"][1]
        return scores

    def gradients(self, text: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean negative log-likelihood per character of true tags (step, row), and its gradients."""
        w, h = self.weights, HIDDEN
        kept: list = []
        scores = self.emissions(text, kept).astype(np.float64)
        steps, rows, n = scores.shape
        moves = w["moves"].astype(np.float64)
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = scores[t] + _logsum(ahead[t - 1][:, :, None] + moves, 1)
        for t in range(steps - 2, -1, -1):
            back[t] = _logsum(moves + (scores[t + 1] + back[t + 1])[:, None, :], 2)
        whole = _logsum(ahead[-1], 1)
        d_scores = np.exp(ahead + back - whole[:, None])
        pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores[1:] + back[1:])[:, :, None, :] - whole[:, None, None]).sum((0, 1))
        np.add.at(pairs, (tags[:-1], tags[1:]), -1)
        true = np.take_along_axis(scores, tags[:, :, None], 2).sum() + moves[tags[:-1], tags[1:]].sum()
        np.put_along_axis(d_scores, tags[:, :, None], np.take_along_axis(d_scores, tags[:, :, None], 2) - 1, 2)
        d_scores = (d_scores / (steps * rows)).astype(np.float32)

        d = {k: np.zeros_like(v) for k, v in w.items()}
        d["bias"], d["moves"] = d_scores.sum((0, 1)), (pairs / (steps * rows)).astype(np.float32)
        d_hidden, d_cell = np.zeros((2, rows, h), np.float32), np.zeros((2, rows, h), np.float32)
        one_hot = np.eye(w["inputs"].shape[1], dtype=np.float32)
        for t in range(steps - 1, -1, -1):
            hidden, before, gates, shown, after = kept[t]
            here = np.stack([d_scores[t], d_scores[steps - 1 - t]])
            d["out"] += after.transpose(0, 2, 1) @ here
            d_hidden = d_hidden + here @ w["out"].transpose(0, 2, 1)
            admit, forget, show = (0.5 + 0.5 * gates[:, :, k * h : (k + 1) * h] for k in range(3))
            d_cell = d_cell + d_hidden * show * (1 - shown**2)
            d_gates = np.concatenate([0.5 * d_cell * gates[:, :, 3 * h :], 0.5 * d_cell * before, 0.5 * d_hidden * shown, d_cell * admit], 2) * (1 - gates**2)
            d["state"] += hidden.transpose(0, 2, 1) @ d_gates
            d["inputs"][0] += one_hot[text[t]].T @ d_gates[0]
            d["inputs"][1] += one_hot[text[steps - 1 - t]].T @ d_gates[1]
            d_hidden, d_cell = d_gates @ w["state"].transpose(0, 2, 1), d_cell * forget
        return float((whole.sum() - true) / (steps * rows)), d

    def train(self, text: np.ndarray, tags: np.ndarray, rounds: int, batch: int = 128, rate: float = 0.02, seed: int = 0) -> list[float]:
        """Fit to texts (step, row) with true tags by Adam; returns the losses."""
        draw, losses = np.random.default_rng(seed), []
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, rounds + 1):
            rows = draw.integers(0, text.shape[1], batch)
            loss, d = self.gradients(text[:, rows], tags[:, rows])
            losses.append(loss)
            now = rate * min(1.0, 2 * (1 - step / (rounds + 1)))
            norm = np.sqrt(sum(float((g**2).sum()) for g in d.values()))
            for k, g in d.items():
                g = g / max(1.0, norm)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g**2
                self.weights[k] -= (now * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        return losses

    def decode(self, text: np.ndarray) -> np.ndarray:
        """The most likely tags (step, row)."""
        scores, moves = self.emissions(text), self.weights["moves"]
        out = np.zeros(text.shape, np.int8)
        # Where no step could gain by leaving tag 0, tag 0 all the way is the best path.
        gain = (scores[:, :, 1:].max(2) - scores[:, :, 0]).max(0) + moves.max() - moves[0, 0]
        rows = np.flatnonzero(gain + max(0.0, float(moves.max() - moves[0, 0])) > 0)
        if not len(rows):
            return out
        scores = scores[:, rows]
        best, came = scores[0], np.zeros(scores.shape, np.int8)
        for t in range(1, len(scores)):
            ways = best[:, :, None] + moves
            came[t] = ways.argmax(1)
            best = scores[t] + ways.max(1)
        tag = best.argmax(1)
        for t in range(len(scores) - 1, -1, -1):
            out[t, rows] = tag
            tag = np.take_along_axis(came[t], tag[:, None], 1)[:, 0].astype(np.int64)
        return out
