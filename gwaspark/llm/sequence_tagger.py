"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Characters enter through a lookup table that already holds their product with the input
weights. All windows of a batch step forward together.
"""

from __future__ import annotations

import numpy as np

CHARACTERS = 132
HIDDEN = 24
#: Texts of more characters are decoded in blocks of BLOCK.
LONG, BLOCK = 4096, 256


def character_ids(text: str) -> np.ndarray:
    """1 to 128 for ASCII, then other letters, other white space and the rest; 0 pads."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    ids = np.where(codes < 128, codes + 1, 129)
    for i in np.flatnonzero(ids == 129):
        character = chr(codes[i])
        ids[i] = 129 if character.isalpha() else 130 if character.isspace() else 131
    return ids


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class Tagger:
    """Tag scores per character from two LSTMs, and a CRF over the tags."""

    def __init__(self, tags: int, seed: int = 5) -> None:
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.normal(size=shape) / np.sqrt(HIDDEN)).astype(np.float32)
        self.weights = {
            "in0": draw(CHARACTERS, 4 * HIDDEN), "in1": draw(CHARACTERS, 4 * HIDDEN),
            "re0": draw(HIDDEN, 4 * HIDDEN), "re1": draw(HIDDEN, 4 * HIDDEN),
            "out": draw(2 * HIDDEN, tags), "bias": np.zeros(tags, np.float32), "next": np.zeros((tags, tags), np.float32),
        }

    def _run(self, ids: np.ndarray, way: str, keep: bool) -> tuple[np.ndarray, list]:
        """Hidden states of one direction over (window, position) ids, and what training needs."""
        state = cell = np.zeros((len(ids), HIDDEN), np.float32)
        states, kept = np.empty((ids.shape[1], len(ids), HIDDEN), np.float32), []
        for t in range(ids.shape[1]):
            z = self.weights["in" + way][ids[:, t]] + state @ self.weights["re" + way]
            gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
            before, last = cell, state
            cell = gates[:, HIDDEN : 2 * HIDDEN] * cell + gates[:, :HIDDEN] * new
            bent = np.tanh(cell)
            state = states[t] = gates[:, 2 * HIDDEN :] * bent
            if keep:
                kept.append((gates, new, before, last, bent))
        return states, kept

    def scores(self, ids: np.ndarray) -> np.ndarray:
        """(position, window, tag) scores."""
        both = np.concatenate((self._run(ids, "0", False)[0], self._run(ids[:, ::-1], "1", False)[0][::-1]), axis=2)
        return both @ self.weights["out"] + self.weights["bias"]

    def _run_back(self, ids: np.ndarray, way: str, kept: list, toward: np.ndarray, change: dict) -> None:
        """Adds one direction's gradients, given those of its states."""
        recurrent = self.weights["re" + way]
        later = later_cell = np.zeros((len(ids), HIDDEN), np.float32)
        steps = np.empty((ids.shape[1], len(ids), 4 * HIDDEN), np.float32)
        for t in reversed(range(ids.shape[1])):
            gates, new, before, last, bent = kept[t]
            into, forget, out = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
            later = later + toward[t]
            cell = later_cell + later * out * (1 - bent**2)
            z = np.concatenate((cell * new, cell * before, later * bent), axis=1) * gates * (1 - gates)
            z = steps[t] = np.concatenate((z, cell * into * (1 - new**2)), axis=1)
            change["re" + way] += last.T @ z
            later, later_cell = z @ recurrent.T, cell * forget
        np.add.at(change["in" + way], ids.T.ravel(), steps.reshape(-1, 4 * HIDDEN))

    def gradients(self, ids: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log likelihood of the tags, and its gradients."""
        forward, kept0 = self._run(ids, "0", True)
        backward, kept1 = self._run(ids[:, ::-1], "1", True)
        both = np.concatenate((forward, backward[::-1]), axis=2)
        scores, step = both @ self.weights["out"] + self.weights["bias"], self.weights["next"]
        length, count, _ = scores.shape
        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0]
        for t in range(1, length):
            alpha[t] = _log_sum(alpha[t - 1][:, :, None] + step, 1) + scores[t]
            beta[-t - 1] = _log_sum(step + (scores[-t] + beta[-t])[:, None, :], 2)
        total = _log_sum(alpha[-1], 1)
        change = {name: np.zeros_like(w) for name, w in self.weights.items()}
        wrong = np.exp(alpha + beta - total[None, :, None])
        pairs = alpha[:-1, :, :, None] + step + (scores[1:] + beta[1:])[:, :, None, :] - total[None, :, None, None]
        change["next"] += np.exp(pairs).sum(axis=(0, 1))
        gold, at = tags.T, np.arange(count)
        right = np.take_along_axis(scores, gold[:, :, None], 2).sum() + step[gold[:-1], gold[1:]].sum()
        np.subtract.at(change["next"], (gold[:-1], gold[1:]), 1)
        for t in range(length):
            wrong[t, at, gold[t]] -= 1
        change["out"] += np.tensordot(both, wrong, ((0, 1), (0, 1)))
        change["bias"] += wrong.sum(axis=(0, 1))
        toward = wrong @ self.weights["out"].T
        self._run_back(ids, "0", kept0, toward[:, :, :HIDDEN], change)
        self._run_back(ids[:, ::-1], "1", kept1, toward[::-1, :, HIDDEN:], change)
        return float(total.sum() - right) / count, {k: v / count for k, v in change.items()}

    def fit(self, ids: np.ndarray, tags: np.ndarray, steps: int, batch: int = 48, rate: float = 0.015) -> list[float]:
        """Adam steps over random batches; returns the losses."""
        random, losses = np.random.default_rng(9), []
        mean, square = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        for n in range(1, steps + 1):
            chosen = random.integers(0, len(ids), batch)
            loss, change = self.gradients(ids[chosen], tags[chosen])
            losses.append(loss)
            slower = rate * min(1.0, 2 * (1 - (n - 1) / steps))
            for name, g in change.items():
                g = np.clip(g, -5, 5)
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.01 * (g**2 - square[name])
                self.weights[name] -= slower * (mean[name] / (1 - 0.9**n)) / (np.sqrt(square[name] / (1 - 0.99**n)) + 1e-6)
        return losses

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The best tags of (position, text, tag) scores, as (text, position)."""
        if len(scores) > LONG:
            return np.stack([self._decode_blocks(scores[:, text]) for text in range(scores.shape[1])])
        best, came = scores[0], []
        for now in scores[1:]:
            reached = best[:, :, None] + self.weights["next"]
            came.append(reached.argmax(axis=1))
            best = reached.max(axis=1) + now
        path = [best.argmax(axis=1)]
        for back in reversed(came):
            path.append(back[np.arange(len(path[-1])), path[-1]])
        return np.stack(path[::-1], axis=1)

    def _decode_blocks(self, scores: np.ndarray) -> np.ndarray:
        """The best tags of one text's (position, tag) scores.

        All blocks step forward together, from every tag that may stand before them; the best
        path through the blocks then picks one of these ways in each.
        """
        tags = scores.shape[1]
        blocks = -(-(len(scores) - 1) // BLOCK)
        rest = len(scores) - 1 - (blocks - 1) * BLOCK
        after = np.zeros((blocks * BLOCK, tags), scores.dtype)
        after[: len(scores) - 1] = scores[1:]
        after = after.reshape(blocks, BLOCK, tags)
        stay = np.where(np.eye(tags, dtype=bool), 0, -np.inf).astype(scores.dtype)
        best = np.repeat(stay[None], blocks, axis=0)
        came = np.empty((BLOCK, blocks, tags, tags), np.uint8)
        for t in range(BLOCK):
            step = self.weights["next"] + after[:, t, None, :]
            if t >= rest:
                step[-1] = stay  # behind the end of the text
            reached = best[:, :, :, None] + step[:, None]
            came[t], best = reached.argmax(axis=2), reached.max(axis=2)
        total, entered = scores[0], []
        for block in best:
            reached = total[:, None] + block
            entered.append(reached.argmax(axis=0))
            total = reached.max(axis=0)
        ends = [int(total.argmax())]
        for back in reversed(entered):
            ends.append(int(back[ends[-1]]))
        first, now = np.array(ends[:0:-1]), np.array(ends[-2::-1])
        path = np.empty((blocks, BLOCK), np.int64)
        for t in reversed(range(BLOCK)):
            path[:, t] = now
            now = came[t, np.arange(blocks), first, now]
        return np.append(ends[-1], path.ravel()[: len(scores) - 1])
