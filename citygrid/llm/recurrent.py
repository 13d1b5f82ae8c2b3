"""A small gated recurrent language model in numpy.

The next word is predicted in two steps, its class and then the word among the others of that
class, so a prediction costs two short softmaxes instead of one over the vocabulary. Word 0 ends
a text and resets the state. The last class stands for all words outside the vocabulary.
"""

from __future__ import annotations

import numpy as np

PER_CLASS = 64


#: Rows whose class chances are worked out at once; they stay in the processor's cache.
ROWS = 1024
#: Weights that are changed at once, for the same reason.
WEIGHTS = 1 << 14
#: Larger values are cut before ``exp``.
LARGEST = 60


class Recurrent:
    def __init__(self, words: int, size: int = 24):
        """``words`` counts the vocabulary; the id ``words`` is any other word."""
        random, self.words, self.size = np.random.default_rng(5), words, size
        self.classes = -(-words // PER_CLASS)
        draw = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
        zero = lambda *shape: np.zeros(shape, np.float32)
        self.p = {
            "input": draw(words + 1, 3 * size), "state": draw(size, 3 * size), "class": draw(size, self.classes + 1), "class_bias": zero(1, self.classes + 1),
            "word": draw(self.classes, size, PER_CLASS), "word_bias": zero(self.classes, 1, PER_CLASS),
        }
        self.p["word_bias"].reshape(-1)[words:] = -30  # places that the last class does not fill
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        self.steps = 0

    def gates(self) -> tuple[np.ndarray, np.ndarray]:
        """The weights of inputs and states, apart for each gate."""
        return tuple(np.ascontiguousarray(self.p[k].reshape(-1, 3, self.size).transpose(1, 0, 2)) for k in ("input", "state"))

    def step(self, words: np.ndarray, h: np.ndarray, gates: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, tuple]:
        """The state after reading one word of each text."""
        ended = np.flatnonzero(words == 0)
        if len(ended):
            h = h.copy()
            h[ended] = 0
        x, s = gates[0].take(words, axis=1), h @ gates[1]
        both, new = x[:2], x[2]
        both += s[:2]
        both *= 0.5
        np.tanh(both, out=both)
        both *= 0.5
        both += 0.5
        z, r = both
        new += r * s[2]
        np.tanh(new, out=new)
        after = h - new
        after *= z
        after += new
        return after, (ended, h, z, r, new, s[2])

    def predict(self, h: np.ndarray, target: np.ndarray, grads: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """The natural log-probability of each target; with ``grads``, adds to them and returns the states' own."""
        kind = (target // PER_CLASS).astype(np.min_scalar_type(self.classes))
        kind[target == self.words] = self.classes
        order = np.argsort(kind, kind="stable")  # by class, so that each class is one slice
        n, kind, word, at = self.size, kind[order], target[order] % PER_CLASS, np.arange(len(target))
        states = np.ones((len(target), n + 1), h.dtype)  # the last column meets the bias
        states[:, :n] = h.take(order, axis=0)
        weights = {k: np.concatenate([self.p[k], self.p[f"{k}_bias"]], axis=-2) for k in ("class", "word")}
        # states lie between -1 and 1, so this bounds every value that follows
        large = max(np.abs(w).sum(axis=-2).max() for w in weights.values()) > LARGEST
        score, back = np.zeros(len(target), h.dtype), None if grads is None else np.zeros((len(target), n), h.dtype)

        def choose(start: int, stop: int, own: np.ndarray, weights: np.ndarray, grad: np.ndarray | None, bias: np.ndarray | None) -> None:
            """Add the log-probabilities of choosing ``own`` in these rows, and what they say about the weights."""
            ones = np.ones(weights.shape[1], h.dtype)
            for i in range(start, stop, ROWS):
                j = min(i + ROWS, stop)
                x, chosen = states[i:j] @ weights, (at[: j - i], own[i:j])
                if large:
                    np.clip(x, -LARGEST, LARGEST, out=x)
                score[i:j] += x[chosen]
                np.exp(x, out=x)
                total = x @ ones
                score[i:j] -= np.log(total)
                if grad is not None:
                    x[chosen] -= total
                    part = (1 / total)[:, None]
                    found = (states[i:j] * part).T @ x
                    grad += found[:n]
                    bias += found[n:]
                    change = x @ weights[:n].T
                    change *= part
                    back[i:j] += change

        choose(0, len(target), kind, weights["class"], *((grads["class"], grads["class_bias"]) if grads else (None, None)))
        cuts = np.searchsorted(kind, np.arange(self.classes + 1)).tolist()
        for c, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])):
            choose(i, j, word, weights["word"][c], *((grads["word"][c], grads["word_bias"][c]) if grads else (None, None)))
        place = np.empty_like(order)
        place[order] = at
        return score[place], None if back is None else back.take(place, axis=0)

    def learn(self, window: np.ndarray, h: np.ndarray, rate: float) -> np.ndarray:
        """One step of truncated backpropagation over a window of words (time, text); returns the state to go on from."""
        n, read, kept, states, gates = self.size, window[:-1], [], [], self.gates()
        for words in read:
            h, held = self.step(words, h, gates)
            kept.append(held)
            states.append(h)
        grads = {k: np.zeros_like(v) for k, v in self.p.items()}
        _, back = self.predict(np.concatenate(states), window[1:].ravel(), grads)
        back, later, changes = back.reshape(*read.shape, n), np.zeros_like(h), np.empty((3, *read.shape, n), h.dtype)
        from_state, to_state = np.zeros_like(gates[1]), np.ascontiguousarray(gates[1].transpose(0, 2, 1))
        for t in range(len(read) - 1, -1, -1):
            ended, before, z, r, new, s = kept[t]
            d, change = back[t], changes[:, t]
            d += later
            stays = d * z
            d -= stays
            np.subtract(before, new, out=change[0])
            change[0] *= d
            change[0] *= z
            d_new = new * new
            np.subtract(1, d_new, out=d_new)
            d_new *= d
            np.multiply(d_new, r, out=change[2])
            np.subtract(1, r, out=change[1])
            change[1] *= change[2]
            change[1] *= s
            from_state += before.T @ change
            later = stays
            for own, weights in zip(change, to_state):
                later += own @ weights
            later[ended] = 0
            change[2] = d_new
        grads["state"][:] = from_state.transpose(1, 0, 2).reshape(n, 3 * n)
        order = np.argsort(read.ravel().astype(np.min_scalar_type(self.words)), kind="stable")
        found = read.ravel()[order]
        head = np.flatnonzero(np.diff(found, prepend=-1))
        sums = np.add.reduceat(changes.reshape(3, -1, n).take(order, axis=1), head, axis=1)
        grads["input"][found[head]] = sums.transpose(1, 0, 2).reshape(-1, 3 * n)
        self.steps += 1
        spread = (1 - 0.99**self.steps) ** 0.5
        for k, whole in grads.items():  # Adam, in place and on a few weights at a time
            flat = [x.reshape(-1) for x in (whole, *self.moments[k], self.p[k])]
            for i in range(0, whole.size, WEIGHTS):
                g, m, v, p = (x[i : i + WEIGHTS] for x in flat)
                g *= 0.1 * 50 / window[1:].size
                m *= 0.9
                m += g
                g *= g
                v *= 0.99
                v += g
                np.sqrt(v, out=g)
                g += 1e-6 * spread
                np.divide(m, g, out=g)
                g *= rate * spread / (1 - 0.9**self.steps)
                p -= g
        return h

    def fit(self, text: np.ndarray, streams: int = 512, window: int = 16, rate: float = 0.02, part: tuple[float, float] = (0, 1), steps: int = 128) -> None:
        """Learn from texts that follow each other, read in parallel streams with their states carried on.

        The rate falls to almost nothing over all that is learned; ``part`` says which part of it ``text`` is.
        A short ``text`` is read in fewer streams, so that it still makes ``steps`` steps.
        """
        streams = max(1, min(streams, len(text) // (steps * window)))
        size, h = -(-len(text) // streams), np.zeros((streams, self.size), np.float32)
        # a stream ends with the first word of the next, and the last goes on from the start, so no word is left out
        table = np.resize(text, size * streams + 1)[np.arange(size + 1)[:, None] + size * np.arange(streams)]
        for at in range(0, size, window):
            h = self.learn(table[at : at + window + 1], h, rate * (1 - part[0] - (part[1] - part[0]) * at / size) + 1e-4)

    def score(self, words: np.ndarray, first: np.ndarray, window: int = 64) -> np.ndarray:
        """The log-probability of each whole text. Texts are read side by side, longest first, each to its end."""
        size = np.diff(first)
        order = np.argsort(-size, kind="stable")
        begin, size = first[:-1][order], size[order]
        total, h = np.zeros(len(size)), np.zeros((len(size), self.size), np.float32)
        before, gates = np.zeros(len(size), np.int64), self.gates()
        for at in range(0, int(size.max(initial=0)), window):
            states, targets, rows = [], [], []
            for t in range(at, min(at + window, int(size[0]))):
                n = int(np.searchsorted(-size, -t, "left"))  # texts longer than t
                h, _ = self.step(before[:n], h[:n], gates)
                before = words[begin[:n] + t]
                states.append(h)
                targets.append(before)
                rows.append(np.arange(n))
            found, _ = self.predict(np.concatenate(states), np.concatenate(targets))
            total += np.bincount(np.concatenate(rows), found, len(total))
        scores = np.empty(len(total))
        scores[order] = total
        return scores
