"""A small gated recurrent network that predicts codes one by one, in numpy.

Codes below ``words`` are frequent words, and stand in classes of equal size. The others are
classes of rare words. The network first predicts the class and then, for a frequent word,
its place in the class. Many texts run side by side in streams. A stream holds one text after
another, and its state goes on from window to window until the text ends. States and gates
stand in rows, one for each part of the state, so that every step works on long runs of numbers.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

END = 0
RATE = 0.02
STEEPEST = 0.05
LEAST_SLOPE = 1e-5
LEAST_UPDATES = 100
STREAMS = 512
HIGHEST = 80.0  # the exponential of more would leave single precision


@dataclass(frozen=True)
class Shape:
    words: int = 1024
    class_size: int = 64
    rare_classes: int = 48
    hidden: int = 16

    @property
    def classes(self) -> int:
        return self.words // self.class_size + self.rare_classes

    def parts(self) -> dict[str, tuple[int, ...]]:
        h, groups = self.hidden, self.words // self.class_size
        return {"inputs": (self.words + self.rare_classes, 3 * h), "gates": (h, 3 * h), "to_class": (h, self.classes),
                "class_bias": (self.classes,), "to_word": (groups, h, self.class_size),
                "word_bias": (groups, self.class_size)}


def split_weights(flat: np.ndarray, shape: Shape) -> dict[str, np.ndarray]:
    """Views of the network's parts in one flat array."""
    out, at = {}, 0
    for name, size in shape.parts().items():
        out[name] = flat[at:at + int(np.prod(size))].reshape(size)
        at += out[name].size
    return out


def first_weights(counts: np.ndarray, shape: Shape) -> np.ndarray:
    """Weights that give every code its share of ``counts``, whatever went before."""
    flat = np.zeros(sum(int(np.prod(s)) for s in shape.parts().values()), np.float32)
    w = split_weights(flat, shape)
    rng = np.random.default_rng(1)
    for name in ("inputs", "gates"):
        w[name][:] = rng.normal(0, 0.3, w[name].shape)
    words = counts[:shape.words].reshape(-1, shape.class_size)
    w["word_bias"][:] = np.log(words)
    w["class_bias"][:] = np.log(np.concatenate([words.sum(1), counts[shape.words:]]) / counts.sum())
    return flat


@dataclass
class Window:
    """``codes`` (time, stream), the codes before them, and where a text starts or the stream has ended."""

    codes: np.ndarray
    before: np.ndarray
    going_on: np.ndarray
    real: np.ndarray


class Streams:
    """Texts laid end to end in ``count`` streams of similar length, cut into windows."""

    def __init__(self, texts: list[np.ndarray], count: int, steps: int):
        lengths = np.array([len(t) for t in texts])
        loads = [(0, s, []) for s in range(min(count, len(texts)))]
        for i in np.argsort(-lengths, kind="stable").tolist():
            load, stream, held = loads[0]
            held.append(i)
            heapq.heapreplace(loads, (load + int(lengths[i]), stream, held))
        loads.sort(key=lambda x: (-x[0], x[1]))
        self.steps = steps
        self.order = [i for _, _, held in loads for i in held]
        self.lengths = np.array([load for load, _, _ in loads])
        self.starts = np.cumsum(lengths[self.order]) - lengths[self.order]
        codes = np.concatenate([texts[i] for i in self.order])
        first = np.zeros(len(codes), bool)
        first[self.starts] = True
        self.real = np.arange(self.lengths[0]) < self.lengths[:, None]
        self.codes = np.full(self.real.shape, END, np.int32)
        self.codes[self.real] = codes
        self.first = np.zeros(self.real.shape, bool)
        self.first[self.real] = first

    def windows(self) -> Iterator[Window]:
        for at in range(0, self.codes.shape[1], self.steps):
            live = int((self.lengths > at).sum())
            now = slice(at, at + self.steps)
            codes, first = self.codes[:live, now].T, self.first[:live, now].T
            before = np.empty_like(codes)
            before[1:] = codes[:-1]
            before[0] = self.codes[:live, at - 1] if at else END
            before[first] = END
            yield Window(codes, before, (~first).astype(np.float32), self.real[:live, now].T)

    def per_text(self, values: list[np.ndarray]) -> np.ndarray:
        """Sums of the windows' values over each text, in the order the texts were given."""
        table = np.zeros(self.real.shape)
        for i, part in enumerate(values):
            table[:part.shape[1], i * self.steps:i * self.steps + len(part)] = part.T
        out = np.zeros(len(self.order))
        out[self.order] = np.add.reduceat(table[self.real], self.starts)
        return out


class Network:
    def __init__(self, weights: np.ndarray, shape: Shape):
        self.shape = shape
        self.flat = weights.astype(np.float32)
        self.w = split_weights(self.flat, shape)
        self.mean, self.square, self.updates = np.zeros_like(self.flat), np.zeros_like(self.flat), 0

    def run(self, window: Window, state: np.ndarray) -> tuple[np.ndarray, tuple]:
        """States (time, part, stream) after each step, and what the way back needs."""
        h = self.shape.hidden
        gates, inputs = np.ascontiguousarray(self.w["gates"].T), _turned(self.w["inputs"][window.before])
        steps, streams = window.codes.shape
        old, new = np.empty((steps, h, streams), np.float32), np.empty((steps, h, streams), np.float32)
        mixed, open_, fresh = np.empty_like(inputs), np.empty((steps, 2 * h, streams), np.float32), np.empty_like(old)
        for t in range(steps):
            state = np.multiply(state, window.going_on[t], out=old[t])
            m = np.matmul(gates, state, out=mixed[t])
            o = np.add(inputs[t, :2 * h], m[:2 * h], out=open_[t])
            np.negative(o, out=o)
            np.exp(o, out=o)
            o += 1
            np.reciprocal(o, out=o)
            n = np.multiply(o[h:], m[2 * h:], out=fresh[t])
            n += inputs[t, 2 * h:]
            np.tanh(n, out=n)
            s = np.subtract(state, n, out=new[t])
            s *= o[:h]
            s += n
            state = s
        return new, (old, mixed, open_, fresh)

    def predict(self, window: Window, states: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray | None, dict]:
        """Log-probability of every code; with ``learn``, also the slopes of their sum."""
        size, words = self.shape.class_size, self.shape.words
        real = window.real.ravel()
        codes, h = window.codes.ravel(), self.shape.hidden
        x = np.ones((len(codes), h + 1), np.float32)  # the last column meets the bias
        x[:, :h] = states.transpose(0, 2, 1).reshape(-1, h)
        kind = np.where(codes < words, codes // size, codes - words + words // size)
        found, share = _log_softmax(x @ np.vstack([self.w["to_class"], self.w["class_bias"]]), kind, learn)
        slopes: dict[str, np.ndarray] = {}
        back = None
        if learn:
            if not real.all():
                share[~real] = 0
            back = share @ self.w["to_class"].T
            both = x.T @ share
            slopes = {"to_class": both[:h], "class_bias": both[h],
                      "to_word": np.zeros_like(self.w["to_word"]), "word_bias": np.zeros_like(self.w["word_bias"])}
        rows = np.flatnonzero((codes < words) & real)
        rows = rows[np.argsort(kind[rows], kind="stable")]
        edges = np.searchsorted(kind[rows], np.arange(words // size + 1))
        for c, (i, j) in enumerate(zip(edges[:-1], edges[1:])):
            if i == j:
                continue
            at = rows[i:j]
            mine, place = x[at], codes[at] % size
            log, share = _log_softmax(mine @ np.vstack([self.w["to_word"][c], self.w["word_bias"][c]]), place, learn)
            found[at] += log
            if learn:
                back[at] += share @ self.w["to_word"][c].T
                both = mine.T @ share
                slopes["to_word"][c], slopes["word_bias"][c] = both[:h], both[h]
        return (found * real).reshape(window.codes.shape), back, slopes

    def score(self, texts: list[np.ndarray], streams: int = STREAMS, steps: int = 32) -> np.ndarray:
        """Natural log-probability of each text of codes."""
        laid = Streams(texts, streams, steps)
        state, found = np.zeros((self.shape.hidden, len(laid.lengths)), np.float32), []
        for window in laid.windows():
            states, _ = self.run(window, state[:, :window.codes.shape[1]])
            found.append(self.predict(window, states, learn=False)[0])
            state = states[-1]
        return laid.per_text(found)

    def learn(self, texts: list[np.ndarray], steps: int = 32) -> int:
        """Adjust the weights along all texts, window by window. Returns the number of codes."""
        total = sum(map(len, texts))
        laid = Streams(texts, int(np.clip(total // (steps * LEAST_UPDATES), 16, STREAMS)), steps)
        state = np.zeros((self.shape.hidden, len(laid.lengths)), np.float32)
        for window in laid.windows():
            states, kept = self.run(window, state[:, :window.codes.shape[1]])
            _, back, slopes = self.predict(window, states, learn=True)
            slopes |= self._back_through_time(window, kept, _turned(back.reshape(*window.codes.shape, -1)))
            self._update(np.concatenate([slopes[n].ravel() for n in self.w]),
                         int(window.real.sum()), steps * len(laid.lengths))
            state = states[-1].copy()
        return total

    def _back_through_time(self, window: Window, kept: tuple, back: np.ndarray) -> dict[str, np.ndarray]:
        old, mixed, open_, fresh = kept
        h = self.shape.hidden
        slope = np.empty_like(mixed)
        flat = open_ * (1 - open_)
        bend = 1 - fresh * fresh
        inner = np.empty_like(fresh)
        later = np.zeros_like(old[0])
        for t in range(len(old) - 1, -1, -1):
            d = back[t]
            d += later
            keep, reset = open_[t, :h], open_[t, h:]
            s = slope[t]
            np.multiply(d, old[t] - fresh[t], out=s[:h])
            later = d * keep
            d -= later
            n = np.multiply(d, bend[t], out=inner[t])
            np.multiply(n, mixed[t, 2 * h:], out=s[h:2 * h])
            np.multiply(n, reset, out=s[2 * h:])
            s[:2 * h] *= flat[t]
            later += self.w["gates"] @ s
            later *= window.going_on[t]
        gates = np.matmul(old, slope.transpose(0, 2, 1)).sum(0)
        slope[:, 2 * h:] = inner
        codes = window.before.ravel()
        order = np.argsort(codes, kind="stable")
        numbers, starts = np.unique(codes[order], return_index=True)
        inputs = np.zeros_like(self.w["inputs"])
        inputs[numbers] = np.add.reduceat(_turned(slope).reshape(-1, 3 * h)[order], starts)
        return {"gates": gates, "inputs": inputs}

    def _update(self, slope: np.ndarray, codes: int, most: int) -> None:
        """One step of Adam up the slope of the mean log-probability. Windows where only a few
        long texts go on move the weights by their share of codes."""
        slope /= max(codes, 1)
        slope *= min(1.0, STEEPEST / (float(np.sqrt(slope @ slope)) + 1e-9))
        self.updates += 1
        self.mean += 0.1 * (slope - self.mean)
        self.square += 0.01 * (slope * slope - self.square)
        rate = RATE * np.sqrt(1 - 0.99 ** self.updates) / (1 - 0.9 ** self.updates) * codes / most
        self.flat += rate * self.mean / (np.sqrt(self.square) + LEAST_SLOPE)


def _turned(x: np.ndarray) -> np.ndarray:
    """A copy with the last two axes exchanged."""
    return np.ascontiguousarray(x.transpose(0, 2, 1))


def _log_softmax(logits: np.ndarray, chosen: np.ndarray, learn: bool) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of the chosen column of each row; with ``learn``, also its slopes by column."""
    np.minimum(logits, HIGHEST, out=logits)
    rows = np.arange(len(chosen))
    picked = logits[rows, chosen]
    np.exp(logits, out=logits)
    total = logits @ np.ones(logits.shape[1], np.float32)  # faster than a sum along short rows
    if learn:
        logits *= (-1 / total)[:, None]
        logits[rows, chosen] += 1
    return picked - np.log(total), logits
