"""Toxicity by a support vector machine with a subsequence string kernel.

Two words are alike when they share three-letter subsequences. Letters of a subsequence
may lie apart, up to a span of five, and each further position counts less, so an insult
with a character put in or left out stays close to the insult. Words are compared with a
bounded set of landmarks only (the Nyström method): words and beginnings of words that toxic
training texts have much more often than others. A word counts by whichever of its beginnings
is closest, so an insult is known by its stem, whatever its ending. The machine judges sentences, and a document is as toxic
as its worst sentence.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.llm.common import col, without
from nestlake.llm.language import held_out
from nestlake.sources.tables import read_table

TRAINING_TEXTS = 6_000
LANDMARKS = 64
LONGEST_TEXT = 50_000
LEAST_SHARE = 0.02
LEAST_RATIO = 10
TABLE_WORDS = 400_000
HEADS = (6, 8)
DECAY = 0.7
LEAST_LIKENESS = 0.4
PLACES = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4))
_CODES = 1 << 21
_BLOCK = 1 << 13
_GAPPED = re.compile(r"(?<!\S)\w(?: \w(?!\S)){2,}")


def letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter classes of lower-case words and the word of each letter; punctuation is left out."""
    points = np.frombuffer(" ".join(words).encode("utf-32-le"), np.uint32)
    ascii_letter = (points >= 97) & (points <= 122)
    digit = (points >= 48) & (points <= 57)
    kind = np.where(ascii_letter, points - 96, np.where(digit, points - 20, 38 + points % 90)).astype(np.int32)
    solid = ascii_letter | digit | (points >= 192)
    return kind[solid], np.cumsum(points == 32)[solid]


def heads(word: str) -> list[str]:
    """The word and its beginnings."""
    return [word, *(word[:n] for n in HEADS if n < len(word))]


def subsequences(kind: np.ndarray, word: np.ndarray):
    """Codes, words and weights of the subsequences of three letters, one span pattern at a time."""
    for middle, last in PLACES:
        n = len(kind) - last
        if n > 0:
            inside = word[:n] == word[last:]
            codes = (kind[:n] << 14 | kind[middle:n + middle] << 7 | kind[last:])[inside]
            yield codes, word[:n][inside], DECAY ** (last - 2)


class ToxicityMachine:
    """Landmark words and a linear machine over likeness to them."""

    def __init__(self, landmarks: list[str]):
        self.landmarks = landmarks
        kind, word = letters(landmarks)
        count = len(landmarks)
        self.table: dict[str, int] = {}
        self.near = np.zeros((0, count), np.float32)
        found: dict[int, np.ndarray] = {}
        for codes, words, weight in subsequences(kind, word):
            for c, w in zip(codes, words):
                found.setdefault(int(c), np.zeros(count))[w] += weight
        self.row_of = np.zeros(_CODES, np.int32)
        self.parts = np.zeros((len(found) + 1, count), np.float32)
        for row, (code, values) in enumerate(found.items(), 1):
            self.row_of[code], self.parts[row] = row, values
        self.parts /= np.maximum(np.sqrt((self.parts ** 2).sum(0)), 1e-9)
        self.most = self.parts.max(1, initial=0)
        self.whiten = np.eye(count)
        self.weights, self.bias, self.scale, self.shift = np.zeros(count), -1.0, 1.0, 0.0
        if count:
            alike = np.zeros((count, count))
            words, values = self.likeness(landmarks)
            alike[words] = values
            roots, axes = np.linalg.eigh((alike + alike.T) / 2 + 0.05 * np.eye(count))
            self.whiten = axes / np.sqrt(np.maximum(roots, 0.05)) @ axes.T

    def likeness(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words that are like a landmark, and their likeness to each.

        A bound on the likeness is added up first, so the few words near a landmark are the
        only ones compared with all of them.
        """
        kind, word = letters(words)
        bound, norm, hits = np.zeros(len(words)), np.full(len(words), 1e-9), []
        for codes, owner, weight in subsequences(kind, word):
            rows = self.row_of[codes]
            hit = rows > 0
            hits.append((rows[hit], owner[hit], np.full(hit.sum(), weight, np.float32)))
            bound += np.bincount(owner[hit], self.most[rows[hit]] * weight, len(words))
            norm += np.bincount(owner, minlength=len(words)) * weight ** 2
        near = bound >= LEAST_LIKENESS * np.sqrt(norm)
        if not near.any():
            return np.zeros(0, np.int64), np.zeros((0, len(self.landmarks)))
        rows, owner, weight = (np.concatenate(x) for x in zip(*hits))
        mine = np.flatnonzero(near[owner])
        mine = mine[np.argsort(owner[mine], kind="stable")]
        words_near, starts = np.unique(owner[mine], return_index=True)
        values = np.add.reduceat(self.parts[rows[mine]] * weight[mine, None], starts, axis=0)
        values /= np.sqrt(norm[words_near])[:, None]
        values = np.where(values >= LEAST_LIKENESS, np.minimum(values, 1), 0) ** 2
        alike = values.any(1)
        return words_near[alike], values[alike]

    def closest(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``likeness``, with each word taken by its closest beginning."""
        parts = [heads(w) for w in words]
        owner = np.repeat(np.arange(len(words)), [len(p) for p in parts])
        found, values = self.likeness([h for p in parts for h in p])
        near, starts = np.unique(owner[found], return_index=True)
        return near, np.maximum.reduceat(values, starts, axis=0) if len(near) else values

    def _learn(self, words: set[str]) -> None:
        """Put new words into the table: whether one ends a sentence, is a single letter, and
        its row of likeness, if any. The table starts afresh when it is full."""
        if len(self.table) > TABLE_WORDS:
            self.table, self.near = {}, self.near[:0]
        new = [w for w in words if w not in self.table]
        for at in range(0, len(new), _BLOCK):
            block = new[at:at + _BLOCK]
            row = np.zeros(len(block), np.int64)
            found, values = self.closest(block)
            row[found] = np.arange(1, len(found) + 1) + len(self.near)
            self.near = np.concatenate([self.near, values.astype(np.float32)])
            for w, r in zip(block, row.tolist()):
                self.table[w] = r << 2 | (len(w) == 1 and w.isalnum()) << 1 | (w[-1] in ".!?")

    def _codes(self, text: str) -> np.ndarray:
        words = text.lower().replace("\n", " . ").split()
        try:
            codes = np.fromiter(map(self.table.__getitem__, words), np.int64, len(words))
        except KeyError:
            self._learn(set(words))
            codes = np.fromiter(map(self.table.__getitem__, words), np.int64, len(words))
        single = codes & 2 > 0
        if (single[:-2] & single[1:-1] & single[2:]).any():
            closed = _GAPPED.sub(lambda m: m[0].replace(" ", ""), " ".join(words))
            return self._codes(closed)
        return codes

    def sentences(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Features of every sentence with a word near a landmark, and the number of its text.

        A sentence is as close to a landmark as its closest word.
        """
        owners, features = [np.zeros(0, np.int64)], [np.zeros((0, len(self.landmarks)))]
        for number, text in enumerate(texts):
            codes = self._codes(text)
            hits = np.flatnonzero(codes >> 2)
            if len(hits):
                sentence = np.cumsum(codes & 1)[hits] - (codes[hits] & 1)
                starts = np.flatnonzero(np.diff(sentence, prepend=-1))
                features.append(np.maximum.reduceat(self.near[(codes[hits] >> 2) - 1], starts, axis=0) @ self.whiten)
                owners.append(np.full(len(starts), number))
        return np.concatenate(owners), np.concatenate(features)

    def _worst(self, owners: np.ndarray, features: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Features and margin of the worst sentence of each text."""
        margins = features @ self.weights + self.bias
        order = np.lexsort((-margins, owners))
        texts, first = np.unique(owners[order], return_index=True)
        best, top = np.zeros((count, features.shape[1])), np.full(count, self.bias)
        best[texts], top[texts] = features[order[first]], margins[order[first]]
        return best, top

    def fit(self, texts: list[str], toxic: np.ndarray, usual: float, rounds: int = 4) -> ToxicityMachine:
        """Alternate between picking each text's worst sentence and fitting the machine to those.

        ``usual`` is the share of toxic texts outside the sample, which the probabilities respect.
        """
        owners, features = self.sentences(texts)
        sign = np.where(toxic, 1.0, -1.0)
        share = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1))
        self.weights = np.ones(len(self.landmarks))
        for _ in range(rounds):
            best, _ = self._worst(owners, features, len(texts))
            w, b = np.zeros_like(self.weights), 0.0
            for step in range(1, 801):
                active = (sign * (best @ w + b) < 1) * share * sign
                w += (best.T @ active - 1e-4 * w) * 20 / step ** 0.5
                b += active.sum() * 2 / step ** 0.5
            self.weights, self.bias = w, b
        _, margin = self._worst(owners, features, len(texts))
        share *= np.where(toxic, 2 * usual, 2 - 2 * usual)
        for _ in range(4000):
            error = (toxic - 1 / (1 + np.exp(-np.clip(self.scale * margin + self.shift, -30, 30)))) * share
            self.scale, self.shift = self.scale + (error * margin).sum(), self.shift + error.sum()
        return self

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic."""
        if not self.landmarks:
            return np.zeros(len(texts))
        _, margin = self._worst(*self.sentences(texts), len(texts))
        return 1 / (1 + np.exp(-np.clip(self.scale * margin + self.shift, -30, 30)))


def choose_landmarks(texts: list[str], toxic: np.ndarray, count: int = LANDMARKS) -> list[str]:
    """Words, or beginnings of words, that many toxic texts have and few others.

    Each step takes the one that best tells apart the toxic texts without a landmark so far.
    """
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    bad_texts = []
    for text, bad in zip(texts, toxic):
        words = ("".join(filter(str.isalnum, w)) for w in set(text.lower().split()))
        stems = {h for w in words for n in range(4, 9) for h in (w[:n], w) if len(h) >= 4}
        seen[bool(bad)].update(stems)
        if bad:
            bad_texts.append(stems)
    n_bad, n_good = max(len(bad_texts), 1), max(len(texts) - len(bad_texts), 1)
    worth = {}
    for stem, times in seen[1].items():
        ratio = (times / n_bad) / ((seen[0][stem] + 0.5) / n_good)
        if times >= max(2, LEAST_SHARE * n_bad) and ratio > LEAST_RATIO:
            worth[stem] = np.log(ratio)
    chosen: list[str] = []
    open_texts = [stems & worth.keys() for stems in bad_texts]
    while len(chosen) < count and any(open_texts):
        times = Counter(h for stems in open_texts for h in stems)
        best = max(times, key=lambda h: (times[h] * worth[h], len(h), h))
        chosen.append(best)
        open_texts = [stems for stems in open_texts if best not in stems]
    return chosen


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_texts: int = TRAINING_TEXTS) -> ToxicityMachine:
    """Fit a machine on at most ``max_texts`` labelled texts, half of them toxic if there are enough.

    The texts are picked by a hash of their id, and only those reach the driver. Texts of more
    than ``LONGEST_TEXT`` letters are not learned from, and of rows that repeat an id one is.
    """
    known = labels.where(col(label_col).isNotNull()).select(col(id_col).alias("_id"), (col(label_col) == 1).alias("_toxic"))
    usual = known.agg(F.avg(F.col("_toxic").cast("int"))).first()[0]
    parts = [known.where(F.col("_toxic") == kind).orderBy(F.xxhash64("_id"), "_id").limit(max_texts // 2) for kind in (True, False)]
    picked = F.broadcast(parts[0].union(parts[1]))
    texts = docs.select(col(id_col).alias("_id"), F.coalesce(col(text_col), F.lit("")).alias("_text"))
    rows = texts.where(F.length("_text") <= LONGEST_TEXT).join(picked, "_id").groupBy("_id").agg(
        F.min("_text"), F.min("_toxic")).drop("_id").collect()
    texts, toxic = [r[0] for r in rows], np.array([r[1] for r in rows], bool)
    machine = ToxicityMachine(choose_landmarks(texts, toxic) if toxic.any() else [])
    return machine.fit(texts, toxic, usual) if machine.landmarks else machine


def rate_toxicity(docs: DataFrame, machine: ToxicityMachine, text_col: str = "text") -> DataFrame:
    """The documents without their text, plus ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Null and empty texts score as a text without any word near a landmark. Rows are judged
    one by one, so repeated rows agree. Other columns stay, except ones with the names of
    the results. A machine trained without toxic texts scores 0.
    """
    @F.pandas_udf("double")
    def rate(texts: pd.Series) -> pd.Series:
        return pd.Series(machine.score([t or "" for t in texts]))

    added = (text_col, "score", "predicted")
    rated = docs.select(*without(docs, *added), rate(col(text_col)).alias("score"))
    return rated.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    out = held_out("doc_id", 5, 0)
    machine = train(docs, read_table(spark, folder, "labels").where(~out))
    return rate_toxicity(docs.select("doc_id", "text", F.coalesce(out, F.lit(False)).alias("held_out")), machine)
