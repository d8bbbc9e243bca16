"""Log-probability of whole texts under a language model learned from the corpus itself.

Word counts cover the whole corpus. The most frequent words are codes of their own, and the
others fall into classes by their last letters. A recurrent network learns to predict codes:
every task trains on its own documents, and the weights are then averaged. Within a class of
rare words a word has its share of the counts, so every word has a probability, also one
never seen.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestlake.llm.common import col, staged, without
from nestlake.llm.recurrent import Network, Shape, first_weights
from nestlake.sources.tables import read_table

SHAPE = Shape()
SMOOTHING = 0.1
# Words with at least this share of all words are looked up from a table in every task. No
# corpus has more of them than this number, and longer words than LONGEST never are.
COMMON_WORDS = 1 << 20
LONGEST = 64
LETTERS_AT_ONCE = 32_000_000
# The share of documents that the first round of training takes; the second takes the rest.
FIRST_ROUND = 32
FEW_NETWORKS = 64
RESULTS = ("held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
_SCORED = "n_tokens long, n_known long, base double, model double, rare array<string>"
END = b""  # stands for the end of a text; no word is empty


def words_of(text: str) -> list[bytes]:
    """Runs without ASCII white space, A-Z in lower case, and the end of the text."""
    words = text.encode().lower().split()
    words.append(END)
    return words


@lru_cache(maxsize=1 << 16)
def rare_class(ending: bytes) -> int:
    """The class of the rare words with these last two bytes."""
    return zlib.crc32(ending) % SHAPE.rare_classes


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Neighbouring texts of about ``LETTERS_AT_ONCE`` together, or one longer text."""
    held, size, first = [], 0, 0
    for i, text in enumerate(texts):
        text = text.as_py()
        if held and size + len(text) > LETTERS_AT_ONCE:
            yield first, held
            held, size, first = [], 0, i
        held.append(text)
        size += len(text)
    if held:
        yield first, held


def count_words(rows: DataFrame) -> DataFrame:
    """``word``, its count ``n`` in all texts and its count ``learned`` in those not held out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held_out = batch.column("held_out").to_pylist()
            for first, texts in _slices(batch.column("text")):
                for side in (False, True):
                    found: Counter = Counter()
                    for text, out in zip(texts, held_out[first:]):
                        if out == side:
                            found.update(words_of(text))
                    yield pa.RecordBatch.from_pydict({
                        "word": pa.array(list(found), pa.binary()).cast(pa.string()),
                        "n": pa.array(list(found.values()), pa.int64()),
                        "learned": pa.array([0 if side else n for n in found.values()], pa.int64())})

    parts = rows.select("text", "held_out").mapInArrow(count, "word string, n long, learned long")
    # A task sends each word about once, so counts are added up behind the exchange only.
    return parts.repartition("word").groupBy("word").agg(F.sum("n").alias("n"), F.sum("learned").alias("learned"))


@dataclass(frozen=True)
class Corpus:
    """What the tasks know of the corpus: the common words in order, the first of which are
    the network's own codes, their counts, and the totals."""

    words: tuple[bytes, ...]
    learned: tuple[int, ...]
    rare_mass: tuple[float, ...]
    total: int
    distinct: int

    def __hash__(self) -> int:
        return hash((self.total, self.distinct, len(self.words), self.rare_mass))


def read_corpus(counts: DataFrame) -> Corpus:
    """The totals and the common words; no more than ``COMMON_WORDS`` words reach the driver."""
    known = F.col("learned") > 0
    total, learned, distinct = counts.agg(F.sum("n"), F.sum("learned"), F.count_if(known)).first()
    short = counts.where(F.octet_length("word") <= LONGEST)
    by_count = (F.col("word") != "", -F.col("learned"), "word")  # the end of a text comes first
    top = [tuple(r) for r in short.select("word", "learned").orderBy(*by_count).limit(SHAPE.words).collect()]
    common = short.where((F.col("n") * COMMON_WORDS >= (total or 0)) & ~F.col("word").isin([w for w, _ in top]))
    listed = top + sorted(tuple(r) for r in common.select("word", "learned").collect())
    tail = F.crc32(F.substring(F.col("word").cast("binary"), -2, 2)) % SHAPE.rare_classes
    mass = [SMOOTHING] * SHAPE.rare_classes  # one word never seen in each class
    rare = counts.where(known & ~F.col("word").isin([w for w, _ in top]))
    for c, n in rare.groupBy(tail.alias("c")).agg(F.sum(F.col("learned") + SMOOTHING)).collect():
        mass[c] += n
    return Corpus(tuple(w.encode() for w, _ in listed), tuple(n for _, n in listed), tuple(mass), learned or 0, distinct)


class Codes(dict):
    """From a word to its place among the common words, or behind them by the class of rare words."""

    def __init__(self, corpus: Corpus):
        super().__init__((w, i) for i, w in enumerate(corpus.words))
        own = min(SHAPE.words, len(corpus.words))
        classes = [rare_class(w[-2:]) for w in corpus.words[own:]]
        self.code = np.array([*range(own), *(SHAPE.words + c for c in classes),
                              *range(SHAPE.words, SHAPE.words + SHAPE.rare_classes)], np.int32)
        counts = np.array(corpus.learned, float)
        self.known = np.concatenate([counts > 0, np.zeros(SHAPE.rare_classes, bool)])
        self.log_count = np.concatenate([np.log10(counts + SMOOTHING), np.zeros(SHAPE.rare_classes)])
        # What the model adds to the network's prediction: a rare word's share of its class.
        self.log_share = np.where(self.code < SHAPE.words, 0.0, self.log_count
                                  - np.log10(corpus.rare_mass)[np.maximum(self.code - SHAPE.words, 0)])

    def __missing__(self, word: bytes) -> int:
        return len(self) + rare_class(word[-2:])

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


@lru_cache(maxsize=1)
def _codes(corpus: Corpus) -> Codes:
    return Codes(corpus)


def untrained(corpus: Corpus) -> np.ndarray:
    counts = np.full(SHAPE.words + SHAPE.rare_classes, SMOOTHING)
    own = np.array(corpus.learned[:SHAPE.words], float)
    counts[:len(own)] += own
    counts[SHAPE.words:] = corpus.rare_mass
    return first_weights(counts, SHAPE)


def average(parts: Iterable[tuple[int, bytes]]) -> tuple[int, np.ndarray | None]:
    """Mean of the weights, by the number of words each network has seen."""
    seen, total = 0, None
    for n, weights in parts:
        mine = np.frombuffer(weights, np.float32) * float(n)
        seen, total = seen + n, mine if total is None else total + mine
    return seen, None if total is None else (total / seen).astype(np.float32)


def train_round(rows: DataFrame, corpus: Corpus, weights: np.ndarray) -> np.ndarray:
    """Train a copy of the network on each task's texts and average the copies.

    The tasks write their weights to shared storage. Averages of them are averaged again until
    a few are left for the driver.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, network, seen = _codes(corpus), Network(weights, SHAPE), 0
        for batch in batches:
            for _, texts in _slices(batch.column("text")):
                seen += network.learn([codes.code[codes.of(words_of(t))] for t in texts])
        if seen:
            yield _weights_row(seen, network.flat)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, mean = average((n.as_py(), w.as_py()) for b in batches for n, w in zip(*b.columns))
        if seen:
            yield _weights_row(seen, mean)

    found = staged(rows.select("text").mapInArrow(learn, "seen long, weights binary"), "networks")
    while (networks := found.count()) > FEW_NETWORKS:
        found = staged(found.repartition(networks // FEW_NETWORKS).mapInArrow(merge, found.schema), "networks")
    seen, mean = average(tuple(r) for r in found.collect())
    return mean if seen else weights


def _weights_row(seen: int, weights: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"seen": pa.array([seen], pa.int64()), "weights": pa.array([weights.tobytes()])})


def _score_texts(texts: list[str], codes: Codes, network: Network) -> list[pa.Array]:
    """The columns of ``_SCORED``, logarithms to base 10. ``rare`` words are still to be counted."""
    places, rare = [], []
    for text in texts:
        words = words_of(text)
        places.append(codes.of(words))
        rare.append([words[i] for i in np.flatnonzero(places[-1] >= len(codes)).tolist()])
    lengths = np.array([len(p) for p in places])
    starts, flat = np.cumsum(lengths) - lengths, np.concatenate(places)
    known, base, share = (np.add.reduceat(x[flat].astype(float), starts)
                          for x in (codes.known, codes.log_count, codes.log_share))
    found = network.score([codes.code[p] for p in places]) / math.log(10) + share
    words = pa.array([w for held in rare for w in held], pa.binary()).cast(pa.string())
    edges = np.concatenate([[0], np.cumsum([len(held) for held in rare])])
    return [pa.array(lengths, pa.int64()), pa.array(known.astype(np.int64)), pa.array(base), pa.array(found),
            pa.ListArray.from_arrays(pa.array(edges, pa.int32()), words)]


def score_documents(docs: DataFrame, held_out: Column, text_col: str = "text") -> DataFrame:
    """The documents with the log-probability of their text, learned from those not ``held_out``.

    ``n_tokens`` counts the words and the end of the text, ``n_known`` those among them that the
    learned documents have, and ``train_tokens`` all that were learned. ``base_score`` is the
    probability by word counts alone, ``score`` that of the model, both as logarithms to base
    10. A null or empty text is just its end. Rows without a truth value in ``held_out`` are
    learned. Repeated rows count each time. A text is held whole by one task, which takes about
    100 bytes for each of its words. Other columns stay, except the text and ones with the name
    of a result; an empty table gives an empty result.
    """
    out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    others = F.struct(*without(docs, text_col, *RESULTS))
    rows = docs.select(others.alias("row"), out, F.coalesce(col(text_col), F.lit("")).alias("text"))
    counts = staged(count_words(rows), "word-counts")
    corpus = read_corpus(counts)
    weights = untrained(corpus)
    first = F.pmod(F.xxhash64("text"), F.lit(FIRST_ROUND)) == 0
    for part in (first, ~first):
        weights = train_round(rows.where(~F.col("held_out") & part), corpus, weights)

    added = StructType.fromDDL(_SCORED)
    schema = StructType([*rows.schema.fields[:2], *added.fields])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, network = _codes(corpus), Network(weights, SHAPE)
        for batch in batches:
            for first, texts in _slices(batch.columns[2]):
                kept = [c.slice(first, len(texts)) for c in batch.columns[:2]]
                yield pa.RecordBatch.from_arrays([*kept, *_score_texts(texts, codes, network)], names=schema.names)

    scored = staged(rows.mapInArrow(score, schema).withColumn("nr", F.monotonically_increasing_id()), "scored")
    # A word that no table holds starts out as one never seen; those that were learned make up the difference.
    learned = counts.where("learned > 0").select("word", (F.log10(F.col("learned") + SMOOTHING)
                                                          - math.log10(SMOOTHING)).alias("more"))
    found = scored.select("nr", F.explode("rare").alias("word")).join(learned, "word").groupBy("nr").agg(
        F.count(F.lit(1)).alias("n"), F.sum("more").alias("more"))
    more = F.coalesce("more", F.lit(0.0)) + F.size("rare") * math.log10(SMOOTHING)
    every = math.log10(corpus.total + SMOOTHING * (corpus.distinct + 1))
    return scored.join(found, "nr", "left").select(
        "row.*", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("n", F.lit(0))).alias("n_known"),
        F.lit(corpus.total).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * every).alias("base_score"), (F.col("model") + more).alias("score"))


def run_text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Base and model score of every document; a tenth of the ids is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_documents(read_table(spark, folder, "documents").select("doc_id", "text"), held_out).select(
        "doc_id", *RESULTS)
