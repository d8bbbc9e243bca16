"""Language identification by a convolutional network over bytes.

Filters of several widths slide over a window of embedded bytes. Each filter's largest
response goes into a softmax over the languages. The network is trained here in numpy, on
windows of labelled texts. A text of any length is cut into windows of fixed length, and
their probabilities are averaged by the bytes they hold.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestlake.llm.common import carrying, col, without
from nestlake.sources.tables import read_table

WINDOW = 192
WIDTHS = (2, 3, 4)
FILTERS = 16
DIMENSIONS = 8
TRAINING_TEXTS = 6_000
DRAW_BUCKETS = 64
EPOCHS = 6
UNKNOWN = "und"
_BATCH = 256


def windows(data: bytes) -> np.ndarray:
    """A text's bytes in rows of ``WINDOW``, the last one padded with zeros."""
    rows = max(1, -(-len(data) // WINDOW))
    out = np.zeros(rows * WINDOW, np.uint8)
    out[:len(data)] = np.frombuffer(data, np.uint8)
    return out.reshape(rows, WINDOW)


class ByteNetwork:
    """Byte embedding, filters of several widths, max pooling and softmax."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.weights = {"bytes": rng.normal(0, 0.5, (256, DIMENSIONS)), "bias": np.zeros(len(languages)),
                        "out": rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages)))}
        for w in WIDTHS:
            self.weights[f"filter{w}"] = rng.normal(0, (w * DIMENSIONS) ** -0.5, (w * DIMENSIONS, FILTERS))
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _spans(self, embedded: np.ndarray, width: int) -> np.ndarray:
        rows, length, size = embedded.shape
        shape = (rows, length - width + 1, width * size)
        return np.lib.stride_tricks.as_strided(embedded, shape, embedded.strides[:2] + embedded.strides[2:])

    def _forward(self, batch: np.ndarray):
        embedded = np.ascontiguousarray(self.weights["bytes"][batch])
        pooled, peaks = [], []
        for w in WIDTHS:
            response = self._spans(embedded, w) @ self.weights[f"filter{w}"]
            peaks.append(response.argmax(1))
            pooled.append(np.take_along_axis(response, peaks[-1][:, None], 1)[:, 0])
        hidden = np.maximum(np.concatenate(pooled, 1), 0)
        logits = hidden @ self.weights["out"] + self.weights["bias"]
        chances = np.exp(logits - logits.max(1, keepdims=True))
        return embedded, peaks, hidden, chances / chances.sum(1, keepdims=True)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        return np.concatenate([self._forward(rows[i:i + _BATCH])[3] for i in range(0, len(rows), _BATCH)])

    def _gradients(self, batch: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        embedded, peaks, hidden, chances = self._forward(batch)
        error = chances
        error[np.arange(len(batch)), labels] -= 1
        error /= len(batch)
        grads = {"out": hidden.T @ error, "bias": error.sum(0), "bytes": np.zeros_like(self.weights["bytes"])}
        back = (error @ self.weights["out"].T) * (hidden > 0)
        rows = np.arange(len(batch))[:, None]
        for i, w in enumerate(WIDTHS):
            into = back[:, i * FILTERS:(i + 1) * FILTERS]
            seen = self._spans(embedded, w)[rows, peaks[i]]
            grads[f"filter{w}"] = np.einsum("bfs,bf->sf", seen, into)
            to_bytes = (into[:, :, None] * self.weights[f"filter{w}"].T).reshape(len(batch), FILTERS, w, DIMENSIONS)
            for j in range(w):
                np.add.at(grads["bytes"], batch[rows, peaks[i] + j], to_bytes[:, :, j])
        return grads

    def fit(self, rows: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, rate: float = 0.01) -> ByteNetwork:
        """Adam steps over shuffled batches."""
        rng = np.random.default_rng(1)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(rows))
            for at in range(0, len(rows), 64):
                pick, step = order[at:at + 64], step + 1
                for k, g in self._gradients(rows[pick], labels[pick]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    scale = np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6
                    self.weights[k] -= (rate * (mean[k] / (1 - 0.9 ** step)) / scale).astype(np.float32)
        return self


def identify(texts: list[str | None], network: ByteNetwork) -> list[tuple[str, float]]:
    """Language and its probability for each text; ``und`` and 0 without a letter."""
    found: list[tuple[str, float]] = []
    for text in texts:
        if not network.languages or not text or not any(map(str.isalpha, text)):
            found.append((UNKNOWN, 0.0))
            continue
        rows = windows(text.encode())
        chances = np.average(network.predict(rows), axis=0, weights=(rows > 0).sum(1) + 1e-9)
        best = int(chances.argmax())
        found.append((network.languages[best], float(min(1.0, chances[best]))))
    return found


def training_sample(docs: DataFrame, text_col: str, label_col: str, max_texts: int) -> DataFrame:
    """At most ``max_texts`` different texts, as many of each label as it has or as fit.

    Each row holds the ``label`` and a ``part`` of a text, from a place anywhere in it that the
    text's hash gives. The texts of a
    label are dealt into buckets by hash, and the buckets of all labels take turns. Only the
    first few of a bucket can get a turn, so each task drops the others before the exchange.
    """
    text = col(text_col)
    places = F.greatest(F.length(text) - WINDOW, F.lit(0)) + 1
    part = F.substring(text, (F.pmod(F.xxhash64(text, F.lit("place")), places) + 1).cast("int"), F.lit(WINDOW))
    texts = docs.where(col(label_col).isNotNull() & (F.length(text) > 0)).select(
        part.alias("part"), col(label_col).alias("label"), F.xxhash64(text).alias("draw")).distinct()
    texts = texts.withColumn("bucket", F.pmod("draw", F.lit(DRAW_BUCKETS)))
    turn = F.row_number().over(Window.partitionBy("label", "bucket").orderBy("draw"))
    turns = 2 * -(-max_texts // DRAW_BUCKETS) + DRAW_BUCKETS
    return texts.withColumn("turn", turn).where(F.col("turn") <= turns).orderBy(
        "turn", "bucket", "label", "draw").limit(max_texts).select("part", "label")


def train(docs: DataFrame, text_col: str = "text", label_col: str = "lang",
          max_texts: int = TRAINING_TEXTS) -> ByteNetwork:
    """Fit a network on at most ``max_texts`` different labelled texts, balanced by label.

    One window of each text goes to the driver. Rows without a label or
    text are left out. Without any, the network knows no language and every text is ``und``.
    """
    rows = training_sample(docs, text_col, label_col, max_texts).collect()
    languages = sorted({r["label"] for r in rows})
    network = ByteNetwork(languages)
    if rows:
        data = np.concatenate([windows(r["part"].encode()[:WINDOW]) for r in rows])
        network.fit(data, np.array([languages.index(r["label"]) for r in rows]))
    return network


def detect(docs: DataFrame, network: ByteNetwork, text_col: str = "text") -> DataFrame:
    """The documents without their text, plus ``lang_pred`` and its ``score``.

    A text that is null or has no letter is ``und`` with score 0. Rows are judged one by one,
    so repeated rows agree. Other columns stay, except ones with the names of the results. An
    empty table gives an empty result.
    """
    return carrying(docs, [text_col], ("lang_pred", "score"), lambda rows: _detect(rows, network, text_col))


def _detect(docs: DataFrame, network: ByteNetwork, text_col: str) -> DataFrame:
    @F.pandas_udf("struct<lang:string,score:double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(identify(list(texts), network), columns=["lang", "score"])

    added = (text_col, "lang_pred", "score")
    judged = docs.select(*without(docs, *added), predict(col(text_col)).alias("_found"))
    return judged.select(*without(docs, *added), F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"))


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a document is in the fold that training never sees."""
    return F.crc32(col(id_col).cast("string").cast("binary")) % folds == fold


def run_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    out = held_out("doc_id", 4, 2)
    network = train(docs.where(~out))
    return detect(docs.select("doc_id", "text", F.coalesce(out, F.lit(False)).alias("held_out")), network)
