"""SentencePiece encoding and decoding through a table of distinct words.

The library marks white space, and in most vocabularies no piece reaches over the start of
a mark. Marked words are then segmented independently of their neighbours. Each task keeps
a table of the words it has met, segments each new one once, and joins the stored ids back
in the order of the text. A vocabulary with a piece across a mark is encoded text by text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from nestlake.llm.common import col, without
from nestlake.sources.tables import read_table

MARK = "▁"
TABLE_WORDS = 200_000
ROWS_AT_ONCE = 256
MODEL_FILE = "piece_bpe_32k.model"


class Segmenter:
    """Encodes texts like the library does, an end id last."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.library.id_to_piece(i) for i in range(self.library.get_piece_size()))
        plain = self.library.normalize("ﬁ ①  x ") == f"{MARK}ﬁ{MARK}①{MARK}{MARK}x{MARK}"
        self.by_word = plain and not any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces)
        self.end = np.array([self.library.eos_id()], np.int32).tobytes()
        self.table: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_word:
            return [np.array(ids, np.int32) for ids in self.library.encode(texts, add_eos=True, num_threads=1)]
        return [np.frombuffer(self._joined(text), np.int32) for text in texts]

    def _joined(self, text: str) -> bytes:
        if not text:
            return self.end
        text = text.replace(MARK, " ")
        # A mark starts a new word unless another mark stands before it.
        even = "  " not in text and text[0] != " "
        words = text.split(" ") if even else re.split("(?<=[^ ]) ", text)
        try:
            return b"".join(map(self.table.__getitem__, words)) + self.end
        except KeyError:
            self._learn(set(words))
            return b"".join(map(self.table.__getitem__, words)) + self.end

    def _learn(self, words: set[str]) -> None:
        if len(self.table) > TABLE_WORDS:
            self.table = {}
        new = [w for w in words if w not in self.table]
        for word, ids in zip(new, self.library.encode(new, num_threads=1)):
            self.table[word] = np.array(ids, np.int32).tobytes()
        if "" in words:
            self.table[""] = np.array([self.library.piece_to_id(MARK)], np.int32).tobytes()

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return [self.library.decode(x.tolist()) for x in ids]


@lru_cache(maxsize=1)
def _segmenter(model: bytes) -> Segmenter:
    return Segmenter(model)


def read_model(path: str | None = None) -> bytes:
    """A model's bytes; the tasks get them with the plan, so only the driver needs the file."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, text_col: str = "text", model_path: str | None = None) -> DataFrame:
    """The documents with ``token_ids`` and the ``decoded`` text in place of the text.

    Null and empty texts give the end id alone and decode to an empty text. Rows are encoded
    one by one, so repeated rows give repeated results. Other columns stay, except ones with
    the names of the results. An empty table gives an empty result.
    """
    model = read_model(model_path)
    others = F.struct(*without(docs, text_col, "token_ids", "decoded"))
    rows = docs.select(others.alias("_row"), col(text_col).alias("_text"))
    schema = StructType([*rows.schema.fields[:-1], StructField("token_ids", ArrayType(IntegerType())),
                         StructField("decoded", StringType())])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = _segmenter(model)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ids = segmenter.encode([t or "" for t in part.columns[-1].to_pylist()])
                found = [pa.array(ids, pa.list_(pa.int32())), pa.array(segmenter.decode(ids), pa.string())]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *found], names=schema.names)

    return rows.mapInArrow(code, schema).select("_row.*", "token_ids", "decoded")


def run_piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    done = encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return done.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
