"""Alignment of two tokenizers' tokens over the same text.

Both tokenizers cut a text's bytes into intervals. All intervals of both, sorted by start,
fall into groups: one ends wherever the next start reaches the furthest end so far. Within a
group the tokens that overlap are linked. How often the corpus links two ids tells which
token of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestlake.llm.common import col, staged, without
from nestlake.llm.pieces import MARK, MODEL_FILE, read_model
from nestlake.sources.tables import read_table

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
# How byte-level vocabularies cut a text before they merge bytes.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
TABLE_LETTERS = 2_000_000
WORDS_AT_ONCE = 4096
LETTERS_AT_ONCE = 1_000_000
# Pairs with at least this share of all links are looked up by broadcast. There can be no
# more than this many of them in any corpus.
COMMON_PAIRS = 1 << 17
ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a: int, b: int, n: int>>"
RESULTS = ("n_a", "n_b", "n_groups", "n_links", "groups", "links", "n_best", "count_sum")


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable Latin-1 letters
    stand for themselves, and the others follow in order from code point 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def spelling(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary."""
    letters, out = byte_letters(), [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        out[i] = bytes(letters[x] for x in token)
    return out


def byte_level_encoder(byte_level: str) -> Callable[[str], list[int]]:
    """From a text to its ids, special tokens' strings being plain text.

    Where the merges stand in the order of their ids, ranks say all there is to know, and a
    faster library gives the same ids.
    """
    model = json.loads(byte_level)["model"]
    merged = ("".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"])
    if all(model["vocab"][token] == 256 + i for i, token in enumerate(merged)):
        known = spelling(model["vocab"])
        ranks = {known[i]: i for i in range(256 + len(model["merges"]))}
        return tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    whole = tokenizers.Tokenizer.from_str(byte_level)
    whole.encode_special_tokens = True
    return lambda text: whole.encode(text, add_special_tokens=False).ids


class TokenizerPair:
    """Token ids of both tokenizers for texts, from a table of the words met so far.

    Neither vocabulary has a token that reaches over a single space between two letters, so
    the words there are encoded apart. Other texts and vocabularies are encoded whole.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        self.encode_a = byte_level_encoder(byte_level)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = spelling(tokenizers.Tokenizer.from_str(byte_level).get_vocab())
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace(MARK, " ").encode()
                        for i, p in enumerate(names)]
        self.lengths = [np.array([len(x) for x in side]) for side in (self.a_bytes, self.b_bytes)]
        self.by_word = '"ByteLevel"' in byte_level and not any(re.search(f"[^{MARK}]{MARK}", p) for p in names)
        self.border = re.compile(r"(?<=\S) (?=\S)" if self.by_word else r"(?!)")
        self.tables: tuple[dict[str, bytes], dict[str, bytes]] = ({}, {})
        self.unspelt: set[str] = set()
        self.letters = 0

    def encode(self, texts: list[str]) -> list[list[np.ndarray]]:
        """For each tokenizer, every text's ids. A text has none when either does not spell it out."""
        words = [self.border.split(t) if t else [] for t in texts]
        self._learn(set(chain.from_iterable(words)))
        if self.unspelt:
            words = [w if self.unspelt.isdisjoint(w) else [] for w in words]
        return [[np.frombuffer(b"".join(map(table.__getitem__, w)), np.int32) for w in words] for table in self.tables]

    def _learn(self, words: set[str]) -> None:
        new = words - self.tables[0].keys()
        if self.letters > TABLE_LETTERS:
            self.tables, self.unspelt, self.letters = ({}, {}), set(), 0
            new = words
        self.letters += sum(map(len, new))
        # Words with a space or a mark at hand are not sure to stay apart when joined.
        odd = {w for w in new if w[0].isspace() or w[-1].isspace() or MARK in w}
        plain = list(new - odd) if self.by_word else []
        for at in range(0, len(plain), WORDS_AT_ONCE):
            self._add(plain[at:at + WORDS_AT_ONCE])
        for word in odd if self.by_word else new:
            self._add([word])

    def _add(self, words: list[str]) -> None:
        """Encode words as one text and cut the ids where each word ends."""
        text = " ".join(words)
        ids = self.encode_a(" " + text), self.b.encode(text)
        spelt = (" " + text).encode()
        if not all(b"".join(map(known.__getitem__, i)) == spelt for known, i in zip((self.a_bytes, self.b_bytes), ids)):
            self.unspelt.update(words)
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        for table, lengths, found in zip(self.tables, self.lengths, ids):
            found = np.array(found, np.int32)
            cuts = 4 * np.searchsorted(np.cumsum(lengths[found]), ends, "right")
            packed = found.tobytes()
            table.update((w, packed[i:j]) for w, i, j in zip(words, [0, *cuts.tolist()], cuts.tolist()))


@lru_cache(maxsize=1)
def _pair(byte_level: str, pieces: bytes) -> TokenizerPair:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
    return TokenizerPair(byte_level, pieces)


@lru_cache(maxsize=1)
def _separated(size: int) -> list[str]:
    """Every id in decimal with nothing, ``,``, ``|`` and ``;`` behind it."""
    return [f"{i}{mark}" for i in range(size) for mark in ("", ",", "|", ";")]


def coalesce_intervals(ids: list[np.ndarray], lengths: list[np.ndarray], texts: list[np.ndarray], count: int) -> list[pa.Array]:
    """The columns of ``ALIGNED`` for ``count`` texts that lie end to end.

    ``ids``, ``lengths`` and ``texts`` hold, for each tokenizer, its tokens' ids, numbers of
    bytes and texts.
    """
    ends = [np.cumsum(x) for x in lengths]
    start = np.concatenate([e - x for e, x in zip(ends, lengths)])
    in_b = np.repeat([False, True], [len(x) for x in ids])
    order = np.lexsort((in_b, start))
    start, in_b = start[order], in_b[order]
    token, text = np.concatenate(ids)[order], np.concatenate(texts)[order]
    reach = np.maximum.accumulate(np.concatenate(ends)[order])
    opens = np.ones(len(start), bool)
    opens[1:] = start[1:] >= reach[:-1]

    # At each place where a token starts, the tokens under way on both sides overlap.
    last = np.ones(len(start), bool)
    last[:-1] = start[1:] != start[:-1]
    a = ids[0][np.cumsum(~in_b)[last] - 1].astype(np.int64)
    b = ids[1][np.cumsum(in_b)[last] - 1]
    pairs, times = np.unique(text[last] << 40 | a << 20 | b, return_counts=True)
    links = pa.StructArray.from_arrays(
        [pa.array(x, pa.int32()) for x in (pairs >> 20 & 0xFFFFF, pairs & 0xFFFFF, times)], names=["a", "b", "n"])
    links = pa.ListArray.from_arrays(pa.array(np.searchsorted(pairs >> 40, np.arange(count + 1)), pa.int32()), links)

    group = np.cumsum(opens)
    order = np.lexsort((in_b, group))
    group, in_b, token = group[order], in_b[order], token[order]
    mark = np.zeros(len(token), np.int64)
    mark[:-1] = np.where(group[1:] != group[:-1], 3, np.where(in_b[1:] != in_b[:-1], 2, 1))
    edges = np.searchsorted(text, np.arange(count + 1))
    mark[edges[1:][edges[1:] > edges[:-1]] - 1] = 0
    written = _separated(1 << int(token.max(initial=0)).bit_length())
    parts = [written[i] for i in (token * 4 + mark).tolist()]
    groups = ["".join(parts[i:j]) for i, j in zip(edges[:-1].tolist(), edges[1:].tolist())]

    def per_text(chosen: np.ndarray) -> pa.Array:
        return pa.array(np.bincount(chosen, minlength=count), pa.int64())

    return [per_text(texts[0]), per_text(texts[1]), per_text(text[opens]), per_text(text[last]),
            pa.array(groups, pa.string()), links]


def _slices(sizes: list[int], limit: int) -> Iterator[tuple[int, int]]:
    """Runs of neighbouring rows that hold about ``limit`` together, or one larger row."""
    first = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield first, i
            first, total = i, 0
        total += size
    if first < len(sizes):
        yield first, len(sizes)


def align(docs: DataFrame, text_col: str = "text", byte_level_path: str | None = None,
          pieces_path: str | None = None) -> DataFrame:
    """The documents with the tokens of both tokenizers aligned, in place of the text.

    ``a`` is the byte-level vocabulary and ``b`` the SentencePiece one. Both read a space and
    then the text, without special tokens; those written in a text are plain text. ``groups``
    lists the ids of each group, such as ``1,2|7;3|8,9``. ``links`` counts the overlapping
    pairs of ids. ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and links.
    A null or empty text has no tokens, nor does one that a tokenizer does not spell out
    unchanged. A text is held whole by one task, which takes about 100 bytes for each of its
    letters. Repeated rows are aligned one by one. Other columns stay, except ones with the
    name of a result; an empty table gives an empty result.
    """
    byte_level = read_model(byte_level_path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_FILE)).decode()
    pieces = read_model(pieces_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    others = F.struct(*without(docs, text_col, *RESULTS))
    rows = docs.select(others.alias("row"), F.coalesce(col(text_col), F.lit("")).alias("text"))
    added = StructType.fromDDL(ALIGNED)
    schema = StructType([rows.schema.fields[0], *added.fields])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(byte_level, pieces)
        for batch in batches:
            texts = batch.columns[1].to_pylist()
            for i, j in _slices([len(t) for t in texts], LETTERS_AT_ONCE):
                coded = pair.encode(texts[i:j])
                ids = [np.concatenate(side) for side in coded]
                numbers = [np.repeat(np.arange(j - i), [len(x) for x in side]) for side in coded]
                lengths = [known[x] for known, x in zip(pair.lengths, ids)]
                yield pa.RecordBatch.from_arrays(
                    [batch.columns[0].slice(i, j - i), *coalesce_intervals(ids, lengths, numbers, j - i)], names=schema.names)

    return rows.mapInArrow(code, schema).select("row.*", *added.names)


def rate_links(aligned: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to aligned documents, in place of ``links``.

    A pair of ids counts as often as the whole corpus links it. ``count_sum`` adds that up over
    a document's links, and ``n_best`` is how many of them have the highest count of their ``b``
    id, ties included. The few pairs that hold most links are looked up by broadcast. The many
    others are joined by shuffle, where none of them is common enough to burden a task.
    """
    rows = staged(aligned.select(F.struct(*without(aligned, "links", "n_best", "count_sum")).alias("row"), "links",
                                 F.monotonically_increasing_id().alias("nr")), "aligned")
    used = rows.select("nr", F.explode("links").alias("link")).select(
        "nr", (F.col("link.a").cast("long") * (1 << 32) + F.col("link.b")).alias("pair"), F.col("link.n").alias("n"))
    counts = staged(used.groupBy("pair").agg(F.sum("n").alias("count")), "pair-counts")
    id_b = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    highest = counts.groupBy(id_b.alias("b")).agg(F.max("count").alias("highest"))
    counts = staged(counts.withColumn("b", id_b).join(highest, "b").select(
        "pair", "count", (F.col("count") == F.col("highest")).alias("best")), "rated-pairs")
    total = counts.agg(F.sum("count")).first()[0] or 0
    is_common = F.col("count") * COMMON_PAIRS >= total
    common, rare = F.broadcast(counts.where(is_common)), counts.where(~is_common)

    def add_up(links: DataFrame) -> DataFrame:
        return links.groupBy("nr").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                                       F.sum(F.col("n") * F.col("count")).alias("count_sum"))

    found = add_up(used.join(common, "pair")).union(add_up(used.join(common, "pair", "left_anti").join(rare, "pair")))
    sums = found.groupBy("nr").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    zero = F.lit(0).cast("long")
    return rows.join(sums, "nr", "left").select("row.*", F.coalesce("n_best", zero).alias("n_best"),
                                                F.coalesce("count_sum", zero).alias("count_sum"))


def run_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment counts and a digest of the groups for every document."""
    aligned = align(read_table(spark, folder, "documents").select("doc_id", "text"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    kept = aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest.alias("groups_sha256"), "links")
    return rate_links(kept).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
