"""Exact removal of long strings that repeat anywhere in a corpus.

Sorting every suffix of a corpus brings equal strings together, but each suffix would
travel with as many bytes as are compared. Here neighbouring suffixes travel together. A
token is a 16-byte string, ordered by its hash, and every suffix is filed under the lowest
token among the bytes that are compared, so equal strings are always filed alike. A run of
neighbouring suffixes under one token is sent as one piece of text.

- A token that occurs once settles its suffixes, and so does a run that equals another one.
- The other runs, with one of each set of equal ones, are range-partitioned by token, at
  splitters that Spark samples.
- Each partition sorts the suffixes of a token by multikey quicksort, which takes 8 bytes at
  a time as one letter and goes on only where suffixes are still tied.
- A token with very many runs is dealt into several parts, and what is left in each part is
  compared across their boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.llm.common import col, row_key, staged, without
from nestlake.sources.tables import read_table

LENGTH = 200
TOKEN_BYTES = 16
PART_RUNS = 4096
SLICE_BYTES = 1 << 16
_ODD = np.uint64(0x9E3779B97F4A7C15)
_KEY = "struct<id:long,text_hash:long>"


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of longer strings, from those of two overlapping or adjacent parts."""
    out = left * _ODD
    out ^= out >> np.uint64(29)
    out += right
    out *= _ODD
    out ^= out >> np.uint64(32)
    return out


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """64-bit hashes of all strings of ``length`` bytes, built by doubling."""
    h, size = data.astype(np.uint64) + np.uint64(1), 1
    while size < length:
        step = min(size, length - size)
        h, size = _join(h[:-step], h[step:]), size + step
    return h


def hashes_at(places: np.ndarray, tokens: np.ndarray, length: int) -> np.ndarray:
    """``string_hashes`` of ``length`` bytes at some places only, built from those of all tokens."""
    if length == TOKEN_BYTES:
        return tokens[places]
    half = 1 << (length - 1).bit_length() - 1
    return _join(hashes_at(places, tokens, half), hashes_at(places + length - half, tokens, half))


def _lowest(h: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size < width:
        step = min(size, width - size)
        h, size = np.minimum(h[:-step], h[step:]), size + step
    return h


def runs(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring suffixes under one token: text, start, count, token and content hash.

    The texts are hashed as one, which costs short ones far less, and what crosses from one into
    the next is left out.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 5
    tokens = string_hashes(data, TOKEN_BYTES)
    token = _lowest(tokens, length - TOKEN_BYTES + 1)
    begins = np.cumsum(sizes) - sizes
    ends = begins + sizes - length + 1
    # A run ends with its text, where the lowest token changes or where its occurrence falls behind.
    edge = np.ones(len(token) + 1, bool)
    edge[1:-1] = (token[1:] != token[:-1]) | (tokens[:len(token) - 1] == token[:-1])
    edge[begins[ends > begins]] = edge[ends[ends > begins]] = True
    starts = np.flatnonzero(edge)
    starts, counts = starts[:-1], np.diff(starts)
    text = np.searchsorted(begins, starts, side="right") - 1
    inside = starts < ends[text]
    text, starts, counts = text[inside], starts[inside], counts[inside]
    first, last = (hashes_at(places, tokens, length) for places in (starts, starts + counts - 1))
    content = (first * _ODD + last) * _ODD + counts.astype(np.uint64)
    return text, starts - begins[text], counts, token[starts].view(np.int64), content.view(np.int64)


def listed_runs(texts: pa.Array, length: int) -> pa.Array:
    """The runs of each text as a list, found in slices of texts that fit the processor's cache."""
    data = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
    slices = np.cumsum([len(t) for t in data]) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(data)]
    found = [runs(data[a:b], length) for a, b in zip(cuts, cuts[1:])]
    each = np.concatenate([np.bincount(text, minlength=b - a) for (text, *_), a, b in zip(found, cuts, cuts[1:])])
    kinds = {"at": pa.int32(), "n": pa.int32(), "token": pa.int64(), "content": pa.int64()}
    columns = [pa.array(np.concatenate(x), kind) for x, kind in zip([*zip(*found)][1:], kinds.values())]
    offsets = pa.array(np.append(0, np.cumsum(each)), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, [*kinds]))


def suffix_runs(text: Column, length: int) -> Column:
    @F.arrow_udf("array<struct<at:int,n:int,token:long,content:long>>")
    def find(texts: pa.Array) -> pa.Array:
        return listed_runs(texts, length)

    return find(text)


def packed(text: Column) -> Column:
    """The text's bytes, compressed for the exchange."""
    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        press = zstandard.ZstdCompressor(level=3)
        return pd.Series([press.compress((t or "").encode()) for t in texts])

    return pack(text)


def run_texts(text: Column, wanted: Column, length: int) -> Column:
    """The bytes that each open run's suffixes need."""
    @F.pandas_udf("array<binary>")
    def cut(batch: pd.Series, lists: pd.Series) -> pd.Series:
        press = zstandard.ZstdDecompressor()
        out = []
        for data, found in zip(batch, lists):
            data = press.decompress(data)
            out.append([data[r["at"]:r["at"] + r["n"] + length - 1] for r in found])
        return pd.Series(out)

    return cut(text, wanted)


def letters(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each place on as one number that sorts like them."""
    out = data.astype(np.uint64)
    for step in (1, 2, 4):
        out = out[:-step] << np.uint64(8 * step) | out[step:]
    return out


def tied_suffixes(letter: np.ndarray, at: np.ndarray, group: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Multikey quicksort of the strings that start at ``at``, inside groups that stand in order.

    Returns the places in ``at`` of all strings that have an equal in their group, and for each
    the number of its set of equal strings, in order. A string leaves as soon as no other one
    begins like it, and a group whose strings go on alike is not sorted again.
    """
    live = np.arange(len(at))
    for depth in (*range(0, length - 8, 8), length - 8):
        now = letter[at[live] + depth]
        apart = (group[1:] == group[:-1]) & (now[1:] != now[:-1])
        if apart.any():
            mixed = np.zeros(group[-1] + 1, bool)
            mixed[group[1:][apart]] = True
            rows = np.flatnonzero(mixed[group])
            order = rows[np.lexsort((now[rows], group[rows]))]
            live[rows], now[rows] = live[order], now[order]
        starts = np.ones(len(live) + 1, bool)
        starts[1:-1] = (group[1:] != group[:-1]) | (now[1:] != now[:-1])
        tied = ~(starts[:-1] & starts[1:])
        live, group = live[tied], (np.cumsum(starts[:-1][tied]) - 1)
        if not len(live):
            break
    return live, group


def repeated_in(table: pa.Table, length: int) -> pa.Table:
    """Sort all suffixes of some runs and report those equal to a neighbour, as byte spans.

    The runs stand in the order of their tokens. For a token that is dealt into parts, each
    different suffix is reported once more, with its first 8 bytes and a hash of all, and with
    its place if nothing in this part equals it.
    """
    texts = table["text"].combine_chunks()
    sizes = np.array([len(t) for t in texts.to_pylist()], np.int64)
    data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
    counts = sizes - length + 1
    row = np.repeat(np.arange(len(sizes)), counts)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (np.cumsum(sizes) - sizes)[row] + offset
    letter, token = letters(data), table["token"].to_numpy()
    tied, sets = tied_suffixes(letter, at, np.append(0, np.cumsum(np.diff(token) != 0))[row], length)
    repeated = np.zeros(len(row), bool)
    repeated[tied] = True
    place = table["at"].to_numpy()[row] + offset
    hits = np.flatnonzero(repeated)
    first = np.flatnonzero((np.diff(hits, prepend=-2) != 1) | (np.diff(row[hits], prepend=-1) != 0))
    last = np.append(first[1:], len(hits))[:len(first)] - 1
    starts, ends = place[hits[first]], place[hits[last]] + length
    unique = np.concatenate([np.flatnonzero(~repeated), tied[np.diff(sets, prepend=-1) != 0]])
    unique = unique[table["parts"].to_numpy()[row[unique]] > 1]
    alone = ~repeated[unique]
    lead = letter[at[unique]]
    digest = string_hashes(data, length)[at[unique]] if len(unique) else lead
    keys = table["key"].combine_chunks()
    none = pa.nulls(len(first), pa.int64())
    return pa.table({
        "key": pa.concat_arrays([keys.take(pa.array(row[hits[first]])), keys.take(pa.array(row[unique]))]),
        "start": pa.array(np.concatenate([starts, place[unique]]), pa.int64()),
        "end": pa.array(np.concatenate([ends, np.where(alone, place[unique] + length, -1)]), pa.int64()),
        "lead": pa.concat_arrays([none, pa.array(lead.view(np.int64))]),
        "digest": pa.concat_arrays([none, pa.array(digest.view(np.int64))])})


def sorted_parts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Feed batches to the sort; the last token of one waits for the next, as it may go on."""
    waiting: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if waiting is None else pa.concat_tables([waiting, table])
        token, part = table["token"].to_numpy(), table["part"].to_numpy()
        changes = np.flatnonzero((np.diff(token) != 0) | (np.diff(part) != 0))
        cut = int(changes[-1]) + 1 if len(changes) else 0
        waiting = table.slice(cut)
        if cut:
            yield from repeated_in(table.slice(0, cut), length).to_batches()
    if waiting is not None and len(waiting):
        yield from repeated_in(waiting, length).to_batches()


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Byte spans of ``docs`` (``key``, ``text``) covered by strings that occur elsewhere too."""
    found = docs.select("key", F.explode(suffix_runs(F.col("text"), length)).alias("run"))
    found = staged(found.select("key", "run.*"), "suffix-runs")
    tokens = found.groupBy("token").agg(F.count(F.lit(1)).alias("times"), F.min("content").alias("least"),
                                        F.max("content").alias("most")).where("times > 1")
    tokens = staged(tokens, "token-counts")
    live = staged(found.join(tokens, "token").select("key", "at", "n", "token", "content", "times", (
        F.col("least") == F.col("most")).alias("settled")), "repeated-tokens")
    mixed = live.where("not settled").drop("settled")
    place = F.struct("key", "at")
    equal = mixed.groupBy("token", "content").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("first"))
    equal = staged(equal.where("copies > 1"), "equal-runs")
    mixed = staged(mixed.join(equal, ["token", "content"], "left").select(
        "key", "at", "n", "token", F.ceil(F.col("times") / PART_RUNS).cast("int").alias("parts"),
        F.col("copies").isNotNull().alias("settled"), F.coalesce(place == F.col("first"), F.lit(True)).alias("sent")),
        "mixed-tokens")
    settled = live.where("settled").select("key", "at", "n").union(mixed.where("settled").select("key", "at", "n")).select(
        "key", F.col("at").cast("long").alias("start"), (F.col("at") + F.col("n") + length - 1).cast("long").alias("end"))
    unsure = mixed.where("sent").groupBy("key").agg(F.collect_set(F.struct("at", "n", "token", "parts")).alias("runs"))
    texts = docs.select("key", packed(F.col("text")).alias("packed")).join(unsure, "key")
    pieces = texts.select("key", F.explode(F.arrays_zip("runs", run_texts(F.col("packed"), F.col("runs"), length).alias("text"))).alias("x"))
    pieces = pieces.select("key", F.col("x.runs.at").alias("at"), F.col("x.runs.token").alias("token"),
                           F.col("x.runs.parts").alias("parts"), F.col("x.text").alias("text"))
    part = F.pmod(F.xxhash64("key", "at"), F.col("parts")).cast("int")
    ranged = pieces.withColumn("part", part).repartitionByRange("token", "part").sortWithinPartitions("token", "part")
    sorted_out = staged(ranged.mapInArrow(lambda batches: sorted_parts(batches, length),
                                          f"key {_KEY}, start long, end long, lead long, digest long"), "sorted-suffixes")
    across = sorted_out.where("digest is not null").groupBy("lead", "digest").agg(
        F.count(F.lit(1)).alias("parts"), F.collect_list(F.when(F.col("end") > 0, F.struct("key", "start", "end"))).alias("alone"))
    across = across.where("parts > 1").select(F.explode("alone").alias("x")).select("x.*")
    return settled.union(sorted_out.where("digest is null").select("key", "start", "end")).union(across)


def joined_spans(spans) -> list[tuple[int, int]]:
    """Overlapping and touching spans made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def drop_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          length: int = LENGTH) -> DataFrame:
    """The documents with ``removed``, byte spans of the UTF-8 text, and ``kept``, the other bytes.

    A byte goes when a string of ``length`` bytes around it also starts anywhere else, in the
    same document or another. All copies go, and no match crosses documents. ``kept`` is
    binary because a span may end inside a character. A null text counts as empty. Rows that
    repeat id and text are copies of each other like any equal texts. The text itself and
    columns with the names of the results are left out. An empty table gives an empty result.
    """
    keyed = docs.select(row_key(id_col, text_col).alias("key"), col(text_col).alias("text"))
    spans = repeated_spans(keyed, length).groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    @F.pandas_udf("struct<removed:array<struct<start:long,end:long>>,kept:binary>")
    def cut(batch: pd.Series, lists: pd.Series) -> pd.DataFrame:
        press = zstandard.ZstdDecompressor()
        removed, kept = [], []
        for data, spans in zip(batch, lists):
            data, gone = press.decompress(data), joined_spans(spans if spans is not None else [])
            removed.append([{"start": s, "end": e} for s, e in gone])
            edges = [0, *(x for span in gone for x in span), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
        return pd.DataFrame({"removed": removed, "kept": kept})

    others = without(docs, text_col, "removed", "kept")
    rows = docs.select(row_key(id_col, text_col).alias("key"), F.struct(*others).alias("_row"), packed(col(text_col)).alias("_packed"))
    return rows.join(spans, "key", "left").select("_row.*", cut("_packed", "spans").alias("_cut")).select("*", "_cut.*").drop("_cut")


def run_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur twice."""
    cut = drop_repeated_strings(read_table(spark, folder, "documents").select("doc_id", "text"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select("doc_id", (F.length("kept") + gone).cast("long").alias("n_bytes"), gone.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
