"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints within a few bits are found through anchors: the words of a covering
code, such that every 64-bit value lies within one bit of an anchor. If two fingerprints
differ in at most ``max_bits``, some value lies half-way between them, and the anchor
next to that value is within the covering radius plus half of ``max_bits`` of both. So
each fingerprint is copied to every anchor within that distance, and only fingerprints
that share an anchor are compared. An anchor has a bounded number of values around it
(2,081 for two bits), so no comparison group grows with the corpus.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.llm.common import carrying, col, row_key, staged, without
from nestlake.llm.components import components
from nestlake.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
COVERING_RADIUS = 1
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer.

    A-Z are lower-cased, words are split at ASCII white space, and a bit is set when more
    than half of the shingles' XXH64 hashes (seed 42) have it. A text with fewer words has
    one shingle, and one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    total, bits = len(words) - width + 1, np.zeros(64, np.int64)
    for at in range(0, total, _BLOCK):
        spans = zip(*(words[at + i:min(at + _BLOCK, total) + i] for i in range(width)))
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in spans], dtype="<u8")
        bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > total, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return simhash(text)


def anchors(value: Column, radius: int) -> Column:
    """Every anchor within ``radius`` bits of a fingerprint.

    The code is the Hamming code on bits 1 to 63 with bit 0 free: a value is an anchor when
    the positions of its set bits XOR to zero. Flipping a set of bits therefore leads to an
    anchor exactly when their positions XOR to the value's own sum.
    """
    flips: list[list[int]] = [[] for _ in range(64)]
    for size in range(radius + 1):
        for places in combinations(range(64), size):
            mask = sum(1 << p for p in places)
            flips[reduce(int.__xor__, places, 0)].append(mask - (1 << 64) if mask >> 63 else mask)
    table = F.array(*[F.array(*[F.lit(m).cast("long") for m in row]) for row in flips])
    syndrome = F.lit(0)
    for k in range(6):
        mask = sum(1 << p for p in range(64) if p >> k & 1)
        odd = F.bit_count(value.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))) % 2
        syndrome = syndrome + odd * (1 << k)
    return F.transform(F.element_at(table, (syndrome + 1).cast("int")), lambda m: m.bitwiseXOR(value))


def spanning_links(values: list[int], max_bits: int) -> list[tuple[int, int]]:
    """Links that join the values of one anchor as all pairs within ``max_bits`` would.

    Each value is linked once, to the value it was reached from, so n values give fewer
    than n links.
    """
    points = np.unique(np.asarray(values, dtype=np.int64))
    links, left = [], np.arange(len(points))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count((points[left] ^ points[at]).view(np.uint64)) <= max_bits
            links += [(int(points[x]), int(points[at])) for x in left[near]]
            reached += list(left[near])
            left = left[~near]
    return links


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of ``fp`` within ``max_bits``."""
    @F.pandas_udf("array<struct<a:long,b:long>>")
    def linked(groups: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in spanning_links(g, max_bits)] for g in groups])

    near = prints.select("fp").distinct().select(
        "fp", F.explode(anchors(F.col("fp"), COVERING_RADIUS + (max_bits + 1) // 2)).alias("anchor"))
    groups = near.groupBy("anchor").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
    return groups.select(F.explode(linked("fps")).alias("link")).select("link.*")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its other columns, ``fingerprint`` in hexadecimal and ``component_id``.

    ``component_id`` is the smallest id reachable over links between fingerprints that
    differ in at most ``max_bits`` bits. Texts without words, null ones included, share
    fingerprint zero and are linked like any others. Null ids are ignored in the minimum. An
    empty table gives an empty result. Other columns stay, except ones with the name of a result.
    """
    return carrying(docs, [id_col, text_col], ("fingerprint", "component_id"),
                    lambda rows: _near_duplicates(rows, id_col, text_col, shingle, max_bits))


def _near_duplicates(docs: DataFrame, id_col: str, text_col: str, shingle: int, max_bits: int) -> DataFrame:
    added = ("fingerprint", "component_id", "fp")
    prints = staged(docs.select(*without(docs, text_col, *added), fingerprints(col(text_col), shingle).alias("fp")),
                    "fingerprints")
    roots = components(fingerprint_links(prints, max_bits))
    smallest = prints.groupBy("fp").agg(F.min(col(id_col)).alias("_id"))
    smallest = smallest.join(roots, F.col("fp") == F.col("node"), "left").select(
        F.col("fp").alias("_fp"), F.coalesce("root", "fp").alias("_root"), "_id")
    smallest = staged(smallest, "fingerprint-roots")
    groups = staged(smallest.groupBy("_root").agg(F.min("_id").alias("component_id")), "fingerprint-groups")
    classes = smallest.join(groups, "_root").select("_fp", "component_id")
    return prints.join(classes, F.col("fp") == F.col("_fp")).select(
        *without(docs, text_col, *added), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    The columns stay as they are. Of rows that repeat id and text, one stays. Of several
    texts under the smallest id, the one with the smallest hash stays.
    """
    keyed = docs.select(F.struct("*").alias("_row"), row_key(id_col, text_col).alias("_key"))
    found = _near_duplicates(keyed.select("_key", F.col("_row")[text_col].alias("_text")), "_key", "_text",
                            shingle, max_bits)
    kept = found.select(F.col("component_id").alias("_key")).distinct()
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select("_row.*")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))
