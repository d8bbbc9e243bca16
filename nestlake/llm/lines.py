"""Removal of lines or paragraphs, and of sentences in them, that repeat across a corpus.

A text is cut into units, which end at sentence ends too, so that a passage is found inside
lines that differ otherwise. Each unit is normalised and hashed to 128 bits, and the digests
are grouped over the whole corpus. The first occurrence of a unit stays and every later
one is cut out. Offsets of what was cut refer to the original text.
"""

from __future__ import annotations

import re

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.llm.common import carrying, col, row_key, staged
from nestlake.sources.tables import read_table

SEPARATORS = {"line": r"\n", "paragraph": r"\n\s*\n"}
SENTENCE_END = re.compile(r"""[.!?…]+["'”’»)\]]*\s+|[。！？]+[”’」』）]*\s*""")
MIN_WORDS = 4
LETTERS_PER_WORD = 5


def sentences(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Spans of the sentences between two offsets, each with the white space behind it."""
    ends = [m.end() for m in SENTENCE_END.finditer(text, start, end) if m.end() < end]
    return list(zip([start, *ends], [*ends, end]))


def comparable(words: list[str], min_words: int) -> bool:
    """Whether there are enough words, or as many letters as those usually have.

    The letters count for scripts that put no spaces between words.
    """
    return len(words) >= min_words or sum(c.isalpha() for w in words for c in w) >= LETTERS_PER_WORD * min_words


def unit_spans(text: str | None, unit: str, min_words: int) -> list[tuple[int, int, int, int]]:
    """(start, end, digest half, digest half) of each sentence of each line or paragraph.

    White space and letter case do not count in the digest. A sentence too short to compare
    is digested with its neighbours in the line or paragraph: it goes when they repeat with
    it. If all of them are too short together, they are left out. A line or paragraph of one
    sentence ends behind its separator.
    """
    text = text or ""
    found, start = [], 0
    for end, behind in [*(m.span() for m in re.finditer(SEPARATORS[unit], text)), (len(text), len(text))]:
        spans = sentences(text, start, end)
        words = [text[a:b].lower().split() for a, b in spans]
        if len(spans) == 1:
            spans = [(start, behind)]
        for i, span in enumerate(spans):
            first, last, seen = i, i + 1, words[i]
            while not comparable(seen, min_words) and last - first < len(spans):
                if first:
                    first -= 1
                    seen = words[first] + seen
                else:
                    seen = seen + words[last]
                    last += 1
            if comparable(seen, min_words):
                # The place among the neighbours tells short sentences with the same ones apart.
                key = " ".join(seen) + (f"\n{i - first}" if last - first > 1 else "")
                digest = xxhash.xxh3_128_digest(key.encode())
                found.append((*span, *(int.from_bytes(digest[at:at + 8], signed=True) for at in (0, 8))))
        start = behind
    return found


def units(text: Column, unit: str, min_words: int) -> Column:
    @F.pandas_udf("array<struct<start:int,end:int,high:long,low:long>>")
    def cut(texts: pd.Series) -> pd.Series:
        names = ("start", "end", "high", "low")
        return pd.Series([[dict(zip(names, u)) for u in unit_spans(t, unit, min_words)] for t in texts])

    return cut(text)


def whole_cuts(text: str, cuts, unit: str = "line") -> list[tuple[int, int]]:
    """The spans to cut, each with the white space that goes with it.

    The separator of a line or paragraph that loses all its sentences goes too, and so does
    white space that would be left at the end of a shortened text.
    """
    found: list[tuple[int, int]] = []
    at, kept = 0, ""
    for span, following in zip(cuts, [*(c["start"] for c in cuts[1:]), None]):
        start, end = max(span["start"], at), span["end"]
        kept = text[at:start] or kept
        separator = re.compile(SEPARATORS[unit]).match(text, end)
        if separator and following != end and text[end - 1] != "\n" and (
                not kept or re.search(SEPARATORS[unit] + r"\Z", kept)):
            end = separator.end()
        found.append((start, end))
        at = end
    for i in range(len(found) - 1, -1, -1) if at == len(text) else ():
        before = found[i - 1][1] if i else 0
        rest = text[before:found[i][0]].rstrip()
        found[i] = before + len(rest), found[i][1]
        if rest:
            break
    return found


def shorten(text: Column, spans: Column, unit: str) -> Column:
    """The text less its spans, and the spans as they were cut."""
    @F.pandas_udf("struct<text:string,cuts:array<struct<start:int,end:int>>>")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans):
            cuts = whole_cuts(text, found, unit) if text is not None and found is not None and len(found) else []
            edges = [0, *(edge for span in cuts for edge in span), None]
            rows.append((text and "".join(text[i:j] for i, j in zip(edges[::2], edges[1::2])),
                         [{"start": i, "end": j} for i, j in cuts]))
        return pd.DataFrame(rows, columns=["text", "cuts"])

    return cut(text, spans)


def drop_repeated_units(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = "line",
                        rank: Column | None = None, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with repeated units cut from the text, plus ``removed``.

    ``removed`` lists the cut spans as code-point offsets into the original text, with the
    document that keeps the unit. The original text without them is the new text. The earliest occurrence by ``rank`` (the id when not
    given), then id and position, is kept. Lines or paragraphs shorter than ``min_words``
    words, in letters too, stay, as they repeat by chance. A null text stays null, an empty one empty, and a document whose
    units all repeat keeps an empty text. Rows that repeat id and text are one document and
    come out alike. Other columns stay, except one named like a result. An empty table gives an empty
    result.
    """
    return carrying(docs, [id_col, text_col], ("removed",), lambda rows: _drop_repeated_units(
        rows, id_col, text_col, unit, min_words), rank=col(id_col) if rank is None else rank)


def _drop_repeated_units(docs: DataFrame, id_col: str, text_col: str, unit: str, min_words: int) -> DataFrame:
    keyed = docs.select("*", row_key(id_col, text_col).alias("_key"))
    place = F.struct("rank", "_key", F.col("unit.start").alias("at"))
    found = keyed.select("*", F.explode(units(col(text_col), unit, min_words)).alias("unit"))
    found = staged(found.select(place.alias("place"), "unit.*"), "text-units")
    first = found.groupBy("high", "low").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("times"))
    first = staged(first.where("times > 1"), "repeated-units")
    later = found.join(first, ["high", "low"]).where("place <> first")
    cuts = later.groupBy(F.col("place._key").alias("_key")).agg(F.sort_array(F.collect_set(
        F.struct("start", "end", F.col("first._key.id").alias("kept_in")))).alias("removed"))
    cut = keyed.join(cuts, "_key", "left").withColumn("short", shorten(col(text_col), F.col("removed"), unit))
    removed = F.zip_with("removed", "short.cuts", lambda r, c: F.struct(
        c["start"].alias("start"), c["end"].alias("end"), r["kept_in"].alias("kept_in")))
    return cut.select("others", col(id_col), F.col("short.text").alias(text_col),
                      F.coalesce(removed, F.array()).alias("removed"))


def run_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines and sentences that an earlier one has, and what was cut."""
    docs = drop_repeated_units(read_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.size("removed").cast("long").alias("n_removed"), "removed", "text")
