"""Shards of near-equal bytes by histogram sort.

Documents have a place on a line of 63-bit keys. The bytes below candidate boundaries are
counted exactly over all partitions. Where a boundary is not yet close enough to its even
share, the next count looks only at the stretch of keys around it, in finer steps. Once
all boundaries are good enough, the documents are exchanged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestlake.llm.common import carrying, col, staged, without
from nestlake.sources.tables import read_table

SHARDS = 40
RANGES_PER_SHARD = 8
TOLERANCE = 0.002
# A group of equal texts that holds less than this part of a shard is never cut.
WHOLE_GROUP = 0.02
KEY_BITS = 63
FIRST_BITS = 12
STEP_BITS = 8


def sort_key(id_col: str, text_col: str) -> Column:
    """Equal texts stand side by side, in an order given by their ids."""
    high = F.xxhash64(col(text_col)).bitwiseAND(F.lit((1 << 32) - 1))
    return F.shiftleft(high, 31).bitwiseOR(F.xxhash64(col(id_col)).bitwiseAND(F.lit((1 << 31) - 1)))


def splitters(keyed: DataFrame, parts: int, tolerance: float) -> list[int]:
    """Boundaries that cut ``keyed`` (``key``, ``size``) into ``parts`` stretches of near-equal bytes.

    A boundary is done when a step of the histogram around it holds less than ``tolerance``
    of a stretch, or only one document. The driver sees at most 2^8 counts per open boundary.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    if not total:
        return []
    wanted = {i: total * i / parts for i in range(1, parts)}
    below, found = {(): 0}, {}
    open_at = {i: () for i in wanted}
    used, width = 0, FIRST_BITS
    while open_at:
        rest = KEY_BITS - used - width
        step = F.shiftright("key", rest)
        rows = keyed
        if used:
            live = sorted({p[0] for p in open_at.values()})
            rows = keyed.where(F.shiftright("key", KEY_BITS - used).isin(live))
        counts = rows.groupBy(step.alias("step")).agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
        steps: dict[tuple, list] = {}
        for s, size, n in sorted(counts.collect()):
            steps.setdefault((s >> width,) if used else (), []).append((s, size, n))
        closed, following = {}, {}
        for boundary, prefix in open_at.items():
            so_far = below[prefix]
            for s, size, n in steps[prefix]:
                if so_far + size >= wanted[boundary]:
                    break
                so_far += size
            if n == 1 or size <= tolerance * total / parts or rest == 0:
                nearer_end = so_far + size - wanted[boundary] < wanted[boundary] - so_far
                closed[boundary] = (s + nearer_end) << rest
            else:
                following[(s,)] = so_far
                open_at[boundary] = (s,)
        found |= closed
        open_at = {b: p for b, p in open_at.items() if b not in closed}
        below, used = following, used + width
        width = min(STEP_BITS, KEY_BITS - used)
    return [found[i] for i in sorted(found)]


def shard(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text",
          tolerance: float = TOLERANCE) -> DataFrame:
    """The documents with ``size``, ``shard`` (from 0) and ``slot``, gapless from 0 in a shard.

    A document's size is its UTF-8 bytes plus 16, and a null text has none. Shards have
    near-equal sizes. Equal texts share a shard, unless they hold more than a fiftieth of one:
    such a group may be cut where a boundary falls into it. Each
    shard is sorted in several ranges of equal bytes, so no task holds a whole shard. Rows
    that repeat id and text share a key and stay together. Other columns stay unless they
    have the name of a result; an empty table gives an empty result.
    """
    return carrying(docs, [id_col, text_col], ("size", "shard", "slot"),
                    lambda rows: _shard(rows, shards, id_col, text_col, tolerance))


def between_groups(keys: DataFrame, bounds: list[int], most: float) -> list[int]:
    """The boundaries, each moved to the start of the group of equal texts that it would cut,
    if the group holds at most ``most`` bytes."""
    group = F.shiftright("key", 31)
    cut = sorted({b >> 31 for b in bounds})
    small = {g for g, size in keys.where(group.isin(cut)).groupBy(group.alias("g")).agg(F.sum("size")).collect()
             if size <= most} if cut else set()
    return [b >> 31 << 31 if b >> 31 in small else b for b in bounds]


def _shard(docs: DataFrame, shards: int, id_col: str, text_col: str, tolerance: float) -> DataFrame:
    added = ("size", "shard", "slot")
    size = F.coalesce(F.octet_length(col(text_col)), F.lit(0)).cast("long") + 16
    keys = staged(docs.select(sort_key(id_col, text_col).alias("key"), size.alias("size")), "shard-keys")
    bounds = splitters(keys, shards * RANGES_PER_SHARD, tolerance * RANGES_PER_SHARD)
    if bounds:
        most = WHOLE_GROUP * keys.agg(F.sum("size")).first()[0] / shards
        ends = slice(RANGES_PER_SHARD - 1, None, RANGES_PER_SHARD)
        bounds[ends] = between_groups(keys, bounds[ends], most)

    def range_of(key: Column) -> Column:
        limits = F.array(*[F.lit(min(b, (1 << 63) - 1)) for b in bounds]).cast("array<long>")
        return F.size(F.filter(limits, lambda b: b <= key))

    counts = dict(keys.groupBy(range_of(F.col("key")).alias("range")).count().collect())
    starts, before = [], 0
    for r in range(shards * RANGES_PER_SHARD):
        before = 0 if r % RANGES_PER_SHARD == 0 else before
        starts.append(before)
        before += counts.get(r, 0)
    placed = docs.select(*without(docs, *added), size.alias("size"), sort_key(id_col, text_col).alias("_key"))
    placed = placed.withColumn("_range", range_of(F.col("_key")))
    number = F.row_number().over(Window.partitionBy("_range").orderBy("_key", col(id_col), "size")) - 1
    start = F.element_at(F.array(*[F.lit(s).cast("long") for s in starts]), F.col("_range") + 1)
    return placed.select(*without(docs, *added), "size",
                         F.floor(F.col("_range") / RANGES_PER_SHARD).cast("int").alias("shard"),
                         (start + number).alias("slot"))


def run_byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards of near-equal bytes."""
    placed = shard(read_table(spark, folder, "documents").select("doc_id", "text"))
    return placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
