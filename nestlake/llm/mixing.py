"""Mixing of sources to target weights by Poisson replication.

A source's repetition rate is its target share of the mix over what it has. Each document
is repeated a Poisson-distributed number of times with that mean. The number comes from
inverting the distribution at a hash of the document and a seed, so a rerun or a retried
task gives the same mix. Nothing is counted or placed in a global order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.llm.common import carrying, col, small_side, staged, without
from nestlake.sources.tables import read_table

FLATTENING = 0.7
SEED = 17
_PART_RATE = 16
_TERMS = 96


def _uniform(*parts: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0 ** -53)


def _poisson_table(rate: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... for a mean of at most ``_PART_RATE``."""
    start = F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("below"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_TERMS)), start, lambda s, k: F.struct(
        (s["p"] * rate / k).alias("p"),
        F.concat(s["below"], F.array(F.element_at(s["below"], -1) + s["p"] * rate / k)).alias("below")))["below"]


def repetition_rates(docs: DataFrame, source_col: str, text_col: str, weights: dict[str, float] | None = None,
                     size: float = 1.0, flattening: float = FLATTENING) -> DataFrame:
    """Per source: bytes available, ``target_share`` and ``rate``, the mean repetitions.

    ``weights`` gives each source's part of the mix; sources it leaves out get none. Without
    it, a source counts by its bytes to the power ``flattening``, which lifts small sources.
    ``size`` is the mix over the corpus, in bytes. Documents without a source are one source.
    """
    have = staged(docs.groupBy(col(source_col).alias("_source")).agg(
        F.sum(F.coalesce(F.octet_length(col(text_col)), F.lit(0)) + F.lit(1)).alias("bytes")), "source-bytes")
    weight = F.pow("bytes", F.lit(flattening))
    if weights is not None:
        known = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))])
        weight = F.coalesce(F.try_element_at(known, F.col("_source")), F.lit(0.0)) if weights else F.lit(0.0)
    have = have.withColumn("weight", weight)
    total, corpus = have.agg(F.sum("weight"), F.sum("bytes")).first()
    share = F.col("weight") / F.lit(total or 1.0)
    return have.select("_source", "bytes", share.alias("target_share"),
                       (share * F.lit(float(corpus or 0) * size) / F.col("bytes")).alias("rate"))


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
        weights: dict[str, float] | None = None, size: float = 1.0, flattening: float = FLATTENING,
        seed: int = SEED) -> DataFrame:
    """The mixed corpus in shuffled order, with ``copy`` (from 1) and the source's ``rate``.

    A mean above 16 is drawn as a sum of smaller Poisson numbers, so no rate is too high.
    Rows that repeat id and text are repeated alike. Null and empty texts take part; null ids are drawn
    by their text. An empty table gives an empty mix. Other columns stay, except ones named like a result.
    """
    return carrying(docs, [id_col, source_col, text_col], ("copy", "rate"), lambda rows: _mix(
        rows, id_col, source_col, text_col, weights, size, flattening, seed))


def _mix(docs: DataFrame, id_col: str, source_col: str, text_col: str, weights: dict[str, float] | None, size: float,
         flattening: float, seed: int) -> DataFrame:
    rates = repetition_rates(docs, source_col, text_col, weights, size, flattening)
    parts = F.greatest(F.ceil(F.col("rate") / _PART_RATE), F.lit(1)).cast("int")
    rates = small_side(rates.select("_source", F.col("rate").alias("_rate"), parts.alias("_parts"),
                                    _poisson_table(F.col("rate") / parts).alias("_below")), "repetition-rates")
    drawn = docs.select(*without(docs, "copy", "rate"), F.xxhash64(F.lit(seed), col(id_col), col(text_col)).alias("_draw"))
    drawn = drawn.join(rates, col(source_col).eqNullSafe(F.col("_source")))
    times = F.aggregate(F.sequence(F.lit(1), F.col("_parts")), F.lit(0), lambda n, part: n + F.size(
        F.filter("_below", lambda below: below < _uniform(F.col("_draw"), part))))
    copies = drawn.withColumn("_times", times).where("_times > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
    copies = copies.withColumn("_order", F.xxhash64("_draw", "copy", F.lit("order")))
    return copies.repartition("_order").sortWithinPartitions("_order").select(
        *without(docs, "copy", "rate"), "copy", F.col("_rate").alias("rate"))


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus mixed so that small sources weigh more than their size."""
    return mix(read_table(spark, folder, "documents"))
