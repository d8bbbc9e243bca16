"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestlake.llm.common import staged


def components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (bigint columns ``a``, ``b``) to the smallest node it reaches.

    Every round points a node's larger neighbours at the smallest one around it, then does
    the same for its smaller neighbours, until the table stops changing. The edges become
    one star per component after a logarithmic number of rounds. A hub's neighbours are
    reduced by a partial minimum, and the join that follows can be split on the hub.
    Each round is staged in shared storage, so none is lost with an executor. Returns
    ``node`` and ``root``; roots themselves are not listed.
    """
    edges = staged(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    state = None
    while True:
        found = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state or not found[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = found
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        low = staged(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "lowest")
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = staged(large.where("a <> b").distinct(), "stars")
        low = staged(large.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        edges = staged(small.union(low).distinct(), "edges")
