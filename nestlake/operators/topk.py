"""Exact top-k per group without sending a whole group to one task.

A window over a group sorts all of its rows in one task. Here rows are first spread
over ``buckets`` hash buckets of a spreading column, and each bucket keeps only its
own top k. The final rank then runs over at most ``k x buckets`` rows per group. The
result is exact: a row outside its bucket's top k has k better rows in that bucket,
so it cannot be in the group's top k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int, spread: str,
          buckets: int = 64, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k per ``group`` by ``order`` (a total order). Ties never share a rank."""
    bucket = F.pmod(F.xxhash64(F.col(spread)), F.lit(buckets))
    local = Window.partitionBy(*group, bucket).orderBy(*order)
    pre = df.withColumn("__local", F.row_number().over(local)).where(F.col("__local") <= k).drop("__local")
    final = Window.partitionBy(*group).orderBy(*order)
    ranked = pre.withColumn(rank_col, F.row_number().over(final).cast("int"))
    return ranked.where(F.col(rank_col) <= k)
