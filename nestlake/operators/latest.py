"""Latest row per key.

A window with ``row_number`` sends every version of a key to one task, and one key
may hold a third of all rows. Instead the latest row is a ``max`` over a struct that
starts with the ordering columns. The aggregate combines partially on the map side,
so each task ships one candidate per key and a hot key costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def latest_by(df: DataFrame, keys: list[str], order: list[Column | str], columns: list[str],
              extra_aggs: list[Column] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``order`` compares left to right, and null ranks lowest, as ``DESC NULLS LAST``.
    For a descending component, pass it negated. The remaining columns in
    ``columns`` break any tie that is left, so the pick is deterministic.
    ``extra_aggs`` are computed over all rows of the key in the same pass, e.g. a
    version count.
    """
    order_cols = [_c(o) for o in order]
    order_fields = [o.alias(f"__o{i}") for i, o in enumerate(order_cols)]
    payload = [F.col(c).alias(c) for c in columns if c not in keys]
    best = F.max(F.struct(*order_fields, *payload)).alias("__best")
    agg = df.groupBy(*keys).agg(best, *(extra_aggs or []))
    extra_names = [c for c in agg.columns if c not in keys and c != "__best"]
    return agg.select(*keys, *[F.col("__best").getField(c).alias(c) for c in columns if c not in keys],
                      *extra_names)
