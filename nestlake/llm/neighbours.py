"""Nearest vectors by cross-polytope hashing.

A fast pseudo-random rotation (random signs and a Hadamard transform, three times over)
turns each unit vector, and its nearest signed axis is its cell. Every vector is filed in
one cell per table. A query looks into the cells of its few nearest axes in each table,
and everything found there is ranked by exact distance on the original vectors.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestlake.llm.common import col, small_side, staged
from nestlake.sources.tables import read_table

NEIGHBOURS = 10
TABLES = 10
PROBES = 12
CELL_ROWS = 1 << 14
SEED = 5
_FOUND = "query_id long, vec_id long, score double"


def hadamard(x: np.ndarray) -> np.ndarray:
    """Orthonormal Walsh-Hadamard transform of each row; the width is a power of two."""
    rows, width = x.shape
    half = 1
    while half < width:
        pairs = x.reshape(rows, -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(rows, width)
        half *= 2
    return x / math.sqrt(width)


def nearest_axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """Codes of the ``probes`` signed axes nearest to each rotated vector, nearest first."""
    width = max(2, 1 << (vectors.shape[1] - 1).bit_length())
    x = np.zeros((len(vectors), width))
    x[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng([SEED, table, 0]).choice([-1.0, 1.0], (3, width))
    x = reduce(lambda y, s: hadamard(y * s), signs, x)
    return np.argsort(-np.concatenate([x, -x], 1), axis=1, kind="stable")[:, :probes]


def cells(vectors: np.ndarray, tables: int, probes: int) -> np.ndarray:
    """One row per vector: the cells to look into, over all tables. One probe gives its own cells."""
    return np.concatenate([(table << 32) + nearest_axes(vectors, table, probes) for table in range(tables)], 1)


def cells_of(vector: Column, tables: int, probes: int) -> Column:
    @F.pandas_udf("array<long>")
    def locate(batch: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(batch), dtype=object)
        for _, same_length in batch.groupby(batch.map(len)):
            found = cells(np.stack(same_length.to_list()), tables, probes)
            for at, row in zip(same_length.index, found):
                out[at] = row
        return out

    return locate(vector)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.stack(column.to_numpy()) if len(column) else np.zeros((0, 1))


def nearest_in_cell(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` rows of a cell nearest to each query by exact distance, ties to the smaller id."""
    q_ids, ids = queries["query_id"].to_numpy(), rows["vec_id"].to_numpy()
    q_all, all_rows = _matrix(queries["query_vector"]), _matrix(rows["vector"])
    found: list[tuple] = []
    norms = (all_rows ** 2).sum(1)
    for at in range(0, len(q_ids) if len(ids) else 0, 256):
        q = q_all[at:at + 256]
        rough = norms - 2 * q @ all_rows.T + (q ** 2).sum(1)[:, None]
        rough[q_ids[at:at + 256, None] == ids] = np.inf
        limit = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        slack = 1e-9 * (1 + norms.max() + (q ** 2).sum(1))
        for i, row in enumerate(rough):
            near = np.flatnonzero((row <= limit[i] + slack[i]) & np.isfinite(row))
            exact = np.sqrt(((all_rows[near] - q[i]) ** 2).sum(1))
            best = np.lexsort((ids[near], exact))[:k]
            found += zip([q_ids[at + i]] * len(best), ids[near][best], exact[best])
    names = ("query_id", "vec_id", "score")
    columns = list(zip(*found)) or [[], [], []]
    return pa.table({n: pa.array(c, t) for n, c, t in zip(names, columns, (pa.int64(), pa.int64(), pa.float64()))})


def _compare(index: DataFrame, wanted: DataFrame, k: int) -> DataFrame:
    """Compare per cell. A cell with many rows is dealt into blocks, and its queries go to each."""
    counts = index.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / CELL_ROWS).cast("int").alias("blocks"))
    counts = small_side(counts, "cell-blocks")
    rows = index.join(counts, "cell").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")).drop("blocks")
    queries = wanted.join(counts, "cell").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return queries.drop("blocks").groupBy("cell", "block").cogroup(rows.groupBy("cell", "block")).applyInArrow(
        lambda q, r: nearest_in_cell(q, r, k), _FOUND)


def nearest(vectors: DataFrame, queries: Column, k: int = NEIGHBOURS, id_col: str = "vec_id",
            vector_col: str = "embedding", tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """For each row that ``queries`` selects, its ``k`` nearest other rows found.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean distance;
    ties go to the smaller id. Vectors that are null, zero, or hold null or non-finite
    components take no part, nor do rows without an id; vectors of different length never
    meet. Of equal vectors only the ``k`` + 1 with the smallest ids can be in a result, so
    only those are filed. A query that finds fewer than ``k`` is compared with all rows, in
    blocks. The search is the same at every size, so that large tables lose no neighbours
    that small ones find.
    """
    vector = col(vector_col).cast("array<double>")
    rows = vectors.select(col(id_col).cast("long").alias("vec_id"), vector.alias("vector"), queries.alias("is_query"))
    rows = rows.where("vec_id is not null and vector is not null").where(
        F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists("vector", lambda x: x != 0)).distinct()
    rows = staged(rows, "vectors")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    unit = F.transform("vector", lambda x: x / norm)
    by_vector = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    filed = rows.withColumn("nth", by_vector).where(F.col("nth") <= k + 1).select("vec_id", "vector")
    wanted = rows.where("is_query")

    def cell(probes: int) -> Column:
        found = cells_of(unit, tables, probes)
        return F.explode(F.transform(found, lambda c: F.struct(F.size("vector").alias("length"), c.alias("code"))))

    def asked(df: DataFrame, cell: Column) -> DataFrame:
        return df.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query_vector"), cell.alias("cell"))

    found = _compare(filed.withColumn("cell", cell(1)), asked(wanted, cell(probes)), k)
    found = staged(found.distinct(), "neighbours")
    enough = found.groupBy(F.col("query_id").alias("vec_id")).count().where(F.col("count") >= k)
    short = staged(wanted.join(enough, "vec_id", "left_anti"), "short-queries")
    if short.count():
        everything = F.struct(F.size("vector").alias("length"), F.lit(-1).cast("long").alias("code"))
        found = found.union(_compare(filed.withColumn("cell", everything), asked(short, everything), k)).distinct()
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
