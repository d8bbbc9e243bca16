"""k-means over whole numbers, with an exact equal-average equal-variance search.

Centroids stand in order of their component sum. A vector looks at them outward from its own
sum. Two inequalities spare it most distances: how far two vectors' means lie apart, and how
far their deviations do, both bound the distance from below. What they leave is measured in
whole numbers, so the nearest centroid is exact and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from nestlake.llm.common import col, staged, without
from nestlake.sources.tables import read_table

CLUSTERS = 40
ROUNDS = 5
WIDTH = 64
SCALE = 256
SEED = 2
ROWS_AT_ONCE = 4096
# Larger components are cut to this, so that squared distances of 64 of them fit 64 bits.
LARGEST = (1 << 27) - 1
# Far above the rounding error of a deviation, far below what a distance can differ by.
ROUNDING = 1e-5
RESULTS = ("cluster", "distance", "cluster_inertia", "inertia", "centroid")


class Centroids:
    """Numbered whole-number centroids, searched for the nearest one of many vectors at once."""

    def __init__(self, components: list[list[int]]):
        rows = np.array(components, np.int64)
        total = rows.sum(1)
        self.number = np.argsort(total, kind="stable")
        self.rows = rows[self.number]
        self.total = total[self.number]
        self.deviation = deviation(self.rows)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's nearest centroid, ties to the smaller number, and the squared distance."""
        count, width = vectors.shape
        total, spread = vectors.sum(1), deviation(vectors)
        best = np.full(count, np.iinfo(np.int64).max)
        found = np.full(count, len(self.rows))
        above = np.searchsorted(self.total, total)
        below = above - 1
        live = np.arange(count)
        while len(live):
            low, high, mine = below[live], above[live], total[live]
            down = np.where(low >= 0, mine - self.total[low], np.inf)
            up = np.where(high < len(self.rows), self.total[np.minimum(high, len(self.rows) - 1)] - mine, np.inf)
            by_mean = np.minimum(down, up) ** 2 / width
            # The gap only grows from here on, so a vector is done once its mean rules out the next centroid.
            go_on = by_mean <= best[live] * (1 + 1e-9)
            live, by_mean, downward = live[go_on], by_mean[go_on], (down <= up)[go_on]
            at = np.where(downward, low[go_on], high[go_on])
            below[live] -= downward
            above[live] += ~downward
            gap = np.maximum(np.abs(spread[live] - self.deviation[at]) - ROUNDING, 0)
            near = by_mean + gap ** 2 <= best[live] * (1 + 1e-9)
            rows, at = live[near], at[near]
            distance = ((vectors[rows] - self.rows[at]) ** 2).sum(1)
            number = self.number[at]
            better = (distance < best[rows]) | ((distance == best[rows]) & (number < found[rows]))
            best[rows[better]], found[rows[better]] = distance[better], number[better]
        return found, best


def deviation(rows: np.ndarray) -> np.ndarray:
    """Length of each row once its mean is taken off every component."""
    return np.sqrt(((rows - rows.mean(1, keepdims=True)) ** 2).sum(1))


def _vectors(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    values = column.flatten().to_numpy().reshape(-1, width).astype(np.int64)
    return (values[at:at + ROWS_AT_ONCE] for at in range(0, len(values), ROWS_AT_ONCE))


def new_centroids(rows: DataFrame, old: list[list[int]]) -> list[list[int]]:
    """Assign every row and move each centroid to the floor of its rows' mean.

    A task sends one sum per centroid, and the driver gets one number per centroid and
    component. A centroid without rows stays where it is.
    """
    width = len(old[0])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = Centroids(old)
        counts, sums = np.zeros(len(old), np.int64), np.zeros((len(old), width), np.int64)
        for batch in batches:
            for vectors in _vectors(batch.column("vector"), width):
                found, _ = centroids.nearest(vectors)
                order = np.argsort(found, kind="stable")
                numbers, starts = np.unique(found[order], return_index=True)
                counts += np.bincount(found, minlength=len(old))
                sums[numbers] += np.add.reduceat(vectors[order], starts)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(range(len(old)), pa.int32()), "n": pa.array(counts),
                                          "sums": pa.array(list(sums), pa.list_(pa.int64()))})

    parts = rows.select("vector").mapInArrow(add_up, "cluster int, n long, sums array<long>").where("n > 0")
    totals = parts.select("cluster", "n", F.posexplode("sums").alias("at", "part")).groupBy("cluster", "at").agg(
        F.sum("n").alias("n"), F.sum("part").alias("total"))
    moved = [list(c) for c in old]
    for cluster, at, n, total in totals.collect():
        moved[cluster][at] = total // n
    return moved


def assign(rows: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """The rows with ``cluster`` and ``distance`` in place of ``vector``, their last column."""
    schema = StructType([*rows.schema.fields[:-1], StructField("cluster", IntegerType()), StructField("distance", LongType())])

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Centroids(centroids)
        for batch in batches:
            if len(batch):
                found, distance = map(np.concatenate, zip(*(
                    index.nearest(v) for v in _vectors(batch.columns[-1], len(centroids[0])))))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.int32()), pa.array(distance)],
                                                 names=schema.names)

    return rows.mapInArrow(locate, schema)


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, width: int = WIDTH,
            scale: int = SCALE, seed: int = SEED, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The rows with their ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid``.

    Components become the floor of ``scale`` times their value. Rows are left out when their
    vector is null, has another length than ``width``, or holds a null or non-finite component.
    The first centroids are the vectors whose ids have the smallest hashes under ``seed``; a
    table with fewer vectors gives fewer clusters, and one without any an empty result. Repeated
    rows count each time. Components beyond ``LARGEST`` after scaling count as that. All other
    columns stay, except the vector and ones with the name of a result.
    """
    vector = col(vector_col)
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    scaled = F.transform(vector, lambda x: F.floor(
        F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), col(id_col).cast("string")), 256)
    others = F.struct(*without(vectors, vector_col, *RESULTS))
    rows = vectors.where((F.size(vector) == width) & finite).select(
        others.alias("row"), order.alias("place"), scaled.alias("vector"))
    rows = staged(rows, "scaled-vectors")
    first = rows.orderBy(F.col("place").asc_nulls_last(), "vector").select("vector").limit(clusters).collect()
    centroids = [list(r["vector"]) for r in first] or [[0] * width]
    for _ in range(rounds):
        centroids = new_centroids(rows, centroids)
    assigned = staged(assign(rows.select("row", "vector"), centroids), "clusters")
    sums = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    table = vectors.sparkSession.createDataFrame(
        [(c, sums[c], sum(sums.values()), centroids[c]) for c in sorted(sums)],
        "number int, cluster_inertia long, inertia long, centroid array<long>")
    # One row per centroid, so the table stays small at any number of vectors.
    joined = assigned.join(F.broadcast(table), F.col("cluster") == F.col("number"))
    return joined.select("row.*", *RESULTS)


def run_vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster, distance and inertia of every vector, with a digest of its centroid."""
    found = cluster(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
