"""Publishing several tables as one release.

A release writes its tables to folders of their own, where no reader looks yet. One line in
the release log then makes all of them current together. A run that breaks off before that
line leaves the earlier release as it was. Tables are stored in buckets of their key, so
tables of one release join on it without moving rows.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 8
_LOG = "number long, label string, tables string, notes string"


@dataclass(frozen=True)
class Release:
    """``tables`` holds, for each table, its name in the catalog and all that opening it takes."""

    number: int
    label: str
    tables: dict[str, dict]


def _log_path(root: str) -> str:
    return f"{root.rstrip('/')}/_releases"


def release_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per release: ``number``, ``label``, ``tables`` and ``notes``, the last two as JSON."""
    path = spark._jvm.org.apache.hadoop.fs.Path(_log_path(root))
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], _LOG)
    return spark.read.schema(_LOG).json(_log_path(root))


def current_release(spark: SparkSession, root: str) -> Release | None:
    row = release_log(spark, root).agg(F.max_by(F.struct("number", "label", "tables"), "number")).first()[0]
    return Release(row["number"], row["label"], json.loads(row["tables"])) if row else None


def write_tables(tables: dict[str, DataFrame], root: str, key: str | dict[str, str], buckets: int = BUCKETS) -> dict[str, dict]:
    """Write tables that no reader sees yet, in buckets of ``key``. Returns what ``switch_to`` takes.

    Take about one bucket for each 200 MB of the largest table, and the same number for all.
    """
    run = uuid.uuid4().hex[:12]

    def write(name: str) -> dict:
        df, on = tables[name], key if isinstance(key, str) else key[name]
        entry = {"name": f"{name}_{run}", "path": f"{root.rstrip('/')}/{name}/{run}", "key": on, "buckets": buckets,
                 "columns": df.schema.toDDL()}
        (df.repartition(buckets, on).write.bucketBy(buckets, on).sortBy(on)
         .option("path", entry["path"]).saveAsTable(entry["name"]))
        return entry

    # Each write is a Spark job of its own, and small ones leave most of a cluster idle.
    with ThreadPoolExecutor(len(tables)) as pool:
        return dict(zip(tables, pool.map(write, tables)))


def switch_to(spark: SparkSession, root: str, label: str, written: dict[str, dict], notes: dict | None = None) -> None:
    """Make the written tables the current release, all at once."""
    now = current_release(spark, root)
    line = ((now.number if now else 0) + 1, label, json.dumps(written), json.dumps(notes or {}))
    spark.createDataFrame([line], _LOG).coalesce(1).write.mode("append").json(_log_path(root))


def open_table(spark: SparkSession, entry: dict) -> DataFrame:
    """A written table with its buckets, registered first where this session does not know it."""
    if not spark.catalog.tableExists(entry["name"]):
        spark.sql(f"CREATE TABLE {entry['name']} ({entry['columns']}) USING parquet CLUSTERED BY ({entry['key']}) "
                  f"SORTED BY ({entry['key']}) INTO {entry['buckets']} BUCKETS LOCATION '{entry['path']}'")
    return spark.table(entry["name"])


def read_released(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All tables of the current release; none before the first one."""
    now = current_release(spark, root)
    return {name: open_table(spark, entry) for name, entry in now.tables.items()} if now else {}
