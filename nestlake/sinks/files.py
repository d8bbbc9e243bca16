"""File sinks.

Every writer replaces only what it writes. Partitioned tables use dynamic partition
overwrite, so rewriting one run date leaves the others in place. Batch files are one
JSON array per file, filed under partition folders that a rerun replaces as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], mode: str = "dynamic",
                      codec: str = "snappy") -> None:
    """Overwrite the partitions of ``df`` under ``path``. With ``mode='dynamic'``, other
    partitions stay. With ``'static'``, the whole table is replaced, which is Spark's
    default and usually a mistake for dated tables."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", mode).option("compression", codec)
     .partitionBy(*partition_cols).parquet(path))


def write_table(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Parquet table."""
    df.write.mode("overwrite").parquet(path)


def publish(tables: dict[str, DataFrame], root: str, partitioned: dict[str, list[str]] | None = None) -> dict[str, str]:
    """Write each table to ``root/<name>``. Returns the paths written."""
    partitioned = partitioned or {}
    paths = {}
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        if name in partitioned:
            write_partitioned(df, path, partitioned[name])
        else:
            write_table(df, path)
        paths[name] = path
    return paths


def write_json_batches(records: DataFrame, path: str, crawl_cols: list[str], batch_col: str,
                       order_col: str, record_json: Column) -> None:
    """Write one JSON array file per batch, records in ``order_col`` order.

    A batch holds at most a fixed number of records, so each collected group is bounded. With
    ``crawl_cols``, every crawl has a folder of its own, which a rerun replaces as a whole while
    other crawls stay. One task writes a crawl's batches in order, so Spark numbers the files.
    Without them, ``path`` belongs to one run: it is replaced, and each batch gets a folder.
    ``batch_number`` tells the batch from a file's path either way.
    """
    items = F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("k"), record_json.alias("j"))))
    # Records that lie by crawl are grouped into batches, and these written, without moving them again.
    placed = records.repartition(*crawl_cols) if crawl_cols else records
    batches = placed.groupBy(*crawl_cols, batch_col).agg(items.alias("items"))
    text = F.concat(F.lit("["), F.array_join(F.col("items.j"), ","), F.lit("]")).alias("value")
    if not crawl_cols:
        (batches.select(F.col(batch_col).alias("batch_no"), text).write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("batch_no").text(path))
        return
    in_order = batches.sortWithinPartitions(*crawl_cols, batch_col)
    (in_order.select(*crawl_cols, text).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", 1).partitionBy(*crawl_cols).text(path))


def batch_number(path: Column) -> Column:
    """The number, from 1, of the batch that lies at a path written by ``write_json_batches``."""
    folder = F.regexp_extract(path, r"/batch_no=([0-9]+)/", 1).try_cast("int")
    return F.coalesce(folder, F.regexp_extract(path, r"\.c([0-9]+)\.[a-z]+$", 1).try_cast("int") + 1)


def path_label(col: Column) -> Column:
    """A folder-safe label for a feed or other free text. A hash keeps texts apart that
    differ only in the characters replaced."""
    return F.concat_ws("-", F.regexp_replace(col, "[^A-Za-z0-9]+", "_"), F.lower(F.hex(F.xxhash64(col))))
