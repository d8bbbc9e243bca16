"""Continuous versions of the refine, current-version and crawl-status jobs.

Sources are folders that files land in. Each run uses ``availableNow``: it processes
everything that has landed, in bounded micro-batches, and stops. A scheduler can
start it again. Recovery comes from the checkpoint, never from the data.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestlake.functions.dates import iso_year, utc_date
from nestlake.operators.flatten import unnest
from nestlake.operators.latest import latest_by
from nestlake.plans import movies
from nestlake.session import checkpoint_dir

STREAM_WIDE_COLUMNS = ["movie_id", "genre_id", "actor_id", "credit_id", "company_id", "country_code",
                       "release_year", "revenue", "raw_path"]


def landed_stream(spark: SparkSession, folder: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder``, oldest first, at most ``max_files`` per
    micro-batch when given, else everything that has landed."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(folder)


def stream_wide_rows(docs: DataFrame) -> DataFrame:
    """The movie wide table restricted to its keys, year, revenue and source path.
    It is stateless: each source row expands on its own."""
    keep = [F.col("id").alias("movie_id"), iso_year("release_date").alias("release_year"), "revenue", "raw_path"]
    wide = unnest(docs, movies.MOVIE_UNNEST, keep=keep)
    return wide.select(*STREAM_WIDE_COLUMNS)


def refine_movie_stream(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
                        max_files: int | None = None) -> None:
    """Append the wide rows of newly landed movie documents to a Parquet table.

    The file sink commits each micro-batch once, under its checkpoint. A restart
    neither loses nor repeats a committed batch.
    """
    query = (stream_wide_rows(landed_stream(spark, source, schema, max_files)).writeStream
             .format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()


# ---------------------------------------------------------------- current versions

CURRENT_COLUMNS = ["title", "popularity", "vote_count", "raw_path", "landed_at"]
CURRENT_ORDER = ["landed_at", "raw_path", "vote_count", "popularity"]


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")


def current_rows(spark: SparkSession, table: str) -> tuple[DataFrame | None, int]:
    """Rows of each bucket's newest version, and the newest version of all.

    The versions are partitions, and each bucket has one that counts. That short list picks
    the folders, so older versions are never read. Without a table the result is None and 0.
    """
    try:
        rows = spark.read.parquet(table)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None, 0
    newest = [tuple(r) for r in rows.groupBy("bucket").agg(F.max("version")).collect()]
    current = reduce(or_, ((F.col("bucket") == b) & (F.col("version") == v) for b, v in newest), F.lit(False))
    return rows.where(current), max((v for _, v in newest), default=0)


def merge_latest_batch(spark: SparkSession, batch: DataFrame, table: str, buckets: int) -> None:
    """Merge one micro-batch into the current-version table at ``table``.

    The table is partitioned by version, one per micro-batch, and by a hash bucket of
    ``id``. The buckets that the batch touches are merged with their newest version and written
    as a new one, so a batch that fails half-way has replaced nothing. Versions are numbered
    from the table, so they also go on after a lost checkpoint. The merge keeps the greater
    (landed_at, raw_path, vote_count, popularity): an older document that arrives late never
    replaces a newer one, and a batch that is replayed changes nothing. Choose ``buckets`` so
    that one holds about as many ids as a batch brings.
    """
    incoming = latest_by(batch, ["id"], CURRENT_ORDER, CURRENT_COLUMNS).withColumn("bucket", _bucket(buckets))
    current, version = current_rows(spark, table)
    if current is not None:
        touched = incoming.select("bucket").distinct()
        current = current.join(touched, "bucket", "left_semi").select(*incoming.columns)
        incoming = latest_by(current.unionByName(incoming), ["id"], CURRENT_ORDER, CURRENT_COLUMNS).withColumn(
            "bucket", _bucket(buckets))
    incoming.write.partitionBy("bucket").parquet(f"{table}/version={version + 1}")


def upsert_latest_stream(spark: SparkSession, source: str, schema: StructType, table: str, checkpoint: str,
                         buckets: int = 64, max_files: int | None = None) -> None:
    """Keep ``table`` holding the current version of every movie as documents land."""
    checkpoint_dir(spark)
    stream = landed_stream(spark, source, schema, max_files).select("id", *CURRENT_COLUMNS)
    query = (stream.writeStream.foreachBatch(lambda df, _: merge_latest_batch(spark, df, table, buckets))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_current(spark: SparkSession, table: str) -> DataFrame:
    return current_rows(spark, table)[0].select("id", *CURRENT_COLUMNS)


# ---------------------------------------------------------------- crawl status

def status_counts(responses: DataFrame) -> DataFrame:
    """Responses and empty bodies per feed, UTC day and status.

    There is deliberately no watermark: a response that arrives days late is still
    counted in its own day. State is one small row per (feed, day, status).
    """
    empty = F.col("body").isNull() | (F.col("body") == "")
    return (responses.groupBy("feed", utc_date("fetched_at").alias("day"), "http_status")
            .agg(F.count(F.lit(1)).alias("responses"), F.count_if(empty).alias("empty_bodies")))


def crawl_status_stream(spark: SparkSession, source: str, schema: StructType, table: str, checkpoint: str,
                        max_files: int | None = None) -> None:
    """Maintain the status counts as responses land. After every micro-batch the full,
    updated result replaces ``table``. The counts live in the checkpointed state store."""
    def write(df: DataFrame, _):
        df.write.mode("overwrite").parquet(table)

    query = (status_counts(landed_stream(spark, source, schema, max_files)).writeStream
             .outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
