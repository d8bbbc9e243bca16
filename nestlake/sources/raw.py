"""Reading landed Raw JSON files back as typed nested documents.

Each landed file holds one JSON array of documents, so files are read with
``multiLine``. Without it, Spark finds only corrupt records. A declared schema
replaces inference: inference would type an always-empty array as array<string>,
and a field that mixes numbers and objects as string. The file a document came
from is kept as ``raw_path``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestlake.functions.dates import path_date
from nestlake.sinks.landing import MICROSECONDS


def day_folders(spark: SparkSession, path: str, from_day: date, to_day: date) -> list[str]:
    """The ``<year>/<month>/<day>`` folders under ``path`` from one day to another, both included.

    Months and days may be zero-padded or not. Only the folders' names are listed, one for
    each day, so files of other days are never opened.
    """
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/*/*/*")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    picked = []
    for folder in (str(status.getPath()) for status in found):
        try:
            day = date(*map(int, folder.split("/")[-3:]))
        except ValueError:
            continue
        if from_day <= day <= to_day:
            picked.append(folder)
    return picked


def read_landed_days(spark: SparkSession, path: str, schema: StructType, from_day: date, to_day: date) -> DataFrame:
    """The documents in the files of these collection days, with ``raw_path`` and ``collection_date``."""
    folders = day_folders(spark, path, from_day, to_day)
    if not folders:
        empty = spark.createDataFrame([], schema)
        return empty.withColumns({"raw_path": F.lit(None).cast("string"), "collection_date": F.lit(None).cast("date")})
    return read_landed_json(spark, folders, schema).withColumn("collection_date", path_date("raw_path"))


def read_landed_json(spark: SparkSession, path: str | list[str], schema: StructType | str,
                     recursive: bool = True) -> DataFrame:
    """All JSON array files under ``path`` as rows of ``schema``, with ``raw_path``.

    ``recursive`` reads nested dated folders that are not ``key=value`` partitions.
    """
    reader = spark.read.schema(schema).option("multiLine", "true").option("timestampFormat", MICROSECONDS)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.json(path)
    return df.withColumn("raw_path", F.col("_metadata.file_path"))


def on_collection_day(df: DataFrame, day, path_col: str = "raw_path") -> DataFrame:
    """Rows whose file sits under the ``y/m/d`` folders of ``day``, padded or not."""
    return df.where(path_date(F.col(path_col)) == F.lit(str(day)).cast("date"))


def doc_schema_of(table: DataFrame, drop: tuple[str, ...] = ("raw_path", "landed_at")) -> StructType:
    """The document schema of a landed-documents table, without its landing columns."""
    return StructType([f for f in table.schema.fields if f.name not in drop])
