"""Read Raw-zone tables stored as Parquet under one folder, ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("list_pages", "movie_docs", "series_docs", "id_lookups", "seed_lines")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table lazily. Catalyst prunes the scan to the columns a plan uses and
    pushes filters into the Parquet reader."""
    return spark.read.parquet(table_path(folder, name))


def list_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per list request sent: response_id, feed, page, http_status, fetched_at, body."""
    return read_table(spark, folder, "list_pages")


def movie_docs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per movie detail document landed in the Raw zone."""
    return read_table(spark, folder, "movie_docs")


def series_docs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per series detail document landed in the Raw zone."""
    return read_table(spark, folder, "series_docs")


def id_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """One row per find-by-external-id request."""
    return read_table(spark, folder, "id_lookups")


def seed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of the pipe-delimited seed catalogue."""
    return read_table(spark, folder, "seed_lines")
