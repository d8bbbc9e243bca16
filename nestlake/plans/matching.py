"""Linking seed titles to API titles by name and year, where no external id links them."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestlake.functions.dates import iso_year
from nestlake.operators.latest import latest_by
from nestlake.plans import seeds
from nestlake.sources.tables import movie_docs, seed_lines, series_docs


def plain_name(name: str) -> str:
    """A name without accents, in lower case, with single spaces. Punctuation stays."""
    letters = (c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] != "M")
    return re.sub(r"\s+", " ", "".join(letters).lower()).strip()


def plain_names(names: Column) -> Column:
    """``plain_name`` of a column. Spark has no function that takes letters and accents apart."""
    @F.pandas_udf("string")
    def convert(batch: pd.Series) -> pd.Series:
        return batch.map(plain_name, na_action="ignore")

    return convert(names)


def names_by_year(rows: DataFrame, keys: list[str], year: Column, names: list[str]) -> DataFrame:
    """``keys``, ``year`` and each distinct plain ``name``. Rows without a year or a name give none."""
    listed = rows.select(*keys, year.alias("year"), F.explode(F.array_distinct(F.array(*names))).alias("name"))
    listed = listed.where(F.col("year").isNotNull() & F.col("name").isNotNull()).distinct()
    return listed.withColumn("name", plain_names(F.col("name"))).where(F.col("name") != "").distinct()


def seed_title_match(lines: DataFrame, movies: DataFrame, series: DataFrame) -> DataFrame:
    """API titles of the same year as a seed title that share one of its names.

    All landed versions of an API title count. ``candidates`` is the number of API titles that
    a seed title matches, so one that is 1 is a safe link.
    """
    first = latest_by(seeds.good_lines(lines).where(F.col("id").isNotNull()).withColumn("nearer_top", -F.col("line_no")),
                      ["id"], ["nearer_top"], ["title", "original_title", "start_year"])
    seed = names_by_year(first.withColumnRenamed("id", "external_id"), ["external_id"], F.col("start_year"),
                         ["title", "original_title"])
    api = names_by_year(movies.select(F.lit("movie").alias("kind"), F.col("id").alias("api_id"), "title", "original_title",
                                      "release_date"),
                        ["kind", "api_id"], iso_year("release_date"), ["title", "original_title"]).unionByName(
        names_by_year(series.select(F.lit("series").alias("kind"), F.col("id").alias("api_id"), "name", "original_name",
                                    "first_air_date"),
                      ["kind", "api_id"], iso_year("first_air_date"), ["name", "original_name"]))
    found = seed.join(api, ["year", "name"]).groupBy("external_id").agg(
        F.collect_set(F.struct("kind", "api_id")).alias("hits"))
    return found.select("external_id", F.size("hits").cast("long").alias("candidates"), F.inline("hits")).select(
        "external_id", "kind", "api_id", "candidates")


def run_seed_title_match(spark, folder: str) -> DataFrame:
    return seed_title_match(seed_lines(spark, folder), movie_docs(spark, folder), series_docs(spark, folder))
