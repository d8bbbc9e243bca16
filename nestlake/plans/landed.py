"""Jobs that go through the JSON files of the Raw zone: refining what lies there, and landing
the detail documents that are missing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nestlake.functions.arrays import fanout
from nestlake.operators.flatten import unnest
from nestlake.operators.latest import latest_by
from nestlake.operators.ordinal import prefix_offsets
from nestlake.plans import crawl, movies, series
from nestlake.plans import sql as _sql
from nestlake.session import fresh_folder, lake_root
from nestlake.sinks.files import batch_number, publish, write_json_batches, write_table
from nestlake.sources.raw import doc_schema_of, read_landed_days, read_landed_json
from nestlake.sources.responses import is_json_object
from nestlake.sources.tables import list_pages, movie_docs, read_table

SERIES_COLUMNS = ["collection_date", "series_id", "title", "creator_id", "genre_id", "network_id", "company_id",
                  "country_name", "origin_country", "season_number", "season_episodes", "episode_runtime"]


def refine_series_files(spark: SparkSession, files: str, schema: StructType, from_day: date, to_day: date,
                        root: str) -> DataFrame:
    """Refine the series files under ``files`` that were collected from one day to another.

    Files are picked by their folders before any is read. The documents that reach the wide
    table are staged once; the wide table, partitioned by collection day, and the dimensions
    come from that copy. Days refined earlier stay, except those refined again. Returns the
    wide rows of these days.
    """
    docs = read_landed_days(spark, files, schema, from_day, to_day)
    staging = f"{root}/_staging/series_files"
    series.reaches_wide(docs).select("collection_date", *series.REFINE_COLUMNS).write.mode("overwrite").parquet(staging)
    kept = spark.read.parquet(staging)
    wide = unnest(kept, series.SERIES_UNNEST, keep=["collection_date", *series.series_scalars()], prefilter=False)
    path = publish({"series_wide": wide}, f"{root}/Trusted", {"series_wide": ["collection_date"]})["series_wide"]
    publish({"series_dim_title": series.dim_title(kept, complete=True),
             "series_dim_creator": series.dim_creator(kept, complete=True),
             "series_dim_network": series.dim_network(kept, complete=True),
             "series_dim_company": series.dim_company(kept, complete=True),
             "series_dim_season": series.dim_season(kept, complete=True)}, f"{root}/Refined")
    rows = spark.read.schema(wide.schema).parquet(path)
    return rows.where(rows["collection_date"].between(from_day, to_day)).select(*SERIES_COLUMNS)


# ---------------------------------------------------------------- missing movie details

BATCH_SIZE = 100
SPREAD = 64


def latest_details(details: DataFrame) -> DataFrame:
    """``movie_id`` and ``body`` of each movie's latest usable response: status 200 and one JSON object.

    Usable comes first in the order and is tested afterwards, so each body is parsed once.
    """
    ok = details.where(F.col("http_status") == 200).withColumn("usable", is_json_object(F.col("body")))
    latest = latest_by(ok, ["movie_id"], ["usable", "fetched_at", "detail_id"], ["body", "usable"])
    return latest.where("usable").drop("usable")


def backfill_movie_details(spark: SparkSession, pages: DataFrame, docs: DataFrame, details: DataFrame, root: str,
                           run_date) -> DataFrame:
    """Land the detail documents of listed movies that have none yet, and refine them.

    The bodies are landed as they came, in numbered files of 100 below the run's day, and the
    movie wide table is built from those files. Numbers come from the sizes of hash buckets
    that each put their own rows in order, so no task sorts all movies. Listed movies without a
    usable response are reported in a table of their own. Returns one row per landed movie.
    """
    backlog = crawl.missing_movie_details(pages, docs).select("movie_id")
    found = backlog.join(latest_details(details), "movie_id", "left")
    staging = f"{root}/_staging/movie_details"
    write_table(found, staging)
    found = spark.read.parquet(staging)
    write_table(found.where(F.col("body").isNull()).select("movie_id"), f"{root}/Quarantine/MovieDetailMisses")
    numbered = prefix_offsets(found.where(F.col("body").isNotNull()), [F.pmod(F.xxhash64("movie_id"), F.lit(SPREAD))],
                              ["movie_id"], F.lit(1), "ordinal")
    batched = numbered.withColumn("batch_no", (F.floor(F.col("ordinal") / BATCH_SIZE) + 1).cast("int"))
    year, month, day = str(run_date).split("-")
    files = f"{root}/Raw/Catalog/JSON/Movies/{year}/{month}/{day}/details"
    write_json_batches(batched, files, [], "batch_no", "ordinal", F.col("body"))

    if found.where(F.col("body").isNotNull()).isEmpty():
        landed = spark.createDataFrame([], doc_schema_of(docs)).withColumn("raw_path", F.lit(None).cast("string"))
    else:
        landed = read_landed_json(spark, files, doc_schema_of(docs))
    publish({"movie_wide": movies.movie_wide(landed, run_date)}, f"{root}/Trusted", {"movie_wide": movies.RUN_COLUMNS})
    return landed.select(F.col("id").alias("movie_id"), batch_number(F.col("raw_path")).alias("batch_no"), "title",
                         "release_date", "revenue", "vote_count", fanout(movies.MOVIE_ARRAYS).alias("wide_rows"))


def run_movie_detail_backfill(spark: SparkSession, folder: str, run_date) -> DataFrame:
    root = fresh_folder(lake_root(spark), "movie-detail-backfill")
    return backfill_movie_details(spark, list_pages(spark, folder), movie_docs(spark, folder),
                                  read_table(spark, folder, "movie_details"), root, run_date)


# ---------------------------------------------------------------- SQL restatements

# All but the batch numbers, which may fall either way.
MOVIE_DETAIL_BACKFILL_SQL = f"""
WITH {_sql.ACCEPTED_ELEMENTS},
backlog AS (
  SELECT DISTINCT TRY_CAST(el->>'id' AS BIGINT) AS movie_id FROM elements
  WHERE starts_with(feed, 'discover/movie') OR starts_with(feed, 'movie/')),
latest AS (
  SELECT * FROM movie_details WHERE http_status = 200 AND {_sql.IS_OBJECT}
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC, detail_id DESC) = 1),
sizes AS (
  SELECT *, coalesce(json_array_length(body, '$.genres'), 0) * coalesce(json_array_length(body, '$.credits.cast'), 0)
            * coalesce(json_array_length(body, '$.production_companies'), 0)
            * coalesce(json_array_length(body, '$.production_countries'), 0) AS wide_rows FROM latest)
SELECT movie_id, body->>'title' AS title, body->>'release_date' AS release_date, CAST(body->>'revenue' AS BIGINT) AS revenue,
       CAST(body->>'vote_count' AS BIGINT) AS vote_count, CAST(wide_rows AS BIGINT) AS wide_rows
FROM sizes JOIN backlog USING (movie_id) WHERE movie_id NOT IN (SELECT id FROM movie_docs)"""

SERIES_FILES_WIDE_SQL = f"""
SELECT {_sql.path_date('d.raw_path')} AS collection_date, d.id AS series_id, d.name AS title, cb.e.id AS creator_id,
       g.e.id AS genre_id, n.e.id AS network_id, pc.e.id AS company_id, pk.e.name AS country_name, oc.e AS origin_country,
       s.e.season_number AS season_number, s.e.episode_count AS season_episodes, ert.e AS episode_runtime
{series._SERIES_FROM}"""
