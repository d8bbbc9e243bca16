"""Keeping published tables current, month by month: the movie star schema from changes
alone, and the release of all title tables as one set."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions.arrays import all_non_empty, distinct_ids, non_empty
from nestlake.functions.dates import utc_date
from nestlake.operators.latest import latest_by
from nestlake.plans import movies, series
from nestlake.plans import sql as _sql
from nestlake.session import fresh_folder, lake_root
from nestlake.sinks.releases import open_table, read_released, release_log, switch_to, write_tables
from nestlake.sources.tables import movie_docs

# What decides which document of a movie is its current one.
VERSION = ("landed_at", "raw_path", "vote_count", "popularity", "title", "revenue")
REFRESH_NOTES = ("added bigint, removed bigint, updated bigint, titles bigint, revenue bigint, horror bigint, "
                 "mystery bigint")


def landing_months(*tables: DataFrame) -> list[date]:
    """First days of the UTC months in which documents landed, in order."""
    months = [t.select(F.trunc(utc_date("landed_at"), "month").alias("month")).distinct() for t in tables]
    return sorted({row["month"] for found in months for row in found.collect()})


def landed_in(docs: DataFrame, month: date) -> DataFrame:
    return docs.where(F.trunc(utc_date("landed_at"), "month") == F.lit(month))


# ---------------------------------------------------------------- movie star

def _star_of(grain: DataFrame) -> dict[str, DataFrame]:
    return {"movie_title_fact": movies.title_fact_from(grain), "movie_genre_bridge": movies.genre_bridge_from(grain),
            "movie_cast_bridge": movies.cast_bridge_from(grain), "movie_company_bridge": movies.company_bridge_from(grain),
            "movie_country_bridge": movies.country_bridge_from(grain)}


def refresh_movie_star(spark: SparkSession, docs: DataFrame, root: str, month: date) -> bool:
    """Apply newly landed documents to the star below ``root`` and log what that changed.

    Only movies with a document newer than the one last applied are touched. They leave the
    fact and all bridges, and those whose new document has all four arrays enter again. A small
    table keeps the version applied last for every movie, so documents that come twice or late
    change nothing. All tables become current together. Returns whether anything changed.
    """
    columns = [*movies.FACT_COLUMNS, "genres", "credits", "production_companies", "production_countries"]
    flagged = movies.slim_cast(docs).withColumn("complete", all_non_empty(movies.MOVIE_ARRAYS))
    latest = latest_by(flagged, ["id"], list(VERSION), list(dict.fromkeys(["complete", *columns, *VERSION]))).withColumn(
        "version", F.struct(*VERSION))
    star = read_released(spark, root)
    if star:
        applied = star["movie_versions"].select(F.col("movie_id").alias("id"), F.col("version").alias("before"),
                                                F.col("complete").alias("was_in"))
        latest = latest.join(applied, "id", "left").where(F.col("before").isNull() | (F.col("version") > F.col("before")))
    else:
        latest = latest.withColumn("was_in", F.lit(None).cast("boolean"))
    changes = fresh_folder(f"{root}/_changes", str(month))
    latest.write.parquet(changes)
    latest = spark.read.parquet(changes)
    was_in, is_in = F.coalesce("was_in", F.lit(False)), F.col("complete")
    counts = latest.agg(F.count(F.lit(1)).alias("n"), F.count_if(~was_in & is_in).alias("added"),
                        F.count_if(was_in & ~is_in).alias("removed"), F.count_if(was_in & is_in).alias("updated")).first()
    if not counts["n"]:
        return False
    new = _star_of(latest.where("complete"))
    new["movie_versions"] = latest.select(F.col("id").alias("movie_id"), "version", "complete")
    touched = latest.select(F.col("id").alias("movie_id"))
    written = write_tables({name: star[name].join(touched, "movie_id", "left_anti").unionByName(df) if star else df
                            for name, df in new.items()}, root, "movie_id")
    fact, genres = (open_table(spark, written[name]) for name in ("movie_title_fact", "movie_genre_bridge"))
    totals = fact.agg(F.count(F.lit(1)).alias("titles"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue")).first()
    compared = genres.agg(F.count_if(F.col("genre_id") == movies.HORROR).alias("horror"),
                          F.count_if(F.col("genre_id") == movies.MYSTERY).alias("mystery")).first()
    notes = counts.asDict() | totals.asDict() | compared.asDict()
    switch_to(spark, root, str(month), written, notes)
    return True


def refresh_log(spark: SparkSession, root: str) -> DataFrame:
    """What each refresh of the star changed, and the star's totals after it."""
    notes = F.from_json("notes", REFRESH_NOTES)
    return release_log(spark, root).select(F.col("label").cast("date").alias("run_month"), notes.alias("n")).select(
        "run_month", "n.*")


def run_movie_star_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star month by month from the documents as they landed."""
    docs, root = movie_docs(spark, folder), fresh_folder(lake_root(spark), "movie-star-refresh")
    for month in landing_months(docs):
        refresh_movie_star(spark, landed_in(docs, month), root, month)
    return refresh_log(spark, root)


# ---------------------------------------------------------------- releases of all title tables

def _current_titles(docs: DataFrame, arrays: tuple[str, ...], title: str, columns: list[str]) -> DataFrame:
    """Each title's current document, if all its arrays are filled, with its distinct ``genre_ids``."""
    filled = sum((F.when(non_empty(a), 1).otherwise(0) for a in arrays), F.lit(0))
    rows = docs.select("id", *dict.fromkeys(["landed_at", "raw_path", "vote_count", "popularity", title, *columns]),
                       filled.alias("filled"), distinct_ids("genres").alias("genre_ids"))
    order = ["landed_at", "raw_path", "vote_count", "popularity", title, "filled", F.size("genre_ids")]
    kept = list(dict.fromkeys([title, "filled", *columns, "genre_ids"]))
    return latest_by(rows, ["id"], order, kept).where(F.col("filled") == len(arrays))


def release_tables(movie: DataFrame, tv: DataFrame) -> dict[str, DataFrame]:
    """The title fact and the genre bridge of both entities, from all documents given."""
    films = _current_titles(movie, movies.MOVIE_ARRAYS, "title", movies.FACT_COLUMNS)
    shows = _current_titles(tv, series.SERIES_ARRAYS, "name", series.FACT_COLUMNS)
    return {"movie_title_fact": movies.title_fact_from(films),
            "movie_genre_bridge": films.select(F.col("id").alias("movie_id"), F.explode("genre_ids").alias("genre_id")),
            "series_title_fact": series.title_fact_from(shows),
            "series_genre_bridge": shows.select(F.col("id").alias("series_id"), F.explode("genre_ids").alias("genre_id"))}


RELEASE_KEYS = {"movie_title_fact": "movie_id", "movie_genre_bridge": "movie_id", "series_title_fact": "series_id",
                "series_genre_bridge": "series_id"}


def publish_catalog(spark: SparkSession, tables: dict[str, DataFrame], root: str, month: date) -> None:
    """Publish one month's tables as one set, in the buckets that they are joined on."""
    switch_to(spark, root, str(month), write_tables(tables, root, RELEASE_KEYS))


# ---------------------------------------------------------------- SQL restatements

MOVIE_STAR_REFRESH_SQL = f"""
WITH landed AS (
  SELECT *, date_trunc('month', timezone('UTC', landed_at))::DATE AS month,
         coalesce({_sql.MOVIE_ARRAYS_PRESENT}, false) AS complete FROM movie_docs),
months AS (SELECT DISTINCT month AS run_month FROM landed),
monthly AS (
  SELECT * FROM landed
  QUALIFY row_number() OVER (PARTITION BY id, month ORDER BY landed_at DESC, raw_path DESC, vote_count DESC NULLS LAST,
    popularity DESC NULLS LAST, title DESC NULLS LAST, revenue DESC NULLS LAST) = 1),
steps AS (SELECT *, coalesce(lag(complete) OVER (PARTITION BY id ORDER BY month), false) AS was_in FROM monthly),
changes AS (
  SELECT month, count(*) FILTER (WHERE complete AND NOT was_in) AS added,
         count(*) FILTER (WHERE was_in AND NOT complete) AS removed, count(*) FILTER (WHERE was_in AND complete) AS updated
  FROM steps GROUP BY month),
standing AS (
  SELECT m.run_month, s.* FROM months m JOIN monthly s ON s.month <= m.run_month
  QUALIFY row_number() OVER (PARTITION BY m.run_month, s.id ORDER BY s.month DESC) = 1)
SELECT m.run_month, c.added, c.removed, c.updated, count(*) FILTER (WHERE s.complete) AS titles,
       CAST(coalesce(sum(s.revenue) FILTER (WHERE s.complete), 0) AS BIGINT) AS revenue,
       count(*) FILTER (WHERE s.complete AND list_contains(list_transform(s.genres, lambda g: g.id), 27)) AS horror,
       count(*) FILTER (WHERE s.complete AND list_contains(list_transform(s.genres, lambda g: g.id), 9648)) AS mystery
FROM months m JOIN changes c ON c.month = m.run_month JOIN standing s USING (run_month) GROUP BY ALL"""
