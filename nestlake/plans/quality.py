"""Checks and inventories over landed documents: validation flags, fan-out before
flattening, the latest version per id, metric changes between collection days and
the raw file inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestlake.functions.arrays import fanout, non_empty
from nestlake.functions.dates import iso_date, path_date, utc_date
from nestlake.operators.latest import latest_by
from nestlake.plans import movies, series
from nestlake.plans import sql as _sql
from nestlake.session import fresh_folder, lake_root
from nestlake.sinks.files import write_table
from nestlake.sources.tables import movie_docs, series_docs


def movie_docs_validate(docs: DataFrame) -> DataFrame:
    """Per document, the flags that decide whether the refine job can use it."""
    bad_date = F.col("release_date").isNotNull() & iso_date("release_date").isNull()
    empties = {
        "empty_genres": ~non_empty("genres"), "empty_cast": ~non_empty("credits.cast"),
        "empty_companies": ~non_empty("production_companies"), "empty_countries": ~non_empty("production_countries"),
    }
    bad_revenue = F.coalesce(F.col("revenue") < 0, F.lit(True))
    late = F.coalesce(utc_date("landed_at") > path_date("raw_path"), F.lit(False))
    flagged = docs.select("id", "raw_path", bad_date.alias("bad_date"),
                          *[c.alias(n) for n, c in empties.items()], bad_revenue.alias("bad_revenue"),
                          late.alias("late"))
    valid = ~(F.col("empty_genres") | F.col("empty_cast") | F.col("empty_companies") | F.col("empty_countries")
              | F.col("bad_revenue"))
    return flagged.withColumn("valid", valid)


def series_docs_validate(docs: DataFrame) -> DataFrame:
    """Per document, which unnested arrays are empty, and its fan-out."""
    names = F.array(*[F.when(~non_empty(a), F.lit(a)) for a in series.SERIES_ARRAYS])
    empty = F.filter(names, lambda x: x.isNotNull())
    fo = fanout(series.SERIES_ARRAYS)
    return docs.select("id", "raw_path", empty.alias("empty_arrays"), fo.alias("fanout"), (fo > 0).alias("kept"))


def genre_filter_docs(docs: DataFrame, genre_ids=movies.COMPARED_GENRES, mode: str = "any") -> DataFrame:
    """Documents whose genres hold any (or all) of ``genre_ids``, with the matching ids."""
    wanted = sorted(set(genre_ids))
    ids = F.transform("genres", lambda g: g["id"])
    matched = F.array_sort(F.array_distinct(F.filter(ids, lambda x: x.isin(wanted))))
    rows = docs.select("id", "raw_path", matched.alias("matched"))
    size = F.coalesce(F.size("matched"), F.lit(0))
    keep = size > 0 if mode == "any" else size == len(wanted)
    if mode not in ("any", "all"):
        raise ValueError("mode must be 'any' or 'all'")
    return rows.where(keep)


def doc_fanout(movie: DataFrame, tv: DataFrame) -> DataFrame:
    """Wide-table rows each document will produce. Computing this before flattening
    lets a job size partitions and catch runaway records."""
    m = movie.select(F.lit("movie").alias("entity"), "id", "raw_path", fanout(movies.MOVIE_ARRAYS).alias("fanout"))
    s = tv.select(F.lit("series").alias("entity"), "id", "raw_path", fanout(series.SERIES_ARRAYS).alias("fanout"))
    return m.unionByName(s)


# Which of a movie's documents is current; the last columns only break ties.
MOVIE_VERSION_ORDER = [*movies.LATEST_ORDER, "title", "release_date", "revenue", "vote_average"]


def movie_latest_docs(docs: DataFrame) -> DataFrame:
    """The current version of every movie, with its version count and first landing."""
    cols = ["title", "release_date", "popularity", "vote_count", "vote_average", "revenue", "raw_path", "landed_at"]
    out = latest_by(docs, ["id"], MOVIE_VERSION_ORDER, cols,
                    extra_aggs=[F.min("landed_at").alias("first_landed"), F.count(F.lit(1)).alias("versions")])
    return out.select("id", *cols, "first_landed", "versions")


def series_latest_docs(docs: DataFrame) -> DataFrame:
    cols = ["name", "status", "number_of_seasons", "number_of_episodes", "popularity", "vote_count", "raw_path",
            "landed_at"]
    out = latest_by(docs, ["id"], list(series.LATEST_ORDER), cols, extra_aggs=[F.count(F.lit(1)).alias("versions")])
    return out.select("id", *cols, "versions")


def movie_metric_changes(docs: DataFrame) -> DataFrame:
    """Popularity and vote changes of each movie from one collection day to the next
    one it was collected on."""
    dated = docs.withColumn("collection_date", path_date("raw_path"))
    per_day = latest_by(dated, ["id", "collection_date"], ["landed_at", "raw_path", "vote_count"],
                        ["popularity", "vote_count"])
    # One row per movie and day: a movie's days are few, so this window stays small.
    w = Window.partitionBy("id").orderBy("collection_date")
    prev = per_day.select("id", "collection_date",
                          F.lag("collection_date").over(w).alias("prev_date"),
                          (F.col("popularity") - F.lag("popularity").over(w)).alias("popularity_delta"),
                          (F.col("vote_count") - F.lag("vote_count").over(w)).alias("vote_delta"))
    return prev.where(F.col("prev_date").isNotNull())


def raw_file_inventory(movie: DataFrame, tv: DataFrame) -> DataFrame:
    """Per landed raw file: documents, distinct ids, exact duplicate rows, late
    arrivals and the last landing time."""
    def per_file(docs: DataFrame, entity: str) -> DataFrame:
        # Exact duplicates are found by a 128-bit fingerprint of the whole row: two
        # independent 64-bit hashes of its JSON text. Nulls are kept and times are
        # written to the microsecond, so different rows give different text. Only
        # about 20 bytes per row are shuffled, not the documents, and a collision
        # needs about 2^64 rows in one file.
        text = F.to_json(F.struct(*[F.col(c) for c in docs.columns]),
                         {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
        prints = docs.select("raw_path", F.xxhash64(text).alias("h1"), F.xxhash64(F.lit("second"), text).alias("h2"))
        dup = prints.groupBy("raw_path").agg(
            (F.count(F.lit(1)) - F.count_distinct("h1", "h2")).cast("bigint").alias("duplicate_rows"))
        base = docs.select("raw_path", "id", "landed_at", path_date("raw_path").alias("collection_date"))
        agg = base.groupBy("raw_path", "collection_date").agg(
            F.count(F.lit(1)).alias("docs"), F.count_distinct("id").alias("distinct_ids"),
            F.count_if(utc_date("landed_at") > F.col("collection_date")).alias("late_docs"),
            F.max("landed_at").alias("last_landed"))
        return agg.join(dup, "raw_path", "inner").select(
            F.lit(entity).alias("entity"), "raw_path", "collection_date", "docs", "distinct_ids",
            "duplicate_rows", "late_docs", "last_landed")
    return per_file(movie, "movie").unionByName(per_file(tv, "series"))


def busiest_collection_day(docs: DataFrame):
    """The collection day with the most documents, earliest on a tie. Reads one row."""
    row = (docs.groupBy(path_date("raw_path").alias("d")).count()
           .orderBy(F.col("count").desc(), F.col("d").asc()).first())
    return None if row is None else row["d"]


def raw_snapshot_day(docs: DataFrame, day) -> DataFrame:
    """Documents filed under the ``y/m/d`` folders of ``day``, padded or not. The
    landing time plays no part, so late rows belong to their folder's day."""
    return (docs.select("id", "title", "raw_path", "landed_at", path_date("raw_path").alias("collection_date"))
            .where(F.col("collection_date") == F.lit(str(day)).cast("date")))


# ---------------------------------------------------------------- entry points with quarantine

def movie_doc_valid() -> F.Column:
    """A movie document reaches the wide table: all four arrays present and revenue known."""
    arrays = [non_empty(a) for a in movies.MOVIE_ARRAYS]
    ok = arrays[0] & arrays[1] & arrays[2] & arrays[3]
    return ok & F.coalesce(F.col("revenue") >= 0, F.lit(False))


def validate_movies(docs: DataFrame, quarantine: str) -> DataFrame:
    """Flags per document. Invalid documents are written whole to ``quarantine``."""
    write_table(docs.where(~movie_doc_valid()), quarantine)
    return movie_docs_validate(docs)


def validate_series(docs: DataFrame, quarantine: str) -> DataFrame:
    """Flags per document. Documents the wide table would drop are written to ``quarantine``."""
    write_table(docs.where(fanout(series.SERIES_ARRAYS) == 0), quarantine)
    return series_docs_validate(docs)


def run_movie_docs_validate(spark, folder: str) -> DataFrame:
    return validate_movies(movie_docs(spark, folder), fresh_folder(lake_root(spark), "quarantine-movie-docs"))


def run_series_docs_validate(spark, folder: str) -> DataFrame:
    return validate_series(series_docs(spark, folder), fresh_folder(lake_root(spark), "quarantine-series-docs"))


def run_genre_filter_docs(spark, folder: str) -> DataFrame:
    return genre_filter_docs(movie_docs(spark, folder))


def run_doc_fanout(spark, folder: str) -> DataFrame:
    return doc_fanout(movie_docs(spark, folder), series_docs(spark, folder))


def merge_versions(current: DataFrame, update: DataFrame, order: list[str]) -> DataFrame:
    """Merge two current-version tables by id: the later version's row, all versions counted
    and the first landing kept."""
    totals = {"versions": F.sum, "first_landed": F.min}
    aggs = [fn(c).alias(c) for c, fn in totals.items() if c in current.columns]
    payload = [c for c in current.columns if c != "id" and c not in totals]
    merged = latest_by(current.unionByName(update), ["id"], order, payload, extra_aggs=aggs)
    return merged.select(*current.columns)


def upsert_current(docs: DataFrame, latest, order: list[str], root: str) -> DataFrame:
    """Build the current-version table from the first half of the landing period, then
    upsert the documents that landed later. Each step writes a new version of the table
    under ``root``, and the last one is returned."""
    spark = docs.sparkSession
    landed = F.unix_micros("landed_at")
    first, last = docs.agg(F.min(landed), F.max(landed)).first()
    later = landed > F.lit(((first or 0) + (last or 0)) // 2)
    write_table(latest(docs.where(~later)), f"{root}/v1")
    write_table(merge_versions(spark.read.parquet(f"{root}/v1"), latest(docs.where(later)), order), f"{root}/v2")
    return spark.read.parquet(f"{root}/v2")


def run_movie_latest_docs(spark, folder: str) -> DataFrame:
    return upsert_current(movie_docs(spark, folder), movie_latest_docs, MOVIE_VERSION_ORDER,
                          fresh_folder(lake_root(spark), "current-movies"))


def run_series_latest_docs(spark, folder: str) -> DataFrame:
    return upsert_current(series_docs(spark, folder), series_latest_docs, list(series.LATEST_ORDER),
                          fresh_folder(lake_root(spark), "current-series"))


def run_movie_metric_changes(spark, folder: str) -> DataFrame:
    return movie_metric_changes(movie_docs(spark, folder))


def run_raw_file_inventory(spark, folder: str) -> DataFrame:
    return raw_file_inventory(movie_docs(spark, folder), series_docs(spark, folder))


def run_raw_snapshot_day(spark, folder: str, day=None) -> DataFrame:
    docs = movie_docs(spark, folder)
    return raw_snapshot_day(docs, day if day is not None else busiest_collection_day(docs))


# ---------------------------------------------------------------- SQL restatements

def _empty(arr: str) -> str:
    return f"coalesce(len({arr}) = 0, true)"


MOVIE_DOCS_VALIDATE_SQL = f"""
WITH f AS (
  SELECT id, raw_path,
         release_date IS NOT NULL AND {_sql.iso_year('release_date')} IS NULL AS bad_date,
         {_empty('genres')} AS empty_genres, {_empty('credits."cast"')} AS empty_cast,
         {_empty('production_companies')} AS empty_companies, {_empty('production_countries')} AS empty_countries,
         coalesce(revenue < 0, true) AS bad_revenue,
         coalesce({_sql.utc_date('landed_at')} > {_sql.path_date('raw_path')}, false) AS late
  FROM movie_docs)
SELECT *, NOT (empty_genres OR empty_cast OR empty_companies OR empty_countries OR bad_revenue) AS valid FROM f"""

SERIES_DOCS_VALIDATE_SQL = f"""
SELECT id, raw_path,
       list_filter([{', '.join(f"CASE WHEN {_empty(a)} THEN '{a}' END" for a in series.SERIES_ARRAYS)}],
                   lambda x: x IS NOT NULL) AS empty_arrays,
       CAST({' * '.join(f'coalesce(len({a}), 0)' for a in series.SERIES_ARRAYS)} AS BIGINT) AS fanout,
       {' * '.join(f'coalesce(len({a}), 0)' for a in series.SERIES_ARRAYS)} > 0 AS kept
FROM series_docs"""

GENRE_FILTER_DOCS_SQL = """
WITH m AS (
  SELECT id, raw_path,
         list_sort(list_distinct(list_filter(list_transform(genres, lambda g: g.id),
                                             lambda x: x IN (27, 9648)))) AS matched
  FROM movie_docs)
SELECT id, raw_path, matched FROM m WHERE len(matched) > 0"""

DOC_FANOUT_SQL = f"""
SELECT 'movie' AS entity, id, raw_path,
       CAST(coalesce(len(genres), 0) * coalesce(len(credits."cast"), 0) * coalesce(len(production_companies), 0)
            * coalesce(len(production_countries), 0) AS BIGINT) AS fanout
FROM movie_docs
UNION ALL
SELECT 'series', id, raw_path, CAST({' * '.join(f'coalesce(len({a}), 0)' for a in series.SERIES_ARRAYS)} AS BIGINT)
FROM series_docs"""

MOVIE_LATEST_DOCS_SQL = """
SELECT id, title, release_date, popularity, vote_count, vote_average, revenue, raw_path, landed_at,
       min(landed_at) OVER (PARTITION BY id) AS first_landed, count(*) OVER (PARTITION BY id) AS versions
FROM movie_docs
QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, raw_path DESC, vote_count DESC NULLS LAST,
                                               popularity DESC NULLS LAST, title DESC NULLS LAST) = 1"""

SERIES_LATEST_DOCS_SQL = """
SELECT id, name, status, number_of_seasons, number_of_episodes, popularity, vote_count, raw_path, landed_at,
       count(*) OVER (PARTITION BY id) AS versions
FROM series_docs
QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, raw_path DESC, vote_count DESC NULLS LAST,
                                               popularity DESC NULLS LAST, name DESC NULLS LAST) = 1"""

MOVIE_METRIC_CHANGES_SQL = f"""
WITH d AS (
  SELECT id, {_sql.path_date('raw_path')} AS collection_date, popularity, vote_count FROM movie_docs
  QUALIFY row_number() OVER (PARTITION BY id, {_sql.path_date('raw_path')}
                             ORDER BY landed_at DESC, raw_path DESC, vote_count DESC NULLS LAST,
                                      popularity DESC NULLS LAST) = 1),
l AS (
  SELECT id, collection_date, lag(collection_date) OVER w AS prev_date,
         popularity - lag(popularity) OVER w AS popularity_delta, vote_count - lag(vote_count) OVER w AS vote_delta
  FROM d WINDOW w AS (PARTITION BY id ORDER BY collection_date))
SELECT * FROM l WHERE prev_date IS NOT NULL"""


def _inventory_sql(table: str, entity: str) -> str:
    return f"""
SELECT '{entity}' AS entity, raw_path, {_sql.path_date('raw_path')} AS collection_date, count(*) AS docs,
       count(DISTINCT id) AS distinct_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table} t2 WHERE t2.raw_path = t.raw_path)) AS duplicate_rows,
       count(*) FILTER (WHERE {_sql.utc_date('landed_at')} > {_sql.path_date('raw_path')}) AS late_docs,
       max(landed_at) AS last_landed
FROM {table} t GROUP BY raw_path"""


RAW_FILE_INVENTORY_SQL = _inventory_sql("movie_docs", "movie") + "\nUNION ALL" + _inventory_sql("series_docs", "series")

RAW_SNAPSHOT_DAY_SQL = f"""
WITH d AS (SELECT *, {_sql.path_date('raw_path')} AS collection_date FROM movie_docs),
busiest AS (SELECT collection_date FROM d GROUP BY 1 ORDER BY count(*) DESC, collection_date ASC LIMIT 1)
SELECT id, title, raw_path, landed_at, collection_date FROM d
WHERE collection_date = (SELECT collection_date FROM busiest)"""
