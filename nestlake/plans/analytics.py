"""Genre comparisons on the title grain: each title counts once per genre, so
revenue and votes are summed over titles, not over wide-table rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestlake.functions.arrays import distinct_ids, has_id
from nestlake.functions.dates import iso_date, iso_year, path_date
from nestlake.operators.topk import top_k
from nestlake.plans import movies, series
from nestlake.plans import sql as _sql
from nestlake.sources.tables import movie_docs, series_docs


def _movie_genres(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Kept movies with one row per compared genre they carry."""
    grain = movies.title_grain(docs, [*columns, "genres"])
    return grain.select("*", F.explode(distinct_ids("genres", movies.COMPARED_GENRES)).alias("genre_id"))


def compare_movie_genres(docs: DataFrame) -> DataFrame:
    """Horror vs mystery movies per release year: titles, revenue, votes, mean rating."""
    rows = _movie_genres(docs, ["release_date", "revenue", "vote_count", "vote_average"])
    rows = rows.withColumn("release_year", iso_year("release_date"))
    return (rows.groupBy("genre_id", "release_year")
            .agg(F.count(F.lit(1)).alias("titles"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast("bigint").alias("revenue"),
                 F.sum("vote_count").cast("bigint").alias("votes"),
                 F.avg("vote_average").alias("mean_rating")))


def compare_series_genres(docs: DataFrame) -> DataFrame:
    """Horror vs mystery series per first-air year: titles, episodes, seasons, mean rating."""
    grain = series.title_grain(docs, ["first_air_date", "number_of_episodes", "number_of_seasons",
                                      "vote_average", "genres"])
    rows = grain.select("*", F.explode(distinct_ids("genres", movies.COMPARED_GENRES)).alias("genre_id"))
    rows = rows.withColumn("first_air_year", iso_year("first_air_date"))
    return (rows.groupBy("genre_id", "first_air_year")
            .agg(F.count(F.lit(1)).alias("titles"),
                 F.sum("number_of_episodes").cast("bigint").alias("episodes"),
                 F.sum("number_of_seasons").cast("bigint").alias("seasons"),
                 F.avg("vote_average").alias("mean_rating")))


def genre_overlap_by_year(docs: DataFrame) -> DataFrame:
    """Per release year, kept movies that are horror only, mystery only or both."""
    grain = movies.title_grain(docs, ["release_date", "genres"])
    flagged = grain.select(iso_year("release_date").alias("release_year"),
                           has_id("genres", movies.HORROR).alias("h"),
                           has_id("genres", movies.MYSTERY).alias("m")).where(F.col("h") | F.col("m"))
    return (flagged.groupBy("release_year")
            .agg(F.count_if(F.col("h") & ~F.col("m")).alias("horror_only"),
                 F.count_if(F.col("m") & ~F.col("h")).alias("mystery_only"),
                 F.count_if(F.col("h") & F.col("m")).alias("both")))


def top_cast_by_genre(docs: DataFrame, k: int = 10) -> DataFrame:
    """The k actors credited in the most horror titles, and in the most mystery titles."""
    # Only the actor ids travel through the latest-version shuffle, not whole cast entries.
    slim = docs.withColumn("cast_ids", F.array_distinct(F.filter(F.transform("credits.cast", lambda c: c["id"]),
                                                                 lambda x: x.isNotNull())))
    rows = _movie_genres(slim, ["cast_ids"])
    pairs = rows.select("genre_id", "id", F.explode("cast_ids").alias("actor_id"))
    # (genre, movie, actor) is already unique: one row per kept movie and genre, and
    # actor ids are made distinct within the document.
    counts = pairs.groupBy("genre_id", "actor_id").agg(F.count(F.lit(1)).alias("titles"))
    ranked = top_k(counts, ["genre_id"], [F.col("titles").desc(), F.col("actor_id").asc()], k, spread="actor_id")
    return ranked.select("genre_id", "rank", "actor_id", "titles")


def company_genre_share(docs: DataFrame) -> DataFrame:
    """Per production company: its kept movies, how many are horror or mystery, and
    their revenue with each movie counted once."""
    grain = movies.title_grain(docs, ["revenue", "genres", "production_companies"])
    rows = grain.select(F.explode(distinct_ids("production_companies")).alias("company_id"), "revenue",
                        has_id("genres", movies.HORROR).alias("h"), has_id("genres", movies.MYSTERY).alias("m"))
    return (rows.groupBy("company_id")
            .agg(F.count(F.lit(1)).alias("titles"), F.count_if("h").alias("horror"),
                 F.count_if("m").alias("mystery"), F.sum("revenue").cast("bigint").alias("revenue")))


def country_genre_counts(docs: DataFrame) -> DataFrame:
    """Horror and mystery movies per production country, with their mean rating."""
    rows = _movie_genres(docs, ["vote_average", "production_countries"])
    codes = F.array_distinct(F.filter(F.transform("production_countries", lambda e: e["iso_3166_1"]),
                                      lambda x: x.isNotNull()))
    rows = rows.select(F.explode(codes).alias("country_code"), "genre_id", "vote_average")
    return (rows.groupBy("country_code", "genre_id")
            .agg(F.count(F.lit(1)).alias("titles"), F.avg("vote_average").alias("mean_rating")))


def approx_cast_per_genre(docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct actors credited per genre over all documents.

    HyperLogLog++ keeps a fixed-size sketch per genre, so hot genres cost no more
    memory than cold ones. ``rsd`` is the relative standard deviation.
    """
    rows = docs.select(F.explode(distinct_ids("genres")).alias("genre_id"),
                       F.col("credits.cast").alias("cast"))
    # explode_outer keeps a genre whose documents have no cast, with an estimate of 0.
    rows = rows.select("genre_id", F.explode_outer(F.transform("cast", lambda c: c["id"])).alias("actor_id"))
    return rows.groupBy("genre_id").agg(F.approx_count_distinct("actor_id", rsd).cast("double").alias("actors"))


def approx_revenue_quantiles(docs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of revenue of horror and mystery movies per release decade.

    It uses the latest document per movie and a bounded-memory quantile sketch per group.
    """
    latest = movies.latest_movies(docs, ["genres", "revenue", "release_date", *movies.LATEST_ORDER])
    rows = latest.where(F.col("revenue") > 0).select(
        "revenue", (F.floor(F.year(iso_date("release_date")) / 10) * 10).cast("int").alias("decade"),
        F.explode(distinct_ids("genres", movies.COMPARED_GENRES)).alias("genre_id"))
    return (rows.groupBy("genre_id", "decade")
            .agg(F.count(F.lit(1)).alias("titles"),
                 F.percentile_approx("revenue", 0.5, accuracy).cast("bigint").alias("p50"),
                 F.percentile_approx("revenue", 0.9, accuracy).cast("bigint").alias("p90")))


# ---------------------------------------------------------------- entry points

def run_compare_movie_genres(spark, folder: str) -> DataFrame:
    return compare_movie_genres(movie_docs(spark, folder))


def run_compare_series_genres(spark, folder: str) -> DataFrame:
    return compare_series_genres(series_docs(spark, folder))


def run_genre_overlap_by_year(spark, folder: str) -> DataFrame:
    return genre_overlap_by_year(movie_docs(spark, folder))


def run_top_cast_by_genre(spark, folder: str) -> DataFrame:
    return top_cast_by_genre(movie_docs(spark, folder))


def run_company_genre_share(spark, folder: str) -> DataFrame:
    return company_genre_share(movie_docs(spark, folder))


def run_country_genre_counts(spark, folder: str) -> DataFrame:
    return country_genre_counts(movie_docs(spark, folder))


def run_approx_cast_per_genre(spark, folder: str) -> DataFrame:
    return approx_cast_per_genre(movie_docs(spark, folder))


def run_approx_revenue_quantiles(spark, folder: str) -> DataFrame:
    return approx_revenue_quantiles(movie_docs(spark, folder))


# ---------------------------------------------------------------- SQL restatements

_GENRE_IDS = "list_transform(genres, lambda g: g.id)"

COMPARE_MOVIE_GENRES_SQL = f"""
WITH {_sql.MOVIE_TITLE_GRAIN},
tagged AS (
  SELECT k.*, x.genre_id FROM kept k, (VALUES (27), (9648)) AS x(genre_id)
  WHERE list_contains({_GENRE_IDS}, x.genre_id))
SELECT CAST(genre_id AS BIGINT) AS genre_id, {_sql.iso_year('release_date')} AS release_year,
       count(*) AS titles, CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue,
       CAST(sum(vote_count) AS BIGINT) AS votes, avg(vote_average) AS mean_rating
FROM tagged GROUP BY 1, 2"""

COMPARE_SERIES_GENRES_SQL = f"""
WITH {_sql.SERIES_TITLE_GRAIN},
tagged AS (
  SELECT k.*, x.genre_id FROM kept k, (VALUES (27), (9648)) AS x(genre_id)
  WHERE list_contains({_GENRE_IDS}, x.genre_id))
SELECT CAST(genre_id AS BIGINT) AS genre_id, {_sql.iso_year('first_air_date')} AS first_air_year,
       count(*) AS titles, CAST(sum(number_of_episodes) AS BIGINT) AS episodes,
       CAST(sum(number_of_seasons) AS BIGINT) AS seasons, avg(vote_average) AS mean_rating
FROM tagged GROUP BY 1, 2"""

GENRE_OVERLAP_BY_YEAR_SQL = f"""
WITH {_sql.MOVIE_TITLE_GRAIN},
flags AS (
  SELECT {_sql.iso_year('release_date')} AS release_year,
         coalesce(list_contains({_GENRE_IDS}, 27), false) AS h,
         coalesce(list_contains({_GENRE_IDS}, 9648), false) AS m
  FROM kept)
SELECT release_year, count(*) FILTER (WHERE h AND NOT m) AS horror_only,
       count(*) FILTER (WHERE m AND NOT h) AS mystery_only, count(*) FILTER (WHERE h AND m) AS both
FROM flags WHERE h OR m GROUP BY release_year"""

TOP_CAST_BY_GENRE_SQL = f"""
WITH {_sql.MOVIE_TITLE_GRAIN},
pairs AS (
  SELECT DISTINCT x.genre_id, k.id AS movie_id, c.e.id AS actor_id
  FROM kept k, (VALUES (27), (9648)) AS x(genre_id), unnest(k.credits."cast") AS c(e)
  WHERE list_contains(list_transform(k.genres, lambda g: g.id), x.genre_id) AND c.e.id IS NOT NULL),
counts AS (SELECT genre_id, actor_id, count(*) AS titles FROM pairs GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY genre_id ORDER BY titles DESC, actor_id ASC) AS rank FROM counts)
SELECT CAST(genre_id AS BIGINT) AS genre_id, CAST(rank AS INTEGER) AS rank, actor_id, titles
FROM ranked WHERE rank <= 10"""

COMPANY_GENRE_SHARE_SQL = f"""
WITH {_sql.MOVIE_TITLE_GRAIN},
pairs AS (
  SELECT DISTINCT p.e.id AS company_id, k.id AS movie_id, k.revenue,
         coalesce(list_contains(list_transform(k.genres, lambda g: g.id), 27), false) AS h,
         coalesce(list_contains(list_transform(k.genres, lambda g: g.id), 9648), false) AS m
  FROM kept k, unnest(k.production_companies) AS p(e) WHERE p.e.id IS NOT NULL)
SELECT company_id, count(*) AS titles, count(*) FILTER (WHERE h) AS horror,
       count(*) FILTER (WHERE m) AS mystery, CAST(sum(revenue) AS BIGINT) AS revenue
FROM pairs GROUP BY company_id"""

COUNTRY_GENRE_COUNTS_SQL = f"""
WITH {_sql.MOVIE_TITLE_GRAIN},
pairs AS (
  SELECT DISTINCT c.e.iso_3166_1 AS country_code, x.genre_id, k.id AS movie_id, k.vote_average
  FROM kept k, (VALUES (27), (9648)) AS x(genre_id), unnest(k.production_countries) AS c(e)
  WHERE list_contains(list_transform(k.genres, lambda g: g.id), x.genre_id) AND c.e.iso_3166_1 IS NOT NULL)
SELECT country_code, CAST(genre_id AS BIGINT) AS genre_id, count(*) AS titles, avg(vote_average) AS mean_rating
FROM pairs GROUP BY 1, 2"""

# Exact distinct actors per genre over all documents, for judging the estimate.
CAST_PER_GENRE_EXACT_SQL = """
WITH docs AS (SELECT row_number() OVER () AS rid, genres, credits FROM movie_docs),
g AS (SELECT DISTINCT d.rid, x.e.id AS genre_id FROM docs d, unnest(d.genres) AS x(e) WHERE x.e.id IS NOT NULL),
a AS (SELECT d.rid, c.e.id AS actor_id FROM docs d, unnest(d.credits."cast") AS c(e))
SELECT g.genre_id, CAST(count(DISTINCT a.actor_id) AS DOUBLE) AS actors
FROM g LEFT JOIN a USING (rid) GROUP BY g.genre_id"""

# Sorted revenues per genre and decade over the latest documents, for judging quantiles.
REVENUE_BY_GENRE_DECADE_SQL = f"""
WITH latest AS (
  SELECT * FROM movie_docs
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, raw_path DESC,
                                                 vote_count DESC NULLS LAST, popularity DESC NULLS LAST,
                                                 title DESC NULLS LAST) = 1)
SELECT CAST(x.genre_id AS BIGINT) AS genre_id,
       CAST(floor({_sql.iso_year('release_date')} / 10) * 10 AS INTEGER) AS decade,
       list_sort(list(revenue)) AS revenues
FROM latest, (VALUES (27), (9648)) AS x(genre_id)
WHERE revenue > 0 AND list_contains(list_transform(genres, lambda g: g.id), x.genre_id)
GROUP BY 1, 2"""


# ---------------------------------------------------------------- further comparisons

def genre_language_share(docs: DataFrame) -> DataFrame:
    """Per compared genre and original language: kept movies and their share of the
    genre's kept movies."""
    rows = _movie_genres(docs, ["original_language"])
    counts = rows.groupBy("genre_id", "original_language").agg(F.count(F.lit(1)).alias("titles"))
    totals = rows.groupBy("genre_id").agg(F.count(F.lit(1)).alias("genre_titles"))
    return counts.join(totals, "genre_id", "inner").select(
        "genre_id", "original_language", "titles", (F.col("titles") / F.col("genre_titles")).alias("share"))


def series_season_profile(docs: DataFrame) -> DataFrame:
    """Per compared genre: kept series, their regular seasons (number above 0), their
    specials seasons (number 0), and mean episodes per regular season."""
    grain = series.title_grain(docs, ["genres", "seasons"])
    rows = grain.select(F.explode(distinct_ids("genres", movies.COMPARED_GENRES)).alias("genre_id"), "id",
                        F.explode_outer("seasons").alias("s"))
    regular = F.col("s.season_number") > 0
    return rows.groupBy("genre_id").agg(
        F.count_distinct("id").alias("titles"),
        F.count_if(regular).alias("regular_seasons"),
        F.count_if(F.col("s.season_number") == 0).alias("specials"),
        F.avg(F.when(regular, F.col("s.episode_count"))).alias("mean_episodes"))


def cast_genre_overlap(docs: DataFrame) -> DataFrame:
    """Actors credited in kept horror movies only, in mystery only, or in both."""
    slim = docs.withColumn("cast_ids", F.array_distinct(F.filter(F.transform("credits.cast", lambda c: c["id"]),
                                                                 lambda x: x.isNotNull())))
    rows = _movie_genres(slim, ["cast_ids"]).select("genre_id", F.explode("cast_ids").alias("actor_id"))
    per_actor = rows.groupBy("actor_id").agg(
        F.max((F.col("genre_id") == movies.HORROR).cast("int")).alias("h"),
        F.max((F.col("genre_id") == movies.MYSTERY).cast("int")).alias("m"))
    group = (F.when((F.col("h") == 1) & (F.col("m") == 1), "both")
             .when(F.col("h") == 1, "horror_only").otherwise("mystery_only"))
    return per_actor.groupBy(group.alias("overlap")).agg(F.count(F.lit(1)).alias("actors"))


def genre_trend_by_landing_month(movie: DataFrame, tv: DataFrame) -> DataFrame:
    """Horror and mystery titles collected per month, by the day folders they landed in.

    Every landed document counts, complete or not, and a title counts once a month.
    """
    def listed(docs: DataFrame, entity: str) -> DataFrame:
        return docs.select(F.lit(entity).alias("entity"), F.trunc(path_date("raw_path"), "month").alias("collection_month"),
                           F.explode(distinct_ids("genres", movies.COMPARED_GENRES)).alias("genre_id"), "id")

    rows = listed(movie, "movie").unionByName(listed(tv, "series")).distinct()
    return rows.groupBy("entity", "collection_month", "genre_id").agg(F.count(F.lit(1)).alias("titles"))


def run_genre_trend_by_landing_month(spark, folder: str) -> DataFrame:
    return genre_trend_by_landing_month(movie_docs(spark, folder), series_docs(spark, folder))


def run_genre_language_share(spark, folder: str) -> DataFrame:
    return genre_language_share(movie_docs(spark, folder))


def run_series_season_profile(spark, folder: str) -> DataFrame:
    return series_season_profile(series_docs(spark, folder))


def run_cast_genre_overlap(spark, folder: str) -> DataFrame:
    return cast_genre_overlap(movie_docs(spark, folder))


# Rows tied through the title are broken by the greatest language, the next carried column.
GENRE_TREND_BY_LANDING_MONTH_SQL = f"""
WITH landed AS (
  SELECT 'movie' AS entity, raw_path, id, unnest(genres).id AS genre_id FROM movie_docs
  UNION ALL SELECT 'series', raw_path, id, unnest(genres).id FROM series_docs)
SELECT entity, CAST(date_trunc('month', {_sql.path_date('raw_path')}) AS DATE) AS collection_month, genre_id,
       count(DISTINCT id) AS titles
FROM landed WHERE genre_id IN (27, 9648) GROUP BY 1, 2, 3"""

GENRE_LANGUAGE_SHARE_SQL = f"""
WITH {_sql.MOVIE_TITLE_GRAIN.replace("title DESC NULLS LAST)", "title DESC NULLS LAST, original_language DESC NULLS LAST)")},
tagged AS (
  SELECT k.id, k.original_language, x.genre_id FROM kept k, (VALUES (27), (9648)) AS x(genre_id)
  WHERE list_contains({_GENRE_IDS}, x.genre_id))
SELECT CAST(genre_id AS BIGINT) AS genre_id, original_language, count(*) AS titles,
       count(*) / sum(count(*)) OVER (PARTITION BY genre_id) AS share
FROM tagged GROUP BY genre_id, original_language"""

SERIES_SEASON_PROFILE_SQL = f"""
WITH {_sql.SERIES_TITLE_GRAIN},
tagged AS (
  SELECT k.id, k.seasons, x.genre_id FROM kept k, (VALUES (27), (9648)) AS x(genre_id)
  WHERE list_contains({_GENRE_IDS}, x.genre_id)),
seasons AS (SELECT t.genre_id, t.id, s.e AS s FROM tagged t, unnest(t.seasons) AS s(e))
SELECT CAST(t.genre_id AS BIGINT) AS genre_id, count(DISTINCT t.id) AS titles,
       count(*) FILTER (WHERE s.s.season_number > 0) AS regular_seasons,
       count(*) FILTER (WHERE s.s.season_number = 0) AS specials,
       avg(CASE WHEN s.s.season_number > 0 THEN s.s.episode_count END) AS mean_episodes
FROM tagged t LEFT JOIN seasons s ON s.genre_id = t.genre_id AND s.id = t.id
GROUP BY t.genre_id"""

CAST_GENRE_OVERLAP_SQL = f"""
WITH {_sql.MOVIE_TITLE_GRAIN},
pairs AS (
  SELECT DISTINCT x.genre_id, c.e.id AS actor_id
  FROM kept k, (VALUES (27), (9648)) AS x(genre_id), unnest(k.credits."cast") AS c(e)
  WHERE list_contains(list_transform(k.genres, lambda g: g.id), x.genre_id) AND c.e.id IS NOT NULL),
per_actor AS (SELECT actor_id, bool_or(genre_id = 27) AS h, bool_or(genre_id = 9648) AS m FROM pairs GROUP BY 1)
SELECT CASE WHEN h AND m THEN 'both' WHEN h THEN 'horror_only' ELSE 'mystery_only' END AS overlap,
       count(*) AS actors
FROM per_actor GROUP BY 1"""
