"""Movie tables: the Trusted wide table, its Refined dimensions and fact, and the
title-grain star schema (one fact row per movie, one bridge per array).

The wide table multiplies each document by genres x cast x companies x countries.
Its dimensions and fact repeat title measures on every row, so they are kept for
lineage but never summed. Analytics use the title grain: the latest document per
movie id, kept only when all four arrays are present, as the wide table would keep it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestlake.functions.arrays import all_non_empty, distinct_ids
from nestlake.functions.dates import iso_year, run_date_columns
from nestlake.operators.flatten import Unnest, unnest
from nestlake.operators.latest import latest_by
from nestlake.plans import sql as _sql
from nestlake.session import stored

HORROR = 27
MYSTERY = 9648
COMPARED_GENRES = (HORROR, MYSTERY)

# The four arrays the movie wide table opens, in unnesting order.
MOVIE_ARRAYS = ("genres", "credits.cast", "production_companies", "production_countries")

MOVIE_UNNEST = (
    Unnest("genres", {"id": "genre_id", "name": "genre_name"}),
    Unnest("credits.cast", {"credit_id": "credit_id", "gender": "actor_gender", "id": "actor_id",
                            "known_for_department": "actor_department", "name": "actor_name",
                            "popularity": "actor_popularity"}),
    Unnest("production_companies", {"id": "company_id", "name": "company_name"}),
    Unnest("production_countries", {"iso_3166_1": "country_code", "name": "country_name"}),
)

WIDE_COLUMNS = ["movie_id", "title", "popularity", "revenue", "runtime", "vote_average", "vote_count",
                "release_year", "genre_id", "genre_name", "credit_id", "actor_gender", "actor_id",
                "actor_department", "actor_name", "actor_popularity", "company_id", "company_name",
                "country_code", "country_name"]

RUN_COLUMNS = ["run_year", "run_month", "run_day"]

# Order that picks a movie's current document: latest landing, then path, votes, popularity.
LATEST_ORDER = ("landed_at", "raw_path", "vote_count", "popularity")


def movie_scalars() -> list[Column]:
    return [
        F.col("id").alias("movie_id"), F.col("title"), F.col("popularity"), F.col("revenue"),
        F.col("runtime"), F.col("vote_average"), F.col("vote_count"),
        iso_year("release_date").alias("release_year"),
    ]


def reaches_wide(docs: DataFrame) -> DataFrame:
    """Documents whose four arrays are all non-null and non-empty."""
    return docs.where(all_non_empty(MOVIE_ARRAYS))


def movie_wide(docs: DataFrame, run_date=None, outer: bool = False, complete: bool = False) -> DataFrame:
    """One row per document x genre x cast member x company x country.

    Inner unnesting drops a document when any array is null or empty. With ``outer``,
    such an array counts as one all-null element. Repeated documents and repeated
    cast members are kept. With ``run_date``, rows carry run_year, run_month and
    run_day.
    """
    wide = unnest(docs, MOVIE_UNNEST, keep=movie_scalars(), outer=outer, prefilter=not complete)
    wide = wide.select(*WIDE_COLUMNS)
    if run_date is not None:
        wide = wide.withColumns(run_date_columns(run_date))
    return wide


def movie_fact(docs: DataFrame, complete: bool = False) -> DataFrame:
    """Wide-table grain fact: keys plus title measures, which repeat on every row of a
    document and so must not be summed across rows."""
    wide = movie_wide(docs, complete=complete)
    return wide.select("movie_id", "genre_id", "actor_id", "company_id", "country_code", "release_year",
                       "popularity", "revenue", "runtime", "vote_average", "vote_count")


def dim_title(docs: DataFrame, complete: bool = False) -> DataFrame:
    """Distinct title attributes of movies that reach the wide table. A movie
    re-collected with other values gives several rows."""
    return ((docs if complete else reaches_wide(docs))
            .select(F.col("id").alias("movie_id"), "title", "popularity",
                    iso_year("release_date").alias("release_year"), "revenue", "runtime",
                    "vote_average", "vote_count")
            .distinct())


def _dim_from_array(docs: DataFrame, spec: Unnest, complete: bool = False) -> DataFrame:
    # Only the one array the dimension needs is opened. The others are only tested for
    # emptiness, or not at all when ``complete`` says the documents were kept already,
    # so the product is never built.
    source = docs if complete else reaches_wide(docs)
    return unnest(source, [spec], keep=[], prefilter=False).distinct()


def dim_genre(docs: DataFrame, complete: bool = False) -> DataFrame:
    return _dim_from_array(docs, MOVIE_UNNEST[0], complete)


def dim_actor(docs: DataFrame, complete: bool = False) -> DataFrame:
    spec = Unnest("credits.cast", {"id": "actor_id", "known_for_department": "actor_department",
                                   "name": "actor_name", "popularity": "actor_popularity"})
    return _dim_from_array(docs, spec, complete)


def dim_company(docs: DataFrame, complete: bool = False) -> DataFrame:
    return _dim_from_array(docs, MOVIE_UNNEST[2], complete)


def dim_country(docs: DataFrame, complete: bool = False) -> DataFrame:
    return _dim_from_array(docs, MOVIE_UNNEST[3], complete)


def dim_year(docs: DataFrame, complete: bool = False) -> DataFrame:
    source = docs if complete else reaches_wide(docs)
    return source.select(iso_year("release_date").alias("release_year")).distinct()


# Document columns the refine job's tables read.
REFINE_COLUMNS = ["id", "title", "popularity", "revenue", "runtime", "vote_average", "vote_count", "release_date",
                  *[a.split(".")[0] for a in MOVIE_ARRAYS]]


def refined_tables(docs: DataFrame, run_date, complete: bool = False) -> dict[str, DataFrame]:
    """Every table the movie refine job publishes, keyed by table name.

    ``complete`` says every document already has all four arrays, as a staged table of
    kept documents does, so no table tests them again.
    """
    return {
        "movie_wide": movie_wide(docs, run_date, complete=complete),
        "movie_dim_title": dim_title(docs, complete),
        "movie_dim_genre": dim_genre(docs, complete),
        "movie_dim_actor": dim_actor(docs, complete),
        "movie_dim_company": dim_company(docs, complete),
        "movie_dim_country": dim_country(docs, complete),
        "movie_dim_year": dim_year(docs, complete),
        "movie_fact": movie_fact(docs, complete),
    }


# ---------------------------------------------------------------- title grain

def latest_movies(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Latest document per movie id, carrying only ``columns``."""
    cols = list(dict.fromkeys(["id", "title", *columns]))
    return latest_by(docs, ["id"], list(LATEST_ORDER), cols)


# Cast fields the star schema reads. Others, such as the character name, stay out of
# the latest-version shuffle.
CAST_FIELDS = ("id", "credit_id", "name", "gender", "known_for_department", "popularity", "order")


def slim_cast(docs: DataFrame) -> DataFrame:
    """``credits.cast`` reduced to ``CAST_FIELDS``. A null ``credits`` or cast stays null."""
    cast = F.transform("credits.cast", lambda c: F.struct(*[c[f].alias(f) for f in CAST_FIELDS]))
    return docs.withColumn("credits", F.when(F.col("credits").isNotNull(), F.struct(cast.alias("cast"))))


def title_grain(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Per movie id its latest document, kept only when all four arrays are present.

    The latest version is chosen first and then tested, so an older complete version
    never stands in for a newer incomplete one. The test is a boolean computed before
    the shuffle. Only ``columns`` travel through it, so a query that needs genre ids
    does not ship every cast list across the network.
    """
    # The title comes first among the carried columns, so a row still tied on the
    # order is broken by the greatest title in every query.
    needed = list(dict.fromkeys(["title", *columns, *LATEST_ORDER, "__complete"]))
    flagged = docs.withColumn("__complete", all_non_empty(MOVIE_ARRAYS))
    latest = latest_by(flagged, ["id"], list(LATEST_ORDER), ["id", *needed])
    return latest.where(F.col("__complete")).drop("__complete")


FACT_COLUMNS = ["title", "release_date", "revenue", "runtime", "popularity", "vote_average", "vote_count"]
STAR_COLUMNS = [*FACT_COLUMNS, "genres", "credits", "production_companies", "production_countries"]


def title_fact(docs: DataFrame) -> DataFrame:
    """Star-schema fact: exactly one row per kept movie, so its measures can be summed."""
    return title_fact_from(title_grain(docs, FACT_COLUMNS))


def title_fact_from(grain: DataFrame) -> DataFrame:
    return grain.select(F.col("id").alias("movie_id"), "title",
                        iso_year("release_date").alias("release_year"), "revenue", "runtime",
                        "popularity", "vote_average", "vote_count")


def genre_bridge(docs: DataFrame) -> DataFrame:
    return genre_bridge_from(title_grain(docs, ["genres"]))


def genre_bridge_from(grain: DataFrame) -> DataFrame:
    return grain.select(F.col("id").alias("movie_id"), F.explode(distinct_ids("genres")).alias("genre_id"))


def company_bridge(docs: DataFrame) -> DataFrame:
    return company_bridge_from(title_grain(docs, ["production_companies"]))


def company_bridge_from(grain: DataFrame) -> DataFrame:
    return grain.select(F.col("id").alias("movie_id"),
                        F.explode(distinct_ids("production_companies")).alias("company_id"))


def country_bridge(docs: DataFrame) -> DataFrame:
    return country_bridge_from(title_grain(docs, ["production_countries"]))


def country_bridge_from(grain: DataFrame) -> DataFrame:
    codes = F.array_distinct(F.filter(F.transform("production_countries", lambda e: e["iso_3166_1"]),
                                      lambda x: x.isNotNull()))
    return grain.select(F.col("id").alias("movie_id"), F.explode(codes).alias("country_code"))


def cast_bridge(docs: DataFrame) -> DataFrame:
    """One row per credit of a kept movie's current cast. A person credited twice keeps
    both rows."""
    return cast_bridge_from(title_grain(slim_cast(docs), ["credits"]))


def cast_bridge_from(grain: DataFrame) -> DataFrame:
    cast = grain.select(F.col("id").alias("movie_id"), F.explode("credits.cast").alias("c"))
    return cast.select("movie_id", F.col("c.id").alias("actor_id"), F.col("c.credit_id").alias("credit_id"),
                       F.col("c.order").alias("cast_order")).where(F.col("actor_id").isNotNull())


def genre_names_bridge(docs: DataFrame) -> DataFrame:
    """Genre bridge that also carries the genre name the movie's own document gives:
    the name of the first element with that id. No shuffle is needed for this."""
    return genre_names_bridge_from(title_grain(docs, ["genres"]))


def genre_names_bridge_from(grain: DataFrame) -> DataFrame:
    named = F.transform(distinct_ids("genres"),
                        lambda gid: F.struct(gid.alias("genre_id"),
                                             F.filter("genres", lambda e: e["id"] == gid)[0]["name"].alias("genre_name")))
    return grain.select(F.col("id").alias("movie_id"), F.inline(named))


def actor_dim(docs: DataFrame) -> DataFrame:
    """One row per actor id. Attributes come from the most recent credit: latest
    document, then path, then lowest billing order, then highest popularity."""
    return actor_dim_from(title_grain(slim_cast(docs), ["credits"]))


def actor_dim_from(grain: DataFrame) -> DataFrame:
    credits = grain.select(F.col("id").alias("movie_id"), "landed_at", "raw_path",
                           F.explode("credits.cast").alias("c"))
    credits = credits.select("movie_id", "landed_at", "raw_path", F.col("c.id").alias("actor_id"),
                             F.col("c.name").alias("actor_name"), F.col("c.gender").alias("actor_gender"),
                             F.col("c.known_for_department").alias("actor_department"),
                             F.col("c.popularity").alias("actor_popularity"),
                             (-F.col("c.order")).alias("neg_order")).where(F.col("actor_id").isNotNull())
    return latest_by(
        credits, ["actor_id"], ["landed_at", "raw_path", "neg_order", "actor_popularity"],
        ["actor_name", "actor_gender", "actor_department", "actor_popularity"],
        extra_aggs=[F.count_distinct("movie_id").alias("titles")],
    ).select("actor_id", "actor_name", "actor_gender", "actor_department", "actor_popularity", "titles")


def company_dim(docs: DataFrame) -> DataFrame:
    """One row per company id, named from its most recent document."""
    return company_dim_from(title_grain(docs, ["production_companies"]))


def company_dim_from(grain: DataFrame) -> DataFrame:
    rows = grain.select(F.col("id").alias("movie_id"), "landed_at", "raw_path",
                        F.inline("production_companies"))
    rows = rows.select("movie_id", "landed_at", "raw_path", F.col("id").alias("company_id"),
                       F.col("name").alias("company_name"),
                       F.col("origin_country").alias("company_country")).where(F.col("company_id").isNotNull())
    return latest_by(rows, ["company_id"], ["landed_at", "raw_path"], ["company_name", "company_country"],
                     extra_aggs=[F.count_distinct("movie_id").alias("titles")])


def star_tables(docs: DataFrame, materialize: bool = False) -> dict[str, DataFrame]:
    """The title-grain star schema: fact, bridges and keyed dimensions.

    All eight tables come from one grain. With ``materialize``, the grain is
    stored in the shared checkpoint folder first, so the latest-version
    shuffle runs once instead of once per table.
    """
    grain = title_grain(slim_cast(docs), STAR_COLUMNS)
    if materialize:
        grain = stored(grain, "title-grain")
    return {
        "movie_title_fact": title_fact_from(grain),
        "movie_genre_bridge": genre_bridge_from(grain),
        "movie_genre_names": genre_names_bridge_from(grain),
        "movie_company_bridge": company_bridge_from(grain),
        "movie_country_bridge": country_bridge_from(grain),
        "movie_cast_bridge": cast_bridge_from(grain),
        "actor_dim": actor_dim_from(grain),
        "company_dim": company_dim_from(grain),
    }


# ---------------------------------------------------------------- entry points

def _docs(spark, folder):
    from nestlake.sources.tables import movie_docs
    return movie_docs(spark, folder)


def run_movie_wide(spark, folder: str, run_date) -> DataFrame:
    return movie_wide(_docs(spark, folder), run_date)


def run_movie_wide_outer(spark, folder: str) -> DataFrame:
    return movie_wide(_docs(spark, folder), outer=True)


def run_movie_dim_title(spark, folder: str) -> DataFrame:
    return dim_title(_docs(spark, folder))


def run_movie_dim_genre(spark, folder: str) -> DataFrame:
    return dim_genre(_docs(spark, folder))


def run_movie_dim_actor(spark, folder: str) -> DataFrame:
    return dim_actor(_docs(spark, folder))


def run_movie_dim_company(spark, folder: str) -> DataFrame:
    return dim_company(_docs(spark, folder))


def run_movie_dim_country(spark, folder: str) -> DataFrame:
    return dim_country(_docs(spark, folder))


def run_movie_dim_year(spark, folder: str) -> DataFrame:
    return dim_year(_docs(spark, folder))


def run_movie_fact(spark, folder: str) -> DataFrame:
    return movie_fact(_docs(spark, folder))


def run_movie_title_fact(spark, folder: str) -> DataFrame:
    return title_fact(_docs(spark, folder))


def run_movie_genre_bridge(spark, folder: str) -> DataFrame:
    return genre_bridge(_docs(spark, folder))


def run_movie_company_bridge(spark, folder: str) -> DataFrame:
    return company_bridge(_docs(spark, folder))


def run_movie_country_bridge(spark, folder: str) -> DataFrame:
    return country_bridge(_docs(spark, folder))


def run_movie_cast_bridge(spark, folder: str) -> DataFrame:
    return cast_bridge(_docs(spark, folder))


def run_actor_dim(spark, folder: str) -> DataFrame:
    return actor_dim(_docs(spark, folder))


def run_company_dim(spark, folder: str) -> DataFrame:
    return company_dim(_docs(spark, folder))


# ---------------------------------------------------------------- SQL restatements

_WIDE_SELECT = f"""
  d.id AS movie_id, d.title, d.popularity, d.revenue, d.runtime, d.vote_average, d.vote_count,
  {_sql.iso_year('d.release_date')} AS release_year,
  g.e.id AS genre_id, g.e.name AS genre_name, c.e.credit_id, c.e.gender AS actor_gender,
  c.e.id AS actor_id, c.e.known_for_department AS actor_department, c.e.name AS actor_name,
  c.e.popularity AS actor_popularity, p.e.id AS company_id, p.e.name AS company_name,
  k.e.iso_3166_1 AS country_code, k.e.name AS country_name"""

_WIDE_FROM = """
FROM movie_docs d, unnest(d.genres) AS g(e), unnest(d.credits."cast") AS c(e),
     unnest(d.production_companies) AS p(e), unnest(d.production_countries) AS k(e)"""

MOVIE_WIDE_SQL = f"""
SELECT {_WIDE_SELECT}, 2026 AS run_year, 12 AS run_month, 31 AS run_day
{_WIDE_FROM}"""


def _outer(arr: str) -> str:
    return f"CASE WHEN len({arr}) > 0 THEN {arr} ELSE [NULL] END"


MOVIE_WIDE_OUTER_SQL = f"""
SELECT {_WIDE_SELECT}
FROM movie_docs d, unnest({_outer('d.genres')}) AS g(e), unnest({_outer('d.credits."cast"')}) AS c(e),
     unnest({_outer('d.production_companies')}) AS p(e), unnest({_outer('d.production_countries')}) AS k(e)"""

MOVIE_DIM_TITLE_SQL = f"""
SELECT DISTINCT id AS movie_id, title, popularity, {_sql.iso_year('release_date')} AS release_year,
       revenue, runtime, vote_average, vote_count
FROM movie_docs WHERE {_sql.MOVIE_ARRAYS_PRESENT}"""

MOVIE_DIM_GENRE_SQL = """
SELECT DISTINCT g.e.id AS genre_id, g.e.name AS genre_name
""" + _WIDE_FROM

MOVIE_DIM_ACTOR_SQL = """
SELECT DISTINCT c.e.id AS actor_id, c.e.known_for_department AS actor_department, c.e.name AS actor_name,
       c.e.popularity AS actor_popularity
""" + _WIDE_FROM

MOVIE_DIM_COMPANY_SQL = """
SELECT DISTINCT p.e.id AS company_id, p.e.name AS company_name
""" + _WIDE_FROM

MOVIE_DIM_COUNTRY_SQL = """
SELECT DISTINCT k.e.iso_3166_1 AS country_code, k.e.name AS country_name
""" + _WIDE_FROM

MOVIE_DIM_YEAR_SQL = f"""
SELECT DISTINCT {_sql.iso_year('release_date')} AS release_year FROM movie_docs
WHERE {_sql.MOVIE_ARRAYS_PRESENT}"""

MOVIE_FACT_SQL = f"""
SELECT d.id AS movie_id, g.e.id AS genre_id, c.e.id AS actor_id, p.e.id AS company_id,
       k.e.iso_3166_1 AS country_code, {_sql.iso_year('d.release_date')} AS release_year,
       d.popularity, d.revenue, d.runtime, d.vote_average, d.vote_count
{_WIDE_FROM}"""

MOVIE_TITLE_FACT_SQL = f"""
WITH {_sql.MOVIE_TITLE_GRAIN}
SELECT id AS movie_id, title, {_sql.iso_year('release_date')} AS release_year, revenue, runtime,
       popularity, vote_average, vote_count
FROM kept"""

MOVIE_GENRE_BRIDGE_SQL = f"""
WITH {_sql.MOVIE_TITLE_GRAIN}
SELECT DISTINCT k.id AS movie_id, g.e.id AS genre_id FROM kept k, unnest(k.genres) AS g(e)
WHERE g.e.id IS NOT NULL"""

MOVIE_COMPANY_BRIDGE_SQL = f"""
WITH {_sql.MOVIE_TITLE_GRAIN}
SELECT DISTINCT k.id AS movie_id, p.e.id AS company_id FROM kept k, unnest(k.production_companies) AS p(e)
WHERE p.e.id IS NOT NULL"""

MOVIE_COUNTRY_BRIDGE_SQL = f"""
WITH {_sql.MOVIE_TITLE_GRAIN}
SELECT DISTINCT k.id AS movie_id, c.e.iso_3166_1 AS country_code
FROM kept k, unnest(k.production_countries) AS c(e)
WHERE c.e.iso_3166_1 IS NOT NULL"""

MOVIE_CAST_BRIDGE_SQL = f"""
WITH {_sql.MOVIE_TITLE_GRAIN}
SELECT k.id AS movie_id, c.e.id AS actor_id, c.e.credit_id, c.e."order" AS cast_order
FROM kept k, unnest(k.credits."cast") AS c(e)
WHERE c.e.id IS NOT NULL"""

ACTOR_DIM_SQL = f"""
WITH {_sql.MOVIE_TITLE_GRAIN},
credits AS (
  SELECT k.id AS movie_id, k.landed_at, k.raw_path, c.e.id AS actor_id, c.e.name AS actor_name,
         c.e.gender AS actor_gender, c.e.known_for_department AS actor_department,
         c.e.popularity AS actor_popularity, c.e."order" AS ord
  FROM kept k, unnest(k.credits."cast") AS c(e) WHERE c.e.id IS NOT NULL),
titles AS (SELECT actor_id, count(DISTINCT movie_id) AS titles FROM credits GROUP BY actor_id),
pick AS (
  SELECT * FROM credits
  QUALIFY row_number() OVER (PARTITION BY actor_id ORDER BY landed_at DESC, raw_path DESC,
                             ord ASC NULLS LAST, actor_popularity DESC NULLS LAST,
                             actor_name DESC NULLS LAST, actor_gender DESC NULLS LAST,
                             actor_department DESC NULLS LAST) = 1)
SELECT p.actor_id, p.actor_name, p.actor_gender, p.actor_department, p.actor_popularity, t.titles
FROM pick p JOIN titles t USING (actor_id)"""

COMPANY_DIM_SQL = f"""
WITH {_sql.MOVIE_TITLE_GRAIN},
rows AS (
  SELECT k.id AS movie_id, k.landed_at, k.raw_path, p.e.id AS company_id, p.e.name AS company_name,
         p.e.origin_country AS company_country
  FROM kept k, unnest(k.production_companies) AS p(e) WHERE p.e.id IS NOT NULL),
titles AS (SELECT company_id, count(DISTINCT movie_id) AS titles FROM rows GROUP BY company_id),
pick AS (
  SELECT * FROM rows
  QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY landed_at DESC, raw_path DESC,
                             company_name DESC NULLS LAST, company_country DESC NULLS LAST) = 1)
SELECT p.company_id, p.company_name, p.company_country, t.titles FROM pick p JOIN titles t USING (company_id)"""
